import os
import random
import zlib
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gradewise.llm.bin_genetics import best_fit, crossover, evolve, found, least_bins
from gradewise.llm.genetic_packing import pack_whole_documents

SCHEMA = "doc_id long, text string, key string, length int"
lengths_below = st.lists(st.integers(1, 40), min_size=1, max_size=9)


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The least number of bins, by trying every set of companions of the first piece."""
    if not lengths:
        return 0
    rest = lengths[1:]
    sets = (c for n in range(len(rest) + 1) for c in combinations(range(len(rest)), n))
    fitting = (c for c in sets if lengths[0] + sum(rest[i] for i in c) <= capacity)
    return 1 + min(fewest(tuple(x for i, x in enumerate(rest) if i not in c), capacity) for c in fitting)


@given(lengths_below)
@settings(max_examples=60, deadline=None)
def test_bound_never_exceeds_the_optimum(lengths):
    assert least_bins(lengths, 40) <= fewest(tuple(lengths), 40)


@given(st.lists(st.integers(1, 40), min_size=2, max_size=60), st.integers(0, 9))
@settings(max_examples=100, deadline=None)
def test_children_hold_every_piece_once(lengths, seed):
    draw = random.Random(seed)
    one, other = found(lengths, draw, 40, 2)
    child = crossover(one, other, np.bincount(lengths, minlength=41).tolist(), draw, 40)
    assert sorted(x for _, own in child for x in own) == sorted(lengths)
    assert all(fill == sum(own) <= 40 and own for fill, own in child)


def test_breeding_beats_best_fit():
    """Made-up lengths of which best fit in falling order wastes a tenth."""
    draw = random.Random(3)
    lengths = [draw.randint(500, 1000) for _ in range(1000)]
    bred = evolve(found(lengths, draw, 2048, 6), draw, 2048, 6, 20)
    assert len(bred[0]) < 0.97 * len(best_fit(sorted(lengths, reverse=True), [], 2048))


def test_documents_are_packed_whole(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw, tokenizer = random.Random(2), Tokenizer.from_file(file)
    texts = [None, "", "Zürich \n\n x", "word " * 400, "a" * 127, *(" ".join(["the", "cat,"] * draw.randint(1, 40)) for _ in range(300))]
    rows = [(i, text, "own", 1) for i, text in enumerate(texts)] + [(7, texts[7], "own", 1), (None, "no id", "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = pack_whole_documents(docs, file, 0, capacity=128, block_size=100).collect()
    pieces, sequences = {}, {}
    for r in got:
        assert len(r.ids) == 2 * r.length and zlib.crc32(np.frombuffer(r.ids, "<u2").astype("<u4")) == r.ids_crc32
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(pieces.pop(7)) == 2
    for doc_id, text, *_ in rows:
        if doc_id != 7:
            ids = np.array([*tokenizer.encode(text or "").ids, 0], "<u2")
            own = sorted(pieces.pop(doc_id))
            first = len(ids) % 128 or min(128, len(ids))
            assert [(p, s) for p, s, _ in own] == [(0, 0)] + [(i + 1, s) for i, s in enumerate(range(first, len(ids), 128))]
            assert b"".join(x for *_, x in own) == ids.tobytes()
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 128
    assert len(sequences) <= 1.06 * least_bins([r.length for r in got], 128)
    assert pack_whole_documents(docs.limit(0), file, 0).count() == 0
