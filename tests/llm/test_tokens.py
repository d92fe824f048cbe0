import os
import random
import time
import zlib
from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gradewise.llm.packing import Packer, Piece, fullest, pack_documents, piece_table
from gradewise.llm.token_files import read_token_files, write_token_files
from gradewise.llm.token_ids import WordEncoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
SCHEMA = "doc_id long, text string, start string, part int"
# Made-up texts with odd white space, contractions, combining marks and a special token's name.
ODD = [None, "", " ", "a", "\n\n a  b\t c \n", "It's, don't. we'll!", "éa .́ x", "x y  z", "<|endoftext|> hi", "a  <|endoftext|>"]


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(encoder: WordEncoder, text: str | None, end: int | None = None) -> list[int]:
    return next(encoder.encode(pa.array([text], pa.string()), end)).tolist()


@pytest.fixture(scope="module")
def tokenizers() -> dict[str, tuple[WordEncoder, Tokenizer]]:
    return {x: (WordEncoder(open(file(x), encoding="utf-8").read()), Tokenizer.from_file(file(x))) for x in FILES}


@pytest.mark.parametrize("name", FILES)
@given(text=st.one_of(st.text(), st.text(alphabet=" \n\t.,'sabÉéß1_-<|>́ \x1c\x85")))
@settings(max_examples=300, deadline=None)
def test_word_by_word_equals_whole_text(tokenizers, name, text):
    words, whole = tokenizers[name]
    ids = whole.encode(text, add_special_tokens=False).ids
    assert encode(words, text, 2) == [*ids, 2]


@pytest.mark.parametrize("name", FILES)
def test_odd_texts_equal_whole_text(tokenizers, name):
    words, whole = tokenizers[name]
    for text in ODD:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert encode(words, text) == ids


@pytest.mark.parametrize("name", FILES)
def test_forgotten_words_are_learnt_again(tokenizers, name):
    """Made-up words, more than the encoder may keep; each block still gets its own ids."""
    small = WordEncoder(open(file(name), encoding="utf-8").read(), max_words=50)
    texts = [" ".join(f"wörd{'abc'[i % 3] * (i % 7)}, x{i}\nEnd." for i in range(k, k + 40)) for k in range(0, 400, 20)]
    got = [encode(small, text) for text in texts]
    assert got == [tokenizers[name][1].encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", FILES)
def test_a_word_is_learnt_once_whatever_marks_follow(tokenizers, name):
    encoder = WordEncoder(open(file(name), encoding="utf-8").read())
    text = "Zürich Zürich, Zürich. Zürich?! Zürich### Zürich;\nZürich: Zürich"
    assert encode(encoder, text) == tokenizers[name][1].encode(text, add_special_tokens=False).ids
    assert set(encoder.known) == {"Zürich", " Zürich"}


def test_written_pieces_release_their_ids():
    ids = bytearray(np.arange(3, dtype="<u4").tobytes())
    sequences = [[Piece(1, 0, memoryview(ids), 3)]]
    assert piece_table(sequences, count(7)).to_pylist() == [
        {"id": 1, "start": 0, "length": 3, "ids": bytes(ids), "doc_tokens": 3, "sequence_id": 7, "offset": 0}
    ]
    sequences.clear()
    ids.clear()  # raises while anything still looks at them


def test_a_very_long_text_is_packed_in_proportion(tokenizers):
    """Twenty million ids in one text: every cut must leave the rest where it is."""
    packer, ids = Packer(4096), memoryview(bytes(80_000_000))
    started = time.monotonic()
    sizes = [sum(x.length for x in sequence) for sequence in packer.add(Piece(1, 0, ids, 20_000_000))]
    sizes += [sum(x.length for x in sequence) for sequence in packer.finish()]
    assert sum(sizes) == 20_000_000 and time.monotonic() - started < 5


def documents() -> list[tuple]:
    draw = random.Random(4)
    texts = [*ODD, *(" ".join(draw.choices(["the", "cat", "Zürich", "sat,", "x1"], k=draw.randint(1, 900))) for _ in range(80))]
    ids = draw.sample(range(1000), len(texts))
    return [(i, x, "", 1) for i, x in zip(ids, texts)] + [(2000, "long " * 30_000, "", 1)]


def test_token_files_round_trip(spark, scratch, tokenizers):
    rows = documents()
    manifest = write_token_files(spark.createDataFrame(rows, SCHEMA), f"file://{scratch}/ids", file(FILES[0]), 2)
    got = {r.doc_id: r for r in read_token_files(manifest).collect()}
    start = 0
    for doc_id, text, *_ in sorted(rows):
        ids = [*tokenizers[FILES[0]][1].encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[doc_id].start, got[doc_id].ids) == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(got) == len(rows)
    odd = spark.createDataFrame([(None, "a", "", 1), (3, "b", "", 1), (3, "b", "", 1)], SCHEMA)
    back = read_token_files(write_token_files(odd, f"file://{scratch}/odd", file(FILES[0]), 2)).collect()
    assert sorted((r.doc_id or 0, r.start) for r in back) == [(0, 0), (3, 2), (3, 4)]
    none = write_token_files(spark.createDataFrame([], SCHEMA), f"file://{scratch}/none", file(FILES[0]), 2)
    assert read_token_files(none).count() == 0


def test_packing_places_every_id_once(spark, tokenizers):
    rows = documents()
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), file(FILES[1]), 2, capacity=512, pool=40).collect()
    pieces, sequences = {}, {}
    for r in got:
        assert r.length * 4 == len(r.ids) > 0
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizers[FILES[1]][1].encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        own = sorted(pieces.pop(doc_id))
        assert zlib.crc32(b"".join(x for _, x, _ in own)) == zlib.crc32(ids)
        assert [s for s, *_ in own] == [sum(len(x) // 4 for _, x, _ in own[:i]) for i in range(len(own))]
        assert {n for *_, n in own} == {len(ids) // 4}
    assert not pieces
    lengths = []
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        lengths.append(sum(n for _, n in own))
    padded = sum(512 for n in lengths if n & (n - 1))
    assert max(lengths) <= 512 and padded - sum(n for n in lengths if n & (n - 1)) <= 0.01 * sum(lengths)
    assert pack_documents(spark.createDataFrame([], SCHEMA), file(FILES[1]), 2).count() == 0


@given(st.lists(st.integers(1, 30), min_size=1, max_size=12), st.integers(30, 60))
@settings(max_examples=200, deadline=None)
def test_fullest_is_the_best_subset(lengths, capacity):
    counts = {x: lengths.count(x) for x in lengths}
    used = fullest(counts, capacity)
    rest = list(lengths)
    rest.remove(max(lengths))
    sums = {0}
    for x in rest:
        sums |= {s + x for s in sums}
    assert all(0 < used[x] <= counts[x] for x in used)
    assert sum(x * n for x, n in used.items()) == max(s for s in sums if s + max(lengths) <= capacity) + max(lengths)


def test_packer_keeps_a_bounded_pool():
    packer = Packer(100, pool=10)
    for i in range(500):
        for _ in packer.add(Piece(i, 0, memoryview(bytes(4 * (1 + i * 37 % 99))), 1 + i * 37 % 99)):
            pass
        assert packer.waiting <= 11


def test_packer_fills_sequences_when_one_length_prevails():
    """A third of these made-up documents have one length above half a sequence."""
    draw, packer, sizes = random.Random(1), Packer(100, pool=20), []
    lengths = [61 if i % 3 == 0 else draw.randint(1, 90) for i in range(3000)]
    pieces = []
    for i, n in enumerate(lengths):
        for sequence in packer.add(Piece(i, 0, memoryview(bytes(4 * n)), n)):
            sizes.append(sum(x.length for x in sequence))
            pieces += sequence
    assert set(sizes) == {100}
    pieces += [x for sequence in packer.finish() for x in sequence]
    ends = dict.fromkeys(range(3000), 0)
    for piece in sorted(pieces, key=lambda x: (x.doc, x.start)):
        assert piece.start == ends[piece.doc]
        ends[piece.doc] += piece.length
    assert list(ends.values()) == lengths
