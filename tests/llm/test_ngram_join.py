import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gradewise.llm.components import connected_components
from gradewise.llm.ngram_join import _SLOTS, _shared, combinations, similar_documents, slot_counts
from gradewise.llm.words import shingle_sets
from tests.llm.brute import components, shingles

SCHEMA = "doc_id long, text string, size int, sign string"


def made_up_documents(seed: int = 3) -> list[tuple]:
    """Random texts with copies, small edits, one passage that most share, and odd rows."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = draw.choices(vocabulary, k=60)
    texts: list[str | None] = [None, "", " \t\n", "Alone", "alone", "two words", "Two\twords", "É é", "é É"]
    for _ in range(60):
        own = draw.choices(vocabulary, k=draw.randint(3, 60))
        texts.append(" ".join(own + passage if draw.random() < 0.7 else own))
    for _ in range(120):
        own = draw.choice(texts[9:]).split()
        for _ in range(draw.randint(0, 3)):
            own[draw.randrange(len(own))] = draw.choice(vocabulary)
        texts.append(" ".join(own))
    ids = draw.sample(range(10_000), len(texts))
    return [(i, x, 1, "s") for i, x in zip(ids, texts)]


@pytest.mark.parametrize(("width", "percent", "frequent"), [(3, 90, 1000), (5, 80, 1000), (3, 80, 10), (2, 50, 10)])
def test_groups_equal_brute_force(spark, width, percent, frequent):
    rows = made_up_documents()
    got = similar_documents(
        spark.createDataFrame(rows, SCHEMA), width=width, percent=percent, frequent_docs=frequent
    ).collect()
    sets = {i: shingles(x, width) for i, x, *_ in rows}
    links = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    label = components(sets, links)
    assert {tuple(r) for r in got} == {(i, len(s), label[i]) for i, s in sets.items()}
    assert len(got) == len(rows)


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    rows = [(7, "a b c d e f", 1, ""), (7, "a b c d e f", 1, ""), (None, "a b c d e f", 1, ""), (None, "x y z", 1, "")]
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r) for r in got), key=str) == [(7, 2, 7), (7, 2, 7), (None, 1, None), (None, 2, 7)]
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shingle_sets_have_the_sizes_of_the_word_sets():
    texts = [None, "", "a", "A a A a", "x " * 5000, "\x0bq\x0c", "w" * 3_000_000 + " b c", "ü Ü ü", "a\x00 a b"]
    for width in (1, 3):
        assert [len(x) for x in shingle_sets(pa.array(texts), width)] == [len(shingles(x, width)) for x in texts]
    one, other = shingle_sets(pa.array(["The CAT sat", "the cat\n sat"]), 3)
    assert (one == other).all()


def test_combinations_are_all_choices():
    tokens = np.array([3, 5, 8, 13, 21], np.uint64)
    assert len(set(combinations(tokens, 2)[0].tolist())) == 10
    assert len(set(combinations(tokens, 3)[0].tolist())) == 10
    assert set(combinations(tokens[1:4], 2)[0].tolist()) < set(combinations(tokens, 2)[0].tolist())


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (200, 199)]
    random.Random(1).shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = components({x for y in links for x in y}, links)
    assert {r.node: r.component for r in got.collect()} == want
    assert got.groupBy("node").count().where(F.col("count") > 1).count() == 0


def test_postings_are_shuffled_once(spark):
    rows = [(1, 10, True), (1, 11, True), (2, 12, True), (3, 13, False), (3, 14, False), (4, 15, False), (4, 16, True)]
    shared = _shared(spark.createDataFrame(rows, "sign long, id long, early boolean"))
    assert sorted(map(tuple, shared.select("sign", "id", "centre").collect())) == [(1, 10, 10), (1, 11, 10), (4, 15, 16), (4, 16, 16)]
    plan = shared._jdf.queryExecution().sparkPlan().toString() + shared._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Join" not in plan


def test_slots_are_collected_once_however_many_partitions_count_them(spark):
    rows = made_up_documents()
    texts = spark.createDataFrame(rows, SCHEMA).select("text").repartition(40)
    got = slot_counts(texts, 3).collect()
    assert len({row.part for row in got}) == len(got)
    assert sum(len(row.counts) for row in got) <= 4 * _SLOTS
    assert sum(np.frombuffer(row.counts, np.uint32).sum() for row in got) == sum(len(shingles(row[1], 3)) for row in rows)
