import math
import numpy as np
import pytest
from pyspark.sql import functions as F

from gradewise.llm.exact_topk import best_scores, exact_top_k
from gradewise.llm.pivot_dedup import near_duplicate_vectors
from tests.llm.brute import components

SCHEMA = "vec_id long, embedding array<float>, rank int, pivots string"
ODD = [
    (9001, None, 1, ""),
    (9002, [], 1, ""),
    (9003, [0.0] * 64, 1, ""),
    (9004, [None] + [1.0] * 63, 1, ""),
    (9005, [float("nan")] + [1.0] * 63, 1, ""),
    (9006, [float("inf")] + [1.0] * 63, 1, ""),
]


@pytest.fixture(scope="module")
def made_up_vectors() -> dict[int, np.ndarray]:
    """Random directions with noisy copies around the threshold, and one vector that occurs often."""
    draw = np.random.default_rng(5)
    base = draw.normal(size=(300, 64))
    near = base[draw.integers(0, 100, 500)] + draw.normal(size=(500, 64)) * draw.uniform(0.05, 0.4, (500, 1))
    rows = np.concatenate([base, near, np.repeat(base[:1], 200, axis=0)]).astype(np.float32)
    return dict(zip(draw.permutation(5000)[: len(rows)].tolist(), rows))


def test_near_duplicates_against_brute_force(spark, made_up_vectors):
    rows = [(i, v.tolist(), 1, "") for i, v in made_up_vectors.items()]
    got = near_duplicate_vectors(spark.createDataFrame(rows + ODD, SCHEMA), block=60).collect()
    ids = np.array(list(made_up_vectors))
    unit = np.array(list(made_up_vectors.values()), float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    true = dict(zip(ids.tolist(), linked.sum(axis=1).tolist()))
    found = {r.vec_id: r.n_links for r in got}
    assert len(got) == len(rows) + len(ODD)
    assert all(found[i] <= true[i] for i in true), "a link below the threshold"
    assert sum(found[i] for i in true) >= 0.9 * sum(true.values())
    whole = components(ids.tolist(), [(int(ids[a]), int(ids[b])) for a, b in np.argwhere(linked)])
    assert sum(r.component_id != whole.get(r.vec_id, r.vec_id) for r in got) <= 0.05 * len(got)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert all(found[i] == 0 for i, *_ in ODD)


def test_near_copies_in_a_large_group_are_linked(spark):
    """A third of these made-up vectors are copies of one, each with noise of its own."""
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(3000, 64))
    noise = draw.normal(size=(1000, 64))
    rows[:1000] = rows[0] + 0.16 * np.linalg.norm(rows[0]) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum() - len(rows)
    got = near_duplicate_vectors(spark.createDataFrame([(i, v.tolist(), 1, "") for i, v in enumerate(rows)], SCHEMA))
    assert 0.9 * true <= got.agg(F.sum("n_links")).first()[0] <= true


def test_top_k_equals_a_full_sort(spark, made_up_vectors):
    rows = [(i, v.tolist(), 1, "") for i, v in made_up_vectors.items()]
    table = spark.createDataFrame(rows + ODD[:2] + ODD[3:], SCHEMA)
    got = exact_top_k(table, F.col("vec_id") % 50 == 0, max_block=300).collect()
    weights = {i: np.floor(256 * v.astype(float)).astype(int) for i, v in made_up_vectors.items()}
    want = set()
    for query in (i for i in weights if i % 50 == 0):
        best = sorted((-int(weights[query] @ w), i) for i, w in weights.items() if i != query)[:5]
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want


def test_repeated_ids_take_no_places_of_neighbours(spark):
    rows = [(0, [9.0], 1, "")] * 5 + [(i, [float(i)], 1, "") for i in range(1, 5)]
    got = exact_top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, k=3).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [(0, 1, 4), (0, 2, 3), (0, 3, 2)]


def test_large_components_are_exact(spark):
    """Made-up vectors with components far beyond the usual, whose products nearly fill 64 bits."""
    vectors = [[3e6, -2.5e6], [1e6 + 0.25, 1.0], [2e7, 2.3e7], [-1e7, 5.5], [0.0, 2.0**46]]
    table = spark.createDataFrame([(i, x, "") for i, x in enumerate(vectors)], "vec_id long, embedding array<double>, id string")
    got = [(r.vec_id, r.score) for r in exact_top_k(table, F.col("vec_id") == 1).orderBy("rank").collect()]
    whole = [[math.floor(256 * x) for x in v] for v in vectors]
    scores = [(sum(a * b for a, b in zip(whole[1], v)), i) for i, v in enumerate(whole) if i != 1]
    assert got == [(i, score) for score, i in sorted(scores, key=lambda x: (-x[0], x[1]))]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.5], 1, ""), (1, [-1.0], 1, ""), (None, [1.0], 1, "")], SCHEMA)
    assert [tuple(r) for r in exact_top_k(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, -65536)]
    assert near_duplicate_vectors(few).count() == 3
    none = spark.createDataFrame([], SCHEMA)
    assert exact_top_k(none, F.lit(True)).count() == near_duplicate_vectors(none).count() == 0


def test_sparse_postings_score_like_a_product():
    draw = np.random.default_rng(2)
    queries, candidates = (draw.integers(-3, 4, (n, 9)) * (draw.random((n, 9)) < 0.3) for n in (70, 40))
    for query, (top, scores) in zip(queries, best_scores(queries, candidates, 7)):
        full = candidates @ query
        assert sorted(zip(-scores, top)) == sorted(zip(-full, range(40)))[:7]
