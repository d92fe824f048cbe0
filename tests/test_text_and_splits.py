"""Header cleaning, number tokens and train/holdout assignment."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gradewise.functions.splits import keyed_side, random_side, uniform_hash
from gradewise.functions.text import clean_header_name, clean_name, is_number_token, number_value, whole_value


def test_clean_name_hand_cases():
    assert clean_name('"""a b"""') == "a b"
    assert clean_name("'d'") == "d"
    assert clean_name("f;g") == "fg"
    assert clean_name("pH") == "pH"
    # Spaces outside the quotes go, spaces inside them stay.
    assert clean_name('  "x y"  ') == "x y"
    assert clean_name('" x "') == " x "
    assert clean_name('""""') == ""


@given(st.text(alphabet=st.sampled_from(list("ab \t\"';Q")), max_size=12))
@settings(max_examples=200, deadline=None)
def test_clean_name_is_idempotent_when_no_inner_trim(raw):
    once = clean_name(raw)
    # Cleaning a cleaned name only trims what the deletions exposed.
    assert clean_name(once) == once.strip(" \t")


def test_clean_header_column_matches_driver_version(spark):
    raws = ['"""a b"""', "'d'", " \"chlorides\" ", "\t'pH'\t", '" x "', "", "quality "]
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    got = [r.c for r in df.select(clean_header_name(F.col("raw")).alias("c")).collect()]
    assert got == [clean_name(r) for r in raws]


def test_number_tokens(spark):
    cases = {
        "7.4": 7.4,
        " 1.5 ": 1.5,
        "46": 46.0,
        "-0.5": -0.5,
        "1e3": 1000.0,
        ".5": 0.5,
        "7,4": None,
        "NA": None,
        "": None,
        "1.2.3": None,
        "abc": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    rows = df.select("v", is_number_token(F.col("v")).alias("ok"), number_value(F.col("v")).alias("x")).collect()
    for r in rows:
        assert r.x == cases[r.v], r
        assert r.ok == (cases[r.v] is not None)


def test_whole_values(spark):
    df = spark.createDataFrame([("5",), (" 6 ",), ("5.0",), ("x",), (None,), ("99999999999",)], "v string")
    got = [r.q for r in df.select(whole_value(F.col("v")).alias("q")).collect()]
    assert got == [5, 6, None, None, None, None]


def _side(key: int, seed: int = 42) -> str:
    digest = hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    return "train" if digest[:8] < "b3333333" else "holdout"


def test_keyed_side_matches_md5_rule(spark):
    keys = [0, 1, 2, 17, 10**12 + 7, -5, 3100000000000]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r.k: r.side for r in df.select("k", keyed_side("k", 42).alias("side")).collect()}
    assert got == {k: _side(k) for k in keys}


def test_keyed_side_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = {r.k: r.s for r in df.repartition(7).select("k", keyed_side("k").alias("s")).collect()}
    b = {r.k: r.s for r in df.coalesce(1).select("k", keyed_side("k").alias("s")).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.67 < share < 0.73


def test_random_side_is_complete_and_repeatable(spark):
    df = spark.range(0, 20000).repartition(4)
    sided = df.select("id", random_side(42, 0.7).alias("side"))
    first = {r.id: r.side for r in sided.collect()}
    second = {r.id: r.side for r in sided.collect()}
    assert first == second
    assert len(first) == 20000
    n_train = sum(v == "train" for v in first.values())
    assert abs(n_train - 0.7 * 20000) < 4 * (0.21 * 20000) ** 0.5


def test_hash_draw_is_uniform_and_row_local(spark):
    df = spark.range(0, 20000).withColumn("g", F.col("id") % 3)
    draws = df.select("id", uniform_hash(42, "id", "g").alias("u"))
    a = {r.id: r.u for r in draws.repartition(5).collect()}
    b = {r.id: r.u for r in draws.coalesce(1).collect()}
    assert a == b
    assert all(0.0 <= u < 1.0 for u in a.values())
    assert abs(sum(a.values()) / len(a) - 0.5) < 0.02
