"""Preparation, profiling and metric operators on small tables built by each test."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Row
from pyspark.sql import functions as F

from gradewise.operators import metrics as MET
from gradewise.operators import prepare as P
from gradewise.plans import jobs
from gradewise.sources.delimited import read_samples


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_normalize_headers_cleans_in_order(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ['"""a b"""', "'d'", "f;g", "pH"])
    assert P.normalize_headers(df).columns == ["a b", "d", "fg", "pH"]


@pytest.mark.parametrize("names", [["a", "'a'"], ["A", "a"], ['""', "b"]])
def test_normalize_headers_rejects_collisions_and_empties(spark, names):
    df = spark.createDataFrame([(1, 2)], names)
    with pytest.raises(ValueError):
        P.normalize_headers(df)


def test_require_label_is_case_sensitive(spark):
    df = spark.createDataFrame([(1.0, 5)], ["x", "Quality"])
    with pytest.raises(ValueError, match="quality"):
        P.require_label(df, "quality")
    assert P.require_label(df, "Quality") is df


def test_scan_pads_short_rows_and_drops_extra_fields(spark, scratch):
    path = _write(os.path.join(scratch, "s.csv"), "a;b;c\n4;5\n6;7;8;9\n;1;1\n")
    rows = read_samples(spark, path).collect()
    assert [tuple(r) for r in rows] == [(4, 5, None), (6, 7, 8), (None, 1, 1)]


def test_scan_of_comma_file_lacks_label(spark, scratch):
    path = _write(os.path.join(scratch, "c.csv"), "x,quality\n1,5\n")
    df = P.normalize_headers(read_samples(spark, path))
    with pytest.raises(ValueError, match="quality"):
        P.require_label(df)


def test_scan_read_failure_is_reraised(spark, scratch):
    with pytest.raises(Exception):
        read_samples(spark, os.path.join(scratch, "missing.csv")).collect()


def test_cast_features_turns_junk_into_null(spark):
    df = spark.createDataFrame([("NA", True, 5), (" 1.5 ", False, 6), ("7,4", True, 7)], "s string, b boolean, quality int")
    out = P.cast_features(df, ["s", "b"]).collect()
    assert [(r.s, r.b, r.quality) for r in out] == [(None, 1.0, 5), (1.5, 0.0, 6), (None, 1.0, 7)]


def test_cast_features_rejects_dates_by_name(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 1.0)], "d date, x double")
    with pytest.raises(TypeError, match="'d'"):
        P.cast_features(df, ["d", "x"])


def test_impute_keeps_integer_type_and_treats_nan_as_missing(spark):
    ints = spark.createDataFrame([(1,), (2,), (None,), (2,)], "v int")
    assert [r.v for r in P.impute_mean(ints, ["v"]).collect()] == [1, 2, 1, 2]
    doubles = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (3.0,)], "v double")
    assert [r.v for r in P.impute_mean(doubles, ["v"]).collect()] == [1.0, 2.0, 2.0, 3.0]


def test_impute_all_missing_column_is_named(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "empty double, x double")
    with pytest.raises(ValueError, match="empty"):
        P.impute_mean(df, ["empty", "x"])


def test_compat_fill_truncates_integer_label(spark):
    df = spark.createDataFrame([(1.0, 5), (2.0, 6), (3.0, None)], "x double, quality int")
    out = jobs.compat_fill(df, ["x"], "quality").collect()
    assert [r.quality for r in out] == [5, 6, 5]


def test_assemble_sparse_row_flattens_to_values(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0, 0.0, 1.0)], [f"c{i}" for i in range(6)])
    out = P.assemble_features(df, df.columns, "v")
    row = out.select("v", P.features_array("v").alias("a")).first()
    assert isinstance(row.v, SparseVector)
    assert row.a == [0.0, 0.0, 0.0, 0.0, 0.0, 1.0]


def test_assemble_refuses_missing_values(spark):
    df = spark.createDataFrame([(1.0, None)], "a double, b double")
    with pytest.raises(Exception):
        P.assemble_features(df, ["a", "b"], "v").collect()


# (label, prediction) pairs with a known accuracy of 0.5 and weighted F1 of 0.438095.
PAIRS = [(5, 5)] * 3 + [(5, 6), (6, 6), (6, 6), (6, 5), (7, 6), (7, 8), (3, 5)]


def test_metrics_on_hand_pairs(spark):
    df = spark.createDataFrame(PAIRS, "quality int, prediction int")
    r = MET.evaluate(df).first()
    assert r.n == 10
    assert math.isclose(r.accuracy, 0.5)
    assert math.isclose(r.f1, 0.438095, abs_tol=1e-6)
    scores = {x.grade: x for x in MET.class_scores(df).collect()}
    assert scores[8].support == 0 and scores[8].predicted == 1 and scores[8].f1 == 0.0
    weighted = sum(x.support * x.f1 for x in scores.values()) / sum(x.support for x in scores.values())
    assert math.isclose(weighted, r.f1)
    conf = {(x.label, x.prediction): x.n for x in MET.confusion_counts(df).collect()}
    assert conf[(5, 5)] == 3 and sum(conf.values()) == 10


def test_metrics_match_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    df = spark.createDataFrame(PAIRS, "quality int, prediction int").select(
        F.col("quality").cast("double"), F.col("prediction").cast("double")
    )
    ours = MET.evaluate(df).first()
    for metric, value in (("accuracy", ours.accuracy), ("f1", ours.f1)):
        ev = MulticlassClassificationEvaluator(labelCol="quality", predictionCol="prediction", metricName=metric)
        assert math.isclose(ev.evaluate(df), value, rel_tol=1e-12)


def test_metrics_on_no_rows(spark):
    df = spark.createDataFrame([], "quality int, prediction int")
    r = MET.evaluate(df).first()
    assert (r.n, r.accuracy, r.f1) == (0, None, None)


def test_grouped_metrics(spark):
    rows = [Row(g="a", quality=q, prediction=p) for q, p in PAIRS] + [Row(g="b", quality=4, prediction=4)]
    got = {r.g: r for r in MET.evaluate(spark.createDataFrame(rows), by=["g"]).collect()}
    assert got["b"].n == 1 and got["b"].accuracy == 1.0 and got["b"].f1 == 1.0
    assert math.isclose(got["a"].f1, 0.438095, abs_tol=1e-6)


def test_majority_scores(spark):
    rows = [("train", 5)] * 4 + [("train", 6)] * 4 + [("train", 7)] + [("holdout", 5)] * 3 + [("holdout", 6)]
    df = spark.createDataFrame(rows, "side string, quality int")
    r = MET.majority_scores(df).first()
    assert r.majority_grade == 5 and r.n == 4
    assert math.isclose(r.accuracy, 0.75)
    assert math.isclose(r.f1, 0.75 * 1.5 / 1.75)
