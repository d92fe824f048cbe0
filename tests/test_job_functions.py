"""The generic jobs on small tables built by the tests: label handling, compat order, file scoring."""

from __future__ import annotations

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewise.operators import model as M
from gradewise.operators.prepare import impute_mean
from gradewise.plans import jobs


def _rows(n, seed):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        a, b = rng.normal(size=2)
        out.append((i, float(a), float(b), 5 + int(a + b > 0)))
    return out


def test_unlabelled_rows_are_left_out_by_default_and_filled_in_compat(spark):
    rows = _rows(300, 4) + [(1000, 0.1, 0.2, None), (1001, -0.3, 0.5, None)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, quality int")
    plain = jobs.fit_and_score(df, "quality", ["a", "b"]).metrics.first()
    compat = jobs.fit_and_score(df, "quality", ["a", "b"], compat=True).metrics.first()
    assert plain.n == 300
    assert compat.n == 302
    filled = jobs.compat_fill(df, ["a", "b"], "quality").filter("id >= 1000").collect()
    assert {r.quality for r in filled} == {5}


def test_train_holdout_keyed_split_counts(spark, scratch):
    df = spark.createDataFrame(_rows(400, 5), "id bigint, a double, b double, quality int")
    result = jobs.train_holdout(df, "quality", exclude=["id"], key="id", model_path=os.path.join(scratch, "m"))
    m = result.metrics.first()
    assert 60 < m.n < 180 and m.accuracy > 0.8
    assert M.model_features(M.load_model(result.model_path)) == ["a", "b"]


def test_score_file_reports_metrics_only_with_labels(spark, scratch):
    train = spark.createDataFrame(_rows(300, 6), "id bigint, a double, b double, quality int")
    model_path = os.path.join(scratch, "m")
    M.save_model(M.fit_classifier(train, "quality", ["a", "b"]), model_path)
    labelled = os.path.join(scratch, "labelled.csv")
    with open(labelled, "w", encoding="utf-8") as fh:
        fh.write('"b";"quality";\'a\'\n0.5;6;0.9\n-1.0;5;-0.7\n')
    unlabelled = os.path.join(scratch, "unlabelled.csv")
    with open(unlabelled, "w", encoding="utf-8") as fh:
        fh.write("a;b\n0.9;0.5\n-0.7;-1.0\n")
    with_labels = jobs.score_file(spark, model_path, labelled, os.path.join(scratch, "out1"))
    without = jobs.score_file(spark, model_path, unlabelled)
    assert with_labels.metrics.first().n == 2
    assert without.metrics is None
    a = [r.prediction for r in with_labels.scored.orderBy("a").collect()]
    b = [r.prediction for r in without.scored.orderBy("a").collect()]
    assert a == b == [5, 6]


@given(st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6)), min_size=1, max_size=30))
@settings(max_examples=25, deadline=None)
def test_impute_leaves_present_values_alone(spark, values):
    present = [v for v in values if v is not None and v == v]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    if not present:
        return
    out = {r.i: r.v for r in impute_mean(df, ["v"]).collect()}
    mean = sum(present) / len(present)
    for i, v in enumerate(values):
        if v is not None and v == v:
            assert out[i] == v
        else:
            assert abs(out[i] - mean) <= 1e-9 * max(1.0, abs(mean))
