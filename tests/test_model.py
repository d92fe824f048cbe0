"""Classifier fitting, scoring, persistence, export and selection on tables built by the tests."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gradewise.operators import model as M
from gradewise.operators import newton
from gradewise.operators.metrics import evaluate
from gradewise.plans import wine


def _table(spark, n=600, labels=(4, 5, 6, 7), seed=3):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    score = 1.5 * x1 - x2 + rng.normal(scale=0.7, size=n)
    cuts = np.quantile(score, np.linspace(0, 1, len(labels) + 1)[1:-1])
    grade = np.array(labels)[np.searchsorted(cuts, score)]
    rows = [(i, float(a), float(b), int(g)) for i, (a, b, g) in enumerate(zip(x1, x2, grade))]
    return spark.createDataFrame(rows, "id bigint, x1 double, x2 double, quality int")


@pytest.mark.parametrize("labels,classes", [((0, 1), 2), ((1, 2), 3), ((3, 4, 5, 8), 9)])
def test_class_count_is_largest_grade_plus_one(spark, labels, classes):
    model = M.fit_classifier(_table(spark, 200, labels), "quality", ["x1", "x2"])
    assert M.classifier_of(model).numClasses == classes
    probs = M.predict(model, _table(spark, 20, labels)).select("probability").first().probability
    assert len(probs) == classes


@pytest.mark.parametrize("bad", [2.5, -1.0])
def test_fit_refuses_bad_labels(spark, bad):
    df = spark.createDataFrame([(0.1, 1.0), (0.2, 2.0), (0.3, bad)], "x double, quality double")
    with pytest.raises(ValueError):
        M.fit_classifier(df, "quality", ["x"])


def test_fit_refuses_huge_label(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1_000_000)], "x double, quality int")
    with pytest.raises(ValueError, match="quality"):
        M.fit_classifier(df, "quality", ["x"])


def test_predictions_are_argmax_of_exported_coefficients(spark):
    df = _table(spark)
    model = M.fit_classifier(df, "quality", ["x1", "x2"])
    coef = M.coefficients(spark, model).collect()
    k = max(r.class_index for r in coef) + 1
    w = {(r.class_index, r.term): r.coefficient for r in coef}
    for r in M.predict(model, df).collect():
        margins = [w[(c, "x1")] * r.x1 + w[(c, "x2")] * r.x2 + w[(c, "intercept")] for c in range(k)]
        top = max(margins)
        exp = [math.exp(m - top) for m in margins]
        probs = [e / sum(exp) for e in exp]
        assert int(np.argmax(margins)) == r.prediction
        assert np.allclose(probs, r.probability, atol=1e-9)
        assert math.isclose(sum(r.probability), 1.0, abs_tol=1e-9)


def test_mean_probabilities_match_class_shares(spark):
    df = _table(spark, 800)
    model = M.fit_classifier(df, "quality", ["x1", "x2"])
    scored = M.predict(model, df).collect()
    n = len(scored)
    k = len(scored[0].probability)
    for grade in range(k):
        share = sum(r.quality == grade for r in scored) / n
        mean_p = sum(r.probability[grade] for r in scored) / n
        assert abs(mean_p - share) < 1e-3, (grade, mean_p, share)


def test_model_beats_majority(spark):
    df = _table(spark, 800)
    model = M.fit_classifier(df, "quality", ["x1", "x2"])
    acc = evaluate(M.predict(model, df)).first().accuracy
    assert acc > 0.25 + 0.10


def test_nulls_and_nan_are_filled_with_training_means(spark):
    df = spark.createDataFrame(
        [(1.0, 5), (3.0, 6), (None, 5), (float("nan"), 6), (2.0, 5)], "x double, quality int"
    )
    model = M.fit_classifier(df, "quality", ["x"])
    assert M.fill_values(model) == [2.0]
    probe = spark.createDataFrame([(None,), (2.0,)], "x double")
    a, b = M.predict(model, probe).collect()
    assert a.probability == b.probability


def test_dotted_and_spaced_feature_names(spark):
    df = _table(spark, 200).withColumnRenamed("x1", "a.b").withColumnRenamed("x2", "c d")
    model = M.fit_classifier(df, "quality", ["a.b", "c d"])
    assert M.model_features(model) == ["a.b", "c d"]
    assert M.predict(model, df).count() == 200


def test_save_refuses_existing_path_and_reload_scores_by_name(spark, scratch):
    df = _table(spark)
    model = M.fit_classifier(df, "quality", ["x1", "x2"])
    path = os.path.join(scratch, "model")
    M.save_model(model, path)
    with pytest.raises(Exception):
        M.save_model(model, path)
    M.save_model(model, path, overwrite=True)
    loaded = M.load_model(path)
    before = {r.id: r.prediction for r in M.predict(model, df).collect()}
    reordered = df.select("x2", "id", "x1")  # no label, other column order
    after = {r.id: r.prediction for r in M.predict(loaded, reordered).collect()}
    assert before == after
    desc = M.describe_model(spark, loaded).first()
    assert desc.num_features == 2 and desc.feature_names == ["x1", "x2"] and desc.num_classes == 8


def test_single_class_input_fits(spark):
    df = spark.createDataFrame([(float(i), 3) for i in range(20)], "x double, quality int")
    model = M.fit_classifier(df, "quality", ["x"])
    assert {r.prediction for r in M.predict(model, df).collect()} == {3}


def test_select_model_picks_best_and_never_fits_validation(spark):
    train = _table(spark, 600, seed=1)
    validation = _table(spark, 300, seed=2)
    grid = [
        {"candidate_id": 1, "reg_param": 0.0, "elastic_net_param": 0.0, "max_iter": 100},
        {"candidate_id": 2, "reg_param": 10.0, "elastic_net_param": 1.0, "max_iter": 100},
    ]
    sel = M.select_model(train, validation, grid, "quality", ["x1", "x2"])
    table = {r.candidate_id: r for r in sel.table.collect()}
    assert sel.chosen_id == 1 and table[1].chosen and not table[2].chosen
    assert table[1].n == table[2].n == 300
    # Full L1 shrinkage leaves only intercepts: every row gets the training majority grade.
    lasso = M.classifier_of(M.select_model(train, validation, grid[1:], "quality", ["x1", "x2"]).model)
    assert np.allclose(lasso.coefficientMatrix.toArray(), 0.0)
    assert sel.model is not None


def test_predict_does_not_need_the_label(spark):
    df = _table(spark, 100)
    model = M.fit_classifier(df, "quality", ["x1", "x2"])
    with_label = [r.prediction for r in M.predict(model, df).orderBy("id").collect()]
    without = [r.prediction for r in M.predict(model, df.drop("quality")).orderBy("id").collect()]
    assert with_label == without
    assert M.predict(model, df.drop("quality")).filter(F.col("prediction").isNull()).count() == 0


def test_fit_meets_its_tolerance_in_few_passes(spark, tables_small, monkeypatch):
    passes, one_pass = [], newton._sum
    monkeypatch.setattr(newton, "_sum", lambda *args: passes.append(1) or one_pass(*args))
    rows = wine.samples(spark, tables_small).where("quality is not null")
    model = M.fit_classifier(rows, "quality", wine.FEATURES)
    scored = M.predict(model, rows).select("quality", "probability").toPandas()
    shares = [(scored.quality == k).mean() for k in range(len(scored.probability[0]))]
    assert np.allclose(np.stack(scored.probability).mean(0), shares, atol=1e-4)
    assert len(passes) <= 25


def test_large_fits_begin_near_their_end(spark, monkeypatch):
    passes, one_pass = [], newton._sum
    monkeypatch.setattr(newton, "_sum", lambda rows, sums: passes.append(id(rows)) or one_pass(rows, sums))
    x, noise = F.randn(3), F.rand(5)
    rows = spark.range(0, 200_000, 1, 1).select(x.alias("x"), (F.randn(4) * 5 + 2).alias("y"), noise.alias("noise"))
    grade = F.expr("case when noise < 0.001 then 0 when x + 4 * noise < 1 then 1 when y * noise > 3 then 3 else 4 end")
    rows = rows.select("x", "y", grade.cast("double").alias("grade")).localCheckpoint()
    means = rows.agg(F.avg("x"), F.avg("y")).first()
    settings = [{**M.DEFAULT_PARAMS, **own} for own in ({}, {"regParam": 0.01}, {"fitIntercept": False})]
    for setting in settings:
        passes.clear()
        near = newton.fit_multinomial(rows, means, 5, [setting])[0]
        over_all_rows = passes.count(passes[-1])
        with monkeypatch.context() as patch:
            patch.setattr(newton, "_STRIDE", 1 << 20)
            passes.clear()
            far = newton.fit_multinomial(rows, means, 5, [setting])[0]
        assert over_all_rows < len(passes), (setting, over_all_rows, len(passes))
        # Grade 2 has no rows, so only how it compares with the others matters.
        used = [0, 1, 3, 4] if setting["fitIntercept"] else [1, 3, 4]
        for a, b in zip(near, far):
            assert np.allclose(a[used] - a[used[0]], b[used] - b[used[0]], atol=2e-3), (setting, a, b)


def test_settings_fitted_together_match_the_estimator(spark):
    df = _table(spark, 400, (1, 2, 4)).withColumn("x2", F.col("x2") * 3 + 10)
    grid = [
        {"candidate_id": 1, "reg_param": 0.0},
        {"candidate_id": 2, "reg_param": 0.01},
        {"candidate_id": 3, "reg_param": 0.05, "elastic_net_param": 0.5},
        {"candidate_id": 4, "reg_param": 0.05, "elastic_net_param": 1.0, "standardization": False},
        {"candidate_id": 5, "reg_param": 0.01, "fit_intercept": False},
    ]
    settings = [{k: v for k, v in x.items() if k != "candidate_id"} for x in grid]
    for setting, model in zip(settings, M._fit_settings(df, "quality", ["x1", "x2"], 10, settings)):
        prepared = PipelineModel(stages=model.stages[:-1]).transform(df)
        other = M.classifier("quality", **{**setting, "max_iter": 200, "tol": 1e-8}).fit(prepared)
        ours, theirs = (
            np.stack([r[0].toArray() for r in x.transform(prepared).orderBy("id").select(M.PROB_OUT).collect()])
            for x in (M.classifier_of(model), other)
        )
        assert np.allclose(ours, theirs, atol=5e-3), (setting, np.abs(ours - theirs).max())
