"""Jobs on labels and features as they arrive: junk labels, empty columns, random splits, saved models."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gradewise.operators import model as M
from gradewise.operators.metrics import evaluate
from gradewise.operators.prepare import split
from gradewise.plans import jobs, wine


def test_unkeyed_sides_stay_disjoint_and_complete(spark):
    rows = spark.range(20_000).withColumn("x", F.col("id") % 3)
    train, holdout = split(rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        first, second = ({r.id for r in side.select("id").collect()} for side in (train, holdout))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert not first & second and len(first | second) == 20_000
    assert 0.68 < len(first) / 20_000 < 0.72


def test_labels_that_are_not_whole_numbers_count_as_missing(spark, capsys):
    # Made-up rows: NA and 5.9 are not grades.
    rows = [(float(i % 10), str(5 + (i % 10 >= 5))) for i in range(100)] + [(1.0, "NA"), (1.0, "5.9"), (2.0, None)]
    table = spark.createDataFrame(rows, "x double, quality string")
    result = jobs.fit_and_score(table)
    assert jobs.reported(result.metrics).first().n == 100
    assert capsys.readouterr().out.startswith("f1: ")
    assert jobs.validate(result.model, table).first().n == 100
    assert evaluate(M.predict(result.model, table)).first().n == 100
    with pytest.raises(ValueError, match="quality"):
        jobs.fit_and_score(table.where("quality = 'NA'"))


def test_a_feature_without_values_is_named(spark):
    rows = spark.createDataFrame([(1.0, None, 5), (2.0, float("nan"), 6)], "ph double, alcohol double, quality int")
    with pytest.raises(ValueError, match="alcohol"):
        M.fit_classifier(rows)


def test_an_existing_model_is_used_and_never_refitted(spark, scratch, tables_small, monkeypatch):
    path = os.path.join(scratch, "model")
    M.save_model(M.fit_classifier(wine.samples(spark, tables_small), wine.LABEL, wine.FEATURES, max_iter=3), path)

    def no_fit(*_, **__):
        raise AssertionError("fitted again")

    monkeypatch.setattr(M, "fit_classifier", no_fit)
    assert wine.reloaded_predictions(spark, tables_small, path).count() > 0
    assert wine.scored_requests(spark, tables_small, path).count() > 0
    monkeypatch.setattr(jobs, "fit_classifier", no_fit)
    with pytest.raises(FileExistsError):
        jobs.train_holdout(wine.samples(spark, tables_small), model_path=path)
