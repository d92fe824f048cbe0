"""Tasting-panel grades scored as predictions of the official grade.

A pair is one ``panel_grades`` row with a grade, matched to its sample's
official ``quality`` in ``wine_samples``.  Copies of a sample agree, so the
samples are reduced to one row per ``sample_id`` first; that aggregate is
hash-partitioned on ``sample_id`` and the join reuses it, so each side is
shuffled once.  All metrics then come from per-grade counts aggregated
map-side, which keeps a taster who grades most samples from becoming a
hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.operators.metrics import class_scores, confusion_counts, evaluate
from gradewise.sources.tables import read_table


def panel_pairs(panel: DataFrame, samples: DataFrame) -> DataFrame:
    """Pairs ``(sample_id, taster_id, label, prediction, colour)``; repeated panel rows each count."""
    official = (
        samples.filter(F.col("quality").isNotNull())
        .groupBy("sample_id")
        .agg(F.max("quality").alias("label"), F.max("colour").alias("colour"))
    )
    grades = panel.filter(F.col("grade").isNotNull()).select("sample_id", "taster_id", F.col("grade").alias("prediction"))
    return grades.join(official, "sample_id")


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return panel_pairs(read_table(spark, folder, "panel_grades"), read_table(spark, folder, "wine_samples"))


def panel_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One row: pairs, accuracy and weighted F1 of panel grades against the official grade."""
    return evaluate(_pairs(spark, folder), "label", "prediction")


def panel_class_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per grade: support, predicted, true positives and F1."""
    scores = class_scores(_pairs(spark, folder), "label", "prediction")
    return scores.select(F.col("grade").cast("int"), "support", "predicted", "tp", "f1")


def panel_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs per (official grade, panel grade) combination."""
    return confusion_counts(_pairs(spark, folder), "label", "prediction")


def taster_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per taster: pairs, accuracy and weighted F1."""
    return evaluate(_pairs(spark, folder), "label", "prediction", by=["taster_id"])


def colour_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per wine colour (trimmed, lower-cased; null is its own group): pairs, accuracy, weighted F1."""
    pairs = _pairs(spark, folder).withColumn("colour", F.lower(F.trim(F.col("colour"))))
    return evaluate(pairs, "label", "prediction", by=["colour"])
