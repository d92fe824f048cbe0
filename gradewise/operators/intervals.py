"""Intervals for accuracy and weighted F1 by redrawing the scored samples.

A metric depends on a sample only through its grade, its prediction and how often
it is repeated.  So the samples are counted by these three in one aggregate, and a
redraw of all samples is one multinomial draw over those few counts, however many
rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.operators.metrics import evaluate
from gradewise.operators.prepare import col, whole_number


def redrawn_metrics(cells: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """Accuracy and F1 of redraws; ``cells`` has rows (grade, prediction, copies, samples)."""
    grade, predicted, copies, samples = cells.T
    drawn = np.random.default_rng(seed).multinomial(samples.sum(), samples / samples.sum(), draws) * copies
    n, f1 = drawn.sum(axis=1), np.zeros(draws)
    for k in np.unique(grade):
        support, given = drawn[:, grade == k].sum(axis=1), drawn[:, predicted == k].sum(axis=1)
        hits = drawn[:, (grade == k) & (predicted == k)].sum(axis=1)
        f1 += support * 2 * hits / np.maximum(1, support + given)
    return np.array([drawn[:, grade == predicted].sum(axis=1) / n, f1 / n])


def metric_intervals(
    scored: DataFrame,
    key: str,
    label: str = "quality",
    prediction: str = "prediction",
    draws: int = 4000,
    seed: int = 42,
    percentiles: Sequence[float] = (2.5, 97.5),
) -> DataFrame:
    """Accuracy and F1 with the percentiles that they have over redraws of the samples.

    Samples are drawn with replacement, as many as there are distinct ones, each
    with all its copies (rows with the same ``key``).  Equal predictions give
    equal intervals, however the rows lie.  Without labelled rows all is null.
    """
    value = evaluate(scored, label, prediction).first()
    pairs = scored.select(col(key).alias("key"), whole_number(label).alias("grade"), col(prediction).cast("int").alias("predicted")).dropna(subset=["grade", "predicted"])
    samples = pairs.groupBy("key", "grade", "predicted").agg(F.count(F.lit(1)).alias("copies"))
    cells = samples.groupBy("grade", "predicted", "copies").agg(F.count(F.lit(1)).alias("samples")).orderBy("grade", "predicted", "copies")
    cells = np.array([tuple(r) for r in cells.collect()], np.int64)  # grades x grades x distinct numbers of copies
    low, high = np.percentile(redrawn_metrics(cells, draws, seed), percentiles, axis=1) if len(cells) else ([None] * 2,) * 2
    rows = [(name, value.n, value[name], *(None if x is None else float(x) for x in (low[i], high[i]))) for i, name in enumerate(("accuracy", "f1"))]
    return scored.sparkSession.createDataFrame(rows, "metric string, n long, value double, low double, high double")
