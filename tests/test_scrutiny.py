"""Backtest, importance, intervals, calibration and doubtful grades, by their laws and on made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradewise.operators.intervals import metric_intervals
from gradewise.operators.metrics import evaluate
from gradewise.operators.model import fit_classifier, load_model, predict
from gradewise.plans import scrutiny, wine
from gradewise.sources.tables import read_table


def test_backtest_counts_what_had_arrived(spark, tables_small):
    got = {r.quarter: r for r in scrutiny.retraining_backtest(spark, tables_small).collect()}
    rows = wine.samples(spark, tables_small).where("quality is not null").select("measured_at", "received_at").collect()
    quarters = sorted({(r.measured_at.year, (r.measured_at.month + 2) // 3) for r in rows})
    expected = {}
    for year, quarter in quarters:
        start = rows[0].measured_at.replace(year=year, month=3 * quarter - 2, day=1, hour=0, minute=0, second=0, microsecond=0)
        known = sum(r.received_at < start for r in rows)
        scored = sum((r.measured_at.year, (r.measured_at.month + 2) // 3) == (year, quarter) and r.received_at >= start for r in rows)
        if known and scored:
            expected[f"{year}-Q{quarter}"] = (known, scored)
    assert {k: (r.train_rows, r.n) for k, r in got.items()} == expected and len(got) > 5
    last = got[max(got)]
    assert last.accuracy > 0.4 and 0 < last.f1 < 1


def test_later_arrivals_never_change_an_earlier_quarter(spark, tables_small, scratch):
    """Made-up change: whatever was measured from 2025-07-01 on gets another grade."""
    rows = wine.samples(spark, tables_small)
    late = F.col("measured_at") >= F.lit("2025-07-01").cast("timestamp_ntz")
    rows.withColumn("quality", F.when(late, F.lit(3)).otherwise(F.col("quality"))).write.parquet(f"{scratch}/wine_samples.parquet")
    before, after = ({r.quarter: r for r in scrutiny.retraining_backtest(spark, x).collect()} for x in (tables_small, scratch))
    assert before["2025-Q2"].f1 == pytest.approx(after["2025-Q2"].f1) and before["2025-Q4"].f1 != after["2025-Q4"].f1


def test_intervals_cover_and_repeat(spark):
    """Made-up predictions, right in 70 % of cases; some samples are repeated."""
    draw = np.random.default_rng(5)
    rows = [(i, int(g), int(g) if draw.random() < 0.7 else 9 - int(g)) for i, g in enumerate(draw.integers(3, 7, 3000))]
    rows += rows[:300]
    scored = spark.createDataFrame(rows, "key long, quality int, prediction int")
    got = {r.metric: r for r in metric_intervals(scored, "key").collect()}
    plain = evaluate(scored).first()
    assert (got["accuracy"].value, got["f1"].value, got["f1"].n) == (plain.accuracy, plain.f1, 3300)
    for r in got.values():
        assert r.low < r.value < r.high
    half = 1.96 * math.sqrt(plain.accuracy * (1 - plain.accuracy) / 3000)
    assert got["accuracy"].high - got["accuracy"].low == pytest.approx(2 * half, rel=0.15)
    again = metric_intervals(scored.repartition(7, "prediction"), "key").collect()
    assert [(r.low, r.high) for r in again] == [(r.low, r.high) for r in got.values()]
    assert [(r.n, r.low) for r in metric_intervals(scored.limit(0), "key").collect()] == [(0, None)] * 2


def test_correction_is_monotone_and_helps(spark, tables_medium, scratch):
    got = {r.stage: r for r in scrutiny.confidence_calibration(spark, tables_medium, f"{scratch}/model").collect()}
    assert got["raw"].n == got["corrected"].n > 0 and got["raw"].accuracy == got["corrected"].accuracy
    assert got["corrected"].calibration_error < 0.05
    grid = spark.range(101).select((F.col("id") / 100).alias("confidence"))
    values = [r.corrected for r in load_model(f"{scratch}/model/correction").transform(grid).orderBy("confidence").collect()]
    assert values == sorted(values) and 0 <= values[0] <= values[-1] <= 1


def test_calibration_error_by_hand(spark):
    rows = [("a", 0.1, 0), ("a", 0.19, 1), ("a", 1.0, 1), ("a", 0.95, 1)]
    r = scrutiny.calibration_error(spark.createDataFrame(rows, "stage string, confidence double, right int")).first()
    assert (r.n, r.accuracy, r.mean_confidence) == (4, 0.75, pytest.approx(0.56))
    assert r.calibration_error == pytest.approx(0.5 * abs(0.5 - 0.145) + 0.5 * abs(1 - 0.975))


def test_doubtful_grades(spark, tables_small):
    got = scrutiny.doubtful_grades(spark, tables_small).collect()
    assert 0 < len(got) == len({r.sample_id for r in got}) and max(r.probability for r in got) < 0.05
    panel = {(r.sample_id, r.taster_id, r.graded_at): r.grade for r in read_table(spark, tables_small, "panel_grades").collect()}
    for r in got[:20]:
        views = [g for (i, *_), g in panel.items() if i == r.sample_id and g is not None]
        assert r.panel_n == len(views) and (r.panel_mean is None if not views else r.panel_mean == pytest.approx(sum(views) / len(views)))
