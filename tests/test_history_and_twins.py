"""Track records and near-equal rows, compared with brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from gradewise.operators.history import known_before
from gradewise.plans import wine
from gradewise.sources.tables import read_table


def test_history_equals_brute_force(spark):
    """Made-up samples of three producers, one of them without number; times collide often, some grades are unknown."""
    draw, day = random.Random(3), dt.datetime(2025, 3, 1)
    rows = [
        (i, draw.choice([1, 1, 1, 2, None]), draw.choice([None, 3, 5, 8]), day + dt.timedelta(minutes=20 * draw.randrange(300)), day + dt.timedelta(minutes=20 * draw.randrange(300)))
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "id long, producer long, grade int, known timestamp_ntz, asked timestamp_ntz")
    got = {r.id: (r.producer, r.n, r.mean) for r in known_before(df, "id", "producer", "grade", "known", "asked", "n", "mean").collect()}
    assert len(got) == 300
    for i, producer, _, _, asked in rows:
        past = [g for j, p, g, known, _ in rows if j != i and p == producer and g is not None and known < asked]
        assert got[i] == (producer, len(past), pytest.approx(sum(past) / len(past)) if past else None)


def test_producer_records(spark, tables_small):
    got = {r.sample_id: r for r in wine.producer_records(spark, tables_small).collect()}
    rows = {r.sample_id: r for r in wine.samples(spark, tables_small).collect()}
    assert set(got) == set(rows) and max(r.earlier_samples for r in got.values()) > 20
    for i in sorted(got)[:40]:
        past = [r.quality for j, r in rows.items() if j != i and r.producer_id == rows[i].producer_id and r.quality is not None and r.received_at < rows[i].measured_at]
        assert got[i].earlier_samples == len(past)
        assert got[i].earlier_mean == (pytest.approx(sum(past) / len(past)) if past else None)


def twins(a: list, b: list, tolerance: float = 0.1) -> bool:
    def gone(x):
        return x is None or math.isnan(x)

    return all(gone(x) and gone(y) or (not gone(x) and not gone(y) and abs(x - y) <= tolerance * max(abs(x), abs(y))) for x, y in zip(a, b))


def test_validation_twins(spark, tables_small):
    got = {(r.validation_sample_id, r.train_sample_id) for r in wine.validation_twins(spark, tables_small).collect()}
    train = {r[0]: r[1:] for r in wine.samples(spark, tables_small).select("sample_id", *wine.FEATURES).collect()}
    checked = {r[0]: r[1:] for r in read_table(spark, tables_small, "validation_samples").select("sample_id", *wine.FEATURES).collect()}
    assert got == {(i, j) for i, a in checked.items() for j, b in train.items() if twins(a, b)}
