"""The scoring stream: one row per request across restarts, equal to batch scoring."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from gradewise.operators import model as M
from gradewise.streaming.scoring import run_to_end, stream_scores

SCHEMA = "request_id bigint, sent_at timestamp, arrived_at timestamp, x double"


def _requests(spark, rows, folder, name, stamp):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    part = next(f for f in os.listdir(path) if f.endswith(".parquet"))
    os.utime(os.path.join(path, part), (stamp, stamp))
    return path


def test_stream_scores_each_request_once_across_restarts(spark, scratch):
    train = spark.createDataFrame([(float(i % 10), 5 + (i % 10 >= 5)) for i in range(200)], "x double, quality int")
    model_path = os.path.join(scratch, "model")
    M.save_model(M.fit_classifier(train, "quality", ["x"]), model_path)

    # Made-up scoring requests for the test.
    t0 = dt.datetime(2025, 1, 1)
    first = [(i, t0, t0 + dt.timedelta(minutes=i), float(i % 10)) for i in range(10)]
    # Request 3 is delivered again in the next file, unchanged and once more two
    # days later; request 99 was sent weeks before it arrives.
    again = (*first[3][:2], t0 + dt.timedelta(days=2), first[3][3])
    second = [first[3], again, (99, t0 - dt.timedelta(days=30), t0 + dt.timedelta(minutes=20), 7.0)]
    # Request 98 arrived five days before the newest one seen so far.
    second += [(98, t0, t0 - dt.timedelta(days=5), 2.0)]
    second += [(i, t0, t0 + dt.timedelta(minutes=i), float(i % 10)) for i in range(10, 15)]

    source = os.path.join(scratch, "source")
    os.makedirs(source)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")

    staged_a = _requests(spark, first, scratch, "a", 1_700_000_000)
    for f in os.listdir(staged_a):
        if f.endswith(".parquet"):
            shutil.copyfile(os.path.join(staged_a, f), os.path.join(source, "a.parquet"))
    run_to_end(stream_scores(spark, source, SCHEMA, model_path, sink, checkpoint))
    assert spark.read.parquet(sink).count() == 10

    staged_b = _requests(spark, second, scratch, "b", 1_700_000_100)
    for f in os.listdir(staged_b):
        if f.endswith(".parquet"):
            shutil.copyfile(os.path.join(staged_b, f), os.path.join(source, "b.parquet"))
    run_to_end(stream_scores(spark, source, SCHEMA, model_path, sink, checkpoint))
    # A third run with nothing new adds nothing.
    run_to_end(stream_scores(spark, source, SCHEMA, model_path, sink, checkpoint))

    out = spark.read.parquet(sink)
    ids = [r.request_id for r in out.collect()]
    assert sorted(ids) == sorted(set(range(15)) | {98, 99})

    batch = M.predict(M.load_model(model_path), spark.createDataFrame(first + second, SCHEMA).dropDuplicates(["request_id"]))
    expected = {r.request_id: (r.prediction, r.probability) for r in batch.collect()}
    for r in out.collect():
        assert (r.prediction, r.probability) == expected[r.request_id]
        assert abs(sum(r.probability) - 1.0) < 1e-9


def test_batch_adds_one_file_per_day(spark, scratch):
    """Every batch reads the keys of all files, so their number must follow the days and not the tasks."""
    train = spark.createDataFrame([(float(i % 10), 5 + (i % 10 >= 5)) for i in range(200)], "x double, quality int")
    model_path, source, sink = (os.path.join(scratch, x) for x in ("model", "source", "sink"))
    M.save_model(M.fit_classifier(train, "quality", ["x"]), model_path)
    t0 = dt.datetime(2025, 1, 1)
    # Made-up scoring requests for the test: 400 on five days.
    rows = [(i, t0, t0 + dt.timedelta(days=i % 5), float(i % 10)) for i in range(400)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(source)
    run_to_end(stream_scores(spark, source, SCHEMA, model_path, sink, os.path.join(scratch, "checkpoint")))
    assert spark.read.parquet(sink).count() == 400
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(sink) for f in files) == 5
