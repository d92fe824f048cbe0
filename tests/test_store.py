"""Reading catalogued files into the line-table layout, across many file splits."""

from __future__ import annotations

import os

import pytest

from gradewise.sources.store import read_line_table


def test_line_numbers_survive_small_splits(spark, scratch):
    folder = os.path.join(scratch, "intake dir é")
    os.makedirs(folder)
    texts = {
        1: [f"line {i};{i}" for i in range(1, 301)],
        2: ["header", "", "last"],
        3: ["only"],
    }
    paths = {}
    for fid, lines in texts.items():
        path = os.path.join(folder, f"file {fid}.csv")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        paths[fid] = path
    catalogue = spark.createDataFrame(
        [(1, "file://" + paths[1]), (2, "file:" + paths[2]), (3, "file://" + paths[3])], "file_id bigint, uri string"
    )
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        # Made-up credentials; a local filesystem ignores them.
        got = read_line_table(spark, catalogue, {"access_key": "test-key", "secret_key": "test-secret"}).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_id, {})[r.line_no] = r.line
    for fid, lines in texts.items():
        assert by_file[fid] == {i + 1: line for i, line in enumerate(lines)}


def test_unqualified_uris_are_refused(spark, scratch):
    catalogue = spark.createDataFrame([(1, os.path.join(scratch, "a.csv"))], "file_id bigint, uri string")
    with pytest.raises(ValueError, match="filesystem"):
        read_line_table(spark, catalogue)


def test_plus_signs_double_slashes_and_a_changed_split_size(spark, scratch):
    texts = {1: ("b+c.csv", 3), 2: ("b c.csv", 4), 3: ("large.csv", 20_000)}
    for name, n in texts.values():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.writelines(f"{name} {i}\n" for i in range(1, n + 1))
    rows = [(i, f"file://{scratch}//{name}") for i, (name, _) in texts.items()]
    settings = {"spark.sql.files.openCostInBytes": "1024", "spark.sql.files.minPartitionNum": "4"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        lines = read_line_table(spark, spark.createDataFrame(rows, "file_id bigint, uri string"))
        spark.conf.set("spark.sql.files.minPartitionNum", "7")
        got = {(r.file_id, r.line_no): r.line for r in lines.collect()}
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert got == {(i, k): f"{name} {k}" for i, (name, n) in texts.items() for k in range(1, n + 1)}


def test_files_without_an_entry_are_named(spark, scratch):
    with open(os.path.join(scratch, "inner.csv"), "w", encoding="utf-8") as fh:
        fh.write("x\n")
    with pytest.raises(ValueError, match="inner.csv"):
        read_line_table(spark, spark.createDataFrame([(1, f"file://{scratch}")], "file_id bigint, uri string"))


def test_names_that_look_like_patterns_read_their_own_file(spark, scratch):
    names = ["a[1].csv", "a1.csv", "b{x,y}.csv", "bx.csv", "c*.csv", "cc.csv", "d?.csv", "dd.csv", "e^1.csv"]
    for i, name in enumerate(names):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.writelines(f"{name} {k}\n" for k in range(i + 1))
    catalogue = spark.createDataFrame([(i, f"file://{scratch}/{x}") for i, x in enumerate(names)], "file_id bigint, uri string")
    got = {(r.file_id, r.line_no): r.line for r in read_line_table(spark, catalogue).collect()}
    assert got == {(i, k + 1): f"{x} {k}" for i, x in enumerate(names) for k in range(i + 1)}
    lost = spark.createDataFrame([(1, f"file://{scratch}/a1.csv"), (2, f"file://{scratch}/gone[1].csv")], "file_id bigint, uri string")
    with pytest.raises(Exception, match="gone"):
        read_line_table(spark, lost)


def test_many_files_are_listed_in_few_tasks(spark, tmp_path):
    for i in range(150):
        (tmp_path / f"{i}.csv").write_text(f"line of {i}\n")
    catalogue = spark.createDataFrame([(i, f"file://{tmp_path}/{i}.csv") for i in range(150)], "file_id bigint, uri string")
    spark.sparkContext.setJobGroup("many files", "")
    try:
        got = {r.file_id: r.line for r in read_line_table(spark, catalogue).collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == {i: f"line of {i}" for i in range(150)}
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("many files") for s in status.getJobInfo(job).stageIds]
    tasks = [info.numTasks for s in stages if (info := status.getStageInfo(s))]
    assert tasks and max(tasks) < 150
