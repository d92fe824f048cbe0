"""The upload parser on line tables built by the tests, plus its laws on generated uploads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gradewise.operators.joins import lookup_join
from gradewise.plans import uploads as PU
from gradewise.sources import uploads as U
from gradewise.sources.tables import read_table

GOOD = ";".join(f'"{n}"' for n in U.EXPECTED_FEATURES)


def _tables(spark, files, lines):
    f = spark.createDataFrame(files, "file_id bigint, uri string, role string")
    lo = spark.createDataFrame(lines, "file_id bigint, line_no int, line string")
    return f, lo


def _made_up_uploads(spark):
    # Made-up uploads: a good training file, one without the label, a
    # scoring file with shuffled columns, a comma file and a broken header.
    good_rows = ["7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5", "7,8;0.88;0;2.6;0.098;25;67;0.9968;3.2;0.68;9.8;5"]
    shuffled = list(reversed(U.EXPECTED_FEATURES))
    files = [
        (1, "s3a://bucket.example.invalid/t/1.csv", "training"),
        (2, "s3a://bucket.example.invalid/t/2.csv", "training"),
        (3, "file:///intake/s/3.csv", "scoring"),
        (4, "file:///intake/v/4.csv", "validation"),
        (5, "file:///intake/v/5.csv", "validation"),
        (6, "file:///intake/v/6.csv", "validation"),
    ]
    lines = [
        (1, 1, ' """fixed acidity""" ;' + ";".join(f"'{n}'" for n in U.EXPECTED_FEATURES[1:]) + ';"quality" '),
        (1, 2, good_rows[0]),
        (1, 3, good_rows[1]),
        (1, 4, good_rows[1]),
        (1, 5, "7.4;0.7"),
        (1, 6, "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5;0;0"),
        (1, 7, "NA;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;6"),
        (2, 1, GOOD + ';"Quality"'),
        (2, 2, good_rows[0]),
        (3, 1, ";".join(shuffled)),
        (3, 2, ";".join(["9.4", "0.56", "3.51", "0.9978", "34", "11", "0.076", "1.9", "0", "0.7", "7.4"])),
        (4, 1, ",".join(list(U.EXPECTED_FEATURES) + ["quality"])),
        (4, 2, "7.4,0.7,0,1.9,0.076,11,34,0.9978,3.51,0.56,9.4,5"),
        (5, 1, GOOD + ';"quality";\'\''),
        (6, 1, GOOD + ';"quality";"Alcohol"'),
    ]
    return _tables(spark, files, lines)


def test_header_names_and_problems(spark):
    _, lines = _made_up_uploads(spark)
    rows = {(r.file_id, r.position): r for r in U.header_names(lines).collect()}
    assert rows[(1, 1)].raw_name == ' """fixed acidity""" ' and rows[(1, 1)].clean_name == "fixed acidity"
    assert rows[(1, 12)].clean_name == "quality"
    assert rows[(5, 13)].problem == "empty"
    assert rows[(6, 13)].problem == "duplicate"
    assert rows[(1, 2)].problem is None


def test_file_status_reasons(spark):
    files, lines = _made_up_uploads(spark)
    reasons = {r.file_id: r.reason for r in U.rejected_files(files, lines).collect()}
    assert reasons == {2: "missing_label", 4: "missing_label", 5: "bad_header", 6: "bad_header"}
    presence = {r.file_id: r.has_label for r in U.label_presence(files, lines).collect()}
    assert presence == {1: True, 2: False, 3: False, 4: False, 5: True, 6: True}
    with pytest.raises(ValueError, match="quality"):
        U.require_labels(U.label_presence(files, lines))


def test_cells_pad_short_lines_and_drop_extras(spark):
    _, lines = _made_up_uploads(spark)
    cells = U.cells(lines).filter("file_id = 1")
    per_line = {r.line_no: r.n for r in cells.groupBy("line_no").agg(F.count("*").alias("n")).collect()}
    assert set(per_line.values()) == {12}
    short = {r.position: r.value for r in cells.filter("line_no = 5").collect()}
    assert short[1] == "7.4" and short[2] == "0.7" and short[3] is None and short[12] is None
    comma = U.cells(lines).filter("file_id = 4").collect()
    assert len(comma) == 1 and comma[0].value.startswith("7.4,0.7")


def test_cast_cells_and_types(spark):
    _, lines = _made_up_uploads(spark)
    values = {(r.line_no, r.position): r.value for r in U.cast_cells(lines).filter("file_id = 1").collect()}
    assert values[(3, 1)] is None  # decimal comma
    assert values[(7, 1)] is None  # NA
    assert values[(2, 1)] == 7.4
    assert (2, 12) not in values  # the label is left alone
    types = {r.position: r.data_type for r in U.column_types(lines).filter("file_id = 1").collect()}
    assert types[1] == "string" and types[2] == "double" and types[12] == "int"


def test_quarantined_lines(spark):
    files, lines = _made_up_uploads(spark)
    got = sorted((r.file_id, r.line_no, r.reason) for r in U.quarantined_lines(files, lines).collect())
    assert got == [(1, 3, "bad_value"), (1, 4, "bad_value"), (1, 5, "field_count"), (1, 6, "field_count"), (1, 7, "bad_value")]


def test_parsed_samples_match_by_name(spark):
    files, lines = _made_up_uploads(spark)
    scoring = U.parsed_samples(files, lines, ("scoring",), label=None).first()
    assert scoring["fixed acidity"] == 7.4 and scoring["alcohol"] == 9.4 and scoring["pH"] == 3.51
    training = {r.line_no: r for r in U.parsed_samples(files, lines, ("training",)).collect()}
    assert training[2].quality == 5 and training[3]["fixed acidity"] is None
    assert training[5]["citric acid"] is None and training[5].quality is None


def test_lookup_join_salted_path_equals_broadcast_path(spark):
    big = spark.range(0, 5000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "k bigint, name string")
    broadcast = lookup_join(big, small, ["k"], salt_by=["v"])
    salted = lookup_join(big, small, ["k"], salt_by=["v"], broadcast_bytes=-1, salt_buckets=8)
    assert sorted(broadcast.collect()) == sorted(salted.select(*broadcast.columns).collect())


def test_cell_count_law_on_generated_uploads(spark, tables_small):
    lines = read_table(spark, tables_small, "upload_lines")
    cells = U.cells(lines).groupBy("file_id").agg(F.count("*").alias("cells"))
    widths = U.headers(lines).select("file_id", F.size("names").alias("w"))
    data = lines.filter("line_no > 1").groupBy("file_id").agg(F.count("*").alias("d"))
    joined = widths.join(data, "file_id").join(cells, "file_id")
    assert joined.filter(F.col("cells") != F.col("w") * F.col("d")).count() == 0


def test_cleaning_a_clean_name_changes_nothing_on_generated_uploads(spark, tables_small):
    from gradewise.functions.text import clean_name

    names = [r.clean_name for r in PU.upload_header_names(spark, tables_small).collect()]
    assert names and all(clean_name(n) == n for n in names)


def test_salted_header_join_matches_broadcast_on_generated_uploads(spark, tables_small):
    lines = read_table(spark, tables_small, "upload_lines")
    broadcast = U.cells(lines)
    salted = U.cells(lines, broadcast_bytes=-1, salt_buckets=16)
    assert broadcast.count() == salted.count()
    assert broadcast.exceptAll(salted).count() == 0
