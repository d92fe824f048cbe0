"""Taking uploads in, run by run."""

from __future__ import annotations

from gradewise.plans.intake import Intake, ingested_samples
from gradewise.sources import uploads as U
from gradewise.sources.tables import read_table

# Made-up uploads: the second file has its columns in reverse order, the third lacks the label.
HEADER = ";".join(U.EXPECTED_FEATURES)
FILES = [(1, "training"), (2, "scoring"), (3, "training"), (4, "validation")]
LINES = [
    (1, 1, f'"quality";{HEADER}'), (1, 2, " 5 ;7.4;7,8;NA;;1e-1;+1;.5;NaN;3.; 9 ;10.5;0"), (1, 3, "x;1"), (1, 4, "x;1"),
    (2, 1, ";".join(reversed(U.EXPECTED_FEATURES))), (2, 2, "11;10;9;8;7;6;5;4;3;2;1"),
    (3, 1, HEADER), (3, 2, "1;2"),
]


def tables(spark, lines=LINES):
    return spark.createDataFrame(FILES, "file_id long, role string"), spark.createDataFrame(lines, "file_id long, line_no int, line string")


def test_each_file_is_taken_in_once(spark, scratch):
    intake = Intake(spark, f"{scratch}/intake")
    assert intake.samples().count() == 0
    intake.add(*tables(spark))
    got = {(r.file_id, r.line_no): tuple(r)[2:] for r in intake.samples().collect()}
    assert got == {
        (1, 2): ("training", 7.4, None, None, None, 0.1, 1.0, 0.5, None, 3.0, 9.0, 10.5, 5),
        (1, 3): ("training", 1.0, *[None] * 11),
        (1, 4): ("training", 1.0, *[None] * 11),
        (2, 2): ("scoring", *map(float, range(1, 12)), None),
    }
    assert [tuple(r) for r in intake.rejected().collect()] == [(3, "training", "missing_label")]
    # The lines of the fourth file arrive later; the others are not read again, whatever their lines say by now.
    late = [(4, 1, f"{HEADER};quality"), (4, 2, "1;2;3;4;5;6;7;8;9;10;11;6"), (1, 5, "5;1")]
    intake.add(*tables(spark, LINES + late))
    assert {(r.file_id, r.line_no) for r in intake.samples().collect()} == {*got, (4, 2)}
    intake.add(*tables(spark, LINES + late))
    assert intake.samples().count() == 5 and intake.files().count() == 4


def test_an_interrupted_run_leaves_nothing_behind(spark, scratch, monkeypatch):
    intake = Intake(spark, f"{scratch}/intake")

    def stop(*_):
        raise RuntimeError("stopped before the log entry")

    with monkeypatch.context() as patch:
        patch.setattr("gradewise.plans.intake.append_entry", stop)
        try:
            intake.add(*tables(spark))
        except RuntimeError:
            pass
    assert intake.samples().count() == 0 == intake.files().count()
    intake.add(*tables(spark))
    assert intake.samples().count() == 4 and intake.files().count() == 3


def test_generated_uploads_equal_the_parser(spark, tables_small, scratch):
    files, lines = read_table(spark, tables_small, "upload_files"), read_table(spark, tables_small, "upload_lines")
    got = ingested_samples(spark, tables_small, f"{scratch}/all")
    parsed = U.parsed_samples(files, lines, ("training", "validation", "scoring")).select("file_id", "line_no", "role", *U.EXPECTED_FEATURES, "quality")
    assert got.exceptAll(parsed).isEmpty() and parsed.exceptAll(got).isEmpty() and got.count() > 0
    again = ingested_samples(spark, tables_small, f"{scratch}/all")
    assert again.count() == got.count()
