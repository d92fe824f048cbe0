"""Taking raw uploads into the one typed sample table that training and scoring read.

A run takes in the catalogued files that no earlier run has taken in: it writes
their data lines as typed rows, writes which files it accepted or set aside and
why, and then enters itself in a log.  Only runs in the log count, so a run that
was interrupted leaves no rows behind, and the next one takes in its files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.plans.wine import FEATURES, LABEL
from gradewise.session import new_path
from gradewise.sources import uploads as U
from gradewise.sources.log import append_entry, log_entries, read_runs
from gradewise.sources.tables import read_table

SAMPLES = f"file_id long, line_no int, role string, {', '.join(f'{x} double' for x in FEATURES)}, {LABEL} int"
FILES = "file_id long, role string, names array<string>, reason string"
_RUN = "run string"


@dataclass
class Intake:
    """The tables of an intake folder, as far as completed runs have written them."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        self.folder = self.folder.rstrip("/")

    def _runs(self) -> list:
        return log_entries(self.spark, f"{self.folder}/log", _RUN)

    def _table(self, name: str, schema: str) -> DataFrame:
        return read_runs(self.spark, f"{self.folder}/{name}", [r.run for r in self._runs()], schema).drop("run")

    def samples(self) -> DataFrame:
        """Every data line of every accepted file, typed."""
        return self._table("samples", SAMPLES)

    def files(self) -> DataFrame:
        """Every file taken in, with its header names and, if it was set aside, the reason."""
        return self._table("files", FILES)

    def rejected(self) -> DataFrame:
        return self.files().where("reason is not null").select("file_id", "role", "reason")

    def add(self, files: DataFrame, lines: DataFrame) -> None:
        """Take in the files that are new; one run at a time, as a second one that overlaps fails at its end.

        A file whose header line has not arrived yet is left for a later run.
        Repeated data lines are kept.
        """
        runs, run = self._runs(), uuid.uuid4().hex
        known = self.files().select("file_id")
        new = files.join(known, "file_id", "left_anti").join(U.headers(lines).select("file_id"), "file_id", "left_semi")
        U.file_status(new, lines).select("file_id", "role", "names", "reason").write.parquet(f"{self.folder}/files/run={run}")
        status = read_runs(self.spark, f"{self.folder}/files", [run], FILES)
        accepted = status.where("reason is null").select("file_id", "role", "names")
        typed = U.typed_lines(lines, accepted)
        names = dict(zip(U.EXPECTED_FEATURES, FEATURES))
        typed.select("file_id", "line_no", "role", *(F.col(x).alias(names[x]) for x in names), LABEL).write.parquet(
            f"{self.folder}/samples/run={run}"
        )
        append_entry(self.spark, f"{self.folder}/log", (run,), _RUN, runs[-1].entry if runs else 0)


def ingested_samples(spark: SparkSession, folder: str, intake_path: str | None = None) -> DataFrame:
    """Take the uploads of ``folder`` into the intake folder and return all samples there.

    Calling it again with the same ``intake_path`` adds nothing but new files.
    """
    intake = Intake(spark, intake_path or new_path(spark, "intake"))
    intake.add(read_table(spark, folder, "upload_files"), read_table(spark, folder, "upload_lines"))
    return intake.samples()
