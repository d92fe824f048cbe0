"""Jobs over uploaded delimited files: validation, quarantine, training and scoring.

Uploads are the tables ``upload_files`` (catalogue: file_id, uri, role,
...) and ``upload_lines`` (file_id, line_no, line).  A file is accepted when
its cleaned header names are non-empty, unique ignoring case, and exactly
the eleven expected features plus ``quality`` for the labelled roles
(training, validation); rejected files are skipped and reported.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.operators import model as M
from gradewise.operators.metrics import evaluate
from gradewise.plans import jobs
from gradewise.session import new_path
from gradewise.sources import uploads as U
from gradewise.sources.store import read_line_table
from gradewise.sources.tables import read_table

log = logging.getLogger(__name__)

LABEL = U.LABEL
FEATURES = list(U.EXPECTED_FEATURES)
SEED = 42


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_files")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_lines")


def upload_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of every upload as one cell per header position, raw text kept."""
    return U.cells(_lines(spark, folder))


def upload_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload and header position, the inferred type of the column's non-empty fields."""
    return U.column_types(_lines(spark, folder))


def upload_header_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and cleaned header names per upload and position, flagging empty and colliding names."""
    return U.header_names(_lines(spark, folder))


def upload_label_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each catalogued upload carries the exact label column."""
    return U.label_presence(_files(spark, folder), _lines(spark, folder))


def upload_feature_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The feature columns of each upload, in header order."""
    return U.feature_lists(_lines(spark, folder))


def upload_feature_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature cell of every upload converted to double (unparsable tokens become null)."""
    return U.cast_cells(_lines(spark, folder))


def upload_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads that cannot be used, with the first reason that applies."""
    return U.rejected_files(_files(spark, folder), _lines(spark, folder))


def upload_line_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of accepted uploads with a wrong field count or a non-numeric token."""
    return U.quarantined_lines(_files(spark, folder), _lines(spark, folder))


@dataclass
class UploadTraining:
    model: PipelineModel
    metrics: DataFrame
    rejected: DataFrame
    model_path: str | None


def _log_rejected(rejected: DataFrame) -> None:
    for r in rejected.toLocalIterator():
        log.warning("skipping upload %s (%s): %s", r.file_id, r.role, r.reason)


def labelled_lines(files: DataFrame, lines: DataFrame, roles: tuple[str, ...]) -> DataFrame:
    """Accepted lines of the given roles whose label is a whole number."""
    return U.parsed_samples(files, lines, roles, LABEL).filter(F.col(LABEL).isNotNull())


def fit_uploads(
    files: DataFrame, lines: DataFrame, model_path: str | None = None, overwrite: bool = False, **params
) -> tuple[PipelineModel, DataFrame]:
    """Fit on accepted training uploads; name every upload that is skipped, and return those too."""
    rejected = U.rejected_files(files, lines)
    _log_rejected(rejected)
    model = M.fit_classifier(labelled_lines(files, lines, ("training",)), LABEL, FEATURES, **params)
    if model_path is not None:
        M.save_model(model, model_path, overwrite)
    return model, rejected


def train_from_uploads(
    files: DataFrame,
    lines: DataFrame,
    model_path: str | None = None,
    overwrite: bool = False,
    **params,
) -> UploadTraining:
    """Fit on accepted training uploads and report metrics on accepted validation uploads."""
    model, rejected = fit_uploads(files, lines, model_path, overwrite, **params)
    validation = labelled_lines(files, lines, ("validation",))
    metrics = evaluate(M.predict(model, validation), LABEL, "prediction")
    return UploadTraining(model, metrics, rejected, model_path)


def score_uploads(
    model_path: str, files: DataFrame, lines: DataFrame, output_path: str | None = None, roles=("validation", "scoring")
) -> DataFrame:
    """Load a saved model and grade every data line of accepted uploads of the given roles.

    Features are matched by header name and missing ones take the saved
    fill means.  With ``output_path`` the scored lines are written there
    and read back.
    """
    model = M.load_model(model_path)
    rows = U.parsed_samples(files, lines, roles, label=None)
    scored = M.predict(model, rows).select("file_id", "line_no", "prediction", "probability")
    if output_path is None:
        return scored
    scored.write.parquet(output_path)
    return scored.sparkSession.read.parquet(output_path)


def upload_file_metrics_for(model_path: str, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per accepted validation upload with labelled lines: n, accuracy and weighted F1."""
    model = M.load_model(model_path)
    rows = labelled_lines(files, lines, ("validation",))
    return evaluate(M.predict(model, rows), LABEL, "prediction", by=["file_id"])


def upload_validation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Train on accepted training uploads and report metrics on accepted validation uploads."""
    result = train_from_uploads(_files(spark, folder), _lines(spark, folder), new_path(spark, "upload-model"))
    return jobs.reported(result.metrics, "f1")


def _upload_model(spark: SparkSession, folder: str) -> str:
    path = new_path(spark, "upload-model")
    fit_uploads(_files(spark, folder), _lines(spark, folder), path)
    return path


def upload_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every line of accepted validation and scoring uploads with the saved upload model."""
    path = _upload_model(spark, folder)
    return score_uploads(path, _files(spark, folder), _lines(spark, folder), new_path(spark, "upload-scores"))


def upload_file_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted validation upload, the saved upload model's accuracy and weighted F1."""
    path = _upload_model(spark, folder)
    return upload_file_metrics_for(path, _files(spark, folder), _lines(spark, folder))


def holdout_from_uploads(
    files: DataFrame, lines: DataFrame, model_path: str | None = None, overwrite: bool = False, seed: int = SEED
) -> DataFrame:
    """Random 70/30 split of accepted training lines, fit, save, and holdout metrics.

    Each line's side is a seeded hash of (file_id, line_no), so every line
    independently lands in holdout with probability 0.3, and a recomputed
    partition assigns the same sides.
    """
    _log_rejected(U.rejected_files(files, lines))
    train_lines = labelled_lines(files, lines, ("training",))
    result = jobs.train_holdout(
        train_lines, LABEL, FEATURES, random_by=["file_id", "line_no"], seed=seed, model_path=model_path, overwrite=overwrite
    )
    return jobs.reported(result.metrics, "accuracy")


def holdout_from_store(
    spark: SparkSession,
    catalogue: DataFrame,
    storage_options: dict | None = None,
    model_path: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """The same job reading the catalogued files (file_id, uri, role) from their store."""
    lines = read_line_table(spark, catalogue, storage_options)
    return holdout_from_uploads(catalogue, lines, model_path, overwrite)


def upload_holdout_metrics(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Holdout metrics on uploads with a random 70/30 split of accepted training lines."""
    return holdout_from_uploads(
        _files(spark, folder), _lines(spark, folder), model_path or new_path(spark, "upload-holdout-model")
    )
