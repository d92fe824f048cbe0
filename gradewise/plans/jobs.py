"""End-to-end jobs on any labelled table.

Each job takes DataFrames (or paths) from the caller, who owns the
session, and returns the fitted model together with lazy metric
DataFrames of one row: ``n``, ``accuracy`` and weighted ``f1``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gradewise.functions.splits import HOLDOUT, TRAIN, keyed_side, uniform_hash
from gradewise.operators.metrics import evaluate
from gradewise.operators.model import fit_classifier, load_model, predict, save_model
from gradewise.operators.prepare import (
    DEFAULT_LABEL,
    apply_fill,
    cast_features,
    col,
    drawn_sides,
    feature_columns,
    fill_means,
    normalize_headers,
    require_label,
    whole_number,
)
from gradewise.session import path_exists
from gradewise.sources.delimited import read_samples

log = logging.getLogger(__name__)


@dataclass
class JobResult:
    model: PipelineModel
    metrics: DataFrame
    model_path: str | None = None


def _split_sides(
    df: DataFrame, key: str | None, random_by: Sequence[str] | None, seed: int, train_fraction: float
) -> tuple[DataFrame, DataFrame]:
    if key is not None:
        side = keyed_side(key, seed, train_fraction)
        return df.filter(side == TRAIN), df.filter(side == HOLDOUT)
    if random_by:
        draw = uniform_hash(seed, *random_by)
        return df.filter(draw < train_fraction), df.filter(draw >= train_fraction)
    train, holdout = drawn_sides(df, train_fraction, seed)
    return train, holdout


def _refuse_existing(spark: SparkSession, path: str | None, overwrite: bool) -> None:
    """Fail before a fit, not after it, when the model could not be saved."""
    if path is not None and not overwrite and path_exists(spark, path):
        raise FileExistsError(f"{path} exists; choose another path or overwrite it")


def whole_labels(df: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
    """Require the label column and turn whatever is not a whole number into a missing label."""
    return require_label(df, label).withColumn(label, whole_number(label))


def compat_fill(df: DataFrame, features: Sequence[str], label: str = DEFAULT_LABEL) -> DataFrame:
    """Fill every feature and the label with whole-table means, each in its own type.

    This is the legacy order: the label is filled too, so an integer label
    receives its mean truncated toward zero, and holdout values shape the
    fill.
    """
    means = fill_means(df, [*features, label])
    return apply_fill(df, means)


def train_holdout(
    df: DataFrame,
    label: str = DEFAULT_LABEL,
    features: Sequence[str] | None = None,
    exclude: Iterable[str] = (),
    key: str | None = None,
    random_by: Sequence[str] | None = None,
    seed: int = 42,
    train_fraction: float = 0.7,
    model_path: str | None = None,
    overwrite: bool = False,
    compat: bool = False,
    **params,
) -> JobResult:
    """Split, fit on the train side, optionally save, and report metrics on the holdout side.

    By default rows without a label are left out and fill means are learned
    on the train side only.  ``compat=True`` instead fills every column,
    label included, with its whole-table mean before splitting.  The split
    is keyed by an md5 of ``key`` when given, else a seeded hash of
    ``random_by`` columns, else one random draw per row.
    """
    _refuse_existing(df.sparkSession, model_path, overwrite)
    df = whole_labels(df, label)
    features = list(features) if features is not None else feature_columns(df, label, exclude)
    if compat:
        df = compat_fill(cast_features(df, features), features, label)
    else:
        df = df.filter(col(label).isNotNull())
    train, holdout = _split_sides(df, key, random_by, seed, train_fraction)
    model = fit_classifier(train, label, features, **params)
    if model_path is not None:
        save_model(model, model_path, overwrite)
    metrics = evaluate(predict(model, holdout), label, "prediction")
    return JobResult(model, metrics, model_path)


def fit_and_score(
    df: DataFrame,
    label: str = DEFAULT_LABEL,
    features: Sequence[str] | None = None,
    exclude: Iterable[str] = (),
    compat: bool = False,
    **params,
) -> JobResult:
    """Fit on every labelled row and report metrics on those same rows (no split).

    With ``compat=True`` every feature and the label are first filled with
    whole-table means, so unlabelled rows take part with a truncated mean grade.
    """
    df = whole_labels(df, label)
    features = list(features) if features is not None else feature_columns(df, label, exclude)
    if compat:
        df = compat_fill(cast_features(df, features), features, label)
    labelled = df.filter(col(label).isNotNull())
    model = fit_classifier(labelled, label, features, **params)
    return JobResult(model, evaluate(predict(model, labelled), label, "prediction"))


def validate(model: PipelineModel, validation: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
    """Score a separate labelled table with a trained model and report its metrics."""
    validation = whole_labels(validation, label)
    return evaluate(predict(model, validation.filter(col(label).isNotNull())), label, "prediction")


def train_and_validate(
    train: DataFrame,
    validation: DataFrame,
    label: str = DEFAULT_LABEL,
    features: Sequence[str] | None = None,
    exclude: Iterable[str] = (),
    model_path: str | None = None,
    overwrite: bool = False,
    **params,
) -> JobResult:
    """Fit on all labelled training rows, save, and report metrics on the validation rows."""
    _refuse_existing(train.sparkSession, model_path, overwrite)
    train = whole_labels(train, label)
    features = list(features) if features is not None else feature_columns(train, label, exclude)
    model = fit_classifier(train, label, features, **params)
    if model_path is not None:
        save_model(model, model_path, overwrite)
    return JobResult(model, validate(model, validation, label), model_path)


def report(metrics: DataFrame, headline: str = "f1") -> dict:
    """Compute a one-row metrics DataFrame, log it with ``headline`` first, and return it as a dict."""
    row = metrics.first()
    values = row.asDict() if row is not None else {}
    log.info("%s=%s %s", headline, values.get(headline), values)
    return values


def reported(metrics: DataFrame, headline: str = "f1") -> DataFrame:
    """Compute a one-row metrics DataFrame once, print its ``headline``, and return that row as a DataFrame.

    The returned frame holds the computed values, so showing or collecting
    it does not score the data a second time.
    """
    row = metrics.first()
    print(f"{headline}: {row[headline] if row is not None else None}")
    return metrics.sparkSession.createDataFrame([row] if row is not None else [], metrics.schema)


@dataclass
class ScoreResult:
    scored: DataFrame
    metrics: DataFrame | None


def score_file(
    spark: SparkSession,
    model_path: str,
    data_path: str,
    output_path: str | None = None,
    label: str = DEFAULT_LABEL,
    sep: str = ";",
    storage_options: dict | None = None,
) -> ScoreResult:
    """Load a saved model, score a delimited file, and report metrics when the file has labels.

    Columns are matched by their cleaned names, so the file's column order
    does not matter.  When ``output_path`` is given the scored rows are
    written there as Parquet and read back.
    """
    model = load_model(model_path)
    data = normalize_headers(read_samples(spark, data_path, sep=sep, storage_options=storage_options))
    scored = predict(model, data)
    if output_path is not None:
        scored.write.parquet(output_path)
        scored = spark.read.parquet(output_path)
    metrics = evaluate(scored, label, "prediction") if label in data.columns else None
    return ScoreResult(scored, metrics)
