"""Jobs over the wine laboratory tables.

Tables (Parquet, ``<folder>/<name>.parquet``):

* ``wine_samples``       labelled measurements; the label is ``quality``
* ``validation_samples`` a separate labelled set with the same columns
* ``scoring_requests``   unlabelled requests, features in another order
* ``param_grid``         candidate model settings

Samples are split 70/30 by an md5 of ``'42:' || sample_id``, so copies of a
sample share a side and the split never depends on partitioning.  Every
function here takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.functions.splits import HOLDOUT, TRAIN, keyed_side, random_side
from gradewise.operators import model as M
from gradewise.operators.history import known_before
from gradewise.operators.metrics import evaluate, majority_scores
from gradewise.operators.prepare import apply_fill, assemble_features, col, features_array, fill_means
from gradewise.operators.profiling import column_means, label_check, null_counts, preview, profile_columns
from gradewise.operators.twins import near_equal_pairs
from gradewise.plans import jobs
from gradewise.session import new_path, path_exists
from gradewise.sources.tables import read_table

LABEL = "quality"
KEY = "sample_id"
SEED = 42
# The eleven measurement columns of the sample tables, in table order.
FEATURES = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
]


def samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wine_samples")


def _sided(df: DataFrame) -> DataFrame:
    return df.withColumn("side", keyed_side(KEY, SEED))


def _train_side(df: DataFrame) -> DataFrame:
    return df.filter((keyed_side(KEY, SEED) == TRAIN) & col(LABEL).isNotNull())


def _train_side_model(spark: SparkSession, folder: str):
    return M.fit_classifier(_train_side(samples(spark, folder)), LABEL, FEATURES)


def holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the train side, save the pipeline, report metrics on labelled holdout rows."""
    result = jobs.train_holdout(
        samples(spark, folder), LABEL, FEATURES, key=KEY, seed=SEED, model_path=new_path(spark, "train-holdout-model")
    )
    return result.metrics


def holdout_metrics_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy order: fill everything (label too) with whole-table means, then split and fit."""
    result = jobs.train_holdout(
        samples(spark, folder),
        LABEL,
        FEATURES,
        key=KEY,
        seed=SEED,
        compat=True,
        model_path=new_path(spark, "train-holdout-compat-model"),
    )
    return result.metrics


def fit_and_score_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on every labelled sample and report metrics on those same rows."""
    return jobs.fit_and_score(samples(spark, folder), LABEL, FEATURES).metrics


def validation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on all labelled samples, save, and report metrics on the validation table."""
    result = jobs.train_and_validate(
        samples(spark, folder),
        read_table(spark, folder, "validation_samples"),
        LABEL,
        FEATURES,
        model_path=new_path(spark, "validated-model"),
    )
    return jobs.reported(result.metrics, "f1")


def model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """One row per candidate setting with validation metrics; ``chosen`` marks the best F1."""
    grid = read_table(spark, folder, "param_grid").orderBy("candidate_id").collect()  # a small settings table
    candidates = [r.asDict() for r in grid]
    selection = M.select_model(
        samples(spark, folder), read_table(spark, folder, "validation_samples"), candidates, LABEL, FEATURES
    )
    return selection.table.select(
        F.col("candidate_id").cast("int"), "n", "accuracy", "f1", "chosen"
    )


def scored_requests(
    spark: SparkSession, folder: str, model_path: str | None = None, output_path: str | None = None
) -> DataFrame:
    """Grade each distinct scoring request with the model trained on all labelled samples.

    A model saved at ``model_path`` is used as it is.  Otherwise the model is
    fitted and saved there, then loaded back, so scoring uses exactly
    what a separate serving job would.  Redeliveries are exact copies and
    are dropped before scoring; results are written keyed by request_id.
    """
    model_path = model_path or new_path(spark, "request-model")
    if not path_exists(spark, model_path):
        M.save_model(M.fit_classifier(samples(spark, folder), LABEL, FEATURES), model_path)
    model = M.load_model(model_path)
    requests = read_table(spark, folder, "scoring_requests").dropDuplicates(["request_id"])
    scored = M.predict(model, requests).select("request_id", "prediction", "probability")
    output_path = output_path or new_path(spark, "request-grades")
    scored.write.parquet(output_path)
    return spark.read.parquet(output_path)


def producer_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy and weighted F1 of the train-side model per producing winery.

    One producer can hold a large share of all samples; the per-class counts
    behind each producer's metrics are aggregated map-side, so that producer
    does not become one hot task.
    """
    model = _train_side_model(spark, folder)
    holdout = samples(spark, folder).filter((keyed_side(KEY, SEED) == HOLDOUT) & col(LABEL).isNotNull())
    return evaluate(M.predict(model, holdout), LABEL, "prediction", by=["producer_id"])


def feature_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Per measurement, how far the scoring requests' mean sits from the training samples' mean.

    ``shift`` is the difference of means in training standard deviations,
    over present (neither null nor NaN) values; a large shift means the
    model is scoring a population unlike the one it learned from.  Each
    table is one aggregate pass; features are matched by name.
    """

    def stats(df: DataFrame, prefix: str) -> DataFrame:
        aggs = []
        for i, c in enumerate(FEATURES):
            v = F.when(~F.isnan(col(c)), col(c))
            aggs += [F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}")]
        wide = df.agg(*aggs)
        rows = [
            F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias(f"{prefix}_mean"), F.col(f"s{i}").alias(f"{prefix}_std"))
            for i, c in enumerate(FEATURES)
        ]
        return wide.select(F.inline(F.array(*rows)))

    train = stats(samples(spark, folder).filter(col(LABEL).isNotNull()), "train")
    scoring = stats(read_table(spark, folder, "scoring_requests").dropDuplicates(["request_id"]), "scoring")
    joined = train.join(scoring.drop("scoring_std"), "column_name")
    shift = F.try_divide(F.col("scoring_mean") - F.col("train_mean"), F.col("train_std"))
    return joined.select("column_name", "train_mean", "train_std", "scoring_mean", shift.alias("shift"))


# Samples that reach the platform this many days or more after measurement count as late.
LATE_DAYS = 20


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of measurement: samples, how many arrived ``LATE_DAYS`` or more late, and the worst delay.

    A training run that selects samples by arrival time misses the late
    ones; this shows how many, month by month.  One partial aggregate.
    """
    delay_days = F.timestamp_diff("MICROSECOND", F.col("measured_at"), F.col("received_at")) / F.lit(86_400_000_000.0)
    monthly = (
        samples(spark, folder)
        .select(F.date_format("measured_at", "yyyy-MM").alias("month"), delay_days.alias("delay"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") >= LATE_DAYS).cast("bigint").alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    return monthly.select(
        "month", "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"), "max_delay_days"
    )


def coefficient_table(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and intercepts per class index of the train-side model."""
    return M.coefficients(spark, _train_side_model(spark, folder))


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities and most probable grade for every holdout row, labelled or not."""
    model = _train_side_model(spark, folder)
    holdout = samples(spark, folder).filter(keyed_side(KEY, SEED) == HOLDOUT).drop(LABEL)
    return M.predict(model, holdout).select(KEY, "probability", "prediction")


def saved_model_summary(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Save the train-side pipeline and describe what was saved, read back from the saved copy."""
    model_path = model_path or new_path(spark, "saved-model")
    M.save_model(_train_side_model(spark, folder), model_path)
    return M.describe_model(spark, M.load_model(model_path))


def reloaded_predictions(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Load the pipeline saved at ``model_path`` and grade every validation sample by column name.

    Without a saved pipeline there, the train-side one is fitted and saved first.
    """
    model_path = model_path or new_path(spark, "saved-model")
    if not path_exists(spark, model_path):
        M.save_model(_train_side_model(spark, folder), model_path)
    model = M.load_model(model_path)
    validation = read_table(spark, folder, "validation_samples")
    return M.predict(model, validation).select(KEY, "prediction")


def label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts, range and class count, and whether a fit may proceed."""
    return label_check(samples(spark, folder), LABEL)


def grade_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share per grade on each side of the keyed split."""
    labelled = _sided(samples(spark, folder)).filter(col(LABEL).isNotNull())
    counts = labelled.groupBy("side", col(LABEL).alias("grade")).agg(F.count(F.lit(1)).alias("n"))
    # ``counts`` has one row per side and grade, so this window stays tiny.
    total = F.sum("n").over(Window.partitionBy("side"))
    return counts.select("side", F.col("grade").cast("int"), "n", (F.col("n") / total).alias("share"))


def majority_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout metrics of always predicting the most common training grade."""
    return majority_scores(_sided(samples(spark, folder)), LABEL, "side")


def sample_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column of the samples, with each column's type, in one pass."""
    return null_counts(samples(spark, folder))


def feature_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each measurement over values that are neither null nor NaN."""
    return column_means(samples(spark, folder), FEATURES)


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, NaNs, present values and mean per measurement, in one pass."""
    return profile_columns(samples(spark, folder), FEATURES)


def filled_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Samples with missing measurements replaced by whole-table means; the label is untouched."""
    df = samples(spark, folder)
    return apply_fill(df, fill_means(df, FEATURES)).select(KEY, *FEATURES, LABEL)


def filled_samples_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy fill: measurements and the label get whole-table means, each keeping its type."""
    df = samples(spark, folder)
    return jobs.compat_fill(df, FEATURES, LABEL).select(KEY, *FEATURES, LABEL)


def train_side_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing measurements on both sides with means learned on labelled train-side rows."""
    df = samples(spark, folder)
    means = fill_means(_train_side(df), FEATURES)
    return apply_fill(_sided(df), means).select(KEY, "side", *FEATURES)


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table-filled measurements packed into one ordered vector per sample."""
    df = samples(spark, folder)
    filled = apply_fill(df, fill_means(df, FEATURES))
    vectors = assemble_features(filled, FEATURES, "features_vector")
    return vectors.select(KEY, features_array("features_vector").alias("features"))


def sample_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Train or holdout for each distinct sample, by the keyed hash."""
    return samples(spark, folder).select(KEY).distinct().withColumn("side", keyed_side(KEY, SEED))


def random_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Unkeyed split: each row independently train with probability 0.7, seeded."""
    return samples(spark, folder).select(KEY, random_side(SEED, 0.7).alias("side"))


def first_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The first five samples by sample_id, every column as stored."""
    return preview(samples(spark, folder), 5, [KEY])


def producer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct sample: how many graded samples of its producer were known when it was measured, and their mean grade.

    A grade is known once it has reached the platform.
    """
    distinct = samples(spark, folder).select(KEY, "producer_id", LABEL, "received_at", "measured_at").dropDuplicates([KEY])
    return known_before(distinct, KEY, "producer_id", LABEL, "received_at", "measured_at", "earlier_samples", "earlier_mean")


def validation_twins(spark: SparkSession, folder: str) -> DataFrame:
    """Validation samples that nearly repeat a training sample in all measurements, and which.

    Density hardly varies and the values of pH and alcohol lie close together, so they don't help to find pairs.
    """
    tables = (read_table(spark, folder, "validation_samples"), samples(spark, folder))
    validation, train = (df.select(KEY, *FEATURES).dropDuplicates([KEY]) for df in tables)
    grid = [x for x in FEATURES if x not in ("density", "ph", "alcohol")]
    return near_equal_pairs(validation, train, FEATURES, KEY, ("validation_sample_id", "train_sample_id"), grid=grid)
