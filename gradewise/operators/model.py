"""Grade classifier: fit, predict, persist, export and select.

The fitted model is one :class:`~pyspark.ml.PipelineModel` of built-in
stages, so it saves and loads with MLlib's own writer and needs no custom
serialization::

    SQLTransformer  try_cast each feature, by name, to an internal double column
    Imputer         fill null and NaN with means learned at fit time
    VectorAssembler pack the filled columns in training order
    LogisticRegression

Because the first stage addresses input columns by name, a reloaded model
scores tables whose columns are in another order, or that lack the label.
Grades are class indices: the class count is the largest training grade
plus one and ``probability[k]`` belongs to grade ``k``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ImputerModel, SQLTransformer, VectorAssembler
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise.operators.metrics import evaluate
from gradewise.operators.newton import fit_multinomial
from gradewise.operators.prepare import DEFAULT_LABEL, check_castable, col, feature_columns, features_array, imputer, quote

log = logging.getLogger(__name__)

RAW_PREFIX = "__gw_raw_"
FILL_PREFIX = "__gw_fill_"
VECTOR = "__gw_vector"
RAW_OUT = "__gw_margin"
PROB_OUT = "__gw_probability"
PRED_OUT = "__gw_prediction"

# Logistic regression settings used when a caller does not override them:
# unregularized multinomial fit with intercept on standardized features.
DEFAULT_PARAMS = {
    "maxIter": 100,
    "tol": 1e-6,
    "regParam": 0.0,
    "elasticNetParam": 0.0,
    "fitIntercept": True,
    "standardization": True,
    "family": "multinomial",
}
# Names used by settings tables, mapped to MLlib parameter names.
SETTING_NAMES = {
    "reg_param": "regParam",
    "elastic_net_param": "elasticNetParam",
    "max_iter": "maxIter",
    "fit_intercept": "fitIntercept",
    "standardization": "standardization",
    "tol": "tol",
    "family": "family",
}


def _params(overrides: Mapping[str, object]) -> dict[str, object]:
    out = dict(DEFAULT_PARAMS)
    for k, v in overrides.items():
        out[SETTING_NAMES.get(k, k)] = v
    return out


def _internal(prefix: str, name: str) -> str:
    """An internal column name that carries ``name`` in hex, so dots and spaces cannot confuse stages."""
    return prefix + name.encode("utf-8").hex()


def _external(prefix: str, internal: str) -> str:
    return bytes.fromhex(internal[len(prefix):]).decode("utf-8")


def preprocessing_stages(features: Sequence[str], means: DataFrame | None = None) -> list:
    """Cast-by-name, impute and assemble stages for ``features`` (in this order).

    With ``means`` (one row of fill values under the internal names) the impute
    stage is already fitted.
    """
    raw = [_internal(RAW_PREFIX, c) for c in features]
    filled = [_internal(FILL_PREFIX, c) for c in features]
    casts = ", ".join(f"try_cast({quote(c)} AS DOUBLE) AS {r}" for c, r in zip(features, raw))
    cast = SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__")
    fill = imputer(raw, filled)
    fill = fill.fit(means) if means is not None else fill
    assemble = VectorAssembler(inputCols=filled, outputCol=VECTOR, handleInvalid="error")
    return [cast, fill, assemble]


def classifier(label: str = DEFAULT_LABEL, **params) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=VECTOR,
        labelCol=label,
        predictionCol=PRED_OUT,
        probabilityCol=PROB_OUT,
        rawPredictionCol=RAW_OUT,
        **_params(params),
    )


def check_label(
    df: DataFrame, label: str = DEFAULT_LABEL, max_grade: int = 10, features: Sequence[str] = ()
) -> tuple[int, int, list[float]]:
    """Validate the rows to fit; return the class count, the row count and the means of ``features``.

    Every row must carry a whole, non-negative label no larger than
    ``max_grade``; a stray huge label would otherwise make the fit allocate
    that many classes.  Every feature needs a value in some row, as there is
    no mean to fill it with otherwise.  One aggregate job, one row to the driver.
    """
    if label not in df.columns:
        raise ValueError(f"the label column {label!r} is missing; found {df.columns}")
    y = col(label).cast("double")
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y.isNull()).alias("nulls"),
        F.count_if(y != F.floor(y)).alias("fractional"),
        F.min(y).alias("lo"),
        F.max(y).alias("hi"),
        F.array(*(F.avg(F.nanvl(col(c).try_cast("double"), F.lit(None).cast("double"))) for c in features)).alias("means"),
    ).first()
    if row["rows"] == 0:
        raise ValueError(f"no labelled rows to fit: {label!r} holds no whole number")
    if row["nulls"]:
        raise ValueError(f"{row['nulls']} rows to fit have a null {label!r}")
    if row["fractional"]:
        raise ValueError(f"{label!r} must hold whole numbers; {row['fractional']} rows do not")
    if row["lo"] < 0 or row["hi"] > max_grade:
        raise ValueError(f"{label!r} must lie in [0, {max_grade}]; found [{row['lo']}, {row['hi']}]")
    empty = [c for c, mean in zip(features, row["means"]) if mean is None]
    if empty:
        raise ValueError(f"no row to fit has a value in {', '.join(empty)}")
    return int(row["hi"]) + 1, int(row["rows"]), row["means"]


# Fewer rows than this per partition make each optimizer pass pay more in
# task scheduling than it gains in parallel work.
MIN_ROWS_PER_PARTITION = 32_768


def spread(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Repartition an input that has fewer partitions than its size and the cluster warrant.

    Model fitting runs one task per partition per iteration, so a table
    read from a single large file would otherwise train on one core.  The
    target is one partition per ``MIN_ROWS_PER_PARTITION`` rows (when the
    row count is known), capped at the cluster's task slots.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if rows is not None:
        target = max(1, min(target, rows // MIN_ROWS_PER_PARTITION))
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def _fitted_classifier(label: str, coefficients: np.ndarray, intercepts: np.ndarray, params: Mapping) -> LogisticRegressionModel:
    """MLlib's own model with the given weights, as its estimator would return it."""
    grades, features = coefficients.shape
    matrix = DenseMatrix(grades, features, coefficients.ravel().tolist(), isTransposed=True)
    model = LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        LogisticRegression().uid,
        matrix,
        DenseVector(intercepts),
        grades,
        True,
    )
    columns = {"featuresCol": VECTOR, "labelCol": label, "predictionCol": PRED_OUT, "probabilityCol": PROB_OUT, "rawPredictionCol": RAW_OUT}
    for name, value in {**columns, **params}.items():
        model.set(model.getParam(name), value)
    return model


def _fit_settings(
    train: DataFrame, label: str, features: Sequence[str], max_grade: int, settings: Sequence[Mapping[str, object]]
) -> list[PipelineModel]:
    """Fit one classifier per setting on the rows with a label, all with the same preprocessing.

    Settings of the multinomial model are fitted together, in few passes over the
    rows.  MLlib's estimator fits those with another family or parameters outside
    ``DEFAULT_PARAMS``, and those without penalty that ask for fewer iterations than the
    default: stopping early is what shrinks their weights, and depends on the search.
    """
    check_castable(train, features)
    # Only the feature and label columns reach the fit.  They are kept on
    # local disk while fitting, so the input's lineage (an upload parse, say)
    # runs once for the check of labels and means and for packing the rows.
    labelled = train.filter(col(label).isNotNull()).select(*[col(c) for c in features], col(label))
    labelled = labelled.persist(StorageLevel.DISK_ONLY)
    try:
        classes, rows, means = check_label(labelled, label, max_grade, features)
        names = [_internal(RAW_PREFIX, c) for c in features]
        fill = train.sparkSession.createDataFrame([means], ", ".join(f"{c} double" for c in names))
        prep = PipelineModel(stages=preprocessing_stages(features, fill))
        prepared = prep.transform(spread(labelled, rows))
        settings = [_params(x) for x in settings]
        together = [
            x["family"] == "multinomial"
            and x.keys() == DEFAULT_PARAMS.keys()
            and (x["regParam"] > 0 or x["maxIter"] >= DEFAULT_PARAMS["maxIter"])
            for x in settings
        ]
        filled = prepared.select(*[_internal(FILL_PREFIX, c) for c in features], col(label).cast("double"))
        weights = iter(fit_multinomial(filled, means, classes, [x for x, own in zip(settings, together) if own]))
        fitted = [
            _fitted_classifier(label, *next(weights), x) if own else classifier(label, **x).fit(prepared)
            for x, own in zip(settings, together)
        ]
        return [PipelineModel(stages=[*prep.stages, x]) for x in fitted]
    finally:
        labelled.unpersist()


def fit_classifier(
    train: DataFrame,
    label: str = DEFAULT_LABEL,
    features: Sequence[str] | None = None,
    exclude: Iterable[str] = (),
    max_grade: int = 10,
    **params,
) -> PipelineModel:
    """Fit preprocessing and logistic regression on ``train`` (rows with a null label are dropped)."""
    features = list(features) if features is not None else feature_columns(train, label, exclude)
    if not features:
        raise ValueError("no feature columns to fit on")
    return _fit_settings(train, label, features, max_grade, [params])[0]


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Input columns plus ``prediction`` (int grade) and ``probability`` (array, entry k for grade k)."""
    scored = model.transform(df)
    return scored.select(
        *[col(c) for c in df.columns if c not in ("prediction", "probability")],
        F.col(PRED_OUT).cast("int").alias("prediction"),
        features_array(PROB_OUT).alias("probability"),
    )


def model_features(model: PipelineModel) -> list[str]:
    """Feature names in training order."""
    fill = next(s for s in model.stages if isinstance(s, ImputerModel))
    return [_external(RAW_PREFIX, c) for c in fill.getInputCols()]


def fill_values(model: PipelineModel) -> list[float]:
    """The fill means learned at fit time, in feature order (one row reaches the driver)."""
    fill = next(s for s in model.stages if isinstance(s, ImputerModel))
    row = fill.surrogateDF.first()
    return [float(row[c]) for c in fill.getInputCols()]


def classifier_of(model: PipelineModel) -> LogisticRegressionModel:
    return next(s for s in model.stages if isinstance(s, LogisticRegressionModel))


def describe_model(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row: ``num_classes``, ``num_features``, ``feature_names`` and ``fill_means``."""
    lr = classifier_of(model)
    schema = T.StructType(
        [
            T.StructField("num_classes", T.IntegerType()),
            T.StructField("num_features", T.IntegerType()),
            T.StructField("feature_names", T.ArrayType(T.StringType())),
            T.StructField("fill_means", T.ArrayType(T.DoubleType())),
        ]
    )
    return spark.createDataFrame([(lr.numClasses, lr.numFeatures, model_features(model), fill_values(model))], schema)


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per class index and term (each feature, then ``intercept``), on the original scale."""
    lr = classifier_of(model)
    names = model_features(model)
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    rows = []
    for k in range(matrix.shape[0]):
        rows.extend((k, name, float(matrix[k, j])) for j, name in enumerate(names))
        rows.append((k, "intercept", float(intercepts[k])))
    schema = "class_index int, term string, coefficient double"
    return spark.createDataFrame(rows, schema)


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Write the whole pipeline (fill means, feature order, classifier) to a Hadoop path or URI.

    An existing path is refused unless ``overwrite`` is set.
    """
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


@dataclass
class Selection:
    model: PipelineModel
    table: DataFrame
    chosen_id: int


def select_model(
    train: DataFrame,
    validation: DataFrame,
    candidates: Sequence[Mapping[str, object]],
    label: str = DEFAULT_LABEL,
    features: Sequence[str] | None = None,
    metric: str = "f1",
    id_field: str = "candidate_id",
    max_grade: int = 10,
) -> Selection:
    """Fit one classifier per candidate setting and keep the best on the validation rows.

    The preprocessing is fitted once on the labelled training rows and
    shared by every candidate; validation rows are only scored, never fitted.
    Candidates are fitted together, all are scored in one job, and the
    winner has the highest ``metric``, the smallest id on a tie.
    """
    features = list(features) if features is not None else feature_columns(train, label)
    settings = [{k: v for k, v in x.items() if k in SETTING_NAMES} for x in candidates]
    models = _fit_settings(train, label, features, max_grade, settings)
    fitted = {int(x[id_field]): model for x, model in zip(candidates, models)}
    prep = PipelineModel(stages=models[0].stages[:-1])

    # Validation rows go through the shared preprocessing once; every
    # candidate's classifier then scores the same persisted vectors.
    labelled_val = validation.filter(col(label).isNotNull()).select(*[col(c) for c in features], col(label))
    vectors = prep.transform(labelled_val).select(VECTOR, col(label)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored = None
        for cid, m in fitted.items():
            part = classifier_of(m).transform(vectors).select(
                F.lit(cid).alias(id_field), col(label), F.col(PRED_OUT).cast("int").alias("prediction")
            )
            scored = part if scored is None else scored.unionByName(part)
        table = evaluate(scored, label, "prediction", by=[id_field])
        rows = table.collect()  # one row per candidate
    finally:
        vectors.unpersist()
    best = min(rows, key=lambda r: (-(r[metric] if r[metric] is not None else float("-inf")), r[id_field]))
    chosen = int(best[id_field])
    log.info("chose candidate %s with %s=%s", chosen, metric, best[metric])
    out = table.sparkSession.createDataFrame(rows, table.schema).withColumn("chosen", F.col(id_field) == F.lit(chosen))
    return Selection(fitted[chosen], out, chosen)
