"""The model in service: which saved model scoring jobs load, and when a new one takes over.

A service folder holds saved models and a log whose last entry names the one in
service.  A new model is saved completely before its entry is written, so a reader
gets either the old model or the new one, and never a part of one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.operators.metrics import evaluate
from gradewise.operators.model import fit_classifier, load_model, predict, save_model
from gradewise.plans.jobs import whole_labels
from gradewise.plans.wine import FEATURES, LABEL, samples
from gradewise.session import new_path
from gradewise.sources.delimited import use_storage
from gradewise.sources.log import append_entry, log_entries
from gradewise.sources.tables import read_table

_ENTRY = "model_path string, train_rows long"
# The model in service was trained on what had arrived before this time.
LAST_TRAINING = "2026-01-01"


class ModelService:
    """The models of a service folder.  ``storage_options`` (s3a keys, endpoint) hold for models and data alike."""

    def __init__(self, spark: SparkSession, folder: str, storage_options: Mapping[str, str] | None = None) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        use_storage(spark, storage_options)

    def _last(self):
        entries = log_entries(self.spark, f"{self.folder}/log", _ENTRY)
        return entries[-1] if entries else None

    def load(self) -> PipelineModel:
        """The model in service, fill means included."""
        last = self._last()
        if last is None:
            raise FileNotFoundError(f"no model is in service in {self.folder}")
        return load_model(last.model_path)

    def put(self, model: PipelineModel, train_rows: int, after: int | None = None) -> str:
        """Save a model and put it into service.

        ``after`` is the entry that it was compared with; if another model has
        taken over since, this fails and that one stays.
        """
        path = save_model(model, new_path(self.spark, "model", self.folder))
        if after is None:
            last = self._last()
            after = last.entry if last else 0
        append_entry(self.spark, f"{self.folder}/log", (path, train_rows), _ENTRY, after)
        return path

    def promote(self, train: DataFrame, validation: DataFrame, label: str = LABEL, features: Sequence[str] = FEATURES) -> DataFrame:
        """Fit a candidate on ``train`` and put it into service if its validation F1 is higher.

        Returns one row each for ``incumbent`` and ``candidate``: rows it was
        trained on, rows scored, accuracy, F1 and which is in service now.  The
        incumbent is loaded, never refitted; without one, the candidate takes over.
        """
        last, train = self._last(), whole_labels(train, label).where(F.col(label).isNotNull())
        candidate, rows = fit_classifier(train, label, features), train.count()
        models = {"candidate": (candidate, rows)}
        if last is not None:
            models["incumbent"] = load_model(last.model_path), last.train_rows
        labelled, scored = whole_labels(validation, label).where(F.col(label).isNotNull()), None
        for name, (model, trained_on) in models.items():
            own = predict(model, labelled).select(label, "prediction", F.lit(name).alias("model"), F.lit(trained_on).cast("long").alias("train_rows"))
            scored = own if scored is None else scored.unionByName(own)
        metrics = evaluate(scored, label, "prediction", by=["model", "train_rows"]).collect()  # one row for each model
        f1 = {r.model: r.f1 for r in metrics}
        better = last is None or f1.get("candidate", 0) > f1.get("incumbent", 0)
        if better:
            self.put(candidate, rows, last.entry if last else 0)
        winner = "candidate" if better else "incumbent"
        print(f"f1: {f1.get(winner)} ({winner} in service)")
        out = [(r.model, r.train_rows, r.n, r.accuracy, r.f1, r.model == winner) for r in metrics]
        return self.spark.createDataFrame(out, "model string, train_rows long, n long, accuracy double, f1 double, in_service boolean")


def before(column: str, df: DataFrame, time: str):
    """Whether a timestamp column lies before ``time``, which is read in the column's own type."""
    return F.col(column) < F.lit(time).cast(df.schema[column].dataType)


def promoted_model(spark: SparkSession, folder: str, service_path: str | None = None, storage_options: Mapping[str, str] | None = None) -> DataFrame:
    """Retrain on all samples and keep the better of the new model and the one in service.

    A service folder without a model first gets the one that the last training
    run would have left there, fitted on the samples that had arrived by then.
    """
    service = ModelService(spark, service_path or new_path(spark, "service"), storage_options)
    everything = samples(spark, folder)
    if service._last() is None:
        arrived = everything.where(before("received_at", everything, LAST_TRAINING) & F.col(LABEL).isNotNull())
        service.put(fit_classifier(arrived, LABEL, FEATURES), arrived.count())
    return service.promote(everything, read_table(spark, folder, "validation_samples"))
