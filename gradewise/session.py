"""Where jobs keep what they write: a fresh folder under the session's checkpoint directory."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names as its checkpoint directory.

    Models and stream checkpoints must live on storage every executor and
    later jobs can reach, so a job that needs a place of its own asks the
    session instead of using a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return base.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def new_path(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """A path in ``folder``, else in :func:`shared_dir`, that no earlier run has used."""
    return f"{folder or shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
