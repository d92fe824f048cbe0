"""Delimited-file reader for local paths, HDFS and object stores."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

# Caller-facing names of object-store settings, mapped to Hadoop's s3a keys.
S3A_KEYS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "endpoint": "fs.s3a.endpoint",
    "session_token": "fs.s3a.session.token",
    "path_style_access": "fs.s3a.path.style.access",
}


def storage_reader_options(storage_options: Mapping[str, str] | None) -> dict[str, str]:
    """Translate storage settings into reader options.

    File sources copy reader options whose keys start with ``fs.`` into
    the Hadoop configuration of that one read, so credentials stay scoped
    to the read instead of the whole session.
    """
    out: dict[str, str] = {}
    for k, v in (storage_options or {}).items():
        out[S3A_KEYS.get(k, k)] = str(v)
    return out


def use_storage(spark: SparkSession, storage_options: Mapping[str, str] | None) -> None:
    """Apply storage settings to the whole session, for model paths as well as data."""
    for name, value in storage_reader_options(storage_options).items():
        spark.sparkContext._jsc.hadoopConfiguration().set(name, value)


def read_samples(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ";",
    schema: StructType | str | None = None,
    storage_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read delimited text with a header row.

    Column types are inferred unless ``schema`` is given; passing one
    avoids the extra pass over the data that inference costs.  A read
    failure is logged with the path and re-raised.
    """
    reader = spark.read.options(header="true", sep=sep, **storage_reader_options(storage_options))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    try:
        return reader.csv(path)
    except Exception as exc:
        log.error("could not read delimited data at %s: %s", path, exc)
        raise
