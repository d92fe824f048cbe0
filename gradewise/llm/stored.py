"""Intermediate tables on the shared storage that the session names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gradewise.session import new_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and steps
    that use the table twice do not compute it twice.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
