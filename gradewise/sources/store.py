"""Read catalogued files from a filesystem or object store into the line-table layout.

The upload parser works on ``(file_id, line_no, line)`` rows.  This reader
produces them from the files themselves, addressed by a catalogue of
``(file_id, uri)``, in one distributed text scan:

* every line carries its file path and the start offset of the file split
  it was read from;
* within one split, ``monotonically_increasing_id`` numbers lines
  consecutively and in file order, so a line's number is the lines of the
  file's earlier splits, plus its distance from the first id of its split;
* the lines are read from the store once and kept, with path, split and
  number, under the shared checkpoint folder; counts and lines both come from
  that copy, so a later change in how files are split cannot separate them;
* the per-split counts are a tiny table (one row per split), whose running
  sums come from a window over splits, never over a file's lines, so a
  bulk file does not gather in one task.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.operators.joins import lookup_join
from gradewise.session import new_path
from gradewise.sources.delimited import storage_reader_options

log = logging.getLogger(__name__)

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:")


def normalized_path(path: Column) -> Column:
    """A path or URI in one spelling: repeated slashes count once, and ``file:///`` is written ``file:/``."""
    return F.regexp_replace(F.regexp_replace(path, "^file:/+", "file:/"), "(?<=[^:/])/{2,}", "/")


def literal(uri: str) -> str:
    """Escape the characters by which one path can stand for several files."""
    return re.sub(r"([][{}*?\\])", r"\\\1", uri)


def _scanned_path() -> Column:
    """The path a line was read from, with the scan's percent-escapes undone (a plus sign is itself)."""
    return normalized_path(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))))


@contextmanager
def listed_together(spark: SparkSession) -> Iterator[None]:
    """Let sources that are opened meanwhile list their paths in a few tasks per core.

    Spark otherwise starts a task for each of up to 10,000 paths, which takes far longer
    to schedule than to list a path.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def read_line_table(
    spark: SparkSession,
    catalogue: DataFrame,
    storage_options: Mapping[str, str] | None = None,
    uri_col: str = "uri",
    id_col: str = "file_id",
) -> DataFrame:
    """``(file_id, line_no, line)`` for every line of every catalogued file; line 1 is the first.

    The catalogue's URIs are listed on the driver, as any file source lists
    its inputs; the lines never leave the executors.  Storage settings
    (for example s3a keys and endpoint) apply to this read only.  A read
    failure is logged with the URIs and re-raised, and a file that was read but
    matches no catalogued URI (one inside a catalogued folder, say) is an error.
    """
    uris = [r[0] for r in catalogue.select(uri_col).distinct().collect()]
    bare = [u for u in uris if not _SCHEME.match(u or "")]
    if bare:
        raise ValueError(f"catalogue URIs must name their filesystem (file:, s3a:, hdfs:, ...); got {bare[:3]}")
    reader = spark.read.options(**storage_reader_options(storage_options))
    try:
        with listed_together(spark):
            text = reader.text([literal(uri) for uri in uris])
    except Exception as exc:
        log.error("could not read %d catalogued file(s), first %s: %s", len(uris), uris[:3], exc)
        raise
    raw = text.select(
        _scanned_path().alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__rid"),
        F.col("value").alias("line"),
    )
    copy = new_path(spark, "store-lines")
    raw.write.parquet(copy)
    raw = spark.read.schema(raw.schema).parquet(copy)
    splits = raw.groupBy("__path", "__block").agg(
        F.min("__rid").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    ids = catalogue.select(F.col(id_col), normalized_path(F.col(uri_col)).alias("__path"))
    unmatched = splits.join(ids, "__path", "left_anti").select("__path").distinct()
    lost = unmatched.count()
    if lost:
        names = ", ".join(r[0] for r in unmatched.limit(5).collect())
        raise ValueError(f"{lost} file(s) match no catalogued URI: {names}{', ...' if lost > 5 else ''}")
    splits = splits.join(ids, "__path").select(id_col, "__path", "__block", "__first", "__before")
    numbered = lookup_join(raw, splits, ["__path", "__block"], salt_by=["__rid"])
    line_no = (F.col("__before") + F.col("__rid") - F.col("__first") + F.lit(1)).cast("int")
    return numbered.select(id_col, line_no.alias("line_no"), "line")
