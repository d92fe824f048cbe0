"""Score scoring requests as a stream, each request exactly once across restarts.

The stream reads request files from a folder in the order they arrive, grades
every request with a saved model and appends the results to a Parquet table,
partitioned by the day of arrival.  Each micro-batch first drops requests whose
key the table already holds, so redeliveries, whenever they arrive, and batches
that are replayed after a failure add nothing.  Only the keys of the table are
read for this.  No request is too late: there is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gradewise.operators.model import load_model, predict
from gradewise.session import path_exists

DAY = "arrival_day"


def stream_scores(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    model_path: str,
    sink_path: str,
    checkpoint_path: str,
    key: str = "request_id",
    arrival: str = "arrived_at",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the scoring stream and return its query handle.

    With ``available_now`` the query processes every file present at start
    (in batches of ``max_files_per_trigger`` files) and then stops, which
    suits scheduled runs; otherwise it keeps running.
    """
    model = load_model(model_path)  # loaded once per stream, not per batch
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    requests = reader.parquet(source_dir)

    def append(batch: DataFrame, _: int) -> None:
        new = batch.dropDuplicates([key]).withColumn(DAY, F.to_date(arrival))
        if path_exists(batch.sparkSession, sink_path):
            sink = batch.sparkSession.read.schema(new.select(key, arrival, DAY).schema).parquet(sink_path)
            held = sink.select(F.col(key).alias("#key"))
            new = new.join(held, F.col(key).eqNullSafe(F.col("#key")), "left_anti")
        scored = predict(model, new).select(key, "prediction", "probability", arrival, DAY)
        # A day's requests go to one file, unless they are many: the next batches read the keys of every file.
        scored.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(sink_path)

    writer = requests.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface any failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
