"""Checkpointed stream sinks and read-back helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_append(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 partition_by: Sequence[str] = (), query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once file commits tracked by the checkpoint."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now).start()


def start_updates(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  on_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Emit the rows that changed in each micro-batch (update mode), tagged with ``batch_id``.

    Each batch is written to its own ``batch_id=N`` folder with overwrite, so a batch replayed after
    a failure replaces its earlier attempt instead of adding to it; readers keep the newest version
    per key.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
        if on_batch is not None:
            on_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    writer = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    return _trigger(writer, available_now).start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def latest_versions(spark: SparkSession, path: str, key: Sequence[str], schema=None) -> DataFrame:
    """The newest emitted version of each key from an update-mode sink folder (keeps ``batch_id``)."""
    df = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    df = df.withColumn("batch_id", F.col("batch_id").cast("bigint"))
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")
