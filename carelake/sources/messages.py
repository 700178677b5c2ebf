"""Message-bus sources.

``admissions_topic`` subscribes to a Kafka topic when the connector is on the classpath; a folder
of Parquet files with the same columns (offset, partition, topic, key, value bytes, broker time)
serves as a stand-in where it is not, e.g. for replays and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.presets import RAW_MESSAGE_SCHEMA


def kafka_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic; columns renamed to the library's message columns.

    ``max_offsets_per_trigger`` bounds a micro-batch; what is beyond it waits for the next one.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
                      "topic", F.col("key").cast("string").alias("msg_key"),
                      F.col("value").alias("msg_value"), F.col("timestamp").alias("broker_ts"))


def message_files(spark: SparkSession, folder: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of message files as a stream (every file present counts as new data).

    ``glob`` picks what is read of the folder: files, or folders with all files in them.
    """
    reader = spark.readStream.schema(RAW_MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In braces, a plain name is a pattern too: Spark streams from a single file only if a pattern finds it.
    return reader.parquet(f"{folder.rstrip('/')}/{{{glob}}}" if glob else folder)


def table_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an append-only Parquet folder as a stream; files added later are picked up."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
