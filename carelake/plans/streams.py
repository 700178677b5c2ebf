"""Streaming jobs over the admissions topic.

The topic is read through ``sources.messages``: here from the folder holding the
``admission_messages`` table (a file stand-in for the bus with the same columns). Every job
runs with ``availableNow`` so it drains what has arrived and stops; its checkpoint lets a later
run continue where it stopped. Results are the sink folders read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import normalized_text
from carelake.models import forest, scoring
from carelake.operators.aggregate import column_moments
from carelake.operators.cleanse import normalize_strings
from carelake.plans import tables as TB
from carelake.presets import DECODED_COLUMNS, KEY, MESSAGE_SCHEMA, RAW_MESSAGE_SCHEMA, STREAM_BRONZE_SCHEMA
from carelake.session import scratch_path
from carelake.sources import lineage_log, messages
from carelake.streaming import baseline, decode, pairs, sinks, windows

MESSAGE_TABLE = "admission_messages.parquet"
STREAM_BRONZE_NAME = "lake://bronze/admissions_stream"
# What identifies a message: offsets start anew in every partition of a topic.
MESSAGE_KEY = ["topic", "msg_partition", "msg_offset"]
LIVE_SILVER_NAME = "lake://silver/admissions_live"
LIVE_SILVER_COLUMNS = [*[f.name for f in MESSAGE_SCHEMA.fields], "ingestion_timestamp", "msg_offset"]
WINDOW_COLUMNS = ["window_start", "window_end", "avg_cost", "std_cost", "record_count"]


def topic(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The admissions topic as a stream of raw messages."""
    return messages.message_files(spark, tables_dir, MESSAGE_TABLE, max_files_per_trigger)


def _drain_append(stream: DataFrame, name: str, partition_by=()) -> str:
    spark = stream.sparkSession
    path, checkpoint = scratch_path(spark, name), scratch_path(spark, f"{name}-checkpoint")
    sinks.run_to_end(sinks.start_append(stream, path, checkpoint, partition_by=partition_by))
    return path


def stream_message_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw message of the topic exactly once, bytes unchanged."""
    path = _drain_append(topic(spark, tables_dir), "messages")
    return spark.read.schema(RAW_MESSAGE_SCHEMA).parquet(path)


def stream_json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages decoded into the seven admission fields plus ingestion time."""
    path = _drain_append(decode.decode_messages(topic(spark, tables_dir)), "decoded")
    return spark.read.parquet(path).select(*DECODED_COLUMNS)


def append_decoded(spark: SparkSession, raw_folder: str, glob: str | None, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Decode a message folder into a stream Bronze folder; rerunning continues from the checkpoint."""
    stream = decode.decode_messages(messages.message_files(spark, raw_folder, glob, max_files_per_trigger))
    sinks.run_to_end(sinks.start_append(stream, sink, checkpoint))


def stream_append_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages appended to their own folder with a checkpoint; a second run adds nothing."""
    sink, checkpoint = scratch_path(spark, "stream_bronze"), scratch_path(spark, "stream_bronze-checkpoint")
    append_decoded(spark, tables_dir, MESSAGE_TABLE, sink, checkpoint)
    append_decoded(spark, tables_dir, MESSAGE_TABLE, sink, checkpoint)
    return spark.read.parquet(sink).select(*DECODED_COLUMNS)


def ingest_stream_bronze(raw: DataFrame, sink: str, checkpoint: str, lineage_path: str | None = None,
                         topic_name: str = "stream://admissions-ingest") -> None:
    """Decode, stamp and append a message stream to stream Bronze (partitioned by ingestion date)."""
    spark = raw.sparkSession
    stamped = decode.stamp_stream(decode.decode_messages(raw, keep=["topic"]))
    sinks.run_to_end(sinks.start_append(stamped, sink, checkpoint, partition_by=["ingestion_date"]))
    if lineage_path:
        lineage_log.record_step(spark, lineage_path, topic_name, STREAM_BRONZE_NAME, "streaming_ingestion",
                                "Decoded admission messages appended to stream bronze")


def read_stream_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Stream Bronze read back in its column order."""
    return spark.read.schema(STREAM_BRONZE_SCHEMA).parquet(path).select(*[f.name for f in STREAM_BRONZE_SCHEMA.fields])


def _stream_bronze_folder(spark: SparkSession, tables_dir: str, lineage: bool = False) -> str:
    sink = scratch_path(spark, "stream_bronze")
    ingest_stream_bronze(topic(spark, tables_dir), sink, scratch_path(spark, "stream_bronze-checkpoint"),
                         scratch_path(spark, "lineage") if lineage else None)
    return sink


def stream_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic into stream Bronze: decode, stamp, append with a checkpoint, record lineage."""
    return read_stream_bronze(spark, _stream_bronze_folder(spark, tables_dir, lineage=True))


def quarantine_messages(raw: DataFrame, sink: str, checkpoint: str) -> None:
    """Append the messages that can't be used as sent to a table of their own; rerunning goes on from the checkpoint."""
    sinks.run_to_end(sinks.start_append(decode.unusable_messages(raw), sink, checkpoint))


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the topic to be mended and resent, with their bytes and what is wrong with them."""
    sink = scratch_path(spark, "quarantine")
    quarantine_messages(topic(spark, tables_dir), sink, scratch_path(spark, "quarantine-checkpoint"))
    return spark.read.parquet(sink)


def pair_resent(raw: DataFrame, sink: str, checkpoint: str) -> None:
    """Append each message sent again within a minute, with its original, to a table of their own; rerunning goes on from the checkpoint."""
    sinks.run_to_end(sinks.start_append(pairs.resent_pairs(decode.readable_messages(raw)), sink, checkpoint))


def stream_resent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the topic that were sent again within a minute, each with its original."""
    sink = scratch_path(spark, "resent_pairs")
    pair_resent(topic(spark, tables_dir), sink, scratch_path(spark, "resent_pairs-checkpoint"))
    return spark.read.schema("original_offset long, copy_offset long, seconds_between double").parquet(sink)


def watch_departments(raw: DataFrame, sink: str, state: str, checkpoint: str) -> None:
    """Hold each message's cost against all that its department sent before; rerunning goes on from the checkpoint.

    Messages must arrive in the order of their offsets. Those without department or cost are left out.
    """
    costs = decode.decode_messages(raw).select("msg_offset", normalized_text("department").alias("department"), "cost")
    sinks.run_to_end(baseline.start_baseline(costs.filter("department IS NOT NULL AND cost IS NOT NULL"), sink, state, checkpoint, "department", "cost", "msg_offset"))


def stream_department_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every priced message with its department's running baseline, and whether it is out of line."""
    sink = scratch_path(spark, "department_costs")
    watch_departments(topic(spark, tables_dir), sink, scratch_path(spark, "department_baselines"), scratch_path(spark, "department_costs-checkpoint"))
    return spark.read.parquet(sink).drop("batch_id")


def upsert_live_silver(raw: DataFrame, sink: str, checkpoint: str, lineage_path: str | None = None,
                       topic_name: str = "stream://admissions-ingest") -> None:
    """Keep each patient's newest message in a live Silver table; rerunning continues from the checkpoint.

    The stream's state holds the newest record per patient, so a micro-batch writes only the patients
    it changed, an older message changes nothing, and a repeated one gives the same record again.
    Arrival time decides, then offset, topic and partition. With many patients, keep the state in
    RocksDB (``spark.sql.streaming.stateStore.providerClass``).
    """
    decoded = decode.decode_messages(raw, keep=MESSAGE_KEY[:2]).filter(F.col(KEY).isNotNull())
    order = ["ingestion_timestamp", "msg_offset", *MESSAGE_KEY[:2]]
    rest = [c for c in DECODED_COLUMNS if c not in (KEY, *order)]
    strings = [f.name for f in MESSAGE_SCHEMA.fields if f.dataType.simpleString() == "string"]
    newest = (normalize_strings(decoded, strings).groupBy(KEY).agg(F.max(F.struct(*order, *rest)).alias("newest"))
              .select(KEY, *[f"newest.{c}" for c in LIVE_SILVER_COLUMNS[1:]]))
    sinks.run_to_end(sinks.start_updates(newest, sink, checkpoint))
    if lineage_path:
        lineage_log.record_step(raw.sparkSession, lineage_path, topic_name, LIVE_SILVER_NAME, "streaming_upsert",
                                "Newest message of each patient")


def stream_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live Silver table after all messages of the topic: one row per patient."""
    sink = scratch_path(spark, "live_silver")
    upsert_live_silver(topic(spark, tables_dir), sink, scratch_path(spark, "live_silver-checkpoint"), scratch_path(spark, "lineage"))
    return sinks.latest_versions(spark, sink, [KEY]).select(*LIVE_SILVER_COLUMNS)


def stream_table_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream Bronze folder read as a stream and copied through a checkpointed sink."""
    bronze = _stream_bronze_folder(spark, tables_dir)
    stream = messages.table_stream(spark, bronze, STREAM_BRONZE_SCHEMA)
    path = _drain_append(stream, "stream_copy")
    return read_stream_bronze(spark, path)


def stream_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages behind a 10-minute watermark on ingestion time (late rows dropped)."""
    decoded = decode.decode_messages(topic(spark, tables_dir), keep=MESSAGE_KEY[:2])
    path = _drain_append(windows.drop_late(decoded, "ingestion_timestamp", MESSAGE_KEY), "watermarked")
    return spark.read.parquet(path).select(*DECODED_COLUMNS)


def _window_updates(stream: DataFrame, name: str, with_value_count: bool = False, ts_col: str = "ingestion_timestamp",
                    post=None) -> str:
    spark = stream.sparkSession
    stats = windows.sliding_stats(stream, ts_col, with_value_count=with_value_count)
    if post is not None:
        stats = post(stats)
    path, checkpoint = scratch_path(spark, name), scratch_path(spark, f"{name}-checkpoint")
    sinks.run_to_end(sinks.start_updates(stats, path, checkpoint))
    return path


def stream_update_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed sliding windows per micro-batch; the newest version of each window with its batch id."""
    path = _window_updates(decode.decode_messages(topic(spark, tables_dir)), "window_updates")
    return sinks.latest_versions(spark, path, ["window_start"]).select(*WINDOW_COLUMNS, "batch_id")


def stream_sliding_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost statistics over 5-minute windows sliding by one minute, on ingestion time."""
    path = _window_updates(decode.decode_messages(topic(spark, tables_dir)), "window_stats")
    return sinks.latest_versions(spark, path, ["window_start"]).select(*WINDOW_COLUMNS)


def stream_window_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermarked sliding-window statistics over stream Bronze read as a stream, checkpointed."""
    bronze = _stream_bronze_folder(spark, tables_dir)
    stream = messages.table_stream(spark, bronze, STREAM_BRONZE_SCHEMA)
    path = _window_updates(stream, "window_monitor")
    return sinks.latest_versions(spark, path, ["window_start"]).select(*WINDOW_COLUMNS)


def event_time_window_stats(spark: SparkSession, message_folder: str, glob: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Sliding 5-minute cost windows on the messages' own event time, late events dropped by the watermark.

    Messages without a parseable event time are left out. Files are consumed in arrival order,
    ``max_files_per_trigger`` per micro-batch; the watermark advances between batches.
    """
    raw = messages.message_files(spark, message_folder, glob, max_files_per_trigger)
    decoded = decode.decode_messages(raw).withColumn("event_time", decode.event_time())
    path = _window_updates(decoded.filter(F.col("event_time").isNotNull()), "event_windows", ts_col="event_time")
    return sinks.latest_versions(spark, path, ["window_start"]).select(*WINDOW_COLUMNS)


def stream_spike_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding windows flagged against the Silver cost baseline (3 standard errors)."""
    baseline = column_moments(TB.silver(spark, tables_dir), "cost").first()
    path = _window_updates(decode.decode_messages(topic(spark, tables_dir)), "spike_windows", with_value_count=True,
                           post=lambda stats: windows.spike_flag(stats, baseline.mean, baseline.stddev))
    return sinks.latest_versions(spark, path, ["window_start"]).select(
        "window_start", "window_end", "avg_cost", "cost_count", "record_count", "is_spike")


def stream_score_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages scored as they stream in with the saved cost model."""
    from carelake.plans.models import refresh_cost_model

    model_path = scratch_path(spark, "cost_model")
    refresh_cost_model(TB.silver(spark, tables_dir), model_path)
    model = forest.load_model(model_path)
    decoded = decode.decode_messages(topic(spark, tables_dir)).withColumnRenamed("msg_offset", "request_id")
    scored = scoring.score_cost(model, decoded).withColumnRenamed("request_id", "msg_offset")
    path = _drain_append(scored, "stream_scores")
    return spark.read.parquet(path).select("msg_offset", "predicted_cost")
