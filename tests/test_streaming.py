"""Decoding, watermarks, sliding windows and restartable sinks."""

import datetime as dt
import json

from pyspark.sql import functions as F
from carelake.presets import RAW_MESSAGE_SCHEMA
from carelake.session import scratch_path
from carelake.sources import messages
from carelake.streaming import decode, sinks


def message(offset, ts, payload):
    body = payload if isinstance(payload, (bytes, type(None))) else json.dumps(payload).encode()
    return (offset, 0, "admissions-ingest", None, body, ts)


def write_batches(spark, batches, folder=None):
    """One Parquet file per batch, written in order, so a file stream reads them as successive batches."""
    folder = folder or scratch_path(spark, "topic")
    for rows in batches:
        spark.createDataFrame(rows, RAW_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_decode_bad_and_mistyped(spark):
    t = dt.datetime(2024, 12, 1, 12)
    rows = [message(1, t, {"patient_id": "P1", "age": "x", "cost": 5, "gender": " f "}),
            message(2, t, b'{"patient_id": "P2", "age": 3'), message(3, t, b""),
            message(4, t, {"patient_id": "P4", "age": 40, "extra": 1, "timestamp": "2024-12-01 11:59:58"})]
    out = {r.msg_offset: r for r in decode.decode_messages(spark.createDataFrame(rows, RAW_MESSAGE_SCHEMA)).collect()}
    assert out[1].patient_id == "P1" and out[1].age is None and out[1].cost == 5.0 and out[1].gender == " f "
    assert all(v is None for k, v in out[2].asDict().items() if k not in ("msg_offset", "ingestion_timestamp"))
    assert out[3].patient_id is None and out[4].age == 40 and out[4].ingestion_timestamp == t


def test_append_sink_restart_adds_no_duplicates(spark):
    base = dt.datetime(2024, 12, 1, 12)
    batches = [[message(i * 5 + j, base, {"cost": 1.0}) for j in range(5)] for i in range(3)]
    folder = write_batches(spark, batches[:1])
    out, cp = scratch_path(spark, "a"), scratch_path(spark, "a-cp")

    def run():
        stream = decode.decode_messages(messages.message_files(spark, folder, max_files_per_trigger=1))
        sinks.run_to_end(sinks.start_append(stream, out, cp))

    run()
    assert spark.read.parquet(out).count() == 5
    write_batches(spark, batches[1:], folder)
    run()
    run()
    offsets = [r.msg_offset for r in spark.read.parquet(out).collect()]
    assert sorted(offsets) == list(range(15))


def test_event_time_formats(spark):
    df = spark.createDataFrame([("2024-12-01 10:00:00",), ("2024-12-01T10:00:00Z",), ("",), (None,), ("junk",)], "timestamp string")
    got = [r.t for r in df.select(decode.event_time().alias("t")).collect()]
    assert got[0] == got[1] == dt.datetime(2024, 12, 1, 10) and got[2:] == [None, None, None]


def test_event_time_windows_drop_events_behind_watermark(spark):
    from carelake.plans.streams import event_time_window_stats

    arrival = dt.datetime(2024, 12, 2, 0, 0)

    def ev(offset, event, cost):
        return message(offset, arrival + dt.timedelta(seconds=offset), {"cost": cost, "timestamp": event})

    first = [ev(1, "2024-12-01 12:00:00", 10.0), ev(2, "2024-12-01 12:20:00", 20.0)]
    second = [ev(3, "2024-12-01T12:15:00Z", 30.0)]
    # Third batch: an event 80 minutes behind the newest, behind the watermark (12:10), so dropped.
    third = [ev(4, "2024-12-01 11:00:00", 99.0), ev(5, "", 1.0)]
    folder = write_batches(spark, [first, second, third])
    out = event_time_window_stats(spark, folder, max_files_per_trigger=1).collect()
    starts = {r.window_start for r in out}
    assert dt.datetime(2024, 12, 1, 10, 56) not in starts and dt.datetime(2024, 12, 1, 11, 0) not in starts
    at_1215 = [r for r in out if r.window_start == dt.datetime(2024, 12, 1, 12, 15)][0]
    assert at_1215.record_count == 1 and at_1215.avg_cost == 30.0
    assert sum(r.record_count for r in out) == 3 * 5


def test_only_whole_json_values_are_read(spark):
    # Made-up message texts, some cut short or followed by something else.
    texts = ['{"age":1}', '{"age":1} x', '{"age":1}}', '{"age":1},2', '{"age":1}] x', '{"age":1}}] x', "", "  ", "1", '"a', "[1", "[1]", ' {"age":3} ',
             '{"age":1},', "1,2] x", '{"age":', "}{", ",", "1.", "1 2", '{"age":2}\n']
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "msg_offset long, msg_value binary").withColumn("broker_ts", F.current_timestamp())
    got = {r.msg_offset: r.age for r in decode.decode_messages(rows).collect()}
    for i, text in enumerate(texts):
        try:
            value = json.loads(text)
        except ValueError:
            value = None
        assert got[i] == (value["age"] if isinstance(value, dict) else None), text
