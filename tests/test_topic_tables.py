"""Stream jobs over a message table that is a folder of several files. Messages and admissions are made up for the tests."""

import datetime as dt
import json

import pytest

from carelake.plans import streams
from carelake.presets import RAW_ADMISSION_SCHEMA, RAW_MESSAGE_SCHEMA
from carelake.session import scratch_path

START = dt.datetime(2024, 12, 1, 12)
MESSAGES = 40


@pytest.fixture(scope="module")
def tables(spark):
    """One message per patient, all within one minute, but for two that hold no JSON."""
    folder = scratch_path(spark, "tables")
    body = lambda k: json.dumps({"patient_id": f"P{k}", "age": 30 + k, "gender": "F", "department": "ER", "cost": 100.0 + k, "diagnosis_code": "I10"}).encode()
    sent = [(k, 0, "t", None, b"{broken" if k < 2 else body(k), START + dt.timedelta(seconds=k)) for k in range(MESSAGES)]
    spark.createDataFrame(sent, RAW_MESSAGE_SCHEMA).repartition(3).write.parquet(f"{folder}/{streams.MESSAGE_TABLE}")
    stays = [(k, "a.csv", f"P{k}", "N", 20 + k % 60, "FM"[k % 2], "ER", "I10", START.date(), "120/80", 100.0 + k, 0, "s", START) for k in range(200)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_ADMISSION_SCHEMA.fields) + ", source_system string, loaded_at timestamp"
    spark.createDataFrame(stays, schema).write.parquet(f"{folder}/admissions.parquet")
    return folder


@pytest.mark.parametrize("job, rows", [
    ("stream_append_sink", MESSAGES),
    ("stream_department_baseline", MESSAGES - 2),
    ("stream_json_decode", MESSAGES),
    ("stream_quarantine", 2),
    ("stream_silver", MESSAGES - 2),
    ("stream_sliding_stats", 5),
    ("stream_score_cost", MESSAGES),
    ("stream_spike_flag", 5),
    ("stream_update_sink", 5),
    ("stream_watermark", MESSAGES),
    ("stream_window_monitor", 5),
])
def test_every_file_of_the_topic_is_read(spark, tables, job, rows):
    assert getattr(streams, job)(spark, tables).count() == rows
