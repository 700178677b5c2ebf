"""Landed files with odd names and headers, strict messages, and values that storage could change."""

import datetime as dt
import json
import os

import pytest

from carelake.models import features
from carelake.plans import layers, medallion
from carelake.presets import GOLD_RULES, RAW_COLUMNS, RAW_MESSAGE_SCHEMA
from carelake.session import scratch_path
from carelake.sources import files, lineage_log, reports
from carelake.streaming import decode

NOW = dt.datetime(2025, 1, 2, 3, 4, 5, 678901)


def land(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write(text)


def manifest(spark, names):
    return spark.createDataFrame([(n, "EHR", NOW) for n in names], "file_name string, source_system string, loaded_at timestamp")


def test_listed_files_only_and_every_reject(spark, tmp_path):
    reordered = ["name", "patient_id", *[c for c in RAW_COLUMNS if c not in ("name", "patient_id")]]
    row = {"record_id": "1", "patient_id": "PAT_1", "name": "Ann"}
    for name, columns in (("a b+c.csv", RAW_COLUMNS), ("turned.CSV", reordered), ("later.csv", RAW_COLUMNS)):
        land(tmp_path, name, ",".join(columns) + "\n" + ",".join(row.get(c, "") for c in columns) + "\n")
    land(tmp_path, "one.json", json.dumps({"record_id": 1, "patient_id": "PAT_1", "name": "Ann"}) + "\n")
    refused = [f"note {k}.txt" for k in range(25)]
    bronze = scratch_path(spark, "bronze")
    _, rejected = layers.ingest_landed_files(spark, str(tmp_path), manifest(spark, ["a b+c.csv", "turned.CSV", "one.json", *refused]), bronze)
    rows = layers.read_bronze(spark, bronze).collect()
    assert [(r.patient_id, r.name) for r in rows] == [("PAT_1", "Ann")] * 3
    assert {r.file_name for r in rejected.collect()} == {r.file_name for r in spark.read.parquet(f"{bronze}_rejected").collect()} == set(refused)
    layers.ingest_landed_files(spark, str(tmp_path), manifest(spark, ["later.csv"]), bronze)
    assert layers.read_bronze(spark, bronze).count() == 4
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        layers.ingest_landed_files(spark, str(tmp_path), manifest(spark, ["lost.csv"]), bronze)


def test_messages_take_only_the_declared_types(spark):
    sent = ['{"patient_id": 123, "age": 40, "gender": {"a": 1}, "cost": "12", "department": " X "}',
            '{"patient_id": "P", "age": 40.5, "cost": 12} trailing', '{"patient_id": "P", "age": "x", "cost": 12, "timestamp": null}', "", "[1]"]
    rows = [(k, 0, "t", None, bytearray(v.encode()), NOW) for k, v in enumerate(sent)]
    got = [tuple(r)[1:8] for r in sorted(decode.decode_messages(spark.createDataFrame(rows, RAW_MESSAGE_SCHEMA)).collect())]
    assert got == [(None, 40, None, " X ", None, None, None), (None,) * 7, ("P", None, None, None, 12.0, None, None), (None,) * 7, (None,) * 7]


def test_column_of_nulls_has_its_index_row(spark):
    df = spark.createDataFrame([(None, "b"), (None, "b")], "a string, b string")
    assert sorted((r.column_name, r.value or "", r.frequency, r.idx) for r in features.category_frequencies(df, ["a", "b"]).collect()) \
        == [("a", "", 2, 0), ("b", "", 0, 1), ("b", "b", 2, 0)]


def test_blank_partition_values_survive(spark):
    path = scratch_path(spark, "blank")
    files.overwrite_table(spark.createDataFrame([(1, ""), (2, None), (3, "A B")], "x int, d string"), path, ["d"])
    assert sorted((r.x, r.d) for r in files.read_table(spark, path).collect()) == [(1, ""), (2, None), (3, "A B")]


def test_reports_are_found_by_their_run_clock(spark):
    from carelake.operators import quality

    path, clock = scratch_path(spark, "reports"), NOW.replace(tzinfo=dt.timezone.utc)
    table = spark.createDataFrame([(1, 2.0)], "patient_count long, avg_billing double")
    rules = [r for r in GOLD_RULES if getattr(r, "column", None) in table.columns]
    reports.save_reports(quality.evaluate_suite(table, rules).report_frame(spark, "gold", clock), path)
    assert reports.read_reports(spark, path, clock).count() == 1


def test_run_has_one_clock_and_a_real_price(spark, small_dir, monkeypatch):
    from carelake.plans import tables

    ws, clock = medallion.Workspace.fresh(spark), NOW.replace(tzinfo=dt.timezone.utc)
    landed = tables.landed_rows(spark, small_dir)
    assert all(r.success for r in medallion.run_medallion(spark, landed, ws, clock).collect() if r.stage in ("bronze", "silver", "gold", "cost_model", "scoring"))
    assert len({r.timestamp for r in lineage_log.read_history(spark, ws.lineage).collect()}) == 1
    monkeypatch.setitem(medallion.SAMPLE_REQUEST, "age", None)  # no price can be given then
    last = medallion.run_medallion(spark, landed, medallion.Workspace.fresh(spark), clock).collect()[-1]
    assert (last.stage, last.success) == ("scoring", False)
