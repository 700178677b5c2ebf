"""Bronze stamping and the Silver cleansing chain on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.operators import cleanse
from carelake.operators.upsert import merge_upsert

SCHEMA = "patient_id string, ingestion_timestamp timestamp, record_id long, source_file string, dept string"


def t(h):
    return dt.datetime(2024, 1, 1, h)


def test_key_filter_normalize_and_latest(spark):
    rows = [(" p1", t(1), 1, "a.csv", "x"), ("P1", t(2), 2, "b.csv", "y"), (None, t(3), 3, "c.csv", "z"),
            ("  ", t(4), 4, "d.csv", "w")]
    out = cleanse.refine(spark.createDataFrame(rows, SCHEMA), order=["ingestion_timestamp", "record_id", "source_file"])
    got = sorted((r.patient_id, r.ingestion_timestamp) for r in out.collect())
    assert got == [("", t(4)), ("P1", t(2))]


def test_normalize_keeps_tabs_and_inner_spaces(spark):
    df = spark.createDataFrame([("  oncology\t ", "a  b"), (None, " x ")], "d string, e string")
    got = [tuple(r) for r in cleanse.normalize_strings(df).collect()]
    assert got == [("ONCOLOGY\t", "A  B"), (None, "X")]
    assert [tuple(r) for r in cleanse.normalize_strings(cleanse.normalize_strings(df)).collect()] == got


def test_latest_tie_breaks_and_partitioning(spark):
    rows = [("K", t(1), 5, "a.csv", "old"), ("K", t(2), 1, "a.csv", "mid"), ("K", t(2), 2, "a.csv", "new"),
            ("K", t(2), 2, "B.csv", "newest")] + [(f"P{i}", t(i % 5), i, "f.csv", "v") for i in range(50)]
    df = spark.createDataFrame(rows, SCHEMA)
    a = {tuple(r) for r in cleanse.latest_per_key(df).collect()}
    b = {tuple(r) for r in cleanse.latest_per_key(df.repartition(7)).collect()}
    assert a == b
    assert ("K", t(2), 2, "a.csv", "new") in a and len(a) == 51


def test_hot_key_keeps_one_row(spark):
    hot = spark.range(20000).select(F.lit("PAT_HOT").alias("patient_id"),
                                    F.timestamp_seconds(F.col("id")).alias("ingestion_timestamp"),
                                    F.col("id").alias("record_id"), F.lit("f.csv").alias("source_file"),
                                    F.lit("d").alias("dept"))
    out = cleanse.latest_per_key(hot).collect()
    assert len(out) == 1 and out[0].record_id == 19999


def test_stamp_uses_clock_and_utc_date(spark):
    df = spark.createDataFrame([(1, "x.csv")], "record_id long, source_file string")
    clock = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone(dt.timedelta(hours=-5)))
    r = cleanse.stamp_ingestion(df, "EHR_NORTH", clock).first()
    assert r.source_system == "EHR_NORTH" and r.ingestion_date == dt.date(2024, 3, 2)


def test_merge_upsert_semantics(spark):
    s = "k string, v long"
    target = spark.createDataFrame([("A", 1), ("B", 2)], s)
    source = spark.createDataFrame([("B", None), ("C", 3)], s)
    merged = merge_upsert(target, source, "k")
    assert sorted(tuple(r) for r in merged.collect()) == [("A", 1), ("B", None), ("C", 3)]
    again = merge_upsert(merged, source, "k")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())
    assert merge_upsert(None, source, "k") is source
