"""Partitioned appends, overwrites, clustering layout and partition pruning."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carelake.operators.upsert import cluster_by_key
from carelake.plans import layers
from carelake.plans import tables as TB
from carelake.session import scratch_path
from carelake.sources import files


def test_append_twice_stores_twice(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "x int, ingestion_date date")
    path = scratch_path(spark, "append")
    files.append_partitioned(df, path)
    before = {f for _, _, fs in os.walk(path) for f in fs}
    files.append_partitioned(df, path)
    after = {f for _, _, fs in os.walk(path) for f in fs}
    assert before <= after
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [1, 1, 2, 2]
    assert {d for d in os.listdir(path) if d.startswith("ingestion_date=")} == {
        "ingestion_date=2024-01-01", "ingestion_date=2024-01-02"}


def test_overwrite_replaces_schema_and_keeps_null_partition(spark):
    path = scratch_path(spark, "ow")
    files.overwrite_table(spark.createDataFrame([(1,)], "a int"), path)
    gold = spark.createDataFrame([(None, 1), ("GENERAL MEDICINE", 2), ("A/B", 3)], "department string, n int")
    files.overwrite_table(gold, path, ["department"])
    back = files.read_table(spark, path, gold.schema, ["n", "department"])
    assert back.columns == ["n", "department"]
    assert sorted((r.department or "", r.n) for r in back.collect()) == [("", 1), ("A/B", 3), ("GENERAL MEDICINE", 2)]


def test_clustered_layout(spark, small_dir):
    silver = TB.silver(spark, small_dir)
    path = scratch_path(spark, "silver")
    layers.write_silver(silver, path)
    for root, _, fs in os.walk(path):
        ranges = []
        for f in fs:
            if f.endswith(".parquet"):
                ids = pq.read_table(os.path.join(root, f), columns=["patient_id"]).column(0).to_pylist()
                assert ids == sorted(ids)
                ranges.append((ids[0], ids[-1]))
        ranges.sort()
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert layers.read_silver(spark, path).count() == silver.count()


def test_incremental_read_prunes_partitions(spark, small_dir):
    path = scratch_path(spark, "bronze")
    layers.ingest_landed_rows(TB.landed_rows(spark, small_dir), path)
    recent = layers.read_bronze(spark, path, since=layers.INCREMENTAL_CUTOFF)
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingestion_date" in plan
    assert recent.filter(F.col("ingestion_timestamp") < F.lit(layers.INCREMENTAL_CUTOFF)).count() == 0


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = TB.silver(spark, small_dir).select("department")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(patient_id)]" in plan
    assert "name:" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_cluster_keeps_rows(spark):
    df = spark.createDataFrame([(f"P{i % 97}", "S" + str(i % 3)) for i in range(500)], "patient_id string, source_system string")
    assert sorted(tuple(r) for r in cluster_by_key(df).collect()) == sorted(tuple(r) for r in df.collect())


def test_latest_row_is_limited_before_the_shuffle(spark, small_dir):
    plan = TB.silver(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    partial = plan.index("WindowGroupLimit", plan.index("Exchange hashpartitioning(patient_id"))
    assert "Partial" in plan[partial:partial + 400]
