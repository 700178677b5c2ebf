"""The whole batch run, once and incrementally."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.plans import layers, medallion
from carelake.plans import tables as TB

CUT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def test_incremental_runs_equal_one_run(spark, small_dir):
    landed = TB.landed_rows(spark, small_dir)
    before = landed.filter(F.col("loaded_at") < F.lit(CUT))
    after = landed.filter(F.col("loaded_at") >= F.lit(CUT))

    ws = medallion.Workspace.fresh(spark)
    first = medallion.run_medallion(spark, before, ws).collect()
    second = medallion.run_medallion(spark, after, ws, bronze_since=CUT).collect()
    assert [r.success for r in first if r.stage not in ("silver_validation", "gold_validation")] == [True] * 6
    assert first[0].rows + second[0].rows == TB.bronze(spark, small_dir).count()
    incremental = {repr(tuple(r)) for r in layers.read_silver(spark, ws.silver).collect()}

    once = medallion.Workspace.fresh(spark)
    medallion.run_medallion(spark, landed, once).collect()
    assert incremental == {repr(tuple(r)) for r in layers.read_silver(spark, once.silver).collect()}
    lineage = spark.read.json(ws.lineage)
    assert lineage.filter("type = 'ingestion'").count() == 2


def test_failed_stage_stops_the_run(spark, small_dir):
    broken = TB.landed_rows(spark, small_dir).drop("patient_id")
    rows = medallion.run_medallion(spark, broken, medallion.Workspace.fresh(spark)).collect()
    assert [(r.stage, r.success) for r in rows] == [("bronze", False)]


def test_fail_on_error_stops_after_silver_validation(spark, small_dir):
    ws = medallion.Workspace.fresh(spark)
    rows = medallion.run_medallion(spark, TB.landed_rows(spark, small_dir), ws, fail_on_error=True).collect()
    assert [r.stage for r in rows][-1] == "silver_validation" and rows[-1].success is False
    assert spark.read.json(ws.reports).filter("layer = 'silver'").count() == 1


def test_incremental_job_reports_added_and_total_rows(spark, small_dir):
    got = {r.stage: r for r in medallion.medallion_incremental(spark, small_dir).collect()}
    assert list(got)[-1] == "scoring" and got["scoring"].success
    bronze, silver = TB.bronze(spark, small_dir), TB.silver(spark, small_dir)
    since = bronze.filter(F.col("ingestion_timestamp") >= F.lit(CUT))
    patients = since.select(F.upper(F.trim("patient_id")).alias("p")).filter("p IS NOT NULL").distinct()
    assert (got["bronze"].rows, got["bronze"].total_rows) == (since.count(), bronze.count())
    assert (got["silver"].rows, got["silver"].total_rows) == (patients.count(), silver.count())
    assert got["gold"].rows == got["gold"].total_rows == TB.gold(spark, small_dir).count()
    assert got["anomalies"].total_rows is None
