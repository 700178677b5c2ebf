"""Landing-quality reports: refused files, arrival lag and records sent again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import utc_date
from carelake.operators.cleanse import accepted_file
from carelake.presets import ACCEPTED_EXTENSIONS


def rejected_files(landed: DataFrame, extensions: Sequence[str] = ACCEPTED_EXTENSIONS) -> DataFrame:
    """One row per landed file the ingest refuses (extension not accepted) with its rows and arrival."""
    refused = landed.filter(~accepted_file("source_file", extensions))
    return refused.groupBy("source_file").agg(
        F.first("source_system").alias("source_system"), F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"))


def arrival_lag(landed: DataFrame, late_days: int = 7, accuracy: int = 10_000) -> DataFrame:
    """Per source system: how many days after admission its rows arrive (UTC arrival date minus admission date).

    ``files`` and ``rows`` count what arrived, ``mean_lag_days``/``max_lag_days`` summarize the lag of
    rows with an admission date, ``p95_lag_days`` is a sketch-based percentile, ``late_rows`` arrived
    more than ``late_days`` days after admission and ``late_share`` is their share.
    """
    lag = F.datediff(utc_date("loaded_at"), F.col("admission_date"))
    with_lag = landed.withColumn("lag_days", lag)
    return with_lag.groupBy("source_system").agg(
        F.countDistinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.percentile_approx("lag_days", 0.95, accuracy).alias("p95_lag_days"),
        F.count_if(F.col("lag_days") > late_days).alias("late_rows"),
    ).withColumn("late_share", F.try_divide(F.col("late_rows").cast("double"),
                                            F.col("rows").cast("double")))


def resent_records(bronze: DataFrame, key: str = "record_id") -> DataFrame:
    """Records that arrived in more than one file: first and latest file, and what the resend changed.

    Exact repeats within one file are not resends. The latest copy is the one Silver keeps (greatest
    load time, then file name).
    """
    order_first = F.struct("ingestion_timestamp", "source_file")
    per_record = bronze.groupBy(key).agg(
        F.countDistinct("source_file").alias("files"),
        F.min_by(F.struct("source_file", "cost", "department"), order_first).alias("first"),
        F.max_by(F.struct("source_file", "cost", "department"), order_first).alias("latest"))
    resent = per_record.filter(F.col("files") > 1)
    return resent.select(
        key, "files",
        F.col("first.source_file").alias("first_file"), F.col("latest.source_file").alias("latest_file"),
        F.col("first.cost").alias("first_cost"), F.col("latest.cost").alias("latest_cost"),
        (~F.col("first.cost").eqNullSafe(F.col("latest.cost"))).alias("cost_changed"),
        (~F.col("first.department").eqNullSafe(F.col("latest.department"))).alias("department_changed"))
