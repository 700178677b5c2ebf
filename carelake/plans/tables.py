"""The admissions layers as lazy frames over the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.aggregate import summarize_groups
from carelake.operators.cleanse import accepted_file, refine, stamp_ingestion
from carelake.presets import BRONZE_COLUMNS, RAW_COLUMNS


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed admission lines: raw columns plus ``source_system`` and the file's arrival ``loaded_at``."""
    return table(spark, tables_dir, "admissions")


def bronze_from_landed(landed: DataFrame) -> DataFrame:
    """Bronze rows of landed lines: files with an accepted extension only, stamped with their load clock."""
    accepted = landed.filter(accepted_file("source_file"))
    stamped = stamp_ingestion(accepted.select(*RAW_COLUMNS, "source_system", "loaded_at"),
                              F.col("source_system"), F.col("loaded_at"))
    return stamped.select(*BRONZE_COLUMNS)


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze as the ingest of every accepted landed file would store it."""
    return bronze_from_landed(landed_rows(spark, tables_dir))


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver over an empty target: one normalized row per patient, the latest one."""
    return refine(bronze(spark, tables_dir))


def run_clock(spark: SparkSession, tables_dir: str) -> Column:
    """The clock of a job over the landed tables: the arrival time of the newest landed file.

    A scalar subquery, so it stays lazy; jobs over the same landings therefore produce the same
    rows on every rerun.
    """
    return landed_rows(spark, tables_dir).agg(F.max("loaded_at")).scalar()


def gold(spark: SparkSession, tables_dir: str, clock: dt.datetime | Column | None = None) -> DataFrame:
    """Gold summary over Silver; the clock defaults to the run clock of the landed tables."""
    return summarize_groups(silver(spark, tables_dir), clock if clock is not None else run_clock(spark, tables_dir))
