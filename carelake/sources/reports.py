"""Quality-report store: one JSON record per validated layer and run, appended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import clock_literal
from carelake.presets import QUALITY_REPORT_SCHEMA

# Report times keep their microseconds, so that a run finds its own reports again.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def save_reports(reports: DataFrame, path: str) -> None:
    """Append report rows (``report_time, layer, success, metrics``) as JSON; earlier reports stay."""
    reports.select(*[f.name for f in QUALITY_REPORT_SCHEMA.fields]).coalesce(1) \
        .write.mode("append").option("timestampFormat", TIME_FORMAT).json(path)


def read_reports(spark: SparkSession, path: str, run_clock: dt.datetime | None = None) -> DataFrame:
    """Stored reports, optionally only those of the run with the given clock."""
    df = spark.read.schema(QUALITY_REPORT_SCHEMA).option("timestampFormat", TIME_FORMAT).json(path)
    return df.filter(F.col("report_time") == clock_literal(run_clock)) if run_clock is not None else df
