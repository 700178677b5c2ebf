"""The lineage log: an append-only JSON Lines table of source -> target steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carelake.presets import LINEAGE_SCHEMA


def iso_clock(clock: dt.datetime | None = None) -> str:
    """ISO text ``yyyy-MM-ddTHH:mm:ss.ffffff`` of the run's clock (UTC)."""
    clock = clock or dt.datetime.now(dt.timezone.utc)
    if clock.tzinfo is not None:
        clock = clock.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return clock.strftime("%Y-%m-%dT%H:%M:%S.%f")


def record_steps(spark: SparkSession, log_path: str, steps: list[tuple[str, str, str, str]],
                 clock: dt.datetime | None = None) -> None:
    """Append ``(source, target, type, description)`` steps with one timestamp; earlier records stay untouched."""
    if not steps:
        return
    ts = iso_clock(clock)
    rows = [(ts, s, t, k, d) for s, t, k, d in steps]
    spark.createDataFrame(rows, LINEAGE_SCHEMA).coalesce(1).write.mode("append").json(log_path)


def record_step(spark: SparkSession, log_path: str, source: str, target: str, step_type: str,
                description: str | None, clock: dt.datetime | None = None) -> None:
    """Append one lineage step."""
    record_steps(spark, log_path, [(source, target, step_type, description)], clock)


def record_frame(df: DataFrame, log_path: str) -> None:
    """Append lineage rows already shaped like the log (used for per-file steps computed on executors)."""
    df.select(*[f.name for f in LINEAGE_SCHEMA.fields]).write.mode("append").json(log_path)


def read_history(spark: SparkSession, log_path: str) -> DataFrame:
    """Every stored record exactly as stored; an absent log gives an empty table of the five columns."""
    try:
        return spark.read.schema(LINEAGE_SCHEMA).json(log_path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], LINEAGE_SCHEMA)


__all__ = ["iso_clock", "record_step", "record_steps", "record_frame", "read_history"]
