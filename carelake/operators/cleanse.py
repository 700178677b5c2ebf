"""Bronze stamping and the Silver cleansing steps: key filter, string normalization, latest row per key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import clock_literal, file_extension, normalized_text, utc_date
from carelake.presets import ACCEPTED_EXTENSIONS, KEY, LATEST_ORDER


def stamp_ingestion(df: DataFrame, source_system: str | Column,
                    clock: dt.datetime | Column | None = None) -> DataFrame:
    """Add the Bronze audit columns ``ingestion_timestamp``, ``source_system``, ``ingestion_date``.

    ``clock`` is the load clock: a timestamp column (one arrival time per file), a fixed
    datetime, or ``None`` for now. ``ingestion_date`` is the UTC date of the load clock.
    Existing columns keep their values; a column named like an audit column is replaced.
    """
    ts = clock if isinstance(clock, Column) else clock_literal(clock)
    system = source_system if isinstance(source_system, Column) else F.lit(source_system)
    audit = {
        "ingestion_timestamp": ts.cast("timestamp"),
        "source_system": system.cast("string"),
    }
    kept = [c for c in df.columns if c not in ("ingestion_timestamp", "source_system", "ingestion_date")]
    stamped = df.select(*kept, *[v.alias(k) for k, v in audit.items()])
    return stamped.withColumn("ingestion_date", utc_date("ingestion_timestamp"))


def accepted_file(file_col: str | Column, extensions: Sequence[str] = ACCEPTED_EXTENSIONS) -> Column:
    """True when the file name ends in one of ``extensions`` (case-insensitive)."""
    return file_extension(file_col).isin([e.lower() for e in extensions])


def require_key(df: DataFrame, key: str = KEY, drop_blank: bool = False) -> DataFrame:
    """Drop rows whose key is NULL; with ``drop_blank`` also rows whose key is only spaces."""
    cond = F.col(key).isNotNull()
    if drop_blank:
        cond = cond & (F.trim(F.col(key)) != F.lit(""))
    return df.filter(cond)


def normalize_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Upper-case and trim every top-level string column (or the given ones) in one projection."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[normalized_text(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def latest_per_key(df: DataFrame, key: str | Sequence[str] = KEY,
                   order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (descending, column by column).

    Planned as a top-1 window. Spark inserts a partial group limit before the shuffle, so a
    hot key contributes at most one row per input partition to the exchange.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (df.withColumn("__rank", F.row_number().over(w))
              .filter(F.col("__rank") == 1)
              .drop("__rank"))


def refine(bronze: DataFrame, key: str = KEY, order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """The Silver cleansing chain: require the key, normalize strings, keep the latest row per key."""
    return latest_per_key(normalize_strings(require_key(bronze, key)), key, order)
