"""Bronze, Silver and Gold jobs: ingest, cleanse, upsert, cluster, summarize, and the table I/O they use."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import utc_text
from carelake.operators import cleanse
from carelake.operators.aggregate import summarize_groups
from carelake.operators.upsert import cluster_by_key as clustered, merge_upsert as upsert
from carelake.plans import tables as T
from carelake.presets import (
    ACCEPTED_EXTENSIONS, BRONZE_COLUMNS, BRONZE_SCHEMA, GOLD_COLUMNS, GOLD_SCHEMA, KEY, RAW_ADMISSION_SCHEMA,
    RAW_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA,
)
from carelake.session import scratch_path
from carelake.sources import files, lineage_log

log = logging.getLogger(__name__)

BRONZE_NAME = "lake://bronze/admissions"
SILVER_NAME = "lake://silver/admissions"
GOLD_NAME = "lake://gold/admissions_summary"
# Cutoff between the "previous" and the "current" load in the incremental jobs.
INCREMENTAL_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- Bronze

def ingest_landed_files(spark: SparkSession, landing_dir: str, manifest: DataFrame, bronze_path: str,
                        lineage_path: str | None = None,
                        extensions: Sequence[str] = ACCEPTED_EXTENSIONS,
                        rejects_path: str | None = None,
                        clock: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Land admission files into Bronze.

    ``manifest`` lists the arrived files of ``landing_dir``: ``file_name, source_system, loaded_at``
    (arrival time, the load clock). Each file is read by its case-insensitive extension (``.csv``
    with a header, ``.json`` as JSON Lines) with the declared raw schema; files with any other
    extension are rejected whole. Accepted rows are stamped with their file's arrival time and
    source system and appended to ``bronze_path`` partitioned by ``ingestion_date``; one lineage
    step per accepted file is recorded, at the run's ``clock`` or else the file's arrival time. Only the files in the manifest are read, so a load costs
    what it brings, and a listed file that is missing raises an error. Returns the appended rows and
    the rejected files: all manifest rows of refused files, also appended to the table
    ``rejects_path`` (by default beside Bronze, with the ending ``_rejected``).
    """
    accepted = cleanse.accepted_file("file_name", extensions)
    rejected = manifest.filter(~accepted)
    rejects_path = rejects_path or f"{bronze_path.rstrip('/')}_rejected"
    rejected.write.mode("append").parquet(rejects_path)
    log.info("files with an extension not in %s are listed in %s", list(extensions), rejects_path)
    # Spark's own file index holds one entry per file to read on the driver as well.
    names = [r.file_name for r in manifest.filter(accepted).select("file_name").distinct().collect()]
    rows = files.scan_listed(spark, landing_dir, names, RAW_ADMISSION_SCHEMA, {e.lower(): e.lower() for e in extensions})
    meta = manifest.filter(accepted).select(F.col("file_name").alias("_landed_file"), "source_system", "loaded_at")
    joined = rows.join(meta, on="_landed_file", how="inner")
    bronze_rows = cleanse.stamp_ingestion(joined.select(*RAW_COLUMNS, "source_system", "loaded_at"),
                                          F.col("source_system"), F.col("loaded_at")).select(*BRONZE_COLUMNS)
    files.append_partitioned(bronze_rows, bronze_path)
    if lineage_path:
        steps = meta.select(
            (F.lit(lineage_log.iso_clock(clock)) if clock else utc_text("loaded_at")).alias("timestamp"),
            F.concat(F.lit(landing_dir.rstrip("/") + "/"), "_landed_file").alias("source"),
            F.lit(BRONZE_NAME).alias("target"), F.lit("ingestion").alias("type"),
            F.concat(F.lit("Raw "), F.lower(F.regexp_extract("_landed_file", r"\.([^.]*)$", 1)),
                     F.lit(" file appended to bronze")).alias("description"))
        lineage_log.record_frame(steps, lineage_path)
    return bronze_rows, rejected


def ingest_landed_rows(landed: DataFrame, bronze_path: str) -> DataFrame:
    """Append already-scanned landed lines (with ``source_file``, ``source_system``, ``loaded_at``) to Bronze."""
    rows = T.bronze_from_landed(landed)
    files.append_partitioned(rows, bronze_path)
    return rows


def read_bronze(spark: SparkSession, bronze_path: str, since: dt.datetime | None = None) -> DataFrame:
    """Bronze read back; ``since`` keeps loads at or after that time and prunes older date folders."""
    df = files.read_table(spark, bronze_path, BRONZE_SCHEMA, BRONZE_COLUMNS)
    if since is not None:
        since_ts = F.lit(since).cast("timestamp")
        df = df.filter((F.col("ingestion_date") >= F.lit(since.astimezone(dt.timezone.utc).date()))
                       & (F.col("ingestion_timestamp") >= since_ts))
    return df


# ---------------------------------------------------------------- Silver

def write_silver(df: DataFrame, silver_path: str) -> None:
    """Write Silver partitioned by source_system with files clustered on patient_id."""
    files.overwrite_table(clustered(files.empty_marked(df, ("source_system",)), KEY, ("source_system",)), silver_path, ("source_system",), keep_layout=True)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver read back in its column order."""
    return files.read_table(spark, silver_path, SILVER_SCHEMA, SILVER_COLUMNS)


def refine_into_silver(spark: SparkSession, bronze_rows: DataFrame, silver_path: str,
                       lineage_path: str | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Cleanse Bronze rows and upsert them into Silver by patient_id, creating Silver when absent.

    The merged rows are written once, clustered on patient_id, as the table's next version.
    """
    source = cleanse.refine(bronze_rows)
    target = read_silver(spark, silver_path) if files.table_exists(spark, silver_path) else None
    write_silver(upsert(target, source, KEY), silver_path)
    if lineage_path:
        lineage_log.record_step(spark, lineage_path, BRONZE_NAME, SILVER_NAME, "transformation",
                                "Cleaned, de-duplicated and merged on patient_id", clock)
    return read_silver(spark, silver_path)


# ---------------------------------------------------------------- Gold

def refresh_gold(silver_rows: DataFrame, gold_path: str, clock: dt.datetime | Column | None = None,
                 lineage_path: str | None = None, name: str | None = None) -> DataFrame:
    """Rebuild Gold from Silver, replacing contents and schema, partitioned by department.

    With a ``name`` the catalog's table of that name becomes the new Gold once it is complete.
    """
    spark = silver_rows.sparkSession
    files.overwrite_table(summarize_groups(silver_rows, clock), gold_path, ("department",))
    if name:
        files.publish(spark, gold_path, name)
    if lineage_path:
        lineage_log.record_step(spark, lineage_path, SILVER_NAME, GOLD_NAME, "aggregation",
                                "Summary by department, gender and diagnosis",
                                clock if isinstance(clock, dt.datetime) else None)
    return files.read_table(spark, gold_path, GOLD_SCHEMA, GOLD_COLUMNS)


# ---------------------------------------------------------------- named jobs over the landed tables

def stamp_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row (any extension) with the three Bronze audit columns; loaded_at is the clock."""
    landed = T.landed_rows(spark, tables_dir)
    return cleanse.stamp_ingestion(landed.select(*RAW_COLUMNS, "source_system", "loaded_at"),
                                   F.col("source_system"), F.col("loaded_at")).select(*BRONZE_COLUMNS)


def require_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows whose patient_id is not NULL (blank ids are kept)."""
    return cleanse.require_key(T.bronze(spark, tables_dir))


def normalize_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed Bronze rows with every string column upper-cased and space-trimmed."""
    return cleanse.normalize_strings(cleanse.require_key(T.bronze(spark, tables_dir)))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each normalized patient's most recently ingested row."""
    return cleanse.latest_per_key(cleanse.normalize_strings(cleanse.require_key(T.bronze(spark, tables_dir))))


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the patients loaded from the cutoff on into Silver built from the earlier loads."""
    b = T.bronze(spark, tables_dir)
    cutoff = F.lit(INCREMENTAL_CUTOFF).cast("timestamp")
    target = cleanse.refine(b.filter(F.col("ingestion_timestamp") < cutoff))
    source = cleanse.refine(b.filter(F.col("ingestion_timestamp") >= cutoff))
    return upsert(target, source, KEY)


def partitioned_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the loads before the cutoff, then all loads, to one date-partitioned folder; read it back."""
    path = scratch_path(spark, "partitioned_append")
    stamped = stamp_ingestion(spark, tables_dir)
    files.append_partitioned(stamped.filter(F.col("ingestion_timestamp") < F.lit(INCREMENTAL_CUTOFF).cast("timestamp")), path)
    files.append_partitioned(stamped, path)
    return read_bronze(spark, path)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Bronze partitioned by ingestion_date and read the whole folder back."""
    path = scratch_path(spark, "bronze")
    ingest_landed_rows(T.landed_rows(spark, tables_dir), path)
    return read_bronze(spark, path)


def table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a folder holding Bronze by Gold (partitioned by department), schema included.

    Any reader of the folder then finds just Gold. Where readers must find a whole table at any time, use ``refresh_gold``.
    """
    path = scratch_path(spark, "overwrite")
    ingest_landed_rows(T.landed_rows(spark, tables_dir), path)
    gold = files.empty_marked(T.gold(spark, tables_dir), ("department",))
    gold.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("department").parquet(path)
    return files.read_table(spark, path, GOLD_SCHEMA, GOLD_COLUMNS)


def silver_refine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build Silver from all of Bronze into an empty target; the written table read back."""
    bronze_path, silver_path = scratch_path(spark, "bronze"), scratch_path(spark, "silver")
    ingest_landed_rows(T.landed_rows(spark, tables_dir), bronze_path)
    return refine_into_silver(spark, read_bronze(spark, bronze_path), silver_path)


def silver_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver from the loads before the cutoff, then refreshed from only the Bronze partitions since."""
    bronze_path, silver_path = scratch_path(spark, "bronze"), scratch_path(spark, "silver")
    ingest_landed_rows(T.landed_rows(spark, tables_dir), bronze_path)
    earlier = read_bronze(spark, bronze_path).filter(
        F.col("ingestion_timestamp") < F.lit(INCREMENTAL_CUTOFF).cast("timestamp"))
    refine_into_silver(spark, earlier, silver_path)
    return refine_into_silver(spark, read_bronze(spark, bronze_path, since=INCREMENTAL_CUTOFF), silver_path)


def cluster_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite a stored Silver clustered on patient_id within each source_system folder; read it back."""
    silver_path = scratch_path(spark, "silver")
    files.overwrite_table(T.silver(spark, tables_dir), silver_path, ("source_system",))
    write_silver(read_silver(spark, silver_path), silver_path)
    return read_silver(spark, silver_path)


def gold_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: patients, mean age, billing and admission dates per department, gender and diagnosis."""
    return T.gold(spark, tables_dir)


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the Gold folder from Silver, partitioned by department; read it back."""
    gold_path = scratch_path(spark, "gold")
    return refresh_gold(T.silver(spark, tables_dir), gold_path, T.run_clock(spark, tables_dir),
                        lineage_path=scratch_path(spark, "lineage"))


def bronze_unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch Bronze and stream Bronze as one table, columns matched by name (missing ones NULL)."""
    from carelake.plans import streams

    batch = T.bronze(spark, tables_dir)
    stream_rows = streams.stream_bronze_ingest(spark, tables_dir)
    out = batch.unionByName(stream_rows, allowMissingColumns=True)
    return out.select(*BRONZE_COLUMNS, "msg_offset", "timestamp")
