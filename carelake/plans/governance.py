"""Masking, redaction, publication and lineage jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import governance as G
from carelake.operators.generalize import generalize
from carelake.operators.lineage import first_arrivals, upstream_closure
from carelake.plans import tables as T
from carelake.plans.layers import SILVER_NAME
from carelake.presets import PII_REDACT_COLUMNS
from carelake.session import cut_lineage, scratch_path
from carelake.sources import files, lineage_log

MASKED_NAME = "lake://published/admissions_masked"
RESEARCH_NAME = "lake://published/admissions_research"
GENERALIZED_NAME = "lake://published/admissions_generalized"


def hash_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with ``patient_id_hash`` (unsalted SHA-256, lower-case hex)."""
    return G.hash_identifier(T.silver(spark, tables_dir), "patient_id")


def age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with ``age_range``, the five-year band of age."""
    return G.add_age_band(T.silver(spark, tables_dir))


def mask_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with the identifier hash and the age band added (raw columns kept)."""
    return G.mask_pii(T.silver(spark, tables_dir))


def redact_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with name and blood_pressure replaced by ``[REDACTED]`` (absent columns ignored)."""
    return G.redact_columns(T.silver(spark, tables_dir), PII_REDACT_COLUMNS)


def masked_copy(silver_rows: DataFrame) -> DataFrame:
    """Masked Silver: hashed id and age band, name and blood pressure redacted, raw id and age removed."""
    masked = G.redact_columns(G.mask_pii(silver_rows), ["name", "blood_pressure"])
    return masked.drop("patient_id", "age")


def publish_masked(silver_rows: DataFrame, path: str, lineage_path: str | None = None) -> DataFrame:
    """Write the masked copy of Silver and record the step; the written table read back."""
    spark = silver_rows.sparkSession
    out = masked_copy(silver_rows)
    files.overwrite_table(out, path)
    if lineage_path:
        lineage_log.record_step(spark, lineage_path, SILVER_NAME, MASKED_NAME, "masking",
                                "Hashed patient_id, banded age, redacted name and blood pressure")
    return files.read_table(spark, path, columns=out.columns)


def masked_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a masked copy of Silver to a fresh folder."""
    return publish_masked(T.silver(spark, tables_dir), scratch_path(spark, "masked"),
                          scratch_path(spark, "lineage"))


def publish_research(silver_rows: DataFrame, path: str, min_group: int = 5, lineage_path: str | None = None) -> DataFrame:
    """Write an extract of Silver without identifiers in which nobody stands out; the written table read back.

    Patients alike in age band, gender and department form a group (NULL is a value of its own).
    Groups of fewer than ``min_group`` patients are held back whole.
    """
    spark, alike = silver_rows.sparkSession, ["age_range", "gender", "department"]
    # Read twice below: once for the sizes of the groups, once for the rows.
    rows = cut_lineage(G.add_age_band(silver_rows).select(*alike, "diagnosis_code", "cost", "readmitted"))
    sizes = rows.groupBy(*[F.col(c).alias(f"of_{c}") for c in alike]).agg(F.count("*").alias("group_size"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in alike]
    out = rows.join(sizes.filter(F.col("group_size") >= min_group), same).select(*rows.columns, "group_size")
    files.overwrite_table(out, path)
    if lineage_path:
        lineage_log.record_step(spark, lineage_path, SILVER_NAME, RESEARCH_NAME, "publication",
                                f"Rows without identifiers in groups of at least {min_group}")
    return files.read_table(spark, path, columns=out.columns)


def research_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the research extract of Silver to a fresh folder."""
    return publish_research(T.silver(spark, tables_dir), scratch_path(spark, "research"),
                            lineage_path=scratch_path(spark, "lineage"))


def publish_generalized(silver_rows: DataFrame, path: str, min_group: int = 5, min_diagnoses: int = 3,
                        lineage_path: str | None = None) -> DataFrame:
    """Write all of Silver without identifiers, with age, gender and department widened to ranges; the written table read back.

    Every row is in a group of at least ``min_group`` patients with ``min_diagnoses`` different diagnoses, no wider than needed.
    """
    spark, ranges = silver_rows.sparkSession, ["age", "gender", "department"]
    own = ["diagnosis_code", "cost", "readmitted"]
    # Read twice by the grouping: for its counts and for the rows.
    rows = cut_lineage(silver_rows.select(*ranges, *own))
    out = generalize(rows, ranges, "diagnosis_code", min_group, min_diagnoses) \
        .select("group_id", *[f"{c}_{end}" for c in ranges for end in ("from", "to")], "group_size", *own)
    files.overwrite_table(out, path)
    if lineage_path:
        lineage_log.record_step(spark, lineage_path, SILVER_NAME, GENERALIZED_NAME, "publication",
                                f"Rows in groups of at least {min_group} patients and {min_diagnoses} diagnoses")
    return files.read_table(spark, path, columns=out.columns)


def generalized_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every patient of Silver in generalized form to a fresh folder."""
    return publish_generalized(T.silver(spark, tables_dir), scratch_path(spark, "generalized"),
                               lineage_path=scratch_path(spark, "lineage"))


def lineage_first_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when on each dataset can hold each original source's data: which landed files went into the Gold of a given time."""
    return first_arrivals(T.table(spark, tables_dir, "lineage_events"))


def lineage_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dataset with all its upstream datasets in the lineage log and the shortest path length."""
    return upstream_closure(T.table(spark, tables_dir, "lineage_events"))


def lineage_history(spark: SparkSession, log_path: str) -> DataFrame:
    """The stored lineage log as stored (empty when absent)."""
    return lineage_log.read_history(spark, log_path)


def lineage_record(spark: SparkSession, log_path: str, clock: dt.datetime | None = None) -> DataFrame:
    """Append the Silver-to-Gold aggregation step to a stored log and read the log back."""
    lineage_log.record_step(spark, log_path, "lake://silver/admissions", "lake://gold/admissions_summary",
                            "aggregation", "Summary by department, gender and diagnosis", clock)
    return lineage_log.read_history(spark, log_path)
