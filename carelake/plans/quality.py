"""Anomaly, drift, validation and quality-report jobs over the admissions layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import aggregate, anomaly, distribution, landing
from carelake.operators import quality as Q
from carelake.operators.profiles import profile_ranges, summarize_dates
from carelake.operators.segments import change_points
from carelake.plans import tables as T
from carelake.presets import DIAGNOSIS_CODES, GENDERS, GOLD_RULES, SILVER_RULES
from carelake.session import scratch_path
from carelake.sources import files, reports


def column_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of Silver cost (NULL and NaN left out)."""
    return aggregate.column_moments(T.silver(spark, tables_dir), "cost")


def zscore_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with ``cost_zscore`` and ``cost_is_anomaly`` (beyond 3 standard deviations)."""
    return anomaly.zscore_anomalies(T.silver(spark, tables_dir), "cost")


def anomaly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of flagged cost anomalies and of Silver rows."""
    flagged = anomaly.zscore_anomalies(T.silver(spark, tables_dir), "cost")
    return flagged.agg(F.count_if("cost_is_anomaly").alias("anomalies"), F.count(F.lit(1)).alias("rows"))


def anomaly_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 worst cost anomalies (largest |z|, ties by patient_id) with their main attributes."""
    return distribution.top_anomalies(anomaly.zscore_anomalies(T.silver(spark, tables_dir), "cost"))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per admission date, in date order."""
    return aggregate.daily_counts(T.bronze(spark, tables_dir), "admission_date")


def temporal_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily admission volume against the previous seven days present (rows, not calendar days)."""
    return anomaly.temporal_drift(T.bronze(spark, tables_dir), "admission_date")


def temporal_drift_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily admission volume drift with missing calendar days counted as zero."""
    return anomaly.temporal_drift(T.bronze(spark, tables_dir), "admission_date", fill_gaps=True)


def drift_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume drift computed separately per source system."""
    return anomaly.temporal_drift(T.bronze(spark, tables_dir), "admission_date", by=["source_system"])


def volume_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which a source system's admission volume kept one level: outages, surges and lasting shifts."""
    return change_points(T.bronze(spark, tables_dir), "source_system", "admission_date")


def store_date_summaries(bronze: DataFrame, path: str) -> None:
    """Add the summaries of those load dates that have none in ``path`` yet; stored ones never change."""
    spark = bronze.sparkSession
    if files.table_exists(spark, path):
        bronze = bronze.join(spark.read.parquet(path).select("ingestion_date"), "ingestion_date", "left_anti")
    summarize_dates(bronze).write.mode("append").parquet(path)


def load_date_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, patients and cost quartiles of every month of loads and of all loads, from one stored summary per load date."""
    path = scratch_path(spark, "date_summaries")
    store_date_summaries(T.bronze(spark, tables_dir), path)
    period = F.explode(F.array(F.date_format("ingestion_date", "yyyy-MM"), F.lit("all")))
    return profile_ranges(spark.read.parquet(path).withColumn("period", period))


def freshness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source system: newest Bronze load, its age against the newest load overall, fresh within 24 h."""
    return Q.freshness(T.bronze(spark, tables_dir))


def health_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of Silver rows that break none of the six Silver rules."""
    return Q.health_score(T.silver(spark, tables_dir), SILVER_RULES)


def expect_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver patient_id and admission_date have no NULL."""
    return Q.expect_not_null(T.silver(spark, tables_dir), ["patient_id", "admission_date"])


def expect_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver age in [0, 120] and cost in [0, 1,000,000]."""
    return Q.expect_between(T.silver(spark, tables_dir), {"age": (0, 120), "cost": (0, 1_000_000)})


def expect_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver gender and diagnosis_code within their allowed values."""
    return Q.expect_in_set(T.silver(spark, tables_dir), {"gender": GENDERS, "diagnosis_code": DIAGNOSIS_CODES})


def validate_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six Silver rules, one row each, with the layer verdict."""
    return Q.suite_results(T.silver(spark, tables_dir), SILVER_RULES)


def validate_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two Gold rules, one row each, with the layer verdict."""
    return Q.suite_results(T.gold(spark, tables_dir), GOLD_RULES)


def store_layer_reports(spark: SparkSession, silver_rows: DataFrame, gold_rows: DataFrame, report_path: str,
                        clock) -> None:
    """Append one quality report for Silver and one for Gold of the same run."""
    entries = Q.report_entry(silver_rows, SILVER_RULES, "silver", clock).unionByName(
        Q.report_entry(gold_rows, GOLD_RULES, "gold", clock))
    reports.save_reports(entries, report_path)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store this run's Silver and Gold quality reports as JSON and read them back."""
    path = scratch_path(spark, "quality_reports")
    clock = T.run_clock(spark, tables_dir)
    silver = T.silver(spark, tables_dir)
    store_layer_reports(spark, silver, aggregate.summarize_groups(silver, clock), path, clock)
    return reports.read_reports(spark, path)


class QualityGateError(RuntimeError):
    """Raised by the quality gate when a rule fails and failing is requested."""


def run_quality_gate(silver_rows: DataFrame, gold_rows: DataFrame, report_path: str, clock=None,
                     fail_on_error: bool = False) -> DataFrame:
    """Validate Silver and Gold, store both reports, and raise afterwards if asked to and a rule failed.

    Each suite is one aggregate pass; its single result row yields both the rule rows and the
    stored report.
    """
    spark = silver_rows.sparkSession
    outcomes = {"silver": Q.evaluate_suite(silver_rows, SILVER_RULES), "gold": Q.evaluate_suite(gold_rows, GOLD_RULES)}
    entries = [o.report_frame(spark, layer, clock) for layer, o in outcomes.items()]
    reports.save_reports(entries[0].unionByName(entries[1]), report_path)
    table = None
    for layer, o in outcomes.items():
        part = o.results_frame(spark).withColumn("layer", F.lit(layer))
        table = part if table is None else table.unionByName(part)
    if fail_on_error and not all(o.success for o in outcomes.values()):
        failed = [f"{layer}.{c}.{k}" for layer, o in outcomes.items()
                  for (c, k, _), v in zip(o.rules, o.violations) if v > 0]
        raise QualityGateError(f"quality rules failed: {', '.join(failed)}")
    return table.select("layer", "rule_no", "column_name", "rule", "violations", "success", "layer_success")


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate Silver and Gold, store both reports; reports only (fail_on_error off)."""
    clock = T.run_clock(spark, tables_dir)
    silver = T.silver(spark, tables_dir)
    return run_quality_gate(silver, aggregate.summarize_groups(silver, clock), scratch_path(spark, "quality_reports"),
                            clock)


def summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed profile of Silver: count, mean, stddev, min and max per numeric or string column."""
    return aggregate.profile_columns(T.silver(spark, tables_dir))


def rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files the Bronze ingest refuses, with their rows, source system and arrival time."""
    return landing.rejected_files(T.landed_rows(spark, tables_dir))


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source system, days from admission to arrival of its landed rows, and the share over a week late."""
    return landing.arrival_lag(T.landed_rows(spark, tables_dir))


def resent_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze records sent again in a later file, with the first and latest file and what changed."""
    return landing.resent_records(T.bronze(spark, tables_dir))
