"""Dashboard figures computed on executors: KPIs, roll-ups, histograms, box plots and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import aggregate, distribution
from carelake.plans import tables as T
from carelake.session import cut_lineage


def executive_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total patients, mean treatment cost (unweighted and weighted), revenue and departments from Gold."""
    return aggregate.executive_kpis(T.gold(spark, tables_dir))


def patients_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold patient counts rolled up to department."""
    return aggregate.patients_by_department(T.gold(spark, tables_dir))


def revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per department and its share of the total."""
    return aggregate.revenue_share(T.gold(spark, tables_dir))


def grouped_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver age histogram per gender, 30 equal-width bins."""
    return distribution.grouped_histogram(T.silver(spark, tables_dir), "age", "gender", 30)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and whiskers: Silver age by gender and cost by department."""
    return distribution.box_stats(T.silver(spark, tables_dir))


def approx_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles for large data: Silver age by gender and cost by department."""
    return distribution.approx_box_stats(T.silver(spark, tables_dir))


def box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows beyond 1.5 IQR of their group for both box-plot series."""
    silver = cut_lineage(T.silver(spark, tables_dir))
    return distribution.box_outliers(silver, distribution.box_stats(silver))


def scatter_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 1,000 deterministic age/cost points per department."""
    return distribution.scatter_sample(T.silver(spark, tables_dir))
