"""Summary tables and report figures. All are hash aggregates with map-side partial aggregation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import clock_literal, is_number
from carelake.presets import GOLD_COLUMNS, GROUP_COLUMNS, KEY

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def summarize_groups(silver: DataFrame, clock: dt.datetime | Column | None = None,
                     group_by: Sequence[str] = GROUP_COLUMNS) -> DataFrame:
    """Gold: per (department, gender, diagnosis_code) patient count, mean age, billing and dates.

    ``patient_count`` counts non-NULL ids (not distinct); a NaN cost makes the billing sums NaN;
    ``report_generation_time`` is the run's clock in every row.
    """
    out = silver.groupBy(*group_by).agg(
        F.count(KEY).alias("patient_count"),
        F.avg("age").alias("avg_age"),
        F.sum("cost").alias("total_billing"),
        F.avg("cost").alias("avg_billing"),
        F.max("admission_date").alias("latest_admission"),
        F.min("admission_date").alias("earliest_admission"),
    ).withColumn("report_generation_time", clock_literal(clock))
    return out.select(*GOLD_COLUMNS) if list(group_by) == GROUP_COLUMNS else out


def column_moments(df: DataFrame, column: str) -> DataFrame:
    """One row: ``n`` values that are neither NULL nor NaN, their ``mean`` and sample ``stddev``."""
    v = F.when(is_number(column), F.col(column).cast("double"))
    return df.agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"))


def count_by_day(df: DataFrame, date_col: str = "admission_date", by: Sequence[str] = ()) -> DataFrame:
    """Rows per non-NULL day of a date or timestamp column (optionally per extra keys), unordered."""
    return (df.filter(F.col(date_col).isNotNull())
              .groupBy(*by, F.to_date(F.col(date_col)).alias(date_col))
              .agg(F.count(F.lit(1)).alias("count")))


def daily_counts(df: DataFrame, date_col: str = "admission_date", by: Sequence[str] = ()) -> DataFrame:
    """Rows per non-NULL day of a date column (optionally per extra keys), in date order."""
    return count_by_day(df, date_col, by).orderBy(*by, date_col)


def profile_columns(df: DataFrame) -> DataFrame:
    """Typed profile: one row per numeric or string column with count, mean, stddev, min and max.

    Numeric statistics leave NULL and NaN out and come back as doubles; string columns get
    ``min_text``/``max_text`` in code-point order. Date, timestamp and other columns are skipped.
    Computed in one aggregate pass and unpivoted with ``inline``.
    """
    aggs, rows = [], []
    for i, f in enumerate(df.schema.fields):
        c = f.name
        if isinstance(f.dataType, _NUMERIC):
            v = F.when(is_number(c), F.col(c).cast("double"))
            aggs += [F.count(v).alias(f"c{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                     F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
            rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"),
                                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                                 F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"),
                                 F.lit(None).cast("string").alias("min_text"),
                                 F.lit(None).cast("string").alias("max_text")))
        elif isinstance(f.dataType, T.StringType):
            aggs += [F.count(c).alias(f"c{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
            none = F.lit(None).cast("double")
            rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"),
                                 none.alias("mean"), none.alias("stddev"), none.alias("min_value"),
                                 none.alias("max_value"), F.col(f"lo{i}").alias("min_text"),
                                 F.col(f"hi{i}").alias("max_text")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def executive_kpis(gold: DataFrame) -> DataFrame:
    """Headline figures: total patients, mean of group means and weighted mean cost, revenue, departments."""
    has_avg = F.col("avg_billing").isNotNull()
    return gold.agg(
        F.sum("patient_count").alias("total_patients"),
        F.avg("avg_billing").alias("avg_treatment_cost"),
        F.try_divide(F.sum(F.when(has_avg, F.col("avg_billing") * F.col("patient_count"))),
                     F.sum(F.when(has_avg, F.col("patient_count"))).cast("double")).alias("weighted_avg_cost"),
        F.sum("total_billing").alias("total_revenue"),
        F.countDistinct("department").alias("departments"),
    )


def patients_by_department(gold: DataFrame) -> DataFrame:
    """Patient count rolled up to department (NULL department is a group)."""
    return gold.groupBy("department").agg(F.sum("patient_count").alias("patients"))


def revenue_share(gold: DataFrame) -> DataFrame:
    """Revenue per department and its share of the total; share is NULL when the total is 0 or NULL.

    The total is a scalar subquery over the small per-department result, so the plan stays lazy.
    """
    per_dept = gold.groupBy("department").agg(F.sum("total_billing").alias("revenue"))
    total = per_dept.agg(F.sum("revenue")).scalar()
    return per_dept.select("department", "revenue", F.try_divide(F.col("revenue"), total).alias("share"))
