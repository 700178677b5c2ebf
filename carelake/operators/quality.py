"""Expectations (not-null, between, in-set), rule suites, health score and freshness.

A suite evaluates all its rules in one aggregate pass over the table and unpivots the counts
into one row per rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import clock_literal, hours_between
from carelake.presets import FRESHNESS_HOURS

Rule = tuple[str, str, object]


def violates(df: DataFrame, rule: Rule) -> Column:
    """Boolean (never NULL) that is true where a row breaks the rule.

    ``not_null``: the value is NULL. ``between``: the value lies outside inclusive bounds, a NaN
    counting as outside and a NULL being ignored. ``in_set``: the value is not in the set,
    compared exactly as stored; NULL is ignored.
    """
    column, kind, arg = rule
    c = F.col(column)
    if kind == "not_null":
        cond = c.isNull()
    elif kind == "between":
        lo, hi = arg
        cond = (c < F.lit(lo)) | (c > F.lit(hi))
        if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(c)
    elif kind == "in_set":
        cond = ~c.isin(list(arg))
    else:
        raise ValueError(f"unknown rule {kind!r}")
    return F.coalesce(cond, F.lit(False))


def suite_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row: ``rows`` checked and ``v1``..``vn`` violation counts, in one aggregate pass."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_if(violates(df, r)).alias(f"v{i}") for i, r in enumerate(rules, 1)])


def suite_results(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``rule_no, column_name, rule, violations, success, layer_success``."""
    counts = suite_counts(df, rules)
    layer_ok = F.lit(True)
    for i in range(1, len(rules) + 1):
        layer_ok = layer_ok & (F.col(f"v{i}") == 0)
    entries = [F.struct(F.lit(i).alias("rule_no"), F.lit(r[0]).alias("column_name"),
                        F.lit(r[1]).alias("rule"), F.col(f"v{i}").alias("violations"))
               for i, r in enumerate(rules, 1)]
    return (counts.select(F.inline(F.array(*entries)), layer_ok.alias("layer_success"))
                  .select("rule_no", "column_name", "rule", "violations",
                          (F.col("violations") == 0).alias("success"), "layer_success"))


def expectation(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Single-rule expectations reported per column: ``column_name, rule, violations, success``."""
    return suite_results(df, rules).select("column_name", "rule", "violations", "success")


def expect_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each column has no NULL (an empty string is not NULL)."""
    return expectation(df, [(c, "not_null", None) for c in columns])


def expect_between(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Values of each column lie within inclusive bounds; NULL ignored, NaN a violation."""
    return expectation(df, [(c, "between", b) for c, b in bounds.items()])


def expect_in_set(df: DataFrame, allowed: dict[str, Sequence[str]]) -> DataFrame:
    """Values of each column belong to an allowed set, compared exactly; NULL ignored."""
    return expectation(df, [(c, "in_set", v) for c, v in allowed.items()])


def health_score(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Share of rows that break none of the rules: ``rows, passing, health_score``."""
    broken = F.lit(False)
    for r in rules:
        broken = broken | violates(df, r)
    out = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~broken).alias("passing"))
    return out.withColumn("health_score", F.try_divide(F.col("passing").cast("double"), F.col("rows")))


def freshness(df: DataFrame, ts_col: str = "ingestion_timestamp", by: str = "source_system",
              as_of: dt.datetime | None = None, max_hours: float = FRESHNESS_HOURS) -> DataFrame:
    """Per source: newest load, its age in hours against ``as_of``, and whether it is within ``max_hours``.

    Without ``as_of`` the reference time is the newest load of the whole table (a scalar subquery).
    """
    ref = clock_literal(as_of) if as_of is not None else df.agg(F.max(ts_col)).scalar()
    newest = df.groupBy(by).agg(F.max(ts_col).alias("newest"))
    return (newest.withColumn("age_hours", hours_between(ref, F.col("newest")))
                  .withColumn("is_fresh", F.col("age_hours") <= F.lit(max_hours)))


def report_entry(df: DataFrame, rules: Sequence[Rule], layer: str,
                 clock: dt.datetime | None = None) -> DataFrame:
    """One quality-report row ``report_time, layer, success, metrics`` for a layer and run.

    ``metrics`` maps ``'rows'`` to the rows checked and ``'<column>.<rule>'`` to its violations,
    as doubles. Built by projecting the suite's one-row aggregate, so the table is scanned once.
    """
    counts = suite_counts(df, rules)
    keys = [F.lit("rows")] + [F.lit(f"{c}.{k}") for c, k, _ in rules]
    values = [F.col("rows").cast("double")] + [F.col(f"v{i}").cast("double") for i in range(1, len(rules) + 1)]
    ok = F.lit(True)
    for i in range(1, len(rules) + 1):
        ok = ok & (F.col(f"v{i}") == 0)
    return counts.select(clock_literal(clock).alias("report_time"), F.lit(layer).alias("layer"),
                         ok.alias("success"), F.map_from_arrays(F.array(*keys), F.array(*values)).alias("metrics"))


@dataclass
class SuiteOutcome:
    """Result of one suite evaluated in a single pass: rows checked and violations per rule."""

    rules: list
    rows: int
    violations: list[int]

    @property
    def success(self) -> bool:
        return all(v == 0 for v in self.violations)

    def failed_rules(self) -> int:
        return sum(v > 0 for v in self.violations)

    def results_frame(self, spark: SparkSession) -> DataFrame:
        """The rule rows as ``suite_results`` returns them."""
        data = [(i, c, k, v, v == 0, self.success) for i, ((c, k, _), v) in enumerate(zip(self.rules, self.violations), 1)]
        return spark.createDataFrame(data, "rule_no int, column_name string, rule string, violations bigint, "
                                           "success boolean, layer_success boolean")

    def report_frame(self, spark: SparkSession, layer: str, clock: dt.datetime | Column | None = None) -> DataFrame:
        """One quality-report row, as ``report_entry`` builds it."""
        metrics = {"rows": float(self.rows)}
        metrics.update({f"{c}.{k}": float(v) for (c, k, _), v in zip(self.rules, self.violations)})
        row = spark.createDataFrame([(layer, self.success, metrics)],
                                    "layer string, success boolean, metrics map<string,double>")
        return row.select(clock_literal(clock).alias("report_time"), "layer", "success", "metrics")


def evaluate_suite(df: DataFrame, rules: Sequence[Rule]) -> SuiteOutcome:
    """Run a rule suite in one aggregate pass and bring back its single result row."""
    r = suite_counts(df, rules).first()
    return SuiteOutcome(list(rules), int(r["rows"]), [int(r[f"v{i}"]) for i in range(1, len(rules) + 1)])
