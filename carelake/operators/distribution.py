"""Distribution views for the dashboard: histograms, box plots, outliers, scatter samples, top anomalies.

Everything is computed on executors; the dashboard only receives the small results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import is_number
from carelake.session import cut_lineage

QUARTILES = (0.25, 0.5, 0.75)
BOX_SERIES = (("age_by_gender", "gender", "age"), ("cost_by_department", "department", "cost"))


def grouped_histogram(df: DataFrame, value: str, group: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of ``value`` per ``group`` over the global [min, max] of the value.

    Bin ``b`` (1..bins) covers ``[lo + (b-1)w, lo + bw)`` with ``w = (hi - lo) / bins``; the
    maximum falls in the last bin and a constant column puts everything in bin 1. The bin is
    computed as ``floor((x - lo) * bins / (hi - lo))`` so exact boundaries land exactly.
    """
    present = df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    bounds = present.agg(F.min(value).cast("double").alias("lo"), F.max(value).cast("double").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    x = F.col(value).cast("double")
    b = F.when(hi > lo, F.least(F.floor((x - lo) * F.lit(bins) / (hi - lo)) + 1, F.lit(bins))).otherwise(F.lit(1))
    w = (hi - lo) / F.lit(bins)
    counted = present.groupBy(group, b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return counted.select(group, "bin", (lo + (F.col("bin") - 1) * w).alias("bin_start"),
                          (lo + F.col("bin") * w).alias("bin_end"), "count")


def stack_series(df: DataFrame, series: Sequence[tuple[str, str, str]] = BOX_SERIES,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot several (name, group column, value column) series into ``series, grp, value`` rows.

    NaN values become NULL; group values are cast to text.
    """
    entries = []
    for name, group, value in series:
        v = F.col(value).cast("double")
        entries.append(F.struct(F.lit(name).alias("series"), F.col(group).cast("string").alias("grp"),
                                F.when(~F.isnan(v), v).alias("value"), *[F.col(k).alias(k) for k in keep]))
    return df.select(F.inline(F.array(*entries)))


def _join_groups(left: DataFrame, right: DataFrame, how: str, extra: Sequence[str] = ()) -> DataFrame:
    """Join on (series, grp, *extra) with NULL group values matching each other; keeps the left keys."""
    keys = ["series", "grp", *extra]
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def _value_counts(stacked: DataFrame) -> DataFrame:
    return stacked.groupBy("series", "grp", "value").agg(F.count(F.lit(1)).alias("cnt"))


def _ranked_slices(counts: DataFrame) -> DataFrame:
    """Give each distinct (series, grp, value) its rank interval ``[lo_rank, hi_rank)`` within its group.

    The counts are range-partitioned on (series, grp, value), so a hot group is spread over many
    contiguous slices instead of one task. Per-slice totals (one row per slice and group) give
    each slice its starting offset; ranks inside a slice are running sums over that bounded
    slice only.
    """
    sliced = (counts.filter(F.col("value").isNotNull())
                    .repartitionByRange("series", "grp", "value")
                    .withColumn("slice", F.spark_partition_id()))
    totals = sliced.groupBy("slice", "series", "grp").agg(F.sum("cnt").alias("slice_rows"))
    by_group = Window.partitionBy("series", "grp").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("slice_rows").over(by_group), F.lit(0))).drop("slice_rows")
    within = Window.partitionBy("slice", "series", "grp").orderBy("value") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = _join_groups(sliced, offsets, "inner", ["slice"])
    ranked = ranked.withColumn("hi_rank", F.col("offset") + F.sum("cnt").over(within))
    return ranked.withColumn("lo_rank", F.col("hi_rank") - F.col("cnt"))


def box_stats(df: DataFrame, series: Sequence[tuple[str, str, str]] = BOX_SERIES) -> DataFrame:
    """Exact quartiles (linear interpolation at ``p(n-1)``), IQR and whiskers per (series, group).

    Values are counted per distinct value (a partial aggregate) and that table is checkpointed,
    since ranking, group sizes and whiskers all read it. It is ranked with the distributed order
    statistic of ``_ranked_slices``, and only the few rows holding a needed rank are gathered per
    group. Whiskers are conditional min/max aggregates against the group's fences. Groups whose
    values are all NULL or NaN appear with ``n = 0`` and NULL statistics.
    """
    counts = cut_lineage(_value_counts(stack_series(df, series)))
    sizes = counts.groupBy("series", "grp").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("cnt")).otherwise(0)).alias("n"))
    ranked = _join_groups(_ranked_slices(counts), sizes, "inner")
    picks, aggs = [], []
    for name, p in zip(("q1", "median", "q3"), QUARTILES):
        pos = F.lit(p) * (F.col("n") - 1)
        k_lo = F.floor(pos)
        k_hi = F.least(k_lo + 1, F.col("n") - 1)
        hit_lo = (F.col("lo_rank") <= k_lo) & (k_lo < F.col("hi_rank"))
        hit_hi = (F.col("lo_rank") <= k_hi) & (k_hi < F.col("hi_rank"))
        picks += [hit_lo, hit_hi]
        aggs += [F.max(F.when(hit_lo, F.col("value"))).alias(f"{name}_lo"),
                 F.max(F.when(hit_hi, F.col("value"))).alias(f"{name}_hi"),
                 F.first(pos - k_lo).alias(f"{name}_frac")]
    needed = ranked.filter(F.greatest(*picks))
    quartiles = needed.groupBy("series", "grp").agg(*aggs)
    for name in ("q1", "median", "q3"):
        lo, hi, frac = F.col(f"{name}_lo"), F.col(f"{name}_hi"), F.col(f"{name}_frac")
        quartiles = quartiles.withColumn(name, lo + frac * (hi - lo))
    stats = _join_groups(sizes, quartiles.select("series", "grp", "q1", "median", "q3"), "left")
    fences = stats.select("series", "grp", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("low_fence"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("high_fence"))
    whiskers = (_join_groups(counts.filter(F.col("value").isNotNull()), fences, "inner")
                .groupBy("series", "grp")
                .agg(F.min(F.when(F.col("value") >= F.col("low_fence"), F.col("value"))).alias("lower_whisker"),
                     F.max(F.when(F.col("value") <= F.col("high_fence"), F.col("value"))).alias("upper_whisker")))
    return (_join_groups(stats, whiskers, "left")
                 .select("series", "grp", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker"))


def approx_box_stats(df: DataFrame, series: Sequence[tuple[str, str, str]] = BOX_SERIES,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per (series, group) with mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches, so a hot
    group costs no more memory than a small one. The rank error is at most ``n / accuracy``.
    """
    stacked = stack_series(df, series)
    q = F.percentile_approx("value", list(QUARTILES), accuracy)
    return (stacked.groupBy("series", "grp")
                   .agg(F.count("value").alias("n"), q.alias("q"))
                   .select("series", "grp", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                           F.col("q")[2].alias("q3")))


def box_outliers(df: DataFrame, stats: DataFrame, key: str = "patient_id",
                 series: Sequence[tuple[str, str, str]] = BOX_SERIES) -> DataFrame:
    """Rows beyond 1.5 IQR of their group, per series; NULL and NaN values are never outliers.

    ``stats`` has one row per (series, group), so the join side is small; adaptive execution
    broadcasts it after measuring it. Group keys match NULL-safely.
    """
    rows = stack_series(df, series, keep=[key]).filter(F.col("value").isNotNull())
    s = stats.select(F.col("series").alias("s_series"), F.col("grp").alias("s_grp"), "q1", "q3")
    joined = rows.join(s, (rows.series == s.s_series) & rows.grp.eqNullSafe(s.s_grp), "inner")
    iqr = F.col("q3") - F.col("q1")
    out = joined.filter((F.col("value") < F.col("q1") - 1.5 * iqr) | (F.col("value") > F.col("q3") + 1.5 * iqr))
    return out.select("series", key, "grp", "value", "q1", "q3")


def scatter_sample(df: DataFrame, group: str = "department", key: str = "patient_id", per_group: int = 1000,
                   columns: Sequence[str] = ("department", "patient_id", "diagnosis_code", "age", "cost")) -> DataFrame:
    """At most ``per_group`` rows per group with non-NULL age and numeric cost: smallest MD5 of the key.

    A deterministic sample that does not depend on partitioning. Planned as a top-k window, which
    Spark limits per partition before the shuffle, so a hot group sends at most k rows per task.
    """
    usable = df.filter(F.col("age").isNotNull() & is_number("cost"))
    w = Window.partitionBy(group).orderBy(F.md5(F.col(key).cast("string")))
    return (usable.withColumn("__rank", F.row_number().over(w))
                  .filter(F.col("__rank") <= per_group)
                  .select(*columns))


def top_anomalies(flagged: DataFrame, column: str = "cost", key: str = "patient_id", limit: int = 100,
                  columns: Sequence[str] = ("patient_id", "department", "diagnosis_code", "age", "cost")) -> DataFrame:
    """The ``limit`` flagged rows with the largest absolute z-score, ties by key (a top-k, not a sort)."""
    z, flag = f"{column}_zscore", f"{column}_is_anomaly"
    return (flagged.filter(F.col(flag))
                   .orderBy(F.abs(F.col(z)).desc(), F.col(key).asc())
                   .limit(limit)
                   .select(*columns, z))
