"""Publication of rows in groups that are just wide enough for nobody to stand out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import cut_lineage


def _places(rows: DataFrame, columns: Sequence[str]) -> Column:
    """A row's place on each axis. Each is a struct of all columns, NULL but for its own, so that axes of any type sort by one rule (NULL first)."""
    types = dict(rows.dtypes)
    on = lambda axis: F.struct(*[(F.col(c) if c == axis else F.lit(None).cast(types[c])).alias(c) for c in columns])
    return F.array(*[on(c) for c in columns])


def _best_cuts(cells: DataFrame, min_rows: int, min_values: int) -> DataFrame:
    """For every group that can be cut in two allowed parts: the ``axis`` and the last ``value`` of the lower part, as even as possible.

    A value of the sensitive column is in the lower part if its first place is, and in the upper part if its last place is.
    """
    spread = cells.select("group", "code", "n", F.posexplode("at").alias("axis", "value"))
    mark = lambda value, n, begun, ended: F.struct(F.col(value).alias("value"), F.lit(n).cast("long").alias("n"), F.lit(begun).alias("begun"), F.lit(ended).alias("ended"))
    codes = spread.groupBy("group", "axis", "code").agg(F.min("value").alias("first"), F.max("value").alias("last")) \
        .select("group", "axis", F.inline(F.array(mark("first", 0, 1, 0), mark("last", 0, 0, 1))))
    rows = spread.select("group", "axis", "value", "n", F.lit(0).alias("begun"), F.lit(0).alias("ended"))
    marks = rows.union(codes).groupBy("group", "axis", "value").agg(*[F.sum(c).alias(c) for c in ("n", "begun", "ended")])
    whole = Window.partitionBy("group", "axis")
    lower = lambda c: F.sum(c).over(whole.orderBy("value"))
    upper = lambda c: F.sum(c).over(whole) - lower(c)
    sides = marks.select("group", "axis", "value", F.least(lower("n"), upper("n")).alias("rows"), F.least(lower("begun"), upper("ended")).alias("values"))
    best = F.max(F.struct("rows", -F.col("axis"), "axis", "value"))
    return sides.filter((F.col("rows") >= min_rows) & (F.col("values") >= min_values)).groupBy("group").agg(best.alias("cut")).select("group", "cut.axis", "cut.value")


def generalize(rows: DataFrame, columns: Sequence[str], sensitive: str, min_rows: int, min_values: int) -> DataFrame:
    """``rows`` with the group of each: ``group_id``, ``<column>_from`` and ``<column>_to`` for ``columns``, and ``group_size``.

    All rows start as one group. Each pass cuts every group that can be cut between two neighbouring values of one column so
    that both parts have ``min_rows`` rows and ``min_values`` distinct values of ``sensitive``, until none can. NULL is a
    value of its own and sorts first. Rows that break a bound as a whole give no row at all. The passes work on
    counts per combination of values, whose number depends on the columns' values and not on the rows.
    """
    rows = rows.withColumn("at", _places(rows, columns))
    counted = rows.groupBy("at", F.col(sensitive).alias("code")).agg(F.count("*").alias("n"))
    cells = cut_lineage(counted.select("*", F.lit("").alias("group"), F.lit(True).alias("open")))
    while not (cuts := cut_lineage(_best_cuts(cells.filter("open"), min_rows, min_values))).isEmpty():
        side = F.when(F.col("axis").isNull(), "").when(F.get("at", "axis") <= F.col("value"), "0").otherwise("1")
        cells = cut_lineage(cells.join(cuts, "group", "left").select("at", "code", "n", F.concat("group", side).alias("group"), F.col("axis").isNotNull().alias("open")))
    ends = [f(F.get("at", F.lit(i)))[c].alias(f"{c}_{end}") for i, c in enumerate(columns) for f, end in ((F.min, "from"), (F.max, "to"))]
    groups = cells.groupBy("group").agg(*ends, F.sum("n").alias("group_size"), F.count_distinct(F.struct("code")).alias("values")) \
        .filter((F.col("group_size") >= min_rows) & (F.col("values") >= min_values)).drop("values")
    groups = cut_lineage(groups.withColumn("group_id", F.monotonically_increasing_id()))
    return rows.join(cells.select("at", "group").distinct().join(groups, "group"), "at").drop("at", "group")
