"""Lineage graph queries over the step log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import cut_lineage


def upstream_closure(log: DataFrame, max_depth: int | None = None) -> DataFrame:
    """For every dataset, every dataset upstream of it with the length of the shortest path.

    Breadth-first search expressed as joins: each round extends the newest pairs by one edge
    and keeps only pairs not seen before, so it stops after as many rounds as the longest
    shortest path (cycles included). Names are compared exactly; repeated edges count once.
    Each round is checkpointed so the plan does not grow with the depth.
    """
    edges = cut_lineage(log.select(F.col("source").alias("e_src"), F.col("target").alias("e_tgt")).distinct())
    reach = cut_lineage(edges.select(F.col("e_tgt").alias("dataset"), F.col("e_src").alias("upstream"),
                                     F.lit(1).alias("depth")))
    frontier = reach
    depth = 1
    while max_depth is None or depth < max_depth:
        depth += 1
        step = (frontier.join(edges, frontier.upstream == edges.e_tgt, "inner")
                        .select("dataset", F.col("e_src").alias("upstream"))
                        .distinct()
                        .join(reach.select("dataset", "upstream"), ["dataset", "upstream"], "left_anti")
                        .withColumn("depth", F.lit(depth)))
        frontier = cut_lineage(step)
        if frontier.isEmpty():
            break
        reach = cut_lineage(reach.unionByName(frontier))
    return reach.select("dataset", "upstream", F.col("depth").cast("int").alias("depth"))


def first_arrivals(log: DataFrame) -> DataFrame:
    """``dataset, origin, first_at``: the earliest time from which each dataset can hold each original source's data.

    An origin is a source that no step writes. Data moves along steps none of which is earlier than the one before; steps of
    equal time may follow each other in any order. Steps without an ISO time (UTC) are left out, and slashes at the end of
    a name don't count. Only the earliest arrival matters for all later steps, so each pass extends the arrivals that
    the last one found or brought forward, and keeps the earliest per pair.
    """
    named = [F.regexp_replace(c, "/+$", "").alias(c) for c in ("source", "target")]
    iso = F.regexp_extract("timestamp", r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?)(Z|\+00:00)?$", 1)
    steps = cut_lineage(log.select(*named, F.concat(iso, F.lit("Z")).try_cast("timestamp").alias("at")).dropna().distinct())
    written = steps.select(F.col("target").alias("source")).distinct()
    newest = arrived = cut_lineage(steps.join(written, "source", "left_anti").groupBy(F.col("target").alias("dataset"), F.col("source").alias("origin"))
                                   .agg(F.min("at").alias("first_at")))
    while not newest.isEmpty():
        onward = newest.join(steps, (newest["dataset"] == steps["source"]) & (steps["at"] >= newest["first_at"])) \
            .groupBy(F.col("target").alias("dataset"), "origin").agg(F.min("at").alias("first_at"))
        known = arrived.withColumnRenamed("first_at", "known")
        newest = cut_lineage(onward.join(known, ["dataset", "origin"], "left").filter("known IS NULL OR first_at < known").drop("known"))
        arrived = cut_lineage(arrived.union(newest).groupBy("dataset", "origin").agg(F.min("first_at").alias("first_at")))
    return arrived
