"""A running baseline per group: each message is held against all that its group sent before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.presets import ZSCORE_THRESHOLD

#: Rows are summed in slices of about so many, so that a busy group is spread over tasks.
SLICE = 100_000
STATE = "group string, origin decimal(16,6), n long, total decimal(38,6), squares decimal(38,12)"


def against_baseline(batch: DataFrame, state: DataFrame, group: str, value: str, order: str, threshold: float = ZSCORE_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """The rows of ``batch`` with the baseline of all earlier rows of their group, and the state after them.

    ``state`` (see STATE) holds count, sum and sum of squares per group. They are exact decimals, taken from the group's
    first value, so the result doesn't depend on how the rows are cut into batches. Adds baseline_count, baseline_mean, baseline_std and is_spike:
    more than ``threshold`` standard deviations off.
    """
    low, high, many = batch.agg(F.min(order), F.max(order), F.count("*")).first()
    width = max(1, (high - low + 1) * SLICE // many) if many else 1
    rows = batch.withColumn("slice", F.expr(f"`{order}` div {width}")).withColumn("exact", F.col(value).cast("decimal(16,6)"))
    first = rows.groupBy(F.col(group).alias("group")).agg(F.min_by("exact", order).alias("first"))
    origins = first.join(state, "group", "full").select("group", F.coalesce("origin", "first").alias("origin"), F.coalesce("n", F.lit(0)).alias("n0"),
                                                        *[F.coalesce(c, F.lit(0)).alias(f"{c}0") for c in ("total", "squares")])
    rows = rows.join(origins.select(F.col("group").alias(group), "origin"), group).withColumn("off", (F.col("exact") - F.col("origin")).cast("decimal(16,6)"))
    slices = rows.groupBy(group, "slice").agg(F.count("*").alias("n"), F.sum("off").alias("total"), F.sum(F.col("off") * F.col("off")).alias("squares"))
    earlier = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select(group, "slice", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}1") for c in ("n", "total", "squares")])
    inside = Window.partitionBy(group, "slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = rows.withColumns({"n2": F.count("*").over(inside), "total2": F.coalesce(F.sum("off").over(inside), F.lit(0)),
                            "squares2": F.coalesce(F.sum(F.col("off") * F.col("off")).over(inside), F.lit(0))}) \
        .join(before, [group, "slice"]).join(origins.drop("origin").withColumnRenamed("group", group), group)
    n = F.col("n0") + F.col("n1") + F.col("n2")
    total, squares = [sum((F.col(f"{c}{k}").cast("double") for k in (1, 2)), F.col(f"{c}0").cast("double")) for c in ("total", "squares")]
    mean = F.when(n > 0, F.col("origin").cast("double") + total / n)
    spread = F.when(n > 1, F.sqrt(F.greatest(F.lit(0.0), (squares - total * total / n) / (n - 1))))
    out = out.select(*batch.columns, n.alias("baseline_count"), mean.alias("baseline_mean"), spread.alias("baseline_std"))
    spike = (F.abs(F.col(value) - F.col("baseline_mean")) > threshold * F.col("baseline_std")) & (F.col("baseline_std") > 0)
    added = slices.groupBy(F.col(group).alias("group")).agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    after = origins.join(added, "group", "left").select("group", "origin", (F.col("n0") + F.coalesce("n", F.lit(0))).alias("n"), *[
        (F.col(f"{c}0") + F.coalesce(c, F.lit(0))).cast(kind).alias(c) for c, kind in (("total", "decimal(38,6)"), ("squares", "decimal(38,12)"))])
    return out.withColumn("is_spike", F.coalesce(spike, F.lit(False))), after


def start_baseline(stream: DataFrame, path: str, state_path: str, checkpoint: str, group: str, value: str, order: str):
    """Hold a stream against its running baselines, which are stored after each micro-batch; rerunning goes on from the checkpoint.

    Rows and state of a micro-batch have a folder of their own that is written again if the batch is, so a replay
    after a failure starts from the state before it and changes nothing.
    """
    def write(batch: DataFrame, number: int) -> None:
        spark: SparkSession = batch.sparkSession
        state = spark.read.schema(STATE).parquet(f"{state_path}/after={number - 1}") if number else spark.createDataFrame([], STATE)
        rows, after = against_baseline(batch, state, group, value, order)
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={number}")
        after.write.mode("overwrite").parquet(f"{state_path}/after={number}")

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
