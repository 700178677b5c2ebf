"""What each feature adds to a forest's prediction."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.models.forest import COST_CATEGORIES
from carelake.models.scoring import prepare_requests
from carelake.session import cut_lineage
from carelake.sources import files


def saved_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """One row per tree and node of the forest in a saved pipeline: tree, id, value, left, right and split (NULL in leaves)."""
    saved = spark.read.parquet(f"{files.current_folder(spark, model_path)}/stages/*RandomForest*/data")
    return saved.select(F.col("treeID").alias("tree"), "nodeData.id", F.col("nodeData.prediction").alias("value"),
                        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"), "nodeData.split")


def _branches(nodes: DataFrame) -> DataFrame:
    """One row per inner node: its feature, its rule and, for both children, their id and change of value."""
    child = lambda side: nodes.select("tree", F.col("id").alias(side), F.col("value").alias(f"{side}_value"))
    return nodes.filter("left >= 0").join(child("left"), ["tree", "left"]).join(child("right"), ["tree", "right"]).select(
        "tree", "id", F.col("split.featureIndex").alias("feature"), F.col("split.leftCategoriesOrThreshold").alias("rule"),
        (F.col("split.numCategories") >= 0).alias("by_category"),
        *[F.struct(F.col(s).alias("id"), (F.col(f"{s}_value") - F.col("value")).alias("change")).alias(s) for s in ("left", "right")])


def explain_cost(model: PipelineModel, nodes: DataFrame, requests: DataFrame, key: str = "request_id") -> DataFrame:
    """``key``, base_cost, a part per feature and predicted_cost: base and parts add up to the prediction.

    On the way from a tree's root to a leaf, each change of the mean cost from one node to the next is credited to the feature
    that the node splits on; trees are averaged. Each distinct combination of features walks the trees once, all trees
    side by side, one level per join with the nodes, a table that only the forest's settings bound. A NULL age gives NULLs.
    """
    known = F.col("age").isNotNull()
    scored = model.transform(prepare_requests(requests.select(key, "age", *COST_CATEGORIES))).select(
        key, F.when(known, vector_to_array("features")).alias("x"), F.when(known, F.round("prediction", 2)).alias("predicted_cost"))
    forest = model.stages[-1]
    names = [f"{c.removesuffix('_code')}_part" for c in ("age", *COST_CATEGORIES)]
    branches = F.broadcast(cut_lineage(_branches(nodes)))
    walk = scored.select("x").dropna().distinct().select(
        "x", F.explode(F.sequence(F.lit(0), F.lit(forest.getNumTrees - 1))).alias("tree"), F.lit(0).alias("id"), *[F.lit(0.0).alias(n) for n in names])
    for _ in range(forest.getOrDefault("maxDepth")):
        value = F.get("x", "feature")
        to_left = F.when(F.col("by_category"), F.array_contains("rule", value)).otherwise(value <= F.get("rule", F.lit(0)))
        parts = [F.when(F.col("feature") == i, F.col(n) + F.col("to.change")).otherwise(F.col(n)).alias(n) for i, n in enumerate(names)]
        walk = walk.join(branches, ["tree", "id"], "left").withColumn("to", F.when(to_left, F.col("left")).otherwise(F.col("right"))) \
            .select("x", "tree", F.coalesce("to.id", "id").alias("id"), *parts)
    base = nodes.filter("id = 0").agg(F.avg("value")).first()[0]
    credits = walk.groupBy("x").agg(*[F.avg(n).alias(n) for n in names]).withColumn("base_cost", F.lit(base))
    return scored.join(credits, "x", "left").select(key, "base_cost", *names, "predicted_cost")
