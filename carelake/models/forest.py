"""Random-forest pipelines: admission cost (regression) and readmission (classification)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import is_number
from carelake.models.features import category_indexer, feature_assembler, hash_split
from carelake.presets import (
    FOREST_BINS, FOREST_DEPTH, FOREST_SEED, FOREST_TREES, KEY, READMISSION_AGE, READMISSION_COST,
)
from carelake.sources import files

COST_CATEGORIES = ["gender", "department", "diagnosis_code"]
READMISSION_CATEGORIES = ["gender", "department"]


def cost_pipeline(num_trees: int = FOREST_TREES, seed: int = FOREST_SEED) -> Pipeline:
    """Indexers + assembler + regression forest predicting ``cost`` from age, gender, department, diagnosis."""
    features = ["age"] + [f"{c}_idx" for c in COST_CATEGORIES]
    return Pipeline(stages=[
        category_indexer(COST_CATEGORIES),
        feature_assembler(features, handle_invalid="keep"),
        RandomForestRegressor(featuresCol="features", labelCol="cost", numTrees=num_trees, maxDepth=FOREST_DEPTH,
                              maxBins=FOREST_BINS, impurity="variance", seed=seed),
    ])


def readmission_pipeline(num_trees: int = FOREST_TREES, seed: int = FOREST_SEED) -> Pipeline:
    """Indexers + assembler + classification forest for ``readmitted`` from age, gender, department, cost."""
    features = ["age"] + [f"{c}_idx" for c in READMISSION_CATEGORIES] + ["cost"]
    return Pipeline(stages=[
        category_indexer(READMISSION_CATEGORIES),
        feature_assembler(features, handle_invalid="keep"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=FOREST_DEPTH,
                               maxBins=FOREST_BINS, impurity="gini", seed=seed),
    ])


def model_rows(silver: DataFrame) -> DataFrame:
    """Rows usable for the models: non-NULL age and a cost that is neither NULL nor NaN."""
    return silver.filter(F.col("age").isNotNull() & is_number("cost"))


def readmission_label(df: DataFrame) -> DataFrame:
    """Recorded ``readmitted`` where known, else 1 when age > 65 or cost > 15,000 (NaN counts as over).

    Adds ``label_source`` ('recorded' or 'rule').
    """
    rule = F.coalesce(F.col("age") > F.lit(READMISSION_AGE), F.lit(False)) | \
        F.coalesce((F.col("cost") > F.lit(READMISSION_COST)) | F.isnan("cost"), F.lit(False))
    return df.withColumns({
        "label_source": F.when(F.col("readmitted").isNotNull(), F.lit("recorded")).otherwise(F.lit("rule")),
        "readmitted": F.coalesce(F.col("readmitted"), rule.cast("int")).cast("int"),
    })


@dataclass
class Fitted:
    """A fitted pipeline with the rows it was trained and tested on, which stay cached until ``release``."""

    model: PipelineModel
    train: DataFrame
    test: DataFrame
    rows: DataFrame

    def test_predictions(self) -> DataFrame:
        return self.model.transform(self.test)

    def release(self) -> None:
        self.rows.unpersist()


def fit_cost_model(silver: DataFrame, num_trees: int = FOREST_TREES, seed: int = FOREST_SEED) -> Fitted:
    """Train the cost forest on the hash-split training rows of Silver."""
    rows = model_rows(silver).select(KEY, "age", *COST_CATEGORIES, "cost").persist()
    train, test = hash_split(rows, KEY)
    return Fitted(cost_pipeline(num_trees, seed).fit(train), train, test, rows)


def fit_readmission_model(silver: DataFrame, num_trees: int = FOREST_TREES, seed: int = FOREST_SEED) -> Fitted:
    """Label Silver and train the readmission forest on the hash-split training rows."""
    labelled = readmission_label(model_rows(silver)).withColumn("label", F.col("readmitted").cast("double"))
    rows = labelled.select(KEY, "age", *READMISSION_CATEGORIES, "cost", "readmitted", "label").persist()
    train, test = hash_split(rows, KEY)
    return Fitted(readmission_pipeline(num_trees, seed).fit(train), train, test, rows)


def positive_probability(predictions: DataFrame, column: str = "probability") -> F.Column:
    """Probability of class 1 from a classifier's probability vector."""
    return vector_to_array(predictions[column])[1]


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline as the newest version at ``path``; returns the version's own folder.

    Earlier versions stay beside it and can be loaded from their folders. Until the new one is complete, ``path`` gives the one before.
    """
    spark = SparkSession.active()
    folder = files.next_version(spark, path)
    model.save(folder)
    files.finish_version(spark, folder)
    return folder


def load_model(path: str) -> PipelineModel:
    """Load the newest complete version of a saved pipeline, or the one in a version's own folder."""
    return PipelineModel.load(files.current_folder(SparkSession.active(), path))
