"""Feature preparation: category indexes, feature vectors and the repeatable train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import hash_bucket
from carelake.presets import SPLIT_SEED, TEST_PERCENT


def category_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index table of categories: per column, distinct non-NULL values by falling frequency, ties by value.

    One row per (column_name, value) with ``frequency`` and ``idx``; plus a NULL row per column
    whose ``idx`` (the number of distinct values) also serves unseen values. The counts are a
    partial aggregate; only the small table of distinct values is ranked.
    """
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))
    freq = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    known = freq.filter(F.col("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    ranked = known.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    # One row per column, also for a column that holds only NULLs or has no rows at all.
    named = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    sizes = freq.groupBy("column_name").agg(F.count("value").cast("int").alias("idx"),
                                            F.sum(F.when(F.col("value").isNull(), F.col("frequency"))).alias("frequency"))
    nulls = named.join(sizes, "column_name", "left").select(
        "column_name", F.lit(None).cast("string").alias("value"),
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"), F.coalesce("idx", F.lit(0)).alias("idx"))
    return ranked.select("column_name", "value", "frequency", "idx").unionByName(nulls)


def category_indexer(columns: Sequence[str], suffix: str = "_idx") -> StringIndexer:
    """StringIndexer by falling frequency (ties alphabetical); NULL and unseen values take the extra index."""
    return StringIndexer(inputCols=list(columns), outputCols=[f"{c}{suffix}" for c in columns],
                         handleInvalid="keep", stringOrderType="frequencyDesc")


def feature_assembler(columns: Sequence[str], output: str = "features", handle_invalid: str = "error") -> VectorAssembler:
    """Assemble numeric and indexed columns into one vector."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid=handle_invalid)


def assemble_features(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                      key: str = "patient_id") -> DataFrame:
    """``key`` and ``features`` (array<double>: numeric columns then category indexes) per row.

    Rows with a NULL numeric input are left out; categories are indexed on all rows of ``df``
    (the same order as ``category_frequencies``), NULL and unseen values taking the extra index.
    """
    usable = df.filter(F.lit(True) if not numeric else
                       F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in numeric)))
    indexer = category_indexer(categorical).fit(df)
    cols = list(numeric) + [f"{c}_idx" for c in categorical]
    vec = feature_assembler(cols).transform(indexer.transform(usable))
    return vec.select(key, vector_to_array("features").alias("features"))


def split_label(key: str, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT):
    """'test' or 'train' from a hash of (seed, key); independent of partitioning and row order."""
    return F.when(hash_bucket(key, seed, 100) < F.lit(test_percent), F.lit("test")).otherwise(F.lit("train"))


def hash_split(df: DataFrame, key: str = "patient_id", seed: int = SPLIT_SEED,
               test_percent: int = TEST_PERCENT) -> tuple[DataFrame, DataFrame]:
    """Repeatable (train, test) split of a keyed table."""
    labelled = df.withColumn("__split", split_label(key, seed, test_percent))
    return (labelled.filter(F.col("__split") == "train").drop("__split"),
            labelled.filter(F.col("__split") == "test").drop("__split"))
