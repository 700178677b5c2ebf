"""Category indexes, hash split, forests, metrics and scoring."""

import math
import random

from pyspark.sql import functions as F

from carelake.models import features, forest


def test_index_order_and_extra_index(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "g string")
    got = {(r.value, r.idx, r.frequency) for r in features.category_frequencies(df, ["g"]).collect()}
    assert got == {("c", 0, 2), ("a", 1, 1), ("b", 2, 1), (None, 3, 1)}


def test_indexer_agrees_with_index_table(spark):
    df = spark.createDataFrame([(v,) for v in "bacccdd"] + [(None,)], "g string")
    model = features.category_indexer(["g"]).fit(df)
    table = {r.value: r.idx for r in features.category_frequencies(df, ["g"]).collect()}
    scored = model.transform(spark.createDataFrame([(v,) for v in ["a", "b", "c", "d", None, "zz"]], "g string"))
    got = {r.g: int(r.g_idx) for r in scored.collect()}
    assert got == {"a": table["a"], "b": table["b"], "c": table["c"], "d": table["d"], None: table[None],
                   "zz": table[None]}


def test_hash_split_known_value_and_stability(spark):
    df = spark.createDataFrame([("7",)], "k string")
    assert df.select(F.conv(F.substring(F.md5(F.lit("42:7")), 1, 8), 16, 10).cast("long")).first()[0] == 1409445407
    ids = spark.range(2000).select(F.concat(F.lit("PAT_"), F.col("id").cast("string")).alias("patient_id"))
    a = {tuple(r) for r in ids.select("patient_id", features.split_label("patient_id").alias("s")).collect()}
    b = {tuple(r) for r in ids.repartition(5).select("patient_id", features.split_label("patient_id").alias("s")).collect()}
    assert a == b
    share = sum(s == "test" for _, s in a) / len(a)
    assert 0.15 < share < 0.25


def test_readmission_label_rule(spark):
    df = spark.createDataFrame([(65, 15000.0, None), (66, 1.0, None), (None, 15001.0, None), (None, 1.0, None),
                                (10, float("nan"), None), (90, 90000.0, 0)], "age int, cost double, readmitted int")
    got = [(r.readmitted, r.label_source) for r in forest.readmission_label(df).collect()]
    assert got == [(0, "rule"), (1, "rule"), (1, "rule"), (0, "rule"), (1, "rule"), (0, "recorded")]
