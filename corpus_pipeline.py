"""Prepare a corpus for training: language, lines, near-duplicates, repeated passages, packing.

Each stage takes (spark, docs, sf_dir) and returns what it keeps of ``docs``, with the same columns
but for the last one, which returns the packed pieces.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import language, lines, packing, repeats, simhash
from carelake.session import cut_lineage, scratch_path


def numbered(docs: DataFrame) -> DataFrame:
    """The distinct rows of ``docs`` with ``row``, a unique number in the order of doc_id; rows without one come last."""
    if len(set(docs.agg(F.count("*"), F.countDistinct("doc_id")).first())) == 1:
        return docs.withColumn("row", F.col("doc_id"))
    order = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    path = scratch_path(docs.sparkSession, "numbered")
    docs.distinct().repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` with the texts of ``texts`` (row, text) in place of its own, and their lengths, without ``row``."""
    changed = {"text": F.col("new_text")} | ({"n_chars": F.length("new_text").cast("long")} if "n_chars" in docs.columns else {})
    return docs.drop("text").join(texts.select("row", F.col("text").alias("new_text")), "row").withColumns(changed).select(docs.columns).drop("row")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language; those without text or letters go."""
    rows = numbered(docs)
    found = language.identify(rows, language.train(rows.filter(~language.held_out())), key="row")
    return rows.join(found.filter(F.col("lang_pred") != language.UNKNOWN).select("row"), "row", "left_semi").select(docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that also occur, alike, earlier; a document left without any line goes."""
    rows = numbered(docs)
    return with_text(rows, lines.drop_repeated_lines(rows, key="row").filter("trim(text) <> ''"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    rows = numbered(docs)
    found = simhash.near_duplicates(rows, shingle=3, distance=2, key="row")
    return rows.join(found.filter("row = component_id").select("row"), "row", "left_semi").select(docs.columns)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes that also occur earlier; one left without text goes.

    A character of which only some bytes were removed goes as a whole.
    """
    rows = numbered(docs)
    kept = repeats.remove_repeats(rows, key="row", characters=True).select("row", F.col("kept").cast("string").alias("text"))
    return with_text(rows, kept.filter("trim(text) <> ''"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of all documents, placed in sequences of 4096 tokens."""
    return packing.pack(cut_lineage(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))))


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("passages", distinct_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
