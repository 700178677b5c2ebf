"""What quality filters do to each other: every order of five filters, per part of the corpus.

One pass of a finite-state transducer over a text's bytes measures all that the filters ask for. As the
filters don't depend on each other's outcome, each document is reduced to the letters of the filters that
it fails, and all orders are worked out from the counts of those.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.batches import add_values

#: The filters by letter: too few words, too few different words, many capitals, symbols, an earlier copy.
FILTERS = "ABCDE"

# Kinds of bytes, which are the transducer's states too: after any byte it is in the state of that byte's kind.
SPACE, OTHER, CAPITAL, SYMBOL, FOLLOWING = range(5)
KIND = np.full(256, OTHER, np.uint8)
KIND[[0x20, *range(0x09, 0x0E)]] = SPACE
KIND[ord("A"):ord("Z") + 1] = CAPITAL
KIND[list(b"#$%&*|")] = SYMBOL
KIND[0x80:0xC0] = FOLLOWING  # the later bytes of a character

# What a step from one state (row) to the next (column) puts out.
BEGINS, ENDS, CODE_POINT, IS_CAPITAL, IS_SYMBOL = 1, 2, 4, 8, 16
OUTPUT = np.zeros((5, 5), np.uint8)
OUTPUT[SPACE, SPACE + 1:] |= BEGINS
OUTPUT[SPACE + 1:, SPACE] |= ENDS
OUTPUT[:, :FOLLOWING] |= CODE_POINT
OUTPUT[:, CAPITAL] |= IS_CAPITAL
OUTPUT[:, SYMBOL] |= IS_SYMBOL


def measure_text(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, different words, code points, capitals A-Z and symbols of one text."""
    state = np.full(len(text) + 2, SPACE, np.uint8)  # a text begins and ends as if between spaces
    state[1:-1] = KIND[np.frombuffer(text, np.uint8)]
    put = OUTPUT[state[:-1], state[1:]]
    begins, ends = (np.flatnonzero(put & mark).tolist() for mark in (BEGINS, ENDS))
    # A set is a hash table that compares the bytes of words with equal hashes.
    different = len({text[a:b] for a, b in zip(begins, ends)})
    count = lambda mark: int(np.count_nonzero(put[:-1] & mark))
    return len(begins), different, count(CODE_POINT), count(IS_CAPITAL), count(IS_SYMBOL)


def measure(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` and the counts of ``measure_text`` for every row, with the digest of its text; a null text counts as empty."""
    def work(texts: pa.Array):
        texts = [t or b"" for t in texts.to_pylist()]
        return [*zip(*map(measure_text, texts)), [sha256(t).digest() for t in texts]]

    rows = docs.select(*keep, F.col(text).cast("binary").alias("__text"))
    return add_values(rows, keep, "__text", "words long, different_words long, code_points long, capitals long, symbols long, digest binary", lambda: work)


def failures(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """How many documents of each part fail which filters: part, fails, documents, good, toxic.

    ``fails`` holds the letters of the filters that a document fails, in order. Of documents with equal
    texts, all but the one with the smallest key fail E; a row without a key comes after all others, and of rows
    that are equal in the key too one counts as the first. Null parts are an empty string. ``labels`` has ``key``,
    quality and toxic; a document labelled several times is good or toxic if one of its labels says so.
    """
    rows = measure(docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text")), ["key", "part"])
    fails = F.concat(F.when(F.col("words") < 200, "A").otherwise(""),
                     F.when(100 * F.col("different_words") < 50 * F.col("words"), "B").otherwise(""),
                     F.when(100 * F.col("capitals") > 3 * F.col("code_points"), "C").otherwise(""),
                     F.when(F.col("symbols") > 0, "D").otherwise(""))
    marks = labels.groupBy(F.col(key).alias("key")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = rows.select("key", "part", fails.alias("fails"), "digest").join(marks, "key", "left").fillna(0, ["good", "toxic"])
    # Copies are counted before they meet, so a large group of them is a few rows.
    kind = ["part", "fails", "good", "toxic"]
    texts = rows.groupBy("digest", *kind).agg(F.count("*").alias("n"), F.min("key").alias("least"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("least").asc_nulls_last(), *kind))
    split = F.when(F.col("place") == 1, F.array(F.struct("fails", F.lit(1).cast("long").alias("n")), F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - 1).alias("n")))) \
        .otherwise(F.array(F.struct(F.concat("fails", F.lit("E")).alias("fails"), "n")))
    return texts.withColumn("place", place).select("part", "good", "toxic", F.explode(split).alias("x")).groupBy("part", "x.fails") \
        .agg(F.sum("x.n").alias("documents"), F.sum(F.col("good") * F.col("x.n")).alias("good"), F.sum(F.col("toxic") * F.col("x.n")).alias("toxic"))


def audit(counts: DataFrame) -> DataFrame:
    """One row per part, order of all filters and step, from the result of ``failures``.

    kept, removed, redundant (failing this step's filter, but removed earlier), unique_fails (failing only this
    filter), good_lost and toxic_lost count documents of the part; shapley is the filter's ``removed``, summed over all orders.
    """
    orders = F.array(*[F.lit("".join(o)) for o in permutations(FILTERS)])
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))) \
        .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1))) \
        .withColumn("before", F.substring("filter_order", F.lit(1), F.col("step") - 1))
    here, gone = F.contains("fails", "filter"), F.expr("translate(before, fails, '') <> before")
    total = lambda value, condition: F.sum(F.when(condition, F.col(value)).otherwise(0))
    out = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total("documents", ~here & ~gone).alias("kept"), total("documents", here & ~gone).alias("removed"),
        total("documents", here & gone).alias("redundant"), total("documents", F.col("fails") == F.col("filter")).alias("unique_fails"),
        total("good", here & ~gone).alias("good_lost"), total("toxic", here & ~gone).alias("toxic_lost"))
    return out.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audit_document_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All orders of the five filters over all documents, per language."""
    return audit(failures(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")))
