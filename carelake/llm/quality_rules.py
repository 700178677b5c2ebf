"""Text quality rules whose cutoffs are certified on labelled documents.

Each rule rejects a document when a ratio computed from its text exceeds a cutoff. A cutoff is used
in a stratum only if the labelled good documents there prove, by an exact binomial bound, that the
rule rejects at most a stated share of good documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.batches import add_values
from carelake.session import cut_lineage

#: Rule name, the ratio it looks at, and its cutoffs from the laxest to the strictest.
RULES = {
    "symbols": ("n_symbols / word_chars", [0.5 * 0.85**k for k in range(24)]),
    "repeated_words": ("n_repeat_words / n_words", [0.20 * 0.85**k for k in range(16)]),
    "repeated_lines": ("n_dup_lines / n_words", [0.10 * 0.80**k for k in range(16)]),
    "long_words": ("word_chars / n_words", [30 * 0.92**k for k in range(20)]),
}
WHITE, SYMBOLS, WINDOW = b" \t\n\r\x0b\x0c", b"#*$%&|<>", 5


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.uint64, len(words))
    n = len(ids) - WINDOW + 1
    hashed = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        hashed = (hashed ^ (ids[k:k + n] + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    order = np.argsort(hashed, kind="stable")
    same = hashed[order[1:]] == hashed[order[:-1]]
    twice = np.zeros(n + 1, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(ids) + 1, np.int64)
    starts = np.flatnonzero(twice[:n])
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return int((np.cumsum(edge)[:-1] > 0).sum())


def measure_text(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one text (null: zeros)."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip(WHITE)]
    white = len(raw) - len(raw.translate(None, WHITE))
    return (len(words), len(text or "") - white, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text", stratum: str | None = None) -> DataFrame:
    """The counts of ``measure_text`` for every row; whole texts, one output row per input row.

    With the name of a column ``stratum``, its value is kept too, so that rows which share a key or have none needn't be joined with it.
    """
    rows = docs.select(F.col(key), F.col(text).alias("__text"), *([F.col(stratum).cast("string").alias("stratum")] if stratum else []))
    return add_values(rows, [key, *(["stratum"] if stratum else [])], "__text", "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long",
                      lambda: lambda texts: list(zip(*map(measure_text, texts.to_pylist()))))


def base_failed():
    """Too short, or more than a fifth of the words repeated in windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial with n trials of probability p, summed from its exact terms."""
    if k >= n:
        return 1.0
    at = lambda i: math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                            + i * math.log(p) + (n - i) * math.log1p(-p))
    return min(1.0, math.fsum(map(at, range(k + 1))))


def certified_cutoffs(counts: list[tuple[str, str, int, int]], max_risk: float, error: float) -> list[tuple[str, str, float]]:
    """The strictest certified cutoff per stratum and rule, from counts of good documents.

    ``counts`` holds (stratum, rule, level, good documents), where level is the number of that
    rule's cutoffs that the documents exceed. A cutoff passes when so few rejections of good
    documents would have a probability of at most the corrected error if the true rate were over
    the limit. Cutoffs are tested from the laxest on and testing stops at the first that fails, so
    the sequence needs no correction of its own; error is divided among all strata and rules, and
    the allowed risk among the rules, so that the rules together stay within it.
    """
    table: dict[tuple[str, str], dict[int, int]] = {}
    for stratum, rule, level, n in counts:
        table.setdefault((stratum, rule), {})[level] = n
    found = []
    for (stratum, rule), levels in sorted(table.items()):
        total, best = sum(levels.values()), None
        for k, cutoff in enumerate(RULES[rule][1]):
            rejected = sum(n for level, n in levels.items() if level > k)
            if binomial_tail(rejected, total, max_risk / len(RULES)) > error / len(table):
                break
            best = cutoff
        if best is not None:
            found.append((stratum, rule, best))
    return found


def apply_rules(measured: DataFrame, labels: DataFrame, strata: DataFrame | None = None, key: str = "doc_id",
                max_risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Add base_failed and kept to ``measured``.

    ``labels`` has key and quality (1: good), ``strata`` has key and stratum, unless ``measured`` has that column; a null stratum counts
    as one of its own. Rows that share a key are judged each by itself. With probability 1 - ``error`` no stratum loses more than ``max_risk`` of
    its good documents to the certified rules. Strata with too few labels get no rule, and their
    documents are kept unless a base rule fails. ``measured`` is read several times: store it first.
    """
    spark = measured.sparkSession
    rows = measured if strata is None else measured.join(strata.select(key, F.col("stratum").cast("string")), key, "left")
    rows = rows.fillna({"stratum": ""}).withColumn("base_failed", base_failed())
    value = {rule: F.coalesce(F.expr(f"try_divide({a}, {b})"), F.lit(0.0)) for rule, (ratio, _) in RULES.items() for a, b in [ratio.split(" / ")]}
    level = lambda rule: sum(((value[rule] > c).cast("int") for c in RULES[rule][1]), F.lit(0))
    good = labels.filter("quality = 1").select(key).distinct()
    counts = (rows.filter(~F.col("base_failed")).join(good, key, "left_semi")
              .select("stratum", F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), level(r).alias("level")) for r in RULES])).alias("x"))
              .groupBy("stratum", "x.rule", "x.level").count())
    # At most strata x rules x cutoffs rows, whatever the number of documents.
    chosen = certified_cutoffs([tuple(r) for r in counts.collect()], max_risk, error)
    broken = F.lit(False)
    for rule in RULES:
        mine = {stratum: cutoff for stratum, r, cutoff in chosen if r == rule}
        if mine:
            cutoff = F.create_map(*[F.lit(x) for pair in mine.items() for x in pair])[F.col("stratum")]
            broken = broken | F.coalesce(value[rule] > cutoff, F.lit(False))
    return rows.withColumn("kept", ~F.col("base_failed") & ~broken)


def filter_by_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document; cutoffs certified per language."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    measured = cut_lineage(measure(docs, stratum="lang"))
    return apply_rules(measured, spark.read.parquet(f"{sf_dir}/labels.parquet")) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "stratum")
