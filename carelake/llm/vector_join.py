"""Exact join of vectors by cosine similarity: pivots cut the space into cells that are joined apart."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.components import components, unite
from carelake.session import cut_lineage

#: Pivots at most, vectors in one side of a block of comparisons, and rows compared at once.
PIVOTS, BLOCK, ROWS = 128, 8192, 256


def matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a column of equally long lists."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_pairs(x: np.ndarray, y: np.ndarray, least: float):
    """Places in ``x`` and in ``y`` of the pairs that reach ``least``, for some rows of ``x`` at a time.

    Single precision rules out most pairs; those within its error of ``least`` are computed again.
    """
    error = 1e-7 * (x.shape[1] + 2)
    rows, columns = x.astype(np.float32), np.ascontiguousarray(y.astype(np.float32).T)
    for k in range(0, len(x), ROWS):
        rough = (rows[k:k + ROWS] @ columns).ravel()
        at = np.flatnonzero(rough >= np.float32(least - error))
        i, j = np.divmod(at, len(y))
        near = rough[at] > least + error
        unsure = np.flatnonzero(~near)
        for u in np.array_split(unsure, 1 + len(unsure) // 100_000):
            near[u] = np.einsum("ij,ij->i", x[k + i[u]], y[j[u]]) >= least
        yield k + i[near], j[near]


def link_vectors(table: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """key, n_links, component_id and kept of every row: links join vectors of cosine >= ``least``.

    n_links counts the other rows linked directly, component_id is the smallest key reachable, and
    kept marks the row that has it. Null and zero vectors and those with null or non-finite
    components link with nothing, nor do vectors of different lengths. Equal vectors are compared
    once. A vector lives in the cell of its nearest pivot and is copied to every other cell whose
    border with its own is within reach: on unit vectors the cosine sets a distance, and the triangle
    inequality with the two pivots rules out the rest. Inside a cell, blocks of vectors that live
    there meet blocks of all vectors in it, so a task holds two blocks however large the cell is.
    """
    spark = table.sparkSession
    rows = table.select(F.col(key).alias("id"), F.col(vector).alias("v"))
    x = F.col("v")
    sound = F.coalesce((F.size(x) > 0) & F.forall(x, lambda e: F.coalesce(~F.isnan(e) & (F.abs(e) < math.inf), F.lit(False))) & F.exists(x, lambda e: e != 0), F.lit(False))
    good = cut_lineage(rows.filter(sound).groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    total = good.count()
    wanted = max(1, min(PIVOTS, total // BLOCK))
    chosen = good.orderBy(F.xxhash64("id")).select("v").limit(wanted).collect()
    by_size: dict[int, list] = {}
    for r in chosen:
        by_size.setdefault(len(r.v), []).append(r.v)
    pivots = {n: matrix(pa.array(v, pa.list_(pa.float64()))) for n, v in by_size.items()}
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-9

    def deal(batches):
        for batch in batches:
            sizes = batch.column("v").value_lengths().to_numpy()
            for n in np.unique(sizes):
                some = batch.filter(pa.array(sizes == n))
                mine = pivots.get(int(n))
                if mine is None:  # no pivot of this length: one cell
                    cell, at, home = np.zeros(len(some), int), np.arange(len(some)), np.ones(len(some), bool)
                else:
                    square = np.maximum(0, 2 - 2 * matrix(some.column("v")) @ mine.T)
                    own = square.argmin(axis=1)
                    apart = np.sqrt(np.maximum(0, 2 - 2 * mine @ mine.T))[own]
                    border = (square - square[np.arange(len(some)), own][:, None]) / np.maximum(2 * apart, 1e-12)
                    inside = (border <= reach) | (np.arange(len(mine)) == own[:, None])
                    at, cell = np.nonzero(inside)
                    home = own[at] == cell
                out = some.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([out.column("id"), out.column("copies"), out.column("v"), pa.array(np.full(len(at), n), pa.int32()),
                                                  pa.array(cell, pa.int32()), pa.array(home)], ["id", "copies", "v", "n", "cell", "home"])

    kind = good.schema["v"].dataType.simpleString()
    id_type = good.schema["id"].dataType.simpleString()
    dealt = good.mapInArrow(deal, f"id {id_type}, copies long, v {kind}, n int, cell int, home boolean")
    # At most one row per cell: how many blocks its own vectors and all its vectors make.
    sizes = dealt.groupBy("n", "cell").agg(F.sum(F.col("home").cast("long")).alias("own"), F.count("*").alias("every")) \
        .select("n", "cell", F.ceil(F.col("own") / BLOCK).alias("own"), F.ceil(F.col("every") / BLOCK).alias("every")).filter("own > 0")
    placed = dealt.join(F.broadcast(sizes), ["n", "cell"])
    spread = lambda c: F.pmod(F.xxhash64("id"), F.col(c)).cast("int")
    left = placed.filter("home").withColumn("i", spread("own")).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("every").cast("int") - 1)))
    right = placed.withColumn("j", spread("every")).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("own").cast("int") - 1)))
    sides = left.withColumn("side", F.lit(0)).unionByName(right.withColumn("side", F.lit(1))).select("n", "cell", "i", "j", "side", "id", "copies", "v")

    def compare(block: pa.Table) -> pa.Table:
        side = block["side"].to_numpy()
        x, y = (block.filter(pa.array(side == s)).combine_chunks() for s in (0, 1))
        out = {"a": [], "b": [], "links": []}
        if len(x) and len(y):
            ids = np.concatenate([x["id"].to_numpy(), y["id"].to_numpy()])
            label, copies, links = np.arange(len(ids)), y["copies"].to_numpy(), np.zeros(len(ids))
            for i, j in near_pairs(matrix(x["v"].combine_chunks()), matrix(y["v"].combine_chunks()), least):
                links += np.bincount(i, copies[j], len(ids))
                j = j + len(x)
                new = label[i] != label[j]
                label = unite(label, i[new], j[new])
            told = (links > 0) | (label != np.arange(len(ids)))
            out = {"a": ids[told], "b": ids[label[told]], "links": links[told].astype(np.int64)}
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})

    found = cut_lineage(sides.groupBy("n", "cell", "i", "j").applyInArrow(compare, "a long, b long, links long"))
    group = components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    vectors = good.join(counts, good["id"] == counts["a"], "left").join(group, good["id"] == group["node"], "left") \
        .select("v", (F.coalesce("links", "copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    return rows.withColumn("v", F.when(sound, x)).join(vectors, "v", "left") \
        .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id")) \
        .withColumn("kept", F.col(key) == F.col("component_id"))


def link_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9 or more."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
