"""Short codes for vectors: each part of a vector becomes the number of the nearest entry of its codebook.

Components are turned into integers first, so codebooks and errors are exact and don't depend on the order
of rows. The nearest entry is found with fixed pivots: a part's distance to each pivot is computed once, and in every
round the distances from the pivots to the entries bound how near each entry can be. Entries are tried from the
smallest bound on until no bound is below the best distance found.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.batches import slices
from carelake.session import scratch_path

#: Parts of a vector, entries of a codebook, rounds that move the entries, and pivots per codebook.
PARTS, ENTRIES, ROUNDS, PIVOTS = 16, 64, 2, 4
#: A component becomes floor(SCALE * x). Beyond LARGEST, squared distances could leave 64 bits.
SCALE, LARGEST = 256, 1 << 27
#: Bytes of vectors in work at once.
SLICE = 1 << 20


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``x`` to every row of ``y``."""
    return np.sqrt(((x[:, None] - y[None]).astype(np.float64) ** 2).sum(axis=2))


def choose_pivots(book: np.ndarray, many: int = PIVOTS) -> np.ndarray:
    """Entries that lie far from each other: each new one is the farthest from those before it."""
    chosen = [0]
    while len(chosen) < min(many, len(book)):
        chosen.append(int(distances(book, book[chosen]).min(axis=1).argmax()))
    return book[chosen]


def nearest(x: np.ndarray, to_pivots: np.ndarray, book: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row of ``x`` its nearest entry of ``book``, of equals the first, and the squared distance.

    By the triangle inequality an entry is no nearer than the difference between its own distance to a pivot
    and the row's.
    """
    entry_to_pivot = distances(book, pivots)
    bound = np.zeros((len(x), len(book)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - entry_to_pivot[:, p]), out=bound)
    bound -= 1e-6 * (1 + to_pivots.max(initial=0) + entry_to_pivot.max())  # more than rounding to single precision can add
    order = np.argsort(bound, axis=1)
    best, entry = np.full(len(x), np.iinfo(np.int64).max), np.zeros(len(x), np.int64)
    rows = np.arange(len(x))
    for k in range(len(book)):
        rows = rows[bound[rows, order[rows, k]] <= np.sqrt(best[rows])]
        if not len(rows):
            break
        tried = order[rows, k]
        found = ((x[rows] - book[tried]) ** 2).sum(axis=1)
        better = (found < best[rows]) | (found == best[rows]) & (tried < entry[rows])
        best[rows[better]], entry[rows[better]] = found[better], tried[better]
    return entry, best


def whole_numbers(table: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """id, label and v, the components as integers, of the rows whose vector has only finite components in range."""
    x = F.col(vector)
    whole = F.transform(x, lambda e: F.floor(SCALE * e.cast("double")).cast("int"))
    sound = F.forall(x, lambda e: F.coalesce(F.abs(e) < LARGEST / SCALE, F.lit(False)) & ~F.isnan(e))
    return table.filter(F.coalesce((F.size(x) > 0) & sound, F.lit(False))).select(F.col(key).alias("id"), F.col(label).alias("label"), whole.alias("v"))


def as_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), PARTS, width)


def compress(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """key, code, error, label_error and codebooks_sha256 of every row with a sound vector.

    Rows are left out if the vector is null or empty, has null or non-finite components or some of 2**19 and
    beyond, or isn't as long as that of the smallest key; that length must be a multiple of 16. A codebook starts as
    its part of the 64 vectors with the smallest keys, with ties in the order of the vectors, or of all if there are fewer; each round moves every
    entry to the mean of the parts nearest to it, rounded down, and one that no part is nearest to stays. ``label_error`` sums
    ``error`` over the rows with the same label, null being one.
    """
    spark = table.sparkSession
    rows = whole_numbers(table, key, vector, label)
    first = [r.v for r in rows.orderBy("id", "v").select("v").limit(ENTRIES).collect()]
    size = len(first[0]) if first else PARTS
    if size % PARTS:
        raise ValueError(f"vectors of {size} components can't be cut into {PARTS} equal parts")
    if any(len(v) != size for v in first):
        first = [r.v for r in rows.filter(F.size("v") == size).orderBy("id", "v").select("v").limit(ENTRIES).collect()]
    width = size // PARTS
    books = np.array(first, np.int64).reshape(-1, PARTS, width).transpose(1, 0, 2)
    pivots = [choose_pivots(book) for book in books] if first else []
    many = len(pivots[0]) if pivots else 0

    def measured(batches):
        for part in slices(batches, SLICE):
            x = as_matrix(part.column("v"), width)
            to_pivots = np.stack([distances(x[:, j], pivots[j]) for j in range(PARTS)], axis=1)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(to_pivots.ravel().astype(np.float32)), PARTS * many).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], ["id", "label", "v", "to_pivots"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    path = scratch_path(spark, "vector-parts")
    same_size = rows.filter(F.size("v") == size)
    if first:
        same_size = same_size.mapInArrow(measured, f"id {kinds['id']}, label {kinds['label']}, v array<int>, to_pivots array<float>")
    same_size.write.parquet(path)
    stored = spark.read.parquet(path)

    def assigned(part: pa.RecordBatch, books):
        x, to_pivots = as_matrix(part.column("v"), width), part.column("to_pivots").flatten().to_numpy().reshape(len(part), PARTS, many)
        return x, [nearest(x[:, j], to_pivots[:, j], books[j], pivots[j]) for j in range(PARTS)]

    def moved(books: np.ndarray) -> np.ndarray:
        def totals(batches):
            count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for part in slices(batches, SLICE):
                x, found = assigned(part, books)
                for j, (entry, _) in enumerate(found):
                    np.add.at(count[j], entry, 1)
                    np.add.at(total[j], entry, x[:, j])
            j, entry = np.nonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(j, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[j, entry]), pa.array(total[j, entry].tolist(), pa.list_(pa.int64()))],
                                             ["part", "entry", "n", "total"])

        sums = stored.mapInArrow(totals, "part int, entry int, n long, total array<bigint>").groupBy("part", "entry") \
            .agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[k].cast("decimal(38,0)")).alias(f"t{k}") for k in range(width)])
        new = books.copy()
        for r in sums.collect():  # one row per entry of a codebook
            new[r.part, r.entry] = [int(r[f"t{k}"]) // r.n for k in range(width)]
        return new

    for _ in range(ROUNDS if first else 0):
        books = moved(books)
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def coded(batches):
        for part in slices(batches, SLICE):
            _, found = assigned(part, books)
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = sum(square for _, square in found)
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.array([c.tobytes().hex() for c in codes]), pa.array(error, pa.int64())],
                                             ["id", "label", "code", "error"])

    out = scratch_path(spark, "vector-codes")
    stored.select("id", "label", "v", *(["to_pivots"] if first else [])) \
        .mapInArrow(coded, f"id {kinds['id']}, label {kinds['label']}, code string, error long").write.parquet(out)
    codes = spark.read.parquet(out)
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))) \
        .select(F.col("id").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def compress_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with what they lose."""
    return compress(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
