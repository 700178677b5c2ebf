"""Language identification by error-correcting output codes over byte n-grams.

Every language gets a codeword. For each bit of the codewords a binary n-gram classifier tells the
languages with a one there from those with a zero. A text gets the language whose codeword loses
least against all the classifiers' answers, weighted by how reliable each of them is.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.batches import map_values, slices

#: N-grams are three bytes of lower-case UTF-8, counted in this many buckets.
BUCKETS = 1 << 16
#: Labelled rows that the classifiers learn from at most, chosen by hash of the key.
TRAINING_ROWS = 6_000
UNKNOWN = "und"
#: Bytes of text whose n-grams are held at once: they take some twenty times the room of the text.
HELD = 1 << 19
#: ASCII characters that aren't letters count as white space.
LETTERS = np.array([k if k >= 128 or chr(k).isalpha() else 32 for k in range(256)], np.uint8)


@dataclass
class Model:
    """languages (k), codewords (k x bits, of 1 and -1), weights of the n-grams (buckets + 1 x bits) and reliability (bits)."""
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def codewords(k: int) -> np.ndarray:
    """Codewords of ``k`` languages: all ways to split up to six languages in two, else random splits."""
    if k <= 6:
        ones = [c for n in range(k - 1) for c in combinations(range(1, k), n)]
        return np.array([[1 if j == 0 or j in c else -1 for c in ones] for j in range(k)]).reshape(k, -1)
    rng, bits = np.random.default_rng(7), int(np.ceil(10 * np.log2(k)))
    tries = [rng.permuted(np.tile(np.where(np.arange(k) % 2, 1, -1), (bits, 1)), axis=1).T for _ in range(50)]
    return max(tries, key=lambda c: -((c @ c.T) - bits * np.eye(k) * 3).max())


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of all texts in a row, and where each text's begin and end.

    A text's last two places begin no n-gram of its own and get a bucket that never counts.
    """
    texts = pa.array(pc.utf8_lower(pc.fill_null(texts, "")), pa.string())
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = LETTERS[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]].astype(np.uint32)
    ends = ends - ends[0]
    found = np.full(len(data), BUCKETS, np.uint32)
    if len(data) > 2:
        found[:-2] = (data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(0x9E3779B1) >> np.uint32(16)
    for back in (1, 2):
        found[(ends[1:] - back)[np.diff(ends) >= back]] = BUCKETS
    return found, ends


def margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Answer of every binary classifier for every text: positive for a one, larger if surer."""
    found, ends = grams(texts)
    filled = np.diff(ends) > 0
    out = np.zeros((len(texts), weights.shape[1]))
    if filled.any():
        for bit in range(weights.shape[1]):
            out[filled, bit] = np.add.reduceat(weights[:, bit][found], ends[:-1][filled], dtype=np.float64)
    return out / np.sqrt(np.maximum(np.diff(ends), 1))[:, None]


def decode(margin: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Place of the best language and its share of the weight of all languages, 0 to 1."""
    loss = np.logaddexp(0, -margin[:, None, :] * model.code[None]) @ model.reliability
    share = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return loss.argmin(axis=1), 1 / share.sum(axis=1)


def train(labelled: DataFrame, rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text", lang: str = "lang") -> Model | None:
    """Fit the classifiers on at most ``rows`` rows with a language; None if there are none.

    Whole texts are read and their n-grams are summed per language on the executors; the driver gets
    one count per language and bucket, and one row of margins for each training row.
    """
    ids = labelled.filter(F.col(lang).isNotNull()).orderBy(F.xxhash64(key), key).select(F.col(key).alias("chosen")).limit(rows)
    sample = labelled.filter(F.col(lang).isNotNull()).join(F.broadcast(ids), F.col(key) == F.col("chosen"), "left_semi") \
        .select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in slices(batches, HELD):
            found, ends = grams(batch.column(1))
            for name, a, b in zip(batch.column(0).to_pylist(), ends, ends[1:]):
                np.add.at(total.setdefault(name, np.zeros(BUCKETS + 1, np.int64)), found[a:b], 1)
        for name, n in total.items():
            at = np.flatnonzero(n[:-1])
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(at), pa.string()), "bucket": pa.array(at, pa.int32()), "n": pa.array(n[at], pa.int64())})

    counts = sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return None
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[pd.Categorical(counts["lang"], languages).codes, counts["bucket"]] = counts["n"]
    share = table / table.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((BUCKETS + 1, code.shape[1]), np.float32)
    for bit in range(code.shape[1]):
        one, zero = (share[code[:, bit] == s].mean(axis=0) if (code[:, bit] == s).any() else np.zeros(BUCKETS) for s in (1, -1))
        weights[:-1, bit] = np.log((one + 1e-6) / (zero + 1e-6))
    bits = code.shape[1]

    def answer(batches):
        for batch in slices(batches, HELD):
            yield pa.RecordBatch.from_pydict({"lang": batch.column(0), "right": pa.array(list(margins(batch.column(1), weights)), pa.list_(pa.float64()))})

    seen = sample.mapInArrow(answer, "lang string, right array<double>").toPandas()
    right = np.stack(seen["right"]) * code[pd.Categorical(seen["lang"], languages).codes] > 0 if bits else np.zeros((1, 0))
    return Model(languages, code, weights, np.clip(2 * right.mean(axis=0) - 1, 0.05, 1))


def identify(docs: DataFrame, model: Model | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, lang_pred, score (0 to 1) and ambiguous of every row, from its whole text only.

    A text that is null or has no letter gets ``und`` and score 0, and so does every text if there is
    no model. ambiguous: the best language has no more weight than all others together.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x bits and buckets x bits, whatever the corpus

    def start():
        known = shared.value

        def work(keys, texts):
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if known is None:
                letters[:] = False
            best, score = decode(margins(texts, known.weights), known) if known else (np.zeros(len(texts), int), np.zeros(len(texts)))
            names = np.array([*(known.languages if known else []), UNKNOWN], object)
            return [keys, pa.array(names[np.where(letters, best, -1)], pa.string()), np.where(letters, score, 0.0), letters & (score <= 0.5)]

        return work

    return map_values(docs, key, text, "lang_pred string, score double, ambiguous boolean", start, HELD)


def held_out(key: str = "doc_id"):
    """The quarter of the documents that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify(docs, train(docs.filter(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
