"""Byte-level BPE encoding and decoding; the merging runs as recursive SQL in DuckDB inside each task."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from carelake.llm.batches import map_values
from carelake.llm.word_tokens import Remembered

#: The split pattern published with this family of rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes from which a piece counts as long.
LONG = 64

#: One row per word; each step contracts the leftmost pair of the smallest rank in every word that has one.
MERGE_SHORT = """
WITH RECURSIVE step AS (
  SELECT word, list(token ORDER BY pos) AS ids, true AS live FROM start GROUP BY word
  UNION ALL
  (WITH pair AS (
     SELECT word, unnest(ids[:-2]) AS l, unnest(ids[2:]) AS r, unnest(range(1, len(ids))) AS pos FROM step WHERE live),
   best AS (
     SELECT word, min(merged::bigint << 32 | pos) AS x FROM pair JOIN merges USING (l, r) GROUP BY word)
   SELECT word, CASE WHEN x IS NULL THEN ids
                     ELSE ids[:(x & 4294967295) - 1] || [(x >> 32)::int] || ids[(x & 4294967295) + 2:] END, x IS NOT NULL
   FROM step LEFT JOIN best USING (word) WHERE live))
SELECT word, ids FROM step WHERE NOT live ORDER BY word"""

#: One row per word and position, changed in place. All pairs of the smallest rank are contracted at once where
#: no merge with the new token can come before them; in a run of equal tokens that is every other pair.
MERGE_LONG = """
WITH RECURSIVE step USING KEY (word, pos) AS (
  SELECT word, pos, token FROM start
  UNION
  (WITH live AS (
     SELECT word, pos, token, lead(token) OVER w AS next, lead(pos) OVER w AS next_pos, row_number() OVER w AS place
     FROM recurring.step WHERE token IS NOT NULL AND word IN (SELECT word FROM step)
     WINDOW w AS (PARTITION BY word ORDER BY pos)),
   pair AS (
     SELECT word, pos, next_pos, place, merged, alone FROM live JOIN merges ON token = l AND next = r
     QUALIFY merged = min(merged) OVER (PARTITION BY word)),
   run AS (
     SELECT *, place - row_number() OVER (PARTITION BY word ORDER BY pos) AS island, min(pos) OVER (PARTITION BY word) AS leftmost FROM pair),
   taken AS (
     SELECT *, row_number() OVER (PARTITION BY word, island ORDER BY pos) % 2 = 1 AS free FROM run)
   SELECT word, unnest([pos, next_pos]), unnest([merged, NULL]) FROM taken WHERE CASE WHEN alone THEN free ELSE pos = leftmost END))
SELECT word, list(token ORDER BY pos) AS ids FROM step WHERE token IS NOT NULL GROUP BY word ORDER BY word"""

#: The bytes of each word's tokens in order.
DECODE = "SELECT word, list(bytes ORDER BY pos) AS parts FROM coded JOIN vocabulary USING (token) GROUP BY word ORDER BY word"


class BytePairs(Remembered):
    """Encodes and decodes by the ranks in a file; every distinct word once per worker.

    Texts are cut before each single space that follows a visible character. No match of the split
    pattern reaches across such a place, so the words' pieces are the text's pieces.
    """

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        ranks = self.ranks
        self.pattern = regex.compile(pattern)
        self.single = np.array([ranks[bytes([k])] for k in range(256)], np.int32)
        left, right, merged = np.array([(ranks[b[:k]], ranks[b[k:]], i) for b, i in ranks.items() for k in range(1, len(b))
                                        if b[:k] in ranks and b[k:] in ranks], np.int32).T
        earliest = np.full(max(ranks.values()) + 1, 1 << 30)
        np.minimum.at(earliest, left, merged)
        np.minimum.at(earliest, right, merged)
        self.sql = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._table("merges", l=left, r=right, merged=merged, alone=earliest[merged] > merged)
        self._table("vocabulary", token=np.array(list(ranks.values()), np.int32), bytes=pa.array(list(ranks), pa.binary()))
        self.forget()

    def forget(self) -> None:
        super().forget()
        self.pieces: dict[str, list[int]] = {}

    def _table(self, name: str, **columns) -> None:
        rows = pa.table(columns)
        self.sql.register("rows_in", rows)
        self.sql.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM rows_in")
        self.sql.unregister("rows_in")

    def cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        texts = pa.array(texts.fill_null(""), pa.string())
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = np.flatnonzero(data[bounds[0]:bounds[-1]] == 32) + bounds[0]
        at = at[at >= 2]
        before, lead = data[at - 1], data[at - 2]  # two-byte letters from U+00C0 on are told by their first byte
        at = at[(before > 32) & (before < 127) | (before >= 128) & (lead >= 0xC3) & (lead < 0xE0)]
        starts = np.union1d(at, bounds).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), texts.buffers()[2] or pa.py_buffer(b""))
        return words.dictionary_encode(), np.searchsorted(starts, bounds)

    def merge(self, pieces: list[str]) -> list[list[int]]:
        """Ids of pieces, each merged by itself from its bytes."""
        raw = [p.encode() for p in pieces]
        out: list = [[self.ranks[r]] if r in self.ranks else None for r in raw]
        for query, some in ((MERGE_SHORT, [k for k, r in enumerate(raw) if out[k] is None and len(r) <= LONG]),
                            (MERGE_LONG, [k for k, r in enumerate(raw) if out[k] is None and len(r) > LONG])):
            if some:
                length = np.array([len(raw[k]) for k in some])
                self._table("start", word=np.repeat(np.arange(len(some), dtype=np.int32), length),
                            pos=(np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)).astype(np.int32),
                            token=self.single[np.frombuffer(b"".join(raw[k] for k in some), np.uint8)])
                for k, ids in zip(some, self.sql.sql(query).to_arrow_table()["ids"].to_pylist(), strict=True):
                    out[k] = ids
        return out

    def encode(self, words: list[str]) -> list[list[int]]:
        cut = [self.pattern.findall(w) for w in words]
        new = list({p for pieces in cut for p in pieces if p not in self.pieces})
        self.pieces.update(zip(new, self.merge(new)))
        known = self.pieces
        return [known[p[0]] if len(p) == 1 else [i for x in p for i in known[x]] for p in cut]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes of each run of ids; run k is ids[ends[k]:ends[k + 1]]."""
        length = np.diff(ends)
        if not len(ids):
            return [b""] * len(length)
        self._table("coded", word=np.repeat(np.arange(len(length), dtype=np.int32), length), pos=np.arange(len(ids), dtype=np.int32), token=ids.astype(np.int32))
        found = self.sql.sql(DECODE).to_arrow_table().combine_chunks()
        parts = found["parts"].chunk(0)
        values = parts.flatten()
        edges = np.frombuffer(values.buffers()[1], np.int32)[values.offset:][parts.offsets.to_numpy() - parts.offsets[0].as_py()]
        whole, out = values.buffers()[2].to_pybytes(), [b""] * len(length)
        for word, a, b in zip(found["word"].to_pylist(), edges, edges[1:]):
            out[word] = whole[a:b]
        return out


@lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """One per Python worker and file, shared by the tasks that the worker runs."""
    return BytePairs(path)


def round_trip(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_tokens, ids_sha256 and decoded_sha256 of every row; a null text counts as empty.

    The ids are hashed as little-endian unsigned 32-bit integers. What is decoded are the ids: those
    of each distinct word once per slice of rows, put together in the order of the text.
    """
    def start():
        pairs = byte_pairs(ranks)

        def work(keys, texts):
            at, words = pairs.words(texts)
            ids, ends = pairs.gather(at, words)
            used, place = np.unique(at, return_inverse=True)
            back = pairs.decode(*pairs.gather(used, np.arange(len(used) + 1)))
            place = place.tolist()
            rows = [(b - a, sha256(ids[a:b].astype("<u4", copy=False)).hexdigest(), sha256(b"".join([back[k] for k in place[c:d]])).hexdigest())
                    for a, b, c, d in zip(ends, ends[1:], words, words[1:])]
            return [keys, *zip(*rows)]

        return work

    return map_values(docs, key, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", start)


def encode_and_decode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
