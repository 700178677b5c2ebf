"""Cut documents into token pieces and pack the pieces into training sequences of fixed capacity."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.batches import map_values
from carelake.llm.word_tokens import word_tokens
from carelake.session import cut_lineage

#: Pieces packed together in one task. Each such group leaves at most a few sequences part-filled.
PIECES_PER_GROUP = 50_000
#: Bytes of text that a worker encodes at once: their words and ids take many times the room of the text.
ENCODED = 4 << 20


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32.

    A document is its token ids and then ``end_id``; a null text has only that. Only a document
    longer than ``capacity`` is cut, into pieces of that length and a last one that may be shorter.
    """
    def start():
        words = word_tokens(tokenizer)

        def work(keys, texts):
            ids, ends = words.ids(texts)
            rows = []
            for k, (a, b) in enumerate(zip(ends, ends[1:])):
                one = np.append(ids[a:b], np.uint32(end_id)).astype("<u4", copy=False)
                rows += [(k, i // capacity, i, len(p := one[i:i + capacity]), zlib.crc32(p)) for i in range(0, len(one), capacity)]
            at, *rest = zip(*rows)
            return [keys.take(pa.array(at)), *rest]

        return work

    return map_values(docs, key, text, "piece int, start long, length long, ids_crc32 long", start, ENCODED)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, all of them between 1 and ``capacity``.

    Lengths above a third of the capacity are matched first: from the largest on, each takes the
    largest other one that still fits, and no bin gets a third. The rest go, largest first, into
    the bin with the smallest gap that holds them, or into a new bin.
    """
    order = np.argsort(-lengths, kind="stable").tolist()
    size = lengths.tolist()
    bins, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    there = 0  # bit n is set if a large piece of length n waits for a partner
    large = [i for i in order if 3 * size[i] > capacity]
    for i in reversed(large):
        waiting[size[i]].append(i)
        there |= 1 << size[i]
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_ = 0  # bit n is set if a bin has a gap of n
    n = 0

    def take(length: int) -> int:
        nonlocal there
        i = waiting[length].pop()
        if not waiting[length]:
            there ^= 1 << length
        return i

    def leave(gap: int, b: int) -> None:
        nonlocal open_
        if gap:
            gaps[gap].append(b)
            open_ |= 1 << gap

    while there:
        i = take(there.bit_length() - 1)
        bins[i], gap = n, capacity - size[i]
        if fits := there & ((1 << (gap + 1)) - 1):
            j = take(fits.bit_length() - 1)
            bins[j], offset[j] = n, size[i]
            gap -= size[j]
        leave(gap, n)
        n += 1
    for i in order[len(large):]:
        if fits := open_ >> size[i]:
            gap = size[i] + (fits & -fits).bit_length() - 1
            b = gaps[gap].pop()
            if not gaps[gap]:
                open_ ^= 1 << gap
        else:
            b, gap = n, capacity
            n += 1
        bins[i], offset[i] = b, capacity - gap
        leave(gap - size[i], b)
    return bins, offset


def pack(pieces: DataFrame, capacity: int = 4096, key: str = "doc_id") -> DataFrame:
    """Add sequence_id and offset to ``pieces``; offsets in a sequence run gapless from 0.

    Pieces are dealt to groups by hash, so that no group depends on what a document holds, and each
    group is packed by itself. ``pieces`` is read twice: store it first.
    """
    groups = max(1, -(-pieces.count() // PIECES_PER_GROUP))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values([key, "piece"], ignore_index=True)
        bins, offset = pack_lengths(part["length"].to_numpy(), capacity)
        group = int(part["packed_in"].iloc[0])
        return part.drop(columns="packed_in").assign(sequence_id=(group << 32) + bins, offset=offset)

    schema = pieces.schema.simpleString()[7:-1].replace(":", " ") + ", sequence_id long, offset long"
    return pieces.withColumn("packed_in", F.pmod(F.xxhash64(key, "piece"), F.lit(groups)).cast("int")) \
        .groupBy("packed_in").applyInPandas(run, schema)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 4096 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(cut_lineage(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))))
