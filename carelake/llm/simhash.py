"""Near-duplicate documents by SimHash fingerprints of word shingles, joined through binary tries."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.batches import map_values
from carelake.llm.components import components, unite
from carelake.session import cut_lineage

#: Fingerprints in one trie, about; and node pairs that are followed together.
PRINTS_PER_TRIE, PAIRS_AT_ONCE = 100_000, 1_000_000


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash: a bit is set if over half of the shingles' hashes have it. No word: zero.

    Words are separated by ASCII white space and only A-Z are lower-cased. A text with fewer words
    than a shingle has is one shingle. Repeated shingles count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if n > 1 or len(words) == shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), "<u8", n).view(np.uint8).reshape(n, 8)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 128):  # each bit's count fits into a byte
        ones += np.unpackbits(hashes[k:k + 128], axis=1, bitorder="little").sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key and ``print`` (the 64 bits as a signed long) of every row; a null text counts as empty."""
    def start():
        return lambda keys, texts: [keys, np.array([fingerprint(t, shingle) for t in texts.to_pylist()], np.uint64).view(np.int64)]

    return map_values(docs, key, text, "print long", start)


def near_groups(prints: np.ndarray, same: int, distance: int) -> np.ndarray:
    """Label of each fingerprint: the first place that it reaches over links within ``distance`` bits.

    ``prints`` are distinct and sorted; links are sought among those that share the top ``same``
    bits. A node of the trie is a range of ``prints`` with a common prefix. Pairs of nodes go down
    together, one bit at a time; a pair is dropped once its prefixes differ in too many bits, and
    compared at once when each node is down to a single fingerprint.
    """
    label = np.arange(len(prints))
    cuts = np.flatnonzero(np.r_[True, prints[1:] >> np.uint64(64 - same) != prints[:-1] >> np.uint64(64 - same), True]) if same else np.array([0, len(prints)])
    lo, hi = cuts[:-1], cuts[1:]
    many = hi - lo > 1
    stack = [(63 - same, np.stack([lo, hi, lo, hi, 0 * lo])[:, many])]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            stack += [(bit, p) for p in np.array_split(pairs, 2 + pairs.shape[1] // PAIRS_AT_ONCE, axis=1)]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        near = (a != b) & (np.bitwise_count(prints[a] ^ prints[b]) <= distance)
        label = unite(label, a[near], b[near])
        pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        one = np.uint64(1) << np.uint64(bit)

        def middle(lo, hi):
            return np.clip(np.searchsorted(prints, prints[lo] >> np.uint64(bit) << np.uint64(bit) | one), lo, hi)

        la, ha, lb, hb, e = pairs
        ma, mb = middle(la, ha), middle(lb, hb)
        own = la == lb  # a node paired with itself: its halves meet once
        down = np.concatenate([np.stack([la, ma, lb, mb, e]), np.stack([ma, ha, mb, hb, e]), np.stack([la, ma, mb, hb, e + 1]),
                               np.stack([ma, ha, lb, mb, e + 1])[:, ~own]], axis=1)
        down = down[:, (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= distance)]
        stack.append((bit - 1, down))
    return label


def near_prints(prints: DataFrame, distance: int) -> DataFrame:
    """(print, component): the smallest ``id`` reachable over links within ``distance`` bits.

    ``prints`` has distinct ``print`` with an ``id`` each. Of ``distance`` + 1 blocks of bits, two
    linked fingerprints share at least one, so each fingerprint is turned to begin with each block in
    turn and meets those that share it. A trie sends on one link per fingerprint at most.
    """
    size = [64 // (distance + 1) + (k < 64 % (distance + 1)) for k in range(distance + 1)]
    shift = [sum(size[:k]) for k in range(distance + 1)]
    tries = max(1, -(-prints.count() // PRINTS_PER_TRIE))
    turned = lambda k: F.shiftleft("print", shift[k]).bitwiseOR(F.shiftrightunsigned("print", 64 - shift[k])) if k else F.col("print")
    rows = prints.select("id", F.explode(F.array(*[F.struct(F.lit(k).alias("block"), turned(k).alias("turned"),
                                                            F.shiftrightunsigned(turned(k), 64 - size[k]).alias("top")) for k in range(distance + 1)])).alias("x")) \
        .select("id", "x.block", "x.turned", F.pmod(F.xxhash64("x.top"), F.lit(tries)).cast("int").alias("trie"))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        values = part["turned"].to_numpy().view(np.uint64)
        order = np.argsort(values)
        label = near_groups(values[order], size[part["block"].iloc[0]], distance)
        ids, linked = part["id"].to_numpy()[order], label != np.arange(len(label))
        return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})

    found = components(rows.groupBy("block", "trie").applyInPandas(run, "a long, b long"))
    return prints.join(found, prints["id"] == found["node"], "left").select("print", F.coalesce("component", "id").alias("component"))


def near_duplicates(docs: DataFrame, shingle: int = 5, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, fingerprint (16 hex digits) and component_id (smallest key reachable) of every row.

    Texts with equal fingerprints are one node, so copies are never compared with each other.
    """
    prints = cut_lineage(fingerprints(docs, shingle, key, text))
    groups = near_prints(cut_lineage(prints.groupBy("print").agg(F.min(key).alias("id"))), distance)
    return prints.join(groups, "print").select(key, F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles are linked at 2 bits or fewer."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=3, distance=2)
