"""Remove every passage of 100 bytes or more that also occurs earlier in the corpus.

Whether a 100-byte string occurs earlier is decided in two steps. Anchors are places picked by the text
around them alone, so that equal 100-byte strings hold an equal anchor at the same place. First,
anchors whose whole surroundings are equal are settled at once, by the digest of those surroundings.
Second, where surroundings of equal anchors differ, their bytes are compared by a suffix array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carelake.llm.batches import slices
from carelake.llm.suffix_sort import deep_shallow_sort
from carelake.session import scratch_path

#: Bytes of a repeated string, of an anchor, and the room of an anchor inside such a string.
LENGTH, ANCHOR = 100, 32
ROOM = LENGTH - ANCHOR
#: Of the strings around an anchor, half hold HALF more bytes on its left and half on its right.
HALF = ROOM // 2
#: Bytes hashed at once, and of a text before it is cut into parts; anchors gathered before copies among them are settled; and rows of one suffix array.
HASHED, PART, GATHERED, SORTED = 1 << 19, 1 << 23, 1_000_000, 60_000
M1, M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * M1 + b
    x ^= x >> np.uint64(32)
    x *= M2
    x ^= x >> np.uint64(29)
    return x


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Place, digest of the anchor, digest of its surroundings, and the surroundings' two edges.

    ``data`` holds the texts in a row, text k at ends[k]:ends[k + 1]. In every 100-byte string of a
    text the anchor is the 32 bytes with the smallest digest, the leftmost if there are several.
    """
    n = len(data)
    digest = data.astype(np.uint64) + np.uint64(1)
    for step in (1, 2, 4, 8, 16):
        if len(digest) > step:
            digest = mix(digest[:-step], digest[step:])
    none = np.zeros(0, np.int64)
    if n < LENGTH:
        return none, none, none, none, none
    place = np.uint64((1 << 24) - 1)
    least = digest & ~place | np.arange(len(digest), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 32, ROOM + 1 - 64):
        least = np.minimum(least[:-step], least[step:])
    size = np.diff(ends)
    last = np.repeat(ends[1:] - LENGTH, size)[:len(least)]  # where the last 100-byte string of the text begins
    at = np.unique((least[np.arange(len(least)) <= last] & place).astype(np.int64))
    text = np.searchsorted(ends, at, side="right") - 1
    lo, hi = np.maximum(at - ROOM, ends[text]), np.minimum(at + LENGTH, ends[text + 1])
    around = mix((at - lo).astype(np.uint64), (hi - at).astype(np.uint64))
    for p in (at - ROOM, at - ROOM + 32, at - 32, at, at + 32, at + 64, at + ROOM):
        around = mix(around, digest[np.clip(p, lo, hi - ANCHOR)])
    return at, digest[at].view(np.int64), around.view(np.int64), lo, hi


def merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans per document with overlapping and touching ones joined."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order].astype(np.int64), end[order].astype(np.int64)
    number = np.cumsum(np.r_[0, doc[1:] != doc[:-1]])
    room = int(end.max()) + 2
    reached = np.maximum.accumulate(end + number * room)
    new = np.r_[True, start[1:] + number[1:] * room > reached[:-1]]
    first = np.flatnonzero(new)
    return doc[first], start[first], reached[np.r_[first[1:], len(doc)] - 1] - number[first] * room


FOUND = pa.schema([("anchor", pa.int64()), ("around", pa.int64()), ("doc", pa.int64()), ("at", pa.int32()), ("lo", pa.int32()), ("hi", pa.int32())])


def rows(anchor, around, doc, at, lo, hi) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((anchor, around, doc, at, lo, hi), FOUND)], schema=FOUND)


def spans_of(doc, lo, hi) -> pa.RecordBatch:
    doc, lo, hi = merged(doc, lo, hi)
    # A span has no anchor; its own digest deals it out.
    return rows(mix(doc.astype(np.uint64), lo.astype(np.uint64)).view(np.int64), pa.nulls(len(doc), pa.int64()), doc, np.zeros(len(doc), np.int32), lo, hi)


def manageable(data, ends, ids, most: int):
    """The texts as they are, or a single text too long for ``anchors`` in parts that overlap by two strings.

    An anchor in an overlap is found in both parts, at the same place.
    """
    if len(data) <= most:
        yield data, ends, ids, 0
        return
    for k, (a, b) in enumerate(zip(ends, ends[1:])):
        for p in range(a, max(b, a + 1), most - 2 * LENGTH):
            part = data[p:min(b, p + most)]
            yield part, np.array([0, len(part)]), ids[k:k + 1], p - a


def find_anchors(batches):
    """The first of all anchors with equal surroundings here, and spans that cover the later ones."""
    held, count = [], 0

    def settle():
        anchor, around, doc, at, lo, hi = map(np.concatenate, zip(*held))
        order = np.lexsort((at, doc, around))
        later = np.r_[False, around[order][1:] == around[order][:-1]]
        place = np.r_[False, (doc[order][1:] == doc[order][:-1]) & (at[order][1:] == at[order][:-1])]
        first, again = order[~later], order[later & ~place]  # one place found twice is no copy of itself
        yield rows(*(x[first] for x in (anchor, around, doc, at, lo, hi)))
        yield spans_of(doc[again], lo[again], hi[again])

    for part in slices(batches, HASHED):
        text = part.column(1).fill_null(b"")
        ends = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        ids = part.column(0).to_numpy(zero_copy_only=False)
        for data, ends, ids, shift in manageable(data, ends, ids, PART):
            at, anchor, around, lo, hi = anchors(data, ends)
            text_at = np.searchsorted(ends, at, side="right") - 1
            base = ends[text_at] - shift
            held.append((anchor, around, ids[text_at].astype(np.int64), at - base, lo - base, hi - base))
            count += len(at)
        if count > GATHERED:
            yield from settle()
            held, count = [], 0
    if count:
        yield from settle()


def settle_equal(batches):
    """Of rows sorted by anchor, surroundings and place: spans that occur earlier, and anchors still open.

    An anchor is open if its surroundings are the first of their kind and the anchor has others too.
    Open ones keep ``around``, spans have none. Only the last row seen is held between batches.
    """
    last = None  # the latest first-of-its-kind row, and whether the row before it had the same anchor
    for batch in batches:
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 2, 3, 4, 5)]
        span = batch.column(1).is_null().to_numpy(zero_copy_only=False)
        around = batch.column(1).fill_null(0).to_numpy()
        yield rows(columns[0][span], pa.nulls(int(span.sum()), pa.int64()), *(c[span] for c in columns[1:]))
        anchor, doc, at, lo, hi = (c[~span] for c in columns)
        around = around[~span]
        if not len(anchor):
            continue
        before = last[0][:2] if last else (None, None)
        later = np.r_[(anchor[0], around[0]) == before, (anchor[1:] == anchor[:-1]) & (around[1:] == around[:-1])]
        place = np.r_[bool(last) and (doc[0], at[0]) == last[0][2:4], (doc[1:] == doc[:-1]) & (at[1:] == at[:-1])]
        again = later & ~place
        yield spans_of(doc[again], lo[again], hi[again])
        first = [c[~later] for c in (anchor, around, doc, at, lo, hi)]
        if last:
            first = [np.r_[np.array([a], c.dtype), c] for a, c in zip(last[0], first)]
        same = np.r_[bool(last and last[1]), first[0][1:] == first[0][:-1]]
        open_ = same | np.r_[same[1:], False]
        yield rows(*(c[:-1][open_[:-1]] for c in first))
        last = tuple(c[-1] for c in first), bool(same[-1])
    if last and last[1]:
        yield rows(*([x] for x in last[0]))


STRINGS = "core long, doc long, start int, lo int, hi int, bytes binary"


def surroundings(batches):
    """Two rows for each open anchor: the bytes of those 100-byte strings around it that share 66 bytes.

    ``start`` is where the bytes begin in the text, ``lo`` and ``hi`` where its text allows strings to begin.
    """
    wide, core = LENGTH + HALF, LENGTH - HALF
    for part in slices(batches):
        out: list[tuple] = []
        for doc, text, places in zip(*(c.to_pylist() for c in part.columns)):
            if places:
                padded = bytes(ROOM) + text + bytes(LENGTH)
                for start in sorted({p - d for p in places for d in (HALF, ROOM)}):
                    b = padded[start + ROOM:start + ROOM + wide]
                    lo, hi = max(0, -start), min(HALF, len(text) - LENGTH - start)
                    if lo <= hi:
                        out.append((xxh64_intdigest(b[HALF:HALF + core]) >> 1, doc, start, lo, hi, b))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()))],
                                             ["core", "doc", "start", "lo", "hi", "bytes"])


def repeated_strings(doc: np.ndarray, start: np.ndarray, lo: np.ndarray, hi: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of the 100-byte strings that start earlier too, given rows in the order of the corpus.

    String j of a row has 34 - j bytes before the middle and 66 + j from there on. Two rows agree in it
    if they are that close both in the sorted suffixes from the middle on and in the sorted reversed
    beginnings; the number of closer neighbours in each order gives both classes.
    """
    n = len(doc)
    right, shared_right = deep_shallow_sort(data[:, HALF:])
    left, shared_left = deep_shallow_sort(np.ascontiguousarray(data[:, :HALF][:, ::-1]))
    a, b = np.empty(n, np.int64), np.empty(n, np.int64)
    found = []
    for j in range(HALF + 1):
        a[right] = np.cumsum(shared_right < LENGTH - HALF + j)
        b[left] = np.cumsum(shared_left < HALF - j)
        here = np.flatnonzero((lo <= j) & (j <= hi))
        _, first, kind = np.unique(a[here] * (n + 1) + b[here], return_index=True, return_inverse=True)
        again = here[first[kind] != np.arange(len(here))]
        found.append((doc[again], start[again] + j, start[again] + j + LENGTH))
    return merged(*(np.concatenate(c) for c in zip(*found)))


def compare(group: pa.Table) -> pa.Table:
    group = group.sort_by([("doc", "ascending"), ("start", "ascending")]).combine_chunks()
    data = np.frombuffer(b"".join(group["bytes"].to_pylist()), np.uint8).reshape(len(group), LENGTH + HALF)
    doc, lo, hi = repeated_strings(*(group[c].to_numpy() for c in ("doc", "start", "lo", "hi")), data)
    return pa.table({"doc": pa.array(doc, pa.int64()), "lo": pa.array(lo, pa.int32()), "hi": pa.array(hi, pa.int32())})


def whole_characters(text: bytes, lo: int, hi: int) -> tuple[int, int]:
    """The span widened so that it cuts no UTF-8 character in two."""
    while 0 < lo < len(text) and text[lo] & 0xC0 == 0x80:
        lo -= 1
    while hi < len(text) and text[hi] & 0xC0 == 0x80:
        hi += 1
    return lo, hi


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of the text, and the number of runs removed."""
    kept, at, runs = [], 0, 0
    for lo, hi in sorted(spans):
        if hi > at:
            runs += lo > at or not runs
            kept.append(text[at:max(at, lo)])
            at = hi
    return b"".join([*kept, text[at:]]), runs


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", characters: bool = False) -> DataFrame:
    """key, n_bytes, n_removed, n_spans and kept (binary) of every row.

    Removes each byte covered by a 100-byte string that also starts earlier, in a row with a smaller key
    or further left in the same text; strings are judged on the input. A null text counts as empty,
    and a row without a key keeps its text. Rows with one key must have equal texts; they are no copies of each other. Digests of 64 bits stand for 32-byte anchors and for their
    surroundings; everything that differs around equal anchors is compared byte by byte. With ``characters``, a
    character of which some bytes are removed goes as a whole.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    kind = "anchor long, around long, doc long, at int, lo int, hi int"
    found = texts.filter("doc IS NOT NULL").mapInArrow(find_anchors, kind)
    path = scratch_path(docs.sparkSession, "repeats")
    found.repartition("anchor").sortWithinPartitions("anchor", "around", "doc", "at").mapInArrow(settle_equal, kind).write.parquet(path)
    settled = docs.sparkSession.read.parquet(path)

    still = settled.filter("around IS NOT NULL")
    arrays = max(1, -(-2 * still.count() // SORTED))
    places = still.groupBy("doc").agg(F.collect_list("at").alias("places"))
    strings = texts.join(places, "doc", "left").select("doc", "text", "places").mapInArrow(surroundings, STRINGS)
    compared = strings.groupBy(F.pmod("core", F.lit(arrays)).alias("array")).applyInArrow(compare, "doc long, lo int, hi int")
    spans = settled.filter("around IS NULL").select("doc", "lo", "hi").union(compared) \
        .groupBy("doc").agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))

    def cut(batches):
        for part in slices(batches):
            out = []
            for doc, text, some in zip(*(c.to_pylist() for c in part.columns)):
                text = text or b""
                places = [(s["lo"], s["hi"]) for s in some or ()]
                kept, runs = remove_spans(text, [whole_characters(text, *p) for p in places] if characters else places)
                out.append((doc, len(text), len(text) - len(kept), runs, kept))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(),) * 4 + (pa.binary(),))],
                                                 [key, "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "doc", "left").select("doc", "text", "spans") \
        .mapInArrow(cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages of 100 bytes, and the digest of what is left."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
