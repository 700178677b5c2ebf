"""Repeated passages against brute force; the deep-shallow sort against Python's own sort."""

import random

import numpy as np
import pytest

from carelake.llm import repeats
from carelake.llm.suffix_sort import deep_shallow_sort


@pytest.mark.parametrize("shallow", [8, 24, 80])
def test_deep_shallow_sort(shallow):
    rng = np.random.default_rng(shallow)
    rows = rng.integers(0, 2, (400, 50), dtype=np.uint8)
    rows[:, :20] = rng.integers(0, 4, (400, 1))
    rows[200:] = rows[:200]
    rows[250:, 45] = 7
    order, shared = deep_shallow_sort(rows, shallow)
    text = [rows[i].tobytes() for i in order]
    assert text == sorted(r.tobytes() for r in rows)
    want = [next((k for k in range(50) if a[k] != b[k]), 50) for a, b in zip(text, text[1:])]
    assert shared[1:].tolist() == want


def brute_force(texts):
    seen, out = set(), []
    for t in texts:
        raw, gone = (t or "").encode(), set()
        for k in range(len(raw) - 99):
            s = raw[k:k + 100]
            if s in seen:
                gone.update(range(k, k + 100))
            seen.add(s)
        out.append((len(raw), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(raw) if k not in gone)))
    return out


def test_removed_passages_match_brute_force(spark, monkeypatch):
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7)))
    stock = [" ".join(word() for _ in range(draw.randint(5, 60))) for _ in range(25)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 200, stock[0] * 3]
    for _ in range(150):
        parts = [draw.choice(stock) if draw.random() < 0.6 else word() for _ in range(draw.randint(1, 9))]
        text = " ".join(parts)
        if draw.random() < 0.5 and text:
            k = draw.randrange(len(text))
            text = text[:k] + "#" + text[k:]
        texts.append(text)
    texts += texts[20:30] + [stock[3] + "!", "?" + stock[3]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, doc int").repartition(5)
    got = [tuple(r)[1:] for r in sorted(repeats.remove_repeats(docs).collect())]
    assert got == brute_force(texts)


def test_long_texts_are_cut_into_parts_without_loss(spark, monkeypatch):
    draw = random.Random(3)
    texts = ["".join(draw.choice("abcdefgh ") for _ in range(n)) for n in (9000, 300, 7000)]
    texts += [texts[0][500:2500] + texts[2][:900], texts[2]]
    monkeypatch.setattr(repeats, "PART", 1000)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ends = np.cumsum([0, *map(len, texts)])
    assert len(list(repeats.manageable(data, ends, np.arange(len(texts)), 1000))) > 20

    def with_small_parts(batches, find=repeats.find_anchors):
        repeats.PART = 1000  # also in the worker's own copy of the module
        return find(batches)

    monkeypatch.setattr(repeats, "find_anchors", with_small_parts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    assert [tuple(r)[1:] for r in sorted(repeats.remove_repeats(docs).collect())] == brute_force(texts)


def test_rows_that_occur_twice_keep_their_text(spark):
    text = " ".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert [r["n_removed"] for r in sorted(repeats.remove_repeats(docs).collect())] == [0, 0, len(text)]


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("texts", [["short"], [None, None], [""], ["a", "b", "c", "d"]])
def test_texts_without_room_for_a_passage(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(max(1, len(texts)))
    got = sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert got == [(k, 0, (t or "").encode()) for k, t in enumerate(texts)]


def test_no_character_is_cut_and_none_is_lost(spark):
    passage = "".join(chr(0x4E00 + 7 * k) for k in range(60))
    docs = spark.createDataFrame([(1, f"\ufffd one {passage}"), (2, f"\ufffd é{passage}ü \ufffd"), (3, "caf\ufffd 0 1")], "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(docs, characters=True).collect()}
    assert got == {1: f"\ufffd one {passage}", 2: "\ufffd éü \ufffd", 3: "caf\ufffd 0 1"}
