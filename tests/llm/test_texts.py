"""Token counts, packing, SimHash groups and quality rules against brute force on small odd rows."""

import os
import random
import re
import weakref
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from carelake.llm import packing, quality_rules, simhash, token_counts
from carelake.llm.components import components
from carelake.llm.word_tokens import word_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", "   ", "a", "Straße É é don't IT'S <|endoftext|> x", "é Ḵ  x y", "word " * 3000, "x" * 5000,
       "naïve,,, 1234 #$% ok!! a<b", "\x1c\x85a", "DUP line\nDUP line\n\n", "the cat sat on the mat " * 3]


def frame(spark, texts, **more):
    rows = [(i, t, *[v[i] for v in more.values()]) for i, t in enumerate(texts)]
    kinds = "".join(f", {k} string" for k in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")


def test_token_counts_match_the_library(spark):
    library = Tokenizer.from_file(PATH)
    got = {r.doc_id: r for r in token_counts.count_tokens(frame(spark, ODD), PATH, huge=1000).collect()}
    for i, t in enumerate(ODD):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((t or "").encode()), n > 2048)


def test_remembered_words_go_with_their_task():
    words = word_tokens(PATH)
    words.numbers(["one", "two"])
    left = weakref.ref(words)
    del words
    assert left() is None


@pytest.mark.parametrize("seed", range(8))
def test_chunks_join_exactly(seed):
    library, draw = Tokenizer.from_file(PATH), random.Random(seed)
    text = "".join(draw.choice(["a", "th", "É", " ", "\n", "!", "1", "<|endoftext|>", "x" * 60, "'s"]) for _ in range(600))
    starts = lambda part: [a for a, _ in library.encode(part, add_special_tokens=False).offsets]
    assert token_counts.count_in_chunks(text, starts, chunk=90, overlap=4) == len(starts(text))


def test_pieces_and_packing(spark):
    library = Tokenizer.from_file(PATH)
    pieces = packing.token_pieces(frame(spark, ODD), PATH, capacity=64)
    rows = packing.pack(pieces, capacity=64).collect()
    for i, t in enumerate(ODD):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in mine] == [(k, len(ids[k:k + 64]), zlib.crc32(ids[k:k + 64])) for k in range(0, len(ids), 64)]
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_packing_is_tight():
    lengths = np.random.default_rng(1).integers(1, 4097, 4000) ** 2 // 4096 + 1
    bins, _ = packing.pack_lengths(lengths, 4097)
    assert np.bincount(bins, lengths).max() <= 4097
    assert bins.max() + 1 <= 1.01 * max(lengths.sum() / 4097, (lengths > 2048).sum()) + 1


def simple_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + n]) for k in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    draw = random.Random(3)
    base = [draw.choice("red green blue cyan pink grey".split()) for _ in range(300)]
    texts = ODD + [" ".join(base[:k] + ["new"] * (k % 3) + base[k:]) for k in range(0, 300, 7)] + ODD
    prints = [simple_fingerprint(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = sorted(simhash.near_duplicates(frame(spark, texts), 3, 2).collect())
    assert [(r.fingerprint, r.component_id) for r in got] == [(f"{p:016x}", g) for p, g in zip(prints, group)]


def test_trie_join_matches_brute_force():
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = [np.uint64(1) << rng.integers(0, 64, 30, dtype=np.uint64) for _ in range(3)]
    prints = np.unique(np.concatenate([s ^ f ^ g for s in seeds for f in flips for g in flips]))
    label = simhash.near_groups(prints, 0, 2)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    want = np.arange(len(prints))
    for _ in range(12):
        want = np.where(near, want[None, :], len(prints)).min(axis=1)
    assert (label == want).all()


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(50)] + [(1000, k) for k in range(100, 160)] + [(7, 7), (None, 3), (500, 501), (501, 500)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(51), 0), **dict.fromkeys([*range(100, 160), 1000], 100), 500: 500, 501: 500}


def simple_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    hit = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_quality_measures_match_brute_force():
    draw = random.Random(2)
    for text in [*(t for t in ODD if not t or len(t) < 9000), *("".join(draw.choice("ab #\n") for _ in range(400)) for _ in range(20))]:
        assert quality_rules.measure_text(text) == simple_measures(text)


def test_quality_of_rows_that_share_a_key(spark):
    text = " ".join(f"word{k}" for k in range(30))
    docs = spark.createDataFrame([(1, text, "en"), (1, text, "en"), (None, text, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    rows = quality_rules.apply_rules(quality_rules.measure(docs, stratum="lang"), labels).collect()
    assert [(r.n_words, r.kept) for r in rows] == [(30, True)] * 3


def test_quality_cutoffs_keep_good_documents(spark):
    good = [" ".join(f"word{draw}x{k}" for k in range(40)) for draw in range(1500)]
    bad = [" ".join(f"w{draw}x{k}###" for k in range(40)) for draw in range(300)]
    docs = frame(spark, good + bad + ODD, lang=["en"] * 1800 + [None] * len(ODD))
    labels = spark.createDataFrame([(i, int(i < 1500), 0) for i in range(1800)], "doc_id long, quality int, toxic int")
    measured = quality_rules.measure(docs)
    rows = quality_rules.apply_rules(measured, labels, docs.selectExpr("doc_id", "lang AS stratum")).collect()
    assert len(rows) == len(good + bad + ODD)
    assert all(r.kept for r in rows if r.doc_id < 1500)
    assert not any(r.kept for r in rows if 1500 <= r.doc_id < 1800)
    assert all(r.kept != r.base_failed for r in rows if r.doc_id >= 1800)
    assert quality_rules.binomial_tail(0, 100, 0.05) == pytest.approx(0.95**100)


def test_empty_tables(spark):
    none = frame(spark, [])
    assert token_counts.count_tokens(none, PATH).count() == 0
    assert packing.pack(packing.token_pieces(none, PATH)).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert quality_rules.measure(none).count() == 0
