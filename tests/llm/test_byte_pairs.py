"""Encoding against the tiktoken library and decoding back to the same bytes."""

import base64
import os
import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from carelake.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = [None, "", " ", "   ", "a  b", "a   b\n\n  c ", "a    b", "　 x", "\x1c\x85 a\x1f", "It's we'll  ", "x" * 5000, "abc" * 700,
       "日本語 テキスト é ñ", "a" * 65, "###### ======", " lead and trail ", "12 345\t\t6", "<|endoftext|>", "\r\n \r\n", "👩‍👩‍👧 🙂🙂"]


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_round_trip_matches_the_library(spark, library):
    draw = random.Random(4)
    texts = ODD + ["".join(draw.choice([" ", "  ", "\n", "é", "ab", "The", "1", "!", " ", " ", "'t"]) for _ in range(80)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, value string")
    got = {r.doc_id: r for r in byte_pairs.round_trip(docs, PATH).collect()}
    for i, t in enumerate(texts):
        ids = library.encode_ordinary(t or "")
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), sha256(np.array(ids, "<u4")).hexdigest()), repr(t)
        assert got[i].decoded_sha256 == sha256((t or "").encode()).hexdigest()


def test_long_pieces_merge_as_the_library_does(library):
    draw = random.Random(1)
    pieces = ["".join(draw.choice("abeht") for _ in range(n)) for n in (65, 200, 900)]
    assert byte_pairs.byte_pairs(PATH).merge(pieces) == [library.encode_ordinary(p) for p in pieces]
