"""Exact token counts of whole texts; huge texts are encoded in overlapping chunks."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.batches import map_values
from carelake.llm.word_tokens import word_tokens

#: Characters from which a text is cut into chunks, and characters of a chunk and of its overlap.
HUGE, CHUNK, OVERLAP = 65_536, 32_768, 128
WHITE = " \t\n\r\x0b\x0c"


def count_in_chunks(text: str, starts_of, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, from the token starts that ``starts_of(part)`` gives.

    Neighbouring chunks overlap. They are joined where both begin a token right after white space:
    the tokenizer never joins characters across white space, so from there on a chunk's tokens don't
    depend on what stands before it. If an overlap has no such place it is doubled, and if that
    takes in the whole chunk, the chunk is made longer; a text without white space is one chunk.
    """
    total, begin, end = 0, 0, min(chunk, len(text))
    left, at = np.asarray(starts_of(text[:end]), np.int64), 0  # tokens before ``begin`` are counted already
    while end < len(text):
        wide, found = overlap, None
        while found is None and end - wide > begin:
            at = end - wide
            right = np.asarray(starts_of(text[at:at + chunk + wide]), np.int64) + at
            common = np.intersect1d(left, right)
            found = next((int(b) for b in common[::-1] if begin < b and at < b < end and text[b - 1] in WHITE), None)
            wide *= 2
        if found is None:
            end = min(len(text), end + max(chunk, end - begin))
            left = np.asarray(starts_of(text[begin:end]), np.int64) + begin
            continue
        total += int(((left >= begin) & (left < found)).sum())
        begin, left, end = found, right, min(len(text), at + chunk + wide // 2)
    return total + int((left >= begin).sum())


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, huge: int = HUGE,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_bytes (UTF-8), n_tokens and over_limit of every row; a null text counts as empty."""
    def start():
        words = word_tokens(tokenizer)

        def starts_of(part: str) -> list[int]:
            return [a for a, _ in words.tokenizer.encode(part, add_special_tokens=False).offsets]

        def work(keys, texts):
            long = pc.fill_null(pc.greater(pc.utf8_length(texts), huge), False).to_numpy(zero_copy_only=False)
            n = np.zeros(len(texts), np.int64)
            n[~long] = words.counts(texts.filter(pa.array(~long)))
            for k in np.flatnonzero(long):
                n[k] = count_in_chunks(texts[int(k)].as_py(), starts_of)
            return [keys, pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), n]

        return work

    return map_values(docs, key, text, "n_bytes long, n_tokens long", start).withColumn("over_limit", F.col("n_tokens") > limit)


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
