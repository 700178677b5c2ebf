"""Token ids of whole texts from a tokenizer file, each distinct word encoded once per worker.

For tokenizers that drop white space and never join characters across it, the ids of a text are
the ids of its words in order. Words are cut at ASCII white space only; whatever other white space
they hold is left to the tokenizer.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words remembered by a worker before it starts afresh. Results don't depend on it.
MEMORY_WORDS = 1_000_000
#: Latin letters, all of them unchanged by NFC when no combining mark follows, then plain punctuation.
PLAIN = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([.,;:!?%#*$&]*)")


class Remembered:
    """Ids of words, kept in one pool with the place and length of each word's ids.

    Subclasses say how texts are cut into words and what ids new words have.
    """

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.used = 0
        self.pool = np.zeros(1 << 16, np.uint32)
        self.first, self.length = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The numbered words of all texts in a row, and where each text's words begin and end."""
        raise NotImplementedError

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        raise NotImplementedError

    def numbers(self, words: list[str]) -> np.ndarray:
        """Index of each word in ``first`` and ``length``; valid until the next call."""
        if len(self.number) > MEMORY_WORDS:
            self.forget()
        known = self.number
        if new := [w for w in dict.fromkeys(words) if w not in known]:
            ids = self.encode(new)
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            n, end = len(known), self.used + int(lengths.sum())
            if end > len(self.pool):
                self.pool = np.concatenate([self.pool, np.zeros(end, np.uint32)])
            if n + len(new) > len(self.first):
                more = np.zeros(n + len(new), np.int64)
                self.first, self.length = np.concatenate([self.first, more]), np.concatenate([self.length, more])
            self.pool[self.used:end] = np.fromiter(chain.from_iterable(ids), np.uint32, end - self.used)
            self.length[n:n + len(new)] = lengths
            self.first[n:n + len(new)] = self.used + np.cumsum(lengths) - lengths
            known.update(zip(new, range(n, n + len(new))))
            self.used = end
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of every word of the texts, and where each text's words begin and end."""
        number, ends = self.cut(texts)
        return self.numbers(number.dictionary.to_pylist())[number.indices.to_numpy()], ends

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text (null: none)."""
        at, ends = self.words(texts)
        return np.diff(np.concatenate([[0], np.cumsum(self.length[at])])[ends])

    def gather(self, at: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words ``at`` in a row, and where those of each run of words begin and end."""
        lengths = self.length[at]
        after = np.concatenate([[0], np.cumsum(lengths)])
        return self.pool[np.repeat(self.first[at] - after[:-1], lengths) + np.arange(after[-1])], after[ends]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin and end."""
        return self.gather(*self.words(texts))


@lru_cache(maxsize=2)
def loaded(path: str):
    """The tokenizer in a file, read once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordTokens(Remembered):
    """Words between ASCII white space, encoded by the tokenizer in a file."""

    def __init__(self, path: str):
        self.tokenizer = loaded(path)
        # A probe shows whether the model may be asked for a lower-case word directly.
        self.letters = {}
        for c in map(chr, [*range(0x61, 0x7B), *range(0xDF, 0x100)]):
            if c.isalpha():
                self.letters[ord(c)] = "".join(x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c)) if self.tokenizer.pre_tokenizer else c
        self.direct = self._whole("Straßeé,") == self._direct("straßeé") + self._whole(",")
        self.forget()

    def forget(self) -> None:
        super().forget()
        self.stems: dict[str, list[int]] = {}

    def cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        return numbered_words(texts)

    def encode(self, words: list[str]) -> list[list[int]]:
        return list(map(self._ids, words))

    def _whole(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _direct(self, stem: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(stem if stem.isascii() else stem.translate(self.letters))]

    def _ids(self, word: str) -> list[int]:
        """Letters and the punctuation after them are split apart by the tokenizer, so each is looked up by itself."""
        if not self.direct or not (m := PLAIN.fullmatch(word)):
            return self._whole(word)
        stem, rest = m[1].lower(), m[2]
        if (ids := self.stems.get(stem)) is None:
            ids = self.stems[stem] = self._direct(stem)
        if rest:
            if (more := self.stems.get(rest)) is None:
                more = self.stems[rest] = self._whole(rest)
            return ids + more
        return ids


def numbered_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words between ASCII white space, numbered, and where each text's words begin and end.

    A text that begins or ends with white space has an empty word there.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    ends = words.offsets.to_numpy()
    return words.flatten().dictionary_encode(), ends - ends[0]


def word_tokens(path: str) -> WordTokens:
    """One for each task: a worker outlives its tasks, and the words it remembered would take memory from whatever runs next."""
    return WordTokens(path)
