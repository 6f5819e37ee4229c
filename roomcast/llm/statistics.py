"""Exact full-text statistics shared by the quality rules and the quality classifier."""

from functools import cached_property

import numpy as np
import pandas as pd
import xxhash

from roomcast.llm.arrays import RaggedArray, encode_composite_keys, sorted_unique
from roomcast.llm.words import build_byte_class, split_words

WORD_CHARACTER = build_byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
SYMBOL = build_byte_class(rb"[#*$%&|<>]")

# Scripts are detected by each letter's leading UTF-8 byte. "brahmic" covers Devanagari to Tibetan.
SCRIPTS = {
    "latin": build_byte_class(rb"[A-Za-z\xC3-\xC9]"),
    "greek": build_byte_class(rb"[\xCE\xCF]"),
    "cyrillic": build_byte_class(rb"[\xD0-\xD3]"),
    "hebrew": build_byte_class(rb"\xD7"),
    "arabic": build_byte_class(rb"[\xD8-\xDB]"),
    "brahmic": build_byte_class(rb"\xE0"),
    "han_kana": build_byte_class(rb"[\xE3-\xE9]"),
    "hangul": build_byte_class(rb"[\xEA-\xED]"),
    "other": build_byte_class(rb"[\xD4-\xD6\xDC-\xDF\xE1]"),
}
LETTER_OR_DIGIT = np.any([build_byte_class(rb"[0-9]"), *SCRIPTS.values()], axis=0)

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class TextStatistics:
    """Statistics for a batch of texts, one array entry per text. Words split on ASCII whitespace."""

    def __init__(self, texts: list[bytes]):
        self._texts = texts
        self._words = split_words(texts)
        batch = RaggedArray.from_bytes(texts)
        self._byte_counts = np.array(
            [np.bincount(text, minlength=256) for text in batch]
        )
        self.n_words = self._words.ids.lengths

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that match a mask from ``build_byte_class``."""
        return self._byte_counts[:, byte_mask].sum(axis=1)

    @cached_property
    def script(self) -> np.ndarray:
        """The dominant script, or ``none`` if there are no letters. Ties go to the first listed."""
        letter_counts = [np.zeros(len(self._texts)), *map(self.count, SCRIPTS.values())]
        return np.array(["none", *SCRIPTS])[np.argmax(letter_counts, axis=0)]

    @cached_property
    def n_lines(self) -> np.ndarray:
        """The number of non-blank lines."""
        return np.array([len(lines) for lines in self._lines])

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """The number of non-blank lines that duplicate an earlier line."""
        return self.n_lines - [len(set(lines)) for lines in self._lines]

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        ids = self._words.ids
        return np.bincount(
            sorted_unique(ids.rows << 32 | ids.values) >> 32, minlength=len(ids)
        )

    def n_repeat_words(self, width: int = 3) -> np.ndarray:
        """Count the words covered by any n-gram of ``width`` words that repeats within its text."""
        ids = self._words.ids
        starts = self._words.window_starts(width)
        ngram_keys = encode_composite_keys(
            starts.rows, *(ids.values[starts.values + i] for i in range(width))
        )
        repeated_starts = starts.values[pd.Index(ngram_keys).duplicated(keep=False)]
        is_covered = np.zeros(len(ids.values), bool)
        for i in range(width):
            is_covered[repeated_starts + i] = True
        return ids.sums(is_covered)

    def smallest_shingle(self, width: int = 5) -> np.ndarray:
        """Return the minimum ``width``-word shingle hash, or the hash of all words if fewer."""
        ids = self._words.ids
        starts = self._words.window_starts(width)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self._words.distinct()), np.uint64
        )
        shingle_hashes = np.zeros(len(starts.values), np.uint64)
        for i in range(width):
            shingle_hashes = (
                shingle_hashes + word_hashes[ids.values[starts.values + i]]
            ) * _HASH_BASE
        min_hashes = np.zeros(len(ids), np.uint64)
        has_shingles = starts.lengths > 0
        min_hashes[has_shingles] = np.minimum.reduceat(
            shingle_hashes, starts.offsets[:-1][has_shingles]
        )
        for row in np.flatnonzero(~has_shingles):
            min_hashes[row] = xxhash.xxh3_64_intdigest(
                b" ".join(self._texts[row].split())
            )
        return min_hashes.view(np.int64)

    @cached_property
    def _lines(self) -> list[list[bytes]]:
        return [
            [line for line in text.split(b"\n") if line.strip()] for text in self._texts
        ]
