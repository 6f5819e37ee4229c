"""Compute 64-bit hash keys for the word n-grams in a batch of texts.

Each text is padded with an empty word at both ends as a boundary token. Hashing is vectorized over
the text buffer, so a corpus scan builds no vocabulary and allocates very few Python objects.
"""

from collections.abc import Iterable
from functools import reduce

import numpy as np
import xxhash

from roomcast.llm.arrays import RaggedArray, running_total
from roomcast.llm.counting import extended
from roomcast.llm.words import NOT_SPACE

# The longest word that fits in two 8-byte lanes, with one byte reserved for its length.
_MAX_SHORT_WORD_BYTES = 15
_LANE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# The increment and the multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_SEED, *_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], "u8"
)


class NgramBatch:
    """The n-grams in a batch of texts, each identified by its width and end position."""

    def __init__(self, texts: list[bytes]):
        data = b" ".join([b"", *texts, b""]).lower()
        is_word_byte = np.frombuffer(data.translate(NOT_SPACE.tobytes()), bool)
        starts, ends = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        text_lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        offsets = np.searchsorted(starts, running_total(text_lengths + 1))

        boundaries = np.repeat(offsets, 2)[1:-1]
        word_keys = np.insert(
            _hash_spans(data, starts, ends - starts),
            boundaries,
            compute_word_keys([b""]),
        )
        keys_by_text = RaggedArray.from_lengths(word_keys, np.diff(offsets) + 2)
        self.n_tokens = keys_by_text.lengths - 1
        self.rows = keys_by_text.rows
        self._by_width = [word_keys]
        self._behind = np.arange(len(word_keys)) - np.repeat(
            keys_by_text.offsets[:-1], keys_by_text.lengths
        )

    def tokens(self) -> np.ndarray:
        """Return the positions of all words and end-of-text tokens."""
        return np.flatnonzero(self._behind)

    def fitting(self, ends: np.ndarray, width: int) -> np.ndarray:
        """Filter ``ends`` to positions where an n-gram of ``width`` fits within a single text."""
        return ends[self._behind[ends] >= width - 1]

    def keys(self, ends: np.ndarray, width: int) -> np.ndarray:
        while len(self._by_width) < width:
            self._by_width.append(
                extended(np.roll(self._by_width[-1], 1), self._by_width[0])
            )
        return self._by_width[width - 1][ends]


def compute_word_keys(words: list[bytes]) -> np.ndarray:
    """Return the uint64 hash key of each word. Words must already be lowercased."""
    batch = RaggedArray.from_bytes(words)
    return _hash_spans(batch.values.tobytes(), batch.offsets[:-1], batch.lengths)


def compute_sequence_key(words: Iterable[str]) -> int:
    """Return the suffix tree lookup key for a sequence of lowercased words."""
    keys = compute_word_keys([word.encode() for word in words])
    return reduce(extended, keys[:, None]).view(np.int64).item()


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    lanes = np.ndarray(len(data) + 9, "<u8", data + bytes(16), strides=1)
    head = lanes[starts] & _LANE_MASKS.take(lengths, mode="clip")
    tail = lanes[8:][starts] & _LANE_MASKS.take(lengths - 8, mode="clip")
    keys = _mix_bits(_mix_bits(head ^ _SEED) ^ tail ^ lengths.view(np.uint64) << 56)
    long_indices = np.flatnonzero(lengths > _MAX_SHORT_WORD_BYTES)
    spans = zip(
        starts[long_indices].tolist(),
        (starts[long_indices] + lengths[long_indices]).tolist(),
    )
    keys[long_indices] = [
        xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans
    ]
    return keys


def _mix_bits(keys: np.ndarray) -> np.ndarray:
    for multiplier in _MULTIPLIERS:
        keys *= multiplier
        keys ^= keys >> 31
    return keys
