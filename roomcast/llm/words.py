"""Vectorized word tokenization of UTF-8 text batches, without a Python object per token."""

import re
from collections.abc import Callable, Sequence
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from roomcast.llm.arrays import RaggedArray, ranges

T = TypeVar("T")


def build_byte_class(pattern: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table of the byte values that match a regex."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NOT_SPACE = build_byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class(rb"[0-9A-Za-z\x80-\xFF]")
UTF8_START_BYTE = build_byte_class(rb"[^\x80-\xBF]")


def in_byte_class(data: np.ndarray, byte_class: np.ndarray) -> np.ndarray:
    """Return ``byte_class[data]``, computed several times faster than NumPy indexing."""
    return np.frombuffer(data.tobytes().translate(byte_class.tobytes()), bool)


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded texts: one row of ``ids`` per text, indexing into ``spellings``."""

    ids: RaggedArray
    spellings: pa.BinaryArray

    def distinct(self) -> list[bytes]:
        return self.spellings.to_numpy(zero_copy_only=False).tolist()

    def window_starts(self, width: int) -> RaggedArray:
        """Return the start offsets in ``ids.values`` of each text's ``width``-token windows."""
        return ranges(
            self.ids.offsets[:-1], np.maximum(self.ids.lengths - width + 1, 0)
        )


def split_words(
    texts: Sequence[bytes], byte_class: np.ndarray = NOT_SPACE
) -> TokenizedBatch:
    """Tokenize texts into maximal runs of bytes in ``byte_class``."""
    batch = RaggedArray.from_bytes(texts)
    is_word_byte = in_byte_class(batch.values, byte_class)
    is_word_start = _mark_text_starts(~is_word_byte[:-1], batch) & is_word_byte
    offsets = np.searchsorted(np.flatnonzero(is_word_start), batch.offsets)
    return _dictionary_encode(
        batch.values[is_word_byte], np.flatnonzero(is_word_start[is_word_byte]), offsets
    )


def split_lowercase_words(
    texts: Sequence[bytes], byte_class: np.ndarray = NOT_SPACE
) -> TokenizedBatch:
    """Tokenize like ``split_words``, lowercasing only the ASCII letters A-Z."""
    return split_words([text.lower() for text in texts], byte_class)


def split_at_boundaries(
    texts: Sequence[bytes], boundary_fn: Callable[[np.ndarray], np.ndarray]
) -> TokenizedBatch:
    """Split texts losslessly. ``boundary_fn(data)[i]`` splits between bytes ``i`` and ``i + 1``."""
    batch = RaggedArray.from_bytes(texts)
    starts = np.flatnonzero(_mark_text_starts(boundary_fn(batch.values), batch))
    return _dictionary_encode(
        batch.values, starts, np.searchsorted(starts, batch.offsets)
    )


def pack_byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a 16-bit integer."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _mark_text_starts(is_boundary: np.ndarray, batch: RaggedArray) -> np.ndarray:
    is_start = np.empty(len(batch.values), bool)
    is_start[1:] = is_boundary
    is_start[batch.offsets[:-1][batch.lengths > 0]] = True
    return is_start


def _dictionary_encode(
    data: np.ndarray, starts: np.ndarray, text_offsets: np.ndarray
) -> TokenizedBatch:
    encoded = (
        RaggedArray(data, np.append(starts, len(data))).to_binary().dictionary_encode()
    )
    return TokenizedBatch(
        RaggedArray(encoded.indices.to_numpy(), text_offsets), encoded.dictionary
    )


class GenerationalCache(Generic[T]):
    """Memoizes an expensive per-word function in two generations of about ``capacity`` entries."""

    LONGEST_KEPT = 64

    def __init__(
        self, compute: Callable[[list[bytes]], Sequence[T]], capacity: int = 300_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._young: dict[bytes, T] = {}
        self._old: dict[bytes, T] = {}

    def __call__(self, words: list[bytes]) -> list[T]:
        if len(self._young) > self._capacity:
            self._young, self._old = {}, self._young
        young, old = self._young, self._old
        young_misses = [word for word in words if word not in young]
        uncached = [word for word in young_misses if word not in old]
        young.update((word, old.pop(word)) for word in young_misses if word in old)
        young.update(zip(uncached, self._compute(uncached)))
        results = [young[word] for word in words]
        for word in uncached:
            if len(word) > self.LONGEST_KEPT:
                del young[word]
        return results
