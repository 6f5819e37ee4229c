"""Cuckoo filters over 128-bit keys (Fan, Andersen, Kaminsky and Mitzenmacher, 2014).

A key consists of two 64-bit halves of a hash. The high half selects the shard. The low half
provides a 16-bit fingerprint and the first of two candidate buckets. The false positive rate is
about 1 in 10,000, and there are no false negatives.
"""

from __future__ import annotations

import random

import numpy as np

SLOTS_PER_BUCKET = 4
INITIAL_LOAD_FACTOR = 0.6
MAX_KICKS = 500


class FilterFullError(Exception):
    """An insert found no free slot. The filter has lost a key and must be rebuilt at a larger size."""


class CuckooFilter:
    def __init__(self, buckets: np.ndarray):
        self._buckets = buckets
        self._mask = len(buckets) - 1

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter from the low 64 bits of each key, leaving spare capacity for inserts."""
        n_buckets = 1 << max(
            3, int(len(keys) / SLOTS_PER_BUCKET / INITIAL_LOAD_FACTOR).bit_length()
        )
        while True:
            try:
                return cls(np.zeros((n_buckets, SLOTS_PER_BUCKET), "<u2")).insert(
                    np.sort(keys)
                )
            except FilterFullError:
                n_buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, primary, alternate = self._places(keys)
        candidate_slots = np.hstack([self._buckets[primary], self._buckets[alternate]])
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> CuckooFilter:
        """Bulk-insert keys into free slots, falling back to eviction for those that do not fit."""
        fingerprints, *candidate_buckets = self._places(keys)
        pending = np.arange(len(keys))
        for slot in range(SLOTS_PER_BUCKET):
            for buckets in candidate_buckets:
                insertable = np.flatnonzero(self._buckets[buckets[pending], slot] == 0)
                target_buckets, first_indices = np.unique(
                    buckets[pending[insertable]], return_index=True
                )
                self._buckets[target_buckets, slot] = fingerprints[
                    pending[insertable[first_indices]]
                ]
                pending = np.delete(pending, insertable[first_indices])
        for fingerprint, bucket in zip(
            fingerprints[pending].tolist(), candidate_buckets[0][pending].tolist()
        ):
            self._kick(fingerprint, bucket)
        return self

    def delete(self, keys: np.ndarray) -> CuckooFilter:
        """Remove keys. Deleting a key that was never inserted may remove another key's fingerprint."""
        for fingerprint, primary, alternate in zip(*self._places(keys)):
            bucket = self._buckets[
                primary if fingerprint in self._buckets[primary] else alternate
            ]
            bucket[bucket.tolist().index(fingerprint)] = 0
        return self

    def _kick(self, fingerprint: int, bucket: int) -> None:
        rng = random.Random(fingerprint)
        for _ in range(MAX_KICKS):
            entries = self._buckets[bucket].tolist()
            slot = entries.index(0) if 0 in entries else rng.randrange(SLOTS_PER_BUCKET)
            self._buckets[bucket, slot], fingerprint = fingerprint, entries[slot]
            if not fingerprint:
                return
            bucket = self._other(bucket, fingerprint)
        raise FilterFullError

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's non-zero fingerprint and its two candidate bucket indices."""
        fingerprints = (keys >> 32) % 0xFFFF + 1
        primary = keys & self._mask
        return fingerprints, primary, self._other(primary, fingerprints)

    def _other(
        self, bucket: int | np.ndarray, fingerprint: int | np.ndarray
    ) -> int | np.ndarray:
        return (bucket ^ (fingerprint * 0x5BD1E995 | 1)) & self._mask
