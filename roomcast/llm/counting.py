"""Corpus-wide word and n-gram counting with low shuffle volume.

Words are grouped by their bytes. An n-gram is identified by a 64-bit key, which NumPy and Spark
derive identically from its word keys. Tasks pre-aggregate their counts and shuffle them as
compressed blocks, so even an n-gram that makes up a third of the corpus causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, repeat
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.llm.frames import (
    as_list,
    broadcast_bytes,
    map_text_partitions,
    task_count,
)

Key = TypeVar("Key", np.ndarray, Column)
TextBatches = Iterator[tuple[list[bytes], pa.RecordBatch]]

# The seed used by Spark's ``xxhash64``.
SPARK_HASH_SEED = 42
# Approximate number of counts a task buffers, on both the map and reduce sides of the shuffle.
COUNT_BATCH_SIZE = 1_000_000
BLOCK_SCHEMA = "bucket BIGINT, size BIGINT, block BINARY"

_ROTATION_BITS = 23
_KEYS_PER_SLOT = 4
_BIT_SHIFTS = 0, 6, 12


def hash_words(words: pa.BinaryArray, seed: int = SPARK_HASH_SEED) -> np.ndarray:
    """Return the ``xxhash64`` of each word as an unsigned integer."""
    keys = map(xxhash.xxh64_intdigest, as_list(words), repeat(seed))
    return np.fromiter(keys, np.uint64, len(words))


def extended(sequence: Key, word: Key) -> Key:
    """Return the key of ``sequence`` with ``word`` appended. The empty sequence has key zero."""
    if isinstance(sequence, Column):
        wrapped_bits = F.shiftrightunsigned(sequence, 64 - _ROTATION_BITS)
        return (
            F.shiftleft(sequence, _ROTATION_BITS)
            .bitwiseOR(wrapped_bits)
            .bitwiseXOR(word)
        )
    return (sequence << _ROTATION_BITS | sequence >> 64 - _ROTATION_BITS) ^ word


def get_range_bucket(key: Key, n_buckets: int) -> Key:
    """Return the index of the key's bucket among ``n_buckets`` equal-width ranges."""
    if isinstance(key, Column):
        return F.shiftright(F.shiftrightunsigned(key, 32) * n_buckets, 32)
    return ((key >> 32) * n_buckets >> 32).view(np.int64)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter. It has no false negatives, and its false positive rate rises as it fills."""

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> BloomFilter:
        """Build a filter from the ``key`` column, with its size capped at the broadcast limit."""
        n_slots = max(1, min(df.count() // _KEYS_PER_SLOT, broadcast_bytes(df) // 8))
        slot = get_range_bucket(F.col("key"), n_slots).alias("slot")
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        occupied_slots = (
            df.groupBy(slot).agg(F.bit_or(F.expr(bitmask_sql)).alias("bits")).toArrow()
        )
        slots = np.zeros(n_slots, np.int64)
        slots[occupied_slots["slot"].to_numpy()] = occupied_slots["bits"].to_numpy()
        return cls(slots.view(np.uint64))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bitmasks = reduce(
            np.bitwise_or,
            (np.uint64(1) << (keys >> shift & 63) for shift in _BIT_SHIFTS),
        )
        return (
            self.slots[get_range_bucket(keys, len(self.slots))] & bitmasks == bitmasks
        )


def aggregate_text_counts(
    docs: DataFrame,
    passthrough_cols: Sequence[str],
    schema: str,
    count_fn: Callable[[list[bytes], pa.RecordBatch], Iterable[pa.Table]],
) -> DataFrame:
    """Apply ``count_fn`` to batches of texts and sum its ``n`` by the columns in ``schema``."""

    def count_partition(batches: TextBatches) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            buffer += count_fn(*batch)
            if sum(map(len, buffer)) > COUNT_BATCH_SIZE:
                buffer = [_sum_counts(buffer)]
                if len(buffer[0]) > COUNT_BATCH_SIZE // 2:
                    yield from buffer.pop().to_batches(2**16)
        if buffer:
            yield from _sum_counts(buffer).to_batches(2**16)

    partial_counts = map_text_partitions(
        docs, passthrough_cols, f"{schema}, n BIGINT", count_partition
    )
    key_cols = partial_counts.columns[:-1]
    # Tasks have already pre-aggregated, so repartition first to skip Spark's map-side aggregation.
    return (
        partial_counts.repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(F.sum("n").alias("n"))
    )


def count_tuples(
    docs: DataFrame,
    passthrough_cols: Sequence[str],
    key_cols: Sequence[str],
    extract_fn: Callable[[list[bytes], pa.RecordBatch], Iterable[Sequence[np.ndarray]]],
    min_count: int,
    max_occurrences: int,
) -> DataFrame:
    """Return the key tuples that occur at least ``min_count`` times, with their count ``n``.

    ``extract_fn`` yields one key array per column in ``key_cols``, with one entry per occurrence.
    ``max_occurrences`` is an upper bound on the total and only determines the number of buckets.
    """
    n_buckets = max(math.ceil(max_occurrences / COUNT_BATCH_SIZE), 2 * task_count(docs))

    def count_partition(batches: TextBatches) -> Iterator[pa.RecordBatch]:
        buffer: list[Sequence[np.ndarray]] = []
        for batch in batches:
            buffer += (
                key_arrays for key_arrays in extract_fn(*batch) if len(key_arrays[0])
            )
            if sum(len(key_arrays[0]) for key_arrays in buffer) > COUNT_BATCH_SIZE:
                yield from _count_and_pack_tuples(buffer, n_buckets)
                buffer = []
        if buffer:
            yield from _count_and_pack_tuples(buffer, n_buckets)

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            buffer.append(
                pa.table(
                    list(unpack_blocks(batch["block"], len(key_cols) + 1)),
                    [*key_cols, "n"],
                )
            )
            if sum(map(len, buffer[1:])) > COUNT_BATCH_SIZE:
                buffer = [_sum_counts(buffer)]
        totals = _sum_counts(buffer)
        yield from totals.filter(totals["n"].to_numpy() >= min_count).to_batches()

    output_schema = ", ".join(f"{name} BIGINT" for name in (*key_cols, "n"))
    return (
        map_text_partitions(docs, passthrough_cols, BLOCK_SCHEMA, count_partition)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, output_schema)
    )


def pack_blocks(buckets: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Compress 64-bit columns into one ``BLOCK_SCHEMA`` row per run of equal bucket IDs."""
    if len(buckets):
        offsets = _find_run_boundaries(buckets)
        compress = zstandard.ZstdCompressor(level=1).compress
        values = np.array([column.view(np.int64) for column in columns])
        blocks = [
            compress(values[:, start:end].tobytes()) for start, end in pairwise(offsets)
        ]
        metadata = {"bucket": buckets[offsets[:-1]], "size": np.diff(offsets)}
        yield pa.record_batch(metadata | {"block": pa.array(blocks, pa.binary())})


def unpack_blocks(blocks: pa.BinaryArray, n_columns: int) -> np.ndarray:
    """Decompress blocks from ``pack_blocks`` and concatenate each column across them."""
    payloads = map(zstandard.ZstdDecompressor().decompress, blocks.to_pylist())
    return np.hstack(
        [
            np.frombuffer(payload, np.int64).reshape(n_columns, -1)
            for payload in payloads
        ]
    )


def _count_and_pack_tuples(
    chunks: list[Sequence[np.ndarray]], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count and pack tuples, sorting each bucket by first key so that its block compresses well."""
    columns = [np.concatenate(parts) for parts in zip(*chunks)]
    keys = reduce(extended, columns)
    buckets = get_range_bucket(keys, n_buckets)
    secondary_sort_keys = (columns[0] << 32 | keys & 0xFFFFFFFF) // n_buckets
    order = np.argsort(
        buckets.view(np.uint64) * ((2**64 - 1) // n_buckets) + secondary_sort_keys
    )
    boundaries = _find_run_boundaries(*(column[order] for column in columns))
    first_indices = order[boundaries[:-1]]
    return pack_blocks(
        buckets[first_indices],
        *(column[first_indices] for column in columns),
        np.diff(boundaries),
    )


def _find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))


def _sum_counts(tables: Iterable[pa.Table]) -> pa.Table:
    counts = pa.concat_tables(tables)
    groups = counts.group_by(counts.column_names[:-1], use_threads=False)
    return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
