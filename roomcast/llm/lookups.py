"""Look up each row's 64-bit keys in a table and sum the matching values per row.

A table small enough to broadcast is searched map-side. A larger one is partitioned into buckets.
Each batch of consecutive rows sends one packed block of keys per bucket and gets a block of sums back.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.execution import broadcast_if_small, pin
from roomcast.llm.arrays import slice_by_budget
from roomcast.llm.counting import (
    BLOCK_SCHEMA,
    COUNT_BATCH_SIZE,
    get_range_bucket,
    pack_blocks,
    unpack_blocks,
)

# Approximate sizes per task: the target number of table rows and the maximum number of lookup keys.
ROWS_PER_BUCKET = 400_000
KEYS_PER_TASK = 4_000_000
# Process buckets in several passes so that only a fraction of the keys is in shuffle files at once.
_TURNS = 3

LOOKUP_REQUESTS_TYPE = f"ARRAY<STRUCT<{BLOCK_SCHEMA}>>"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "size": pa.int64(), "block": pa.binary()}
)


class LookupTable:
    """A task-local, in-memory table with a unique ``key`` column and double value columns."""

    def __init__(self, table: pa.Table):
        self._keys, *self._values = (
            column.to_numpy() for column in table.sort_by("key").columns
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found and a row of values per column (zero for missing keys)."""
        # Searching for keys in sorted order is several times faster due to CPU cache locality.
        order = np.argsort(keys)
        positions = np.empty(len(keys), np.int64)
        positions[order] = np.searchsorted(self._keys, keys[order])
        is_found = positions < len(self._keys)
        is_found[is_found] = self._keys[positions[is_found]] == keys[is_found]
        result = np.zeros((len(self._values), len(keys)))
        for result_row, values in zip(result, self._values):
            result_row[is_found] = values[positions[is_found]]
        return is_found, result


def get_bucket_count(table: DataFrame) -> int:
    """Return the number of buckets to partition ``table`` into."""
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(table.count() / ROWS_PER_BUCKET), parallelism)


def questions(
    keys: np.ndarray, rows: np.ndarray, n_rows: int, n_buckets: int
) -> pa.ListArray:
    """Build the ``LOOKUP_REQUESTS_TYPE`` column for a batch. Its first row holds all of its keys."""
    buckets = get_range_bucket(keys.view(np.uint64), n_buckets)
    order = np.argsort(buckets * n_rows + rows)
    packed = pack_blocks(buckets[order], keys[order], rows[order])
    blocks = next(
        packed, pa.RecordBatch.from_pylist([], _BLOCK_ARROW_SCHEMA)
    ).to_struct_array()
    return pa.ListArray.from_arrays([0, *[len(blocks)] * n_rows], blocks)


def sum_lookups_by_row(rows: DataFrame, table: DataFrame, n_buckets: int) -> DataFrame:
    """Return ``row`` and the sum of each value column of ``table`` over that row's lookup keys.

    ``rows`` must be materialized, with a ``questions`` column and a ``row`` id that is consecutive
    within each batch. Rows without keys are omitted from the result. Skewed buckets that receive
    many lookup keys are salted across several tasks.
    """
    value_columns = table.columns[1:]
    if table.isEmpty():
        return table.toDF("row", *value_columns)

    def look_up_blocks(blocks: pa.Table, bucket_table: pa.Table) -> pa.Table:
        lookup_table = LookupTable(bucket_table.select(["key", *value_columns]))
        results = []
        for chunk in slice_by_budget(blocks["size"].to_numpy(), COUNT_BATCH_SIZE // 2):
            keys, row_offsets = unpack_blocks(blocks["block"][chunk], 2)
            base_row_ids = np.repeat(
                blocks["row"][chunk].to_numpy(), blocks["size"][chunk].to_numpy()
            )
            starts = np.flatnonzero(np.diff(base_row_ids + row_offsets, prepend=-1))
            sums = np.add.reduceat(lookup_table.look_up(keys)[1], starts, axis=1)
            results += pack_blocks(base_row_ids[starts], row_offsets[starts], *sums)
        return pa.Table.from_batches(results, _BLOCK_ARROW_SCHEMA)

    def merge_partial_sums(group_key: tuple, blocks: pa.Table) -> pa.Table:
        row_offsets, *sums = unpack_blocks(blocks["block"], len(value_columns) + 1)
        unique_offsets, inverse = np.unique(row_offsets, return_inverse=True)
        totals = (np.bincount(inverse, column.view(np.float64)) for column in sums)
        return pa.table(
            [group_key[0].as_py() + unique_offsets, *totals], ["row", *value_columns]
        )

    blocks = rows.select("row", F.inline("questions"))
    n_parts = F.ceil(F.sum("size") / KEYS_PER_TASK).alias("n_parts")
    salt_counts = broadcast_if_small(pin(blocks.groupBy("bucket").agg(n_parts)))
    requests_df = blocks.join(salt_counts, "bucket").withColumn(
        "part", F.pmod(F.xxhash64("row"), "n_parts")
    )
    lookup_df = table.withColumn(
        "bucket", get_range_bucket(F.col("key"), n_buckets)
    ).join(salt_counts, "bucket")
    lookup_df = lookup_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    )

    def run_pass(pass_idx: int) -> DataFrame:
        sides = (
            side.filter(F.col("bucket") % _TURNS == pass_idx)
            for side in (requests_df, lookup_df)
        )
        left, right = (side.drop("n_parts").groupBy("bucket", "part") for side in sides)
        results_df = (
            left.cogroup(right)
            .applyInArrow(look_up_blocks, BLOCK_SCHEMA)
            .toDF("carrier", "size", "block")
        )
        schema = ", ".join(
            ["row BIGINT", *(f"{name} DOUBLE" for name in value_columns)]
        )
        return pin(
            results_df.groupBy("carrier").applyInArrow(merge_partial_sums, schema)
        )

    partial_sums = reduce(DataFrame.union, map(run_pass, range(_TURNS)))
    return partial_sums.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
