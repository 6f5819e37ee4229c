"""Order-dependent per-key operations that tolerate data skew.

A plain window sends all rows of a key to one task. Max-row and top-N selection avoid that by first
reducing within each input partition. ``lead``, ``add_running_count`` and ``forward_fill`` need every
row, so they range-partition skewed keys into slices and propagate a small summary between slices.
Their ``order`` must be a total ordering: only exact duplicate rows may tie.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.execution import broadcast_if_small, pin

SKEW_THRESHOLD_SETTING = "spark.roomcast.crowdedKeyRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 250_000
SORT_ROWS_SETTING = "spark.roomcast.sortedRowsPerTask"
DEFAULT_SORT_ROWS = 500_000

# Up to this many skewed keys are pushed down to the scan as literals. Larger sets use a join.
_MOST_KEYS_LISTED = 1000
# Counting rows per hash bucket detects skew without shuffling every distinct key.
_NUM_HASH_BUCKETS = 2**14

Order = Sequence[Column | str]


@dataclass(frozen=True)
class SkewedKeys:
    """Keys with too many rows for one task. They affect only the query plan, never the result."""

    keys: list | DataFrame
    slice_count: int
    # Number of tasks needed to sort the rows of the non-skewed keys.
    task_count: int = 1

    @classmethod
    def among(cls, key_counts: DataFrame) -> SkewedKeys:
        """Detect skewed keys from a two-column DataFrame of keys and their row counts."""
        conf = key_counts.sparkSession.conf
        skew_threshold = int(
            conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD_ROWS))
        )
        rows_per_task = int(conf.get(SORT_ROWS_SETTING, str(DEFAULT_SORT_ROWS)))
        key_counts = key_counts.toDF("_crowd", "rows")
        is_skewed = F.col("rows") > skew_threshold
        # Group all non-skewed keys under null, which sorts first.
        grouped = key_counts.groupBy(F.when(is_skewed, F.col("_crowd")).alias("pool"))
        ranked = grouped.agg(F.sum("rows").alias("rows")).orderBy(
            F.isnotnull("pool"), F.desc("rows")
        )
        # A top-N runs as one job, whereas a plain limit scans more and more partitions per attempt.
        top_counts = dict(ranked.take(_MOST_KEYS_LISTED + 2))
        task_count = math.ceil((top_counts.pop(None, 0) or 1) / rows_per_task)
        keys = list(top_counts)
        skewed_row_count = sum(top_counts.values())
        if len(keys) > _MOST_KEYS_LISTED:
            skewed_counts = pin(key_counts.dropna().where(is_skewed))
            keys = broadcast_if_small(skewed_counts.select("_crowd"))
            (skewed_row_count,) = skewed_counts.agg(F.sum("rows")).first()
        return cls(keys, math.ceil(4 * skewed_row_count / skew_threshold), task_count)

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by key into (non-skewed, skewed) DataFrames."""
        if isinstance(self.keys, list):
            is_skewed = F.col(key).isin(self.keys)
            return rows.where(~is_skewed | F.isnull(key)), rows.where(is_skewed)
        join_condition = F.col(key) == F.col("_crowd")
        return rows.join(self.keys, join_condition, "left_anti"), rows.join(
            self.keys, join_condition, "left_semi"
        )

    def deal(self, non_skewed: DataFrame, key: str) -> DataFrame:
        """Repartition non-skewed rows so that task count, not task size, grows with the data.

        By default, Spark sizes partitions by compressed bytes and never exceeds the configured
        number of shuffle partitions.
        """
        if self.task_count == 1:
            return non_skewed
        parallelism = non_skewed.sparkSession.sparkContext.defaultParallelism
        return non_skewed.repartition(max(self.task_count, parallelism), key)


def max_row_per_key(
    rows: DataFrame, key: Sequence[str], rank: Order, *extras: Column
) -> DataFrame:
    """Return the row with the highest ``rank`` per key (nulls lowest), plus any extra aggregates."""
    value_columns = [name for name in rows.columns if name not in key]
    aggregated = rows.groupBy(*key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*rank)).alias("_pick"), *extras
    )
    return aggregated.select(*key, "_pick.*", *aggregated.columns[len(key) + 1 :])


def reduce_by_key_range(
    rows: DataFrame, key: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn``, an aggregation by ``key``, and range-partition the result by key.

    Intended for mostly unique keys, where sorting rows before the shuffle would save nothing and
    the single shuffle also partitions the result for writing. Only skewed keys, and the few that
    share their hash buckets, are aggregated before the shuffle. ``rows`` is scanned several times.
    """
    hashed = rows.withColumn(
        "_hash", F.pmod(F.xxhash64(*key), F.lit(_NUM_HASH_BUCKETS))
    )
    skewed_keys = SkewedKeys.among(hashed.groupBy("_hash").count())
    if not skewed_keys.slice_count:
        return reduce_fn(rows.repartitionByRange(skewed_keys.task_count, *key))
    non_skewed, skewed = (
        part.drop("_hash") for part in skewed_keys.split(hashed, "_hash")
    )
    reduced = reduce_fn(non_skewed.repartitionByRange(skewed_keys.task_count, *key))
    return reduced.unionByName(reduce_fn(skewed).repartitionByRange(*key))


def earliest_first_rank(ts: str) -> Column:
    """Return a rank that makes ``max_row_per_key`` select the earliest timestamp."""
    return -F.unix_micros(ts)


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``row_no``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit before the
    shuffle. Above it, keys are salted with the input partition ID and limited in two stages.
    """

    def rank_and_limit(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn("row_no", row_number).where(F.col("row_no") <= limit)

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = rows.withColumn("_salt", F.spark_partition_id())
        rows = rank_and_limit(salted, *key, "_salt").drop("_salt")
    return rank_and_limit(rows, *key)


def lead(
    rows: DataFrame,
    key: str,
    order: Order,
    value: Column,
    offset: int,
    name: str,
    crowds: SkewedKeys | None = None,
) -> DataFrame:
    """Add column ``name`` with the value ``offset`` rows ahead in the key, or null past its end.

    Pass precomputed skewed keys as ``crowds`` to skip the skew detection scan.
    """

    def apply_plain_window(df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(key).orderBy(*order)
        return df.withColumn(name, F.lead(value, offset).over(key_window))

    def apply_sliced_window(sliced: DataFrame) -> DataFrame:
        # Looking past the end of a slice needs only the first `offset` rows of each later slice.
        slice_heads = top_n_per_key(sliced, [key, "_slice"], order, offset)
        lookahead_window = (
            Window.partitionBy(key).orderBy("_slice", "row_no").rowsBetween(1, offset)
        )
        lookahead = (
            slice_heads.withColumn(
                "_next",
                F.collect_list(F.struct(value.alias("v"))).over(lookahead_window),
            )
            .groupBy(key, "_slice")
            .agg(F.max_by("_next", "row_no").alias("_next"))
        )
        slice_window = Window.partitionBy(key, "_slice").orderBy(*order)
        full_slice_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rows_past_end = (
            F.row_number().over(slice_window)
            + offset
            - F.count("*").over(full_slice_window)
        )
        windowed = sliced.withColumns(
            {name: F.lead(value, offset).over(slice_window), "_over": rows_past_end}
        )
        lookahead_value = F.get("_next", (F.col("_over") - 1).cast("int"))["v"]
        return (
            windowed.join(lookahead, [key, "_slice"])
            .withColumn(
                name, F.when(F.col("_over") > 0, lookahead_value).otherwise(F.col(name))
            )
            .drop("_over", "_next")
        )

    return _apply_skew_aware_window(
        rows, key, order, apply_plain_window, apply_sliced_window, crowds
    )


def add_running_count(
    rows: DataFrame, key: str, order: Order, condition: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the inclusive running count of rows matching ``condition`` per key."""

    def running_count(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return F.count_if(condition).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def apply_plain_window(df: DataFrame) -> DataFrame:
        return df.withColumn(name, running_count(key))

    def apply_sliced_window(sliced: DataFrame) -> DataFrame:
        totals = sliced.groupBy(key, "_slice").agg(
            F.count_if(condition).alias("_total")
        )
        preceding_total = F.sum("_total").over(
            Window.partitionBy(key).orderBy("_slice")
        ) - F.col("_total")
        return (
            sliced.withColumn(name, running_count(key, "_slice"))
            .join(
                totals.select(key, "_slice", preceding_total.alias("_before")),
                [key, "_slice"],
            )
            .withColumn(name, F.col(name) + F.col("_before"))
            .drop("_before")
        )

    return _apply_skew_aware_window(
        rows, key, order, apply_plain_window, apply_sliced_window
    )


def forward_fill(rows: DataFrame, key: str, order: Order, name: str) -> DataFrame:
    """Fill nulls in column ``name`` with the key's last preceding non-null value, if any."""

    def last_non_null(
        partition_cols: Sequence[str], order_cols: Order, frame_end: int
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.last(name, True).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def apply_plain_window(df: DataFrame) -> DataFrame:
        return df.withColumn(name, last_non_null([key], order, 0))

    def apply_sliced_window(sliced: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(key, "_slice").orderBy(*order)
        )
        windowed = sliced.withColumns(
            {name: last_non_null([key, "_slice"], order, 0), "_place": row_number}
        )
        last_values = windowed.groupBy(key, "_slice").agg(
            F.max_by(name, "_place").alias(name)
        )
        preceding_values = last_values.select(
            key, "_slice", last_non_null([key], ["_slice"], -1).alias("_before")
        )
        filled = windowed.join(preceding_values, [key, "_slice"]).withColumn(
            name, F.coalesce(name, "_before")
        )
        return filled.drop("_place", "_before")

    return _apply_skew_aware_window(
        rows, key, order, apply_plain_window, apply_sliced_window
    )


def _apply_skew_aware_window(
    rows: DataFrame,
    key: str,
    order: Order,
    apply_plain_window: Callable[[DataFrame], DataFrame],
    apply_sliced_window: Callable[[DataFrame], DataFrame],
    crowds: SkewedKeys | None = None,
) -> DataFrame:
    """Apply a plain window to non-skewed keys and a per-``_slice`` window to skewed keys."""
    crowds = crowds or SkewedKeys.among(rows.groupBy(key).count())
    if not crowds.slice_count:
        return apply_plain_window(crowds.deal(rows, key))

    non_skewed, skewed = crowds.split(rows, key)
    # Range partitioning balances both bursty and uniform data, and the serial number lets it split
    # runs of duplicate rows. The local sort keeps that numbering deterministic across task retries.
    # Range boundaries are sampled, so the slices are materialized before use.
    sliced = pin(
        skewed.sortWithinPartitions(*order, key)
        .withColumn("_serial", F.monotonically_increasing_id())
        .repartitionByRange(crowds.slice_count, key, *order, "_serial")
        .withColumn("_slice", F.spark_partition_id())
        .drop("_serial")
    )
    return apply_plain_window(crowds.deal(non_skewed, key)).unionByName(
        apply_sliced_window(sliced).drop("_slice")
    )
