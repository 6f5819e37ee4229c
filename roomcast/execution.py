"""Helpers that tune Spark execution without changing query results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from roomcast.session import set_active_session, create_scratch_folder

BROADCAST_BYTES_CONF = "spark.roomcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
# Telemetry expands to ten times its on-disk size during a sort.
_SORT_PARTITION_BYTES = "16m"

T = TypeVar("T")


def pin(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage so that executor loss cannot change its rows.

    The result is read back through ``spark``. This lets a micro-batch move out of its stream's own
    session, where adaptive query execution may be disabled.
    """
    spark = spark or rows.sparkSession
    path = f"{create_scratch_folder(spark, 'pinned')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame used by several actions for the duration of a ``with`` block."""
    was_cached = rows.is_cached
    try:
        yield rows if was_cached else rows.persist()
    finally:
        if not was_cached:
            rows.unpersist()


def with_columns_no_pushdown(
    rows: DataFrame, expressions: dict[str, Column]
) -> DataFrame:
    """Add expensive columns behind a pushdown barrier so later filters do not recompute them.

    Catalyst inlines an expression into every filter it pushes through a projection, but it does
    not push a filter through the generator that produces the column.
    """
    other_columns = [name for name in rows.columns if name not in expressions]
    return rows.withColumns(expressions).select(
        *other_columns, F.inline(F.array(F.struct(*expressions)))
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores; leave larger ones unshuffled."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        rows.rdd.getNumPartitions() <= num_cores and len(rows.inputFiles()) < num_cores
    )
    return rows.repartition(num_cores) if is_small else rows


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the file split size so that each task can sort its input in memory.

    An explicitly configured split size is left unchanged.
    """
    is_unset = spark.conf.get(_MAX_PARTITION_BYTES_CONF, None) is None
    if is_unset:
        spark.conf.set(_MAX_PARTITION_BYTES_CONF, _SORT_PARTITION_BYTES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_MAX_PARTITION_BYTES_CONF)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold.

    The estimate assumes flat columns and numeric arrays.
    """
    row_bytes = F.lit(8 * (len(rows.columns) + 1)).cast("bigint")
    for name, data_type in rows.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += F.zeroifnull(F.octet_length(name))
        elif data_type.startswith("array"):
            row_bytes += 8 * F.zeroifnull(F.array_size(name))
    (total_bytes,) = rows.agg(F.sum(row_bytes)).first()
    max_bytes = int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    return (total_bytes or 0) <= max_bytes


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a join's lookup side if it fits; otherwise let the join shuffle.

    When the other side is raw readings, Spark's runtime size statistics would only be available
    after the readings had already been shuffled.
    """
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def prepare_skew_join_lookup(lookup_df: DataFrame, *join_keys: str) -> DataFrame:
    """Repartition a lookup side grouped by ``join_keys`` to enable skew join optimization.

    Spark only splits a skewed partition if it shuffles both sides for the join itself. It would
    otherwise reuse the partitioning from the aggregation, so that partitioning is discarded.
    """
    return lookup_df.repartition(F.xxhash64(*join_keys))


def collect_time_bounds(
    rows: DataFrame, start: Column | str, end: Column | str
) -> list[Column]:
    """Eagerly collect the minimum ``start`` and maximum ``end`` as literals for scan pushdown."""
    bounds = rows.agg(F.unix_micros(F.min(start)), F.unix_micros(F.max(end))).first()
    return [F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in bounds]


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, which Spark evaluates without a Python worker."""
    structs = (
        F.struct(*map(F.lit, row)).cast(StructType.fromDDL(schema)) for row in rows
    )
    return spark.tvf.inline(
        F.array(*structs).cast(ArrayType(StructType.fromDDL(schema)))
    )


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run a few independent steps in parallel threads to make use of otherwise idle cores.

    The steps share the caller's session, scratch scope and load log.
    """

    def run_in_session(step: Callable[[], T]) -> T:
        set_active_session(spark)
        return step()

    steps = [partial(copy_context().run, run_in_session, step) for step in steps]
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        return [future.result() for future in [pool.submit(step) for step in steps]]
