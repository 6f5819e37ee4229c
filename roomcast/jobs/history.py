"""Maintenance jobs for date-partitioned tables. Each job modifies only the affected partitions."""

from collections.abc import Collection
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.execution import create_literal_df
from roomcast.operators.readings import conform_readings
from roomcast.sources.day_table import DayTable, Load
from roomcast.sources.table import DATE_COLUMN
from roomcast.sources.warehouse import (
    BATCH_READINGS,
    HISTORY,
    HOT_EVENTS,
    HOURLY_ENRICHED,
    HOURLY_TOTALS,
    LATEST_PER_DEVICE,
    LATEST_STATE,
    UNIQUE_READINGS,
    Warehouse,
)

RETENTION_DAYS = 365
TEST_DEVICE_PATTERN = "device-%"
SMALL_FILE_BYTES = 32 * 2**20
# Tables that copy or aggregate readings, in dependency order (upstream first).
DERIVED_TABLES = (
    BATCH_READINGS,
    UNIQUE_READINGS,
    HOT_EVENTS,
    HOURLY_TOTALS,
    HOURLY_ENRICHED,
    LATEST_PER_DEVICE,
    LATEST_STATE,
)


def append_readings(
    readings: DataFrame, warehouse: Warehouse, shape: str = "wide"
) -> Load:
    """Append readings to the history table without deduplication."""
    return warehouse[HISTORY].append(conform_readings(readings, shape))


def purge_devices(warehouse: Warehouse, pattern: str = TEST_DEVICE_PATTERN) -> set[str]:
    """Delete readings of devices matching a LIKE pattern and return the rewritten dates."""
    return warehouse[HISTORY].delete(F.col("device_id").like(pattern))


def purge_derived_tables(
    warehouse: Warehouse, pattern: str = TEST_DEVICE_PATTERN
) -> None:
    """Delete matching devices from the derived tables, for consistency with the purged history.

    Only the affected partitions and buckets are rewritten, and a rerun completes an interrupted
    purge. Streaming state is not cleared, so its data reappears if a purged device reports again.
    """
    for spec in DERIVED_TABLES:
        warehouse[spec].delete(F.col("device_id").like(pattern))


def expire_readings(
    warehouse: Warehouse, as_of: datetime, days: int = RETENTION_DAYS
) -> set[str]:
    """Drop partitions that ended at least ``days`` days before ``as_of`` and return their dates."""
    history = warehouse[HISTORY]
    cutoff_date = (as_of - timedelta(days=days)).astimezone(UTC).date().isoformat()
    # Years with more than four digits have a leading plus sign, which sorts before any digit.
    expired_days = {
        day for day in history.days() if day < cutoff_date and not day.startswith("+")
    }
    history.drop_days(expired_days)
    return expired_days


def compact(table: DayTable, small_bytes: int = SMALL_FILE_BYTES) -> set[str]:
    """Compact partitions until each has at most one small file, and return the rewritten dates.

    Output files are sorted and target two to four times ``small_bytes``. Data compresses better
    once merged, so a partition whose new files are still small is compacted again into fewer files.
    """
    written_counts: dict[str, int] = {}
    target_counts = _get_target_file_counts(table, None, small_bytes)
    while target_counts:
        if single_file_days := [
            day for day, n_files in target_counts.items() if n_files < 2
        ]:
            table.rewrite(
                lambda rows: rows.repartition(DATE_COLUMN), single_file_days, as_is=True
            )
        for day in target_counts.keys() - single_file_days:
            table.rewrite(
                partial(_repartition_evenly, table, target_counts[day]),
                [day],
                as_is=True,
            )
        written_counts |= target_counts
        next_counts = _get_target_file_counts(
            table, target_counts.keys() - single_file_days, small_bytes
        )
        target_counts = {
            day: min(n_files, written_counts[day] - 1)
            for day, n_files in next_counts.items()
        }
    return set(written_counts)


def list_data_files(table: DayTable, days: Collection[str] | None = None) -> DataFrame:
    """Return the ``event_date`` and ``size`` of each current file, optionally only for ``days``."""
    if not (folders := table.folders(days)):
        return create_literal_df(table.spark, [], f"{DATE_COLUMN} DATE, size BIGINT")
    files = table.spark.read.format("binaryFile").load(
        folders, recursiveFileLookup="true"
    )
    partition_date = F.regexp_extract("path", f".*/{DATE_COLUMN}=(.*)/", 1).cast("date")
    return files.select(
        partition_date.alias(DATE_COLUMN), F.col("length").alias("size")
    )


def _get_target_file_counts(
    table: DayTable, days: Collection[str] | None, small_bytes: int
) -> dict[str, int]:
    """Return the size-based target file count for each partition with multiple small files."""
    by_day = list_data_files(table, days).groupBy(F.col(DATE_COLUMN).cast("string"))
    counts = by_day.agg(
        F.floor(F.sum("size") / (2 * small_bytes)),
        F.count_if(F.col("size") < small_bytes),
    )
    return {day: n_files for day, n_files, n_small in counts.collect() if n_small > 1}


def _repartition_evenly(table: DayTable, n_files: int, rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange(
        n_files, *table.spec.sort_by, F.xxhash64(*table.schema.names)
    )
