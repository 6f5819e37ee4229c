"""Conform readings from all sources to the history schema, and filter and deduplicate them."""

import operator
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomcast.execution import collect_time_bounds
from roomcast.functions.times import event_date
from roomcast.operators.ordered import max_row_per_key
from roomcast.sources.table import DATE_COLUMN
from roomcast.sources.warehouse import HISTORY

ACTIVE_DAYS = 7
HOT_READING_C = 35.0

# Maps history columns to source columns for each telemetry shape. Unlisted columns match by name.
SOURCE_COLUMN_MAPPINGS = {
    "wide": {"ts": "timestamp"},
    "narrow": {"ts": "event_timestamp", "temp_interior_c": "temperature_celsius"},
    "batch": {"ts": "timestamp", "temp_interior_c": "value"},
    "nested": {
        "ts": "timestamp",
        "temp_interior_c": "telemetry.temp_interior_c",
        "temp_exterior_c": "telemetry.temp_exterior_c",
    },
}
_LINEAGE_COLUMN_MAPPING = {
    "reading_id": "payload_id",
    "processed_at": "received_at",
    "file_source": "object_path",
}


def conform_readings(df: DataFrame, shape: str) -> DataFrame:
    """Project readings of the given shape to the history schema, filling missing columns with null.

    Uptime and signal strength are integer columns, so fractional values become null. Rows without
    an ID get a content hash, so equal IDs still imply equal rows.
    """
    column_mapping = _LINEAGE_COLUMN_MAPPING | SOURCE_COLUMN_MAPPINGS[shape]
    input_columns = set(df.columns)

    def resolve_column(name: str) -> Column:
        matches = [
            path
            for path in (name, column_mapping.get(name, name))
            if path.split(".")[0] in input_columns
        ]
        return F.col(matches[0]) if matches else F.lit(None)

    schema = StructType.fromDDL(HISTORY.columns)
    values = {name: resolve_column(name) for name in schema.names} | {
        "source_shape": F.lit(shape)
    }
    for name in ("uptime_s", "wifi_rssi_dbm"):
        values[name] = F.when(values[name] % 1 == 0, values[name])
    typed = df.select(
        *(values[f.name].try_cast(f.dataType).alias(f.name) for f in schema)
    )
    return typed.withColumn(
        "reading_id", F.coalesce("reading_id", F.xxhash64(*schema.names))
    )


def to_narrow_format(normalized: DataFrame) -> DataFrame:
    """Project accepted payloads to the narrow shape: payload ID, device, temperature and timestamp."""
    return normalized.select(
        "payload_id",
        "device_id",
        F.col("temp_interior_c").alias("temperature_celsius"),
        F.col("ts").alias("event_timestamp"),
    )


def validate_required_fields(batch_rows: DataFrame) -> DataFrame:
    """Set ``error_type`` on batch rows missing the device ID or timestamp that the history requires."""
    is_missing_required = F.isnull("device_id") | F.isnull("ts")
    error = F.when(is_missing_required, "missing_device_or_time")
    return batch_rows.withColumns(
        {"error_type": error, "received_at": F.col("landed_at")}
    )


def filter_lookback_window(
    df: DataFrame, as_of: datetime, lookback: timedelta, column: str = "ts"
) -> DataFrame:
    """Keep rows at or after ``as_of - lookback``, with no upper bound as sensor clocks run ahead."""
    return _filter_with_partition_pruning(
        df, column, operator.ge, F.lit(as_of - lookback)
    )


def filter_before(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep readings with ``ts`` strictly before ``cutoff``."""
    return _filter_with_partition_pruning(
        readings, "ts", operator.le, F.lit(cutoff)
    ).where(F.col("ts") < cutoff)


def filter_to_time_range(
    readings: DataFrame, periods: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Keep readings between the earliest ``start`` and the latest ``end`` in ``periods``, inclusive."""
    min_ts, max_ts = collect_time_bounds(periods, start, end)
    return _filter_with_partition_pruning(
        _filter_with_partition_pruning(readings, "ts", operator.ge, min_ts),
        "ts",
        operator.le,
        max_ts,
    )


def _filter_with_partition_pruning(
    df: DataFrame, column: str, compare: Callable, bound: Column
) -> DataFrame:
    """Filter on ``column``, repeating the bound on ``event_date`` so Spark can prune partitions."""
    if DATE_COLUMN in df.columns:
        df = df.where(compare(F.col(DATE_COLUMN), event_date(bound)))
    return df.where(compare(F.col(column), bound))


def active_devices(
    readings: DataFrame, as_of: datetime, days: int = ACTIVE_DAYS
) -> DataFrame:
    """Return the devices that reported in the last ``days``, with their latest reading timestamp."""
    recent = filter_lookback_window(readings, as_of, timedelta(days=days))
    return recent.groupBy("device_id").agg(F.max("ts").alias("last_ts"))


def hot_readings(readings: DataFrame, threshold: float = HOT_READING_C) -> DataFrame:
    """Keep readings whose indoor temperature is strictly above the threshold."""
    return readings.where(F.col("temp_interior_c") > threshold)


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate by device and timestamp, keeping the first-inserted row and a ``copies`` count."""
    lowest_id_rank = F.bitwise_not("reading_id")
    copies = F.count("*").alias("copies")
    # Put the timestamp first in the key: it sorts much faster than IDs with a long common prefix.
    deduplicated = max_row_per_key(
        readings, ["ts", "device_id"], [lowest_id_rank], copies
    )
    return deduplicated.select(*readings.columns, "copies")


def latest_per_device(readings: DataFrame) -> DataFrame:
    """Return each device's latest reading, nulls included, with a ``readings_seen`` count.

    Timestamp ties are broken in favor of live payloads, then by highest ID. Supports streaming input.
    """
    is_live = [F.isnotnull("payload_id")] if "payload_id" in readings.columns else []
    reading_count = F.count("*").alias("readings_seen")
    return max_row_per_key(
        readings, ["device_id"], ["ts", *is_live, "reading_id"], reading_count
    )
