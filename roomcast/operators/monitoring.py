"""Monitoring queries for ingestion health, schema validation and sensor health."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomcast.functions.text import first_non_empty
from roomcast.functions.times import event_date, to_epoch_hour, seconds_between
from roomcast.operators.ordered import lead
from roomcast.operators.readings import filter_lookback_window

SIMULATED_DEVICE_PATTERN = "device-sim-%"

# Sentinel values that a probe reports when disconnected and before its first measurement.
PROBE_ERROR_CODES = (-127.0, 85.0)
SYNTHETIC_EXTERIOR_OFFSET = 5.0

# 2^16 HyperLogLog buckets give a standard error of 0.4 percent and use at most 64 KB per day.
_SKETCH_BITS = 16

# Limits the relative rank error of approximate quantiles to 0.1 percent.
_QUANTILE_ACCURACY = 1000


def check_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Validate the schema in a single pass, returning a ``finding`` per expected or actual column.

    The finding is ``missing``, ``unknown``, ``null_in_required`` or ``ok``. Types are not compared.
    """
    actual_columns = df.columns
    total_rows = F.count("*")

    def check_column(name: str) -> Column:
        if name not in actual_columns:
            null_count = F.lit(None).cast("bigint")
            finding = F.lit("missing")
        else:
            null_count = total_rows - F.count(f"column_{actual_columns.index(name)}")
            finding = F.lit("ok")
            if name not in expected_schema.names:
                finding = F.lit("unknown")
            elif not expected_schema[name].nullable:
                finding = F.when(null_count > 0, "null_in_required").otherwise(finding)
        return F.struct(
            F.lit(name).alias("column_name"),
            finding.alias("finding"),
            null_count.alias("null_rows"),
        )

    findings = F.array(
        *map(check_column, dict.fromkeys([*expected_schema.names, *actual_columns]))
    )
    positional_df = df.toDF(
        *(f"column_{index}" for index in range(len(actual_columns)))
    )
    summary_df = positional_df.agg(
        findings.alias("findings"), total_rows.alias("total_rows")
    )
    return summary_df.select(F.inline("findings"), "total_rows")


def row_counts(
    df: DataFrame, group_by: Sequence[str] = (), count_col: str = "row_count"
) -> DataFrame:
    """Count rows, overall or per group."""
    return df.groupBy(*group_by).agg(F.count("*").alias(count_col))


def count_devices(
    readings: DataFrame, pattern: str = SIMULATED_DEVICE_PATTERN
) -> DataFrame:
    """Return one row with exact counts of readings, devices and devices matching ``pattern``."""
    return (
        readings.groupBy("device_id")
        .count()
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("reading_rows"),
            F.count("*").alias("reporting_devices"),
            F.count_if(F.col("device_id").like(pattern)).alias("simulated_devices"),
        )
    )


def data_health(
    readings: DataFrame, devices: DataFrame, dead_letters: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row of ingestion health metrics: reading, device and recent error counts."""
    recent_errors_df = filter_lookback_window(
        dead_letters, as_of, timedelta(hours=1), "received_at"
    )
    count_dfs = [
        count_devices(readings),
        devices.agg(F.count("*").alias("registered_devices")),
        recent_errors_df.agg(F.count("*").alias("errors_last_hour")),
    ]
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def daily_summary(readings: DataFrame) -> DataFrame:
    """Compute the row count and min, mean and max temperature per device and UTC day."""
    return readings.groupBy("device_id", event_date("ts").alias("event_date")).agg(
        F.count("*").alias("reading_count"),
        F.min("temp_interior_c").alias("min_temp_c"),
        F.avg("temp_interior_c").alias("mean_temp_c"),
        F.max("temp_interior_c").alias("max_temp_c"),
    )


def device_health(readings: DataFrame) -> DataFrame:
    """Summarize volume, restarts, signal strength and firmware per device, after deduplication.

    A restart is detected when the uptime is lower than the previous non-null uptime.
    """
    columns = [
        "device_id",
        "ts",
        "reading_id",
        "uptime_s",
        "wifi_rssi_dbm",
        "firmware_version",
    ]
    # Sort null uptimes last so that non-null uptimes are adjacent. Duplicate rows are adjacent too.
    with_next_df = lead(
        readings.select(*columns),
        key="device_id",
        order=[F.isnull("uptime_s"), "ts", "reading_id"],
        value=F.struct("reading_id", "uptime_s"),
        offset=1,
        name="next",
    )
    firmware_sort_key = F.when(
        F.isnotnull("firmware_version"), F.struct("ts", "reading_id")
    )
    return (
        with_next_df.where(~F.col("reading_id").eqNullSafe(F.col("next.reading_id")))
        .groupBy("device_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.max("ts").alias("last_ts"),
            F.count_if(F.col("next.uptime_s") < F.col("uptime_s")).alias("restarts"),
            F.avg("wifi_rssi_dbm").alias("mean_rssi_dbm"),
            F.max_by("firmware_version", firmware_sort_key).alias("firmware_version"),
        )
    )


def detect_sensor_faults(
    readings: DataFrame, stuck_after: timedelta = timedelta(days=1)
) -> DataFrame:
    """Find devices whose faulty readings would bias a model, with metrics for each type of fault.

    A probe may report error codes or be stuck, meaning that a run of hours has a constant value for
    at least ``stuck_after``. Firmware without an outdoor probe synthesizes that temperature from
    the indoor one, which is detected when most of a device's rows for that version have the offset.
    """
    indoor_temp = F.col("temp_interior_c")
    offset = F.expr("temp_exterior_c - temp_interior_c")
    is_error = indoor_temp.isin(*PROBE_ERROR_CODES)
    valid_temp = F.when(~is_error, indoor_temp)
    valid_ts = F.when(~is_error, F.col("ts"))
    hourly_df = readings.groupBy(
        "device_id", to_epoch_hour("ts").alias("hour"), "firmware_version"
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(is_error).alias("errors"),
        F.count(offset).alias("paired"),
        F.count_if(F.abs(offset - SYNTHETIC_EXTERIOR_OFFSET) < 1e-9).alias("made_up"),
        *(F.min(valid_temp).alias("low"), F.max(valid_temp).alias("high")),
        *(F.min(valid_ts).alias("since"), F.max(valid_ts).alias("until")),
    )

    hour_window, firmware_window, run_window = (
        Window.partitionBy("device_id", name)
        for name in ("hour", "firmware_version", "run")
    )
    ordered_window = Window.partitionBy("device_id").orderBy("hour")
    # An hour's value is NaN if it has multiple distinct temperatures, and null if it has none.
    min_temp = F.min("low").over(hour_window)
    max_temp = F.max("high").over(hour_window)
    hour_value = F.when(min_temp < max_temp, float("nan")).otherwise(min_temp)
    prev_value = F.last("value", True).over(
        ordered_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    run_duration_s = seconds_between(
        F.min("since").over(run_window), F.max("until").over(run_window)
    )
    is_stuck = (
        F.isnotnull("value")
        & ~F.isnan("value")
        & (run_duration_s >= stuck_after.total_seconds())
    )
    is_synthetic = 2 * F.sum("made_up").over(firmware_window) > F.sum("paired").over(
        firmware_window
    )
    return (
        hourly_df.repartition("device_id")
        .withColumns(
            {
                "value": hour_value,
                "made_up": F.when(is_synthetic, F.col("made_up")).otherwise(0),
            }
        )
        .withColumn(
            "run", F.count_if(F.col("value") != prev_value).over(ordered_window)
        )
        .withColumn("is_stuck", is_stuck)
        .groupBy("device_id")
        .agg(
            F.sum("rows").alias("reading_count"),
            F.sum("errors").alias("error_code_rows"),
            F.sum("made_up").alias("made_up_exterior_rows"),
            F.some("is_stuck").alias("is_stuck"),
        )
        .where("error_code_rows > 0 OR is_stuck OR made_up_exterior_rows > 0")
    )


def find_registry_mismatches(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Reconcile readings with the device registry and return the mismatched devices.

    The ``finding`` is ``unregistered``, ``silent`` (no readings) or ``owner_differs``.
    """
    latest_owner = F.max_by(
        "user_id", F.when(F.col("user_id") != "", F.struct("ts", "reading_id"))
    )
    reporting_df = readings.groupBy("device_id").agg(
        latest_owner.alias("reported_owner"), F.max("ts").alias("last_ts")
    )
    registered_df = devices.select(
        "device_id",
        first_non_empty("user_id").alias("registered_owner"),
        F.lit(True).alias("known"),
    )
    finding = (
        F.when(F.isnull("known"), "unregistered")
        .when(F.isnull("last_ts"), "silent")
        .when(
            F.nullif("reported_owner", "registered_owner").isNotNull(), "owner_differs"
        )
    )
    return (
        registered_df.join(reporting_df, "device_id", "full")
        .withColumn("finding", finding)
        .where(F.isnotnull("finding"))
        .drop("known")
    )


def count_late_arrivals(
    readings: DataFrame, threshold: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Count the readings that arrived more than ``threshold`` late, per day and ingest source."""
    delay = seconds_between("ts", "processed_at")
    source = F.coalesce("ingest_source", F.lit("unknown")).alias("ingest_source")
    return readings.groupBy(event_date("ts").alias("event_date"), source).agg(
        F.count("*").alias("row_count"),
        F.count_if(delay.isNull()).alias("unknown_rows"),
        F.count_if(delay > threshold.total_seconds()).alias("late_rows"),
        F.max(delay).alias("max_delay_s"),
    )


def approx_active_devices(readings: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct devices for each date with readings and for the ``days`` ending on it.

    One HyperLogLog sketch is built per day and merged into every rolling window containing it.
    """
    daily_sketches_df = readings.groupBy(event_date("ts").alias("day")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64("device_id"), _SKETCH_BITS).alias("sketch"),
    )
    window_end_dates = F.sequence("day", F.date_add("day", days - 1))
    is_last_day = F.col("day") == F.col("event_date")
    return (
        daily_sketches_df.withColumn("event_date", F.explode(window_end_dates))
        .groupBy("event_date")
        .agg(
            F.max(F.when(is_last_day, F.col("rows"))).alias("reading_count"),
            F.max(F.when(is_last_day, F.hll_sketch_estimate("sketch"))).alias(
                "daily_devices"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_devices"),
        )
        .where(F.isnotnull("reading_count"))
    )


def temperature_quantiles(
    readings: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles of each device's indoor temperature using mergeable sketches."""
    estimates = F.percentile_approx(
        "temp_interior_c", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        readings.where(F.isnotnull("temp_interior_c"))
        .groupBy("device_id")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
