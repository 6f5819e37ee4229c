"""Hourly indoor temperature series per device: gap detection, interpolation and decomposition.

A series has ``device_id``, ``hour_ts`` and ``temperature_in``. It holds one row per device and hour,
so the size of a device's window partition is bounded by the time range, not by its reading volume.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roomcast.functions.times import to_epoch_hour, shift_hours
from roomcast.operators.hourly import HOUR_KEY, hourly_means
from roomcast.operators.readings import filter_lookback_window

SERIES_DAYS = 30
_GAP_FILL_CHUNK_HOURS = 24 * 30


def hourly_series(
    readings: DataFrame, as_of: datetime, days: int = SERIES_DAYS
) -> DataFrame:
    """Build the hourly series for the last ``days`` days from raw readings."""
    return series_from_hourly(
        hourly_means(filter_lookback_window(readings, as_of, timedelta(days=days))),
        as_of,
        days,
    )


def series_from_hourly(
    hourly: DataFrame, as_of: datetime, days: int = SERIES_DAYS
) -> DataFrame:
    """Build the hourly series for the last ``days`` days from an hourly table or view."""
    recent = filter_lookback_window(hourly, as_of, timedelta(days=days), "hour_ts")
    return recent.where(F.isnotnull("temperature_in")).select(
        *HOUR_KEY, "temperature_in"
    )


def find_reporting_gaps(series: DataFrame) -> DataFrame:
    """Return each range of consecutive missing hours between two observations of a device."""
    return (
        _add_next_observation(series)
        .where(F.col("hours_to_next") > 1)
        .select(
            "device_id",
            shift_hours("hour_ts", 1).alias("first_missing_hour"),
            shift_hours("hour_ts", F.col("hours_to_next") - 1).alias(
                "last_missing_hour"
            ),
            (F.col("hours_to_next") - 1).alias("missing_hours"),
        )
    )


def regularize_hourly(series: DataFrame) -> DataFrame:
    """Linearly interpolate the missing hours between each device's first and last observation."""
    step = F.col("step")
    span = F.col("hours_to_next")
    value = F.col("temperature_in")
    # A bad device clock can create a gap of millions of hours, so chunk it to bound the array size.
    chunk_starts = F.sequence(F.lit(0), span - 1, F.lit(_GAP_FILL_CHUNK_HOURS))
    steps = F.sequence(step, F.least(step + _GAP_FILL_CHUNK_HOURS, span) - 1)
    grid = _add_next_observation(series).withColumn("step", F.explode(chunk_starts))
    grid = grid.withColumn("step", F.explode(steps))
    interpolated = value + (F.col("next_temp") - value) * step / span
    return grid.select(
        "device_id",
        shift_hours("hour_ts", step).alias("hour_ts"),
        F.when(step > 0, interpolated).otherwise(value).alias("temperature_in"),
        (step > 0).alias("is_filled"),
    )


def decompose_series(grid: DataFrame, period: int = 24) -> DataFrame:
    """Split gap-free series into trend, seasonal and remainder by classical additive decomposition.

    The trend is a centred moving average over one period, null where the window is incomplete. The
    seasonal component is the centred mean of each phase, null unless every phase has a trend value.
    """
    value = F.col("temperature_in")
    half_period = period // 2
    endpoint_sum = F.lag(value, half_period).over(_device_time_window()) + F.lead(
        value, half_period
    ).over(_device_time_window())
    # For an even period the window spans period + 1 hours, so each endpoint gets half weight.
    endpoint_correction = endpoint_sum * (0.5 if period % 2 == 0 else 0.0)
    trend = (
        F.sum(value).over(_device_time_window().rowsBetween(-half_period, half_period))
        - endpoint_correction
    ) / period

    device_window = Window.partitionBy("device_id")
    phase_window = Window.partitionBy("device_id", "phase")
    seasonal_offset = (
        F.sum(F.col("phase_mean") / F.col("phase_rows")).over(device_window) / period
    )
    has_all_phases = F.count("trend").over(device_window) >= period
    return (
        grid.withColumns(
            {"trend": trend, "phase": F.pmod(to_epoch_hour("hour_ts"), period)}
        )
        .withColumns(
            {
                "phase_mean": F.avg(value - F.col("trend")).over(phase_window),
                "phase_rows": F.count("*").over(phase_window),
            }
        )
        .withColumn(
            "seasonal", F.when(has_all_phases, F.col("phase_mean") - seasonal_offset)
        )
        .withColumn("remainder", value - F.col("trend") - F.col("seasonal"))
        .select(*HOUR_KEY, "temperature_in", "trend", "seasonal", "remainder")
    )


def add_future_temperature(series: DataFrame, hours: int) -> DataFrame:
    """Add ``future_temp``: the device's temperature exactly ``hours`` later, null if unobserved."""
    device_window = Window.partitionBy("device_id").orderBy(to_epoch_hour("hour_ts"))
    future_window = device_window.rangeBetween(hours, hours)
    return series.withColumn("future_temp", F.max("temperature_in").over(future_window))


def _device_time_window() -> WindowSpec:
    return Window.partitionBy("device_id").orderBy("hour_ts")


def _add_next_observation(series: DataFrame) -> DataFrame:
    hours_to_next = to_epoch_hour(
        F.lead("hour_ts").over(_device_time_window())
    ) - to_epoch_hour("hour_ts")
    return series.withColumns(
        {
            "hours_to_next": F.coalesce(hours_to_next, F.lit(1)),
            "next_temp": F.lead("temperature_in").over(_device_time_window()),
        }
    )
