"""Readings aggregated by device and UTC hour, enriched with outdoor weather.

Readings are pre-aggregated before any shuffle or join, so each device contributes one row per hour
regardless of its data volume.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.execution import broadcast_if_small
from roomcast.functions.times import hour_bucket
from roomcast.operators.readings import filter_lookback_window
from roomcast.operators.weather import get_latest_per_location, mean_weather

VIEW_DAYS = 90
HOUR_KEY = ["device_id", "hour_ts"]
WEATHER_MEANS = ["weather_temp", "weather_humidity"]
# Floating-point tolerance for means of the same forecasts summed in a different order.
_MEAN_TOLERANCE = 1e-10


def totals() -> list[Column]:
    """Return aggregate expressions for a group of readings; the counts and sum are additive."""
    return [
        F.count("*").alias("reading_count"),
        F.count("temp_interior_c").alias("temp_count"),
        F.sum("temp_interior_c").alias("temp_sum"),
        F.try_divide(F.sum("temp_interior_c"), F.count("temp_interior_c")).alias(
            "temperature_in"
        ),
    ]


def hourly_totals(readings: DataFrame, *extras: Column) -> DataFrame:
    """Compute the counts, sum and mean of indoor temperature for each device-hour with readings."""
    return readings.groupBy("device_id", hour_bucket("ts").alias("hour_ts")).agg(
        *totals(), *extras
    )


def add_totals(stored: DataFrame, late: DataFrame | None = None) -> DataFrame:
    """Merge partial ``hourly_totals`` aggregates into one row per device and hour."""
    additive_columns = ["reading_count", "temp_count", "temp_sum"]
    partials_df = (
        stored if late is None else stored.unionByName(late, allowMissingColumns=True)
    )
    merged_df = partials_df.groupBy(*HOUR_KEY).agg(
        *(F.sum(name).alias(name) for name in additive_columns)
    )
    return merged_df.withColumn(
        "temperature_in", F.try_divide("temp_sum", "temp_count")
    )


def hourly_means(readings: DataFrame) -> DataFrame:
    """Compute ``temperature_in`` for each device-hour with a non-null temperature."""
    non_null_df = readings.where(F.isnotnull("temp_interior_c"))
    return hourly_totals(non_null_df).select(*HOUR_KEY, "temperature_in")


def add_mean_weather(hourly_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join the mean weather on an exact ``hour_ts`` match; unmatched hours get nulls."""
    joined_df = hourly_df.join(mean_weather(weather), "hour_ts", "left")
    return joined_df.select(*hourly_df.columns, *WEATHER_MEANS)


def find_stale_weather_hours(hourly_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Find hours whose stored weather differs from the current mean, with a ``devices`` count.

    The stored means are returned as ``temp_before`` and ``humidity_before``. Devices are counted
    before the join, so only about one row per hour and task is shuffled, regardless of fleet size.
    """
    before_columns = ["temp_before", "humidity_before"]
    stored_weather_df = (
        hourly_df.groupBy("hour_ts", *WEATHER_MEANS)
        .count()
        .toDF("hour_ts", *before_columns, "devices")
    )

    def has_changed(old_col: str, new_col: str) -> Column:
        return (F.isnull(old_col) != F.isnull(new_col)) | (
            F.abs(F.col(old_col) - F.col(new_col)) > _MEAN_TOLERANCE
        )

    temp_changed, humidity_changed = map(has_changed, before_columns, WEATHER_MEANS)
    return add_mean_weather(stored_weather_df, weather).where(
        temp_changed | humidity_changed
    )


def hourly_enriched(
    readings: DataFrame,
    weather: DataFrame,
    as_of: datetime,
    days: int = VIEW_DAYS,
    latest_only: bool = False,
    extras: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each device's hourly indoor temperature joined with weather, for the last ``days``.

    Weather is averaged over all fetches for an hour, or over the latest per location if
    ``latest_only`` is set. ``extras`` maps output column names to additional aggregates of the
    hour's readings.
    """
    extras = extras or {}
    extra_aggs = (agg_expr.alias(f"_{name}") for name, agg_expr in extras.items())
    hourly_df = hourly_totals(
        filter_lookback_window(readings, as_of, timedelta(days=days)), *extra_aggs
    )
    enriched_df = add_mean_weather(
        hourly_df, get_latest_per_location(weather) if latest_only else weather
    )
    return enriched_df.select(
        *HOUR_KEY,
        "temperature_in",
        F.col("weather_temp").alias("temperature_out"),
        "weather_temp",
        "weather_humidity",
        *(F.col(f"_{name}").alias(name) for name in extras),
    )


def attach_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join each reading to every forecast timestamped at the start of its hour."""
    keyed_df = readings.withColumn("forecast_hour", hour_bucket("ts"))
    return keyed_df.join(broadcast_if_small(weather), "forecast_hour", "left")


def diff_hourly_totals(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return hours whose ``temp_count`` changed between table versions, with old and new values."""

    def select_with_suffix(totals_df: DataFrame, suffix: str) -> DataFrame:
        return totals_df.select(
            *HOUR_KEY,
            F.col("temp_count").alias(f"count_{suffix}"),
            F.col("temperature_in").alias(f"mean_{suffix}"),
        )

    joined_df = select_with_suffix(before_df, "before").join(
        select_with_suffix(after_df, "after"), HOUR_KEY, "right"
    )
    return joined_df.fillna({"count_before": 0}).where(
        F.col("count_after") != F.col("count_before")
    )
