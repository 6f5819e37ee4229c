"""Queries on hourly temperatures, with and without weather enrichment."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from roomcast.jobs import hourly as jobs
from roomcast.jobs.files import store_batch_lines
from roomcast.operators import hourly, series, uploads
from roomcast.operators.readings import filter_lookback_window
from roomcast.operators.weather import conform_weather, combine_provider_weather
from roomcast.plans.clocks import SENSOR_TIME
from roomcast.sources.inputs import Dataset
from roomcast.sources.landing import split_lines
from roomcast.sources.table import DATE_COLUMN
from roomcast.sources.warehouse import HOURLY_ENRICHED, Warehouse


def hourly_enriched(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Publish and return 90 days of hourly temperatures per device, joined with weather."""
    data = Dataset(spark, data_dir)
    return jobs.publish_hourly_view(data["readings"], data["weather_hours"], as_of)


def hourly_with_latest_weather(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Return the hourly view using each location's latest forecast, not the mean of all fetches."""
    data = Dataset(spark, data_dir)
    return hourly.hourly_enriched(
        data["readings"], data["weather_hours"], as_of, latest_only=True
    )


def readings_with_weather(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Join each reading from the last 90 days to every weather forecast for its hour."""
    data = Dataset(spark, data_dir)
    recent_df = filter_lookback_window(
        data["readings"], as_of, timedelta(days=hourly.VIEW_DAYS)
    )
    weather_cols = ("location_name", "fetched_at", "temp_c", "humidity")
    joined_df = hourly.attach_weather(recent_df, data["weather_hours"])
    return joined_df.select(
        "reading_id", "device_id", "ts", "temp_interior_c", *weather_cols
    )


def raw_inputs_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the hourly table directly from raw payloads and weather responses."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    jobs.rebuild_hourly_from_raw(data["payloads"], data["weather_responses"], warehouse)
    return (
        warehouse[HOURLY_ENRICHED]
        .read()
        .drop("temp_count", "temp_sum", "in_state", DATE_COLUMN)
    )


def backfill_hourly_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored hourly totals from batch files and return the updated hours."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    jobs.initialize_hourly_totals(data["readings"], warehouse)
    lines_df = split_lines(uploads.batch_files(data["upload_files"]))
    store_batch_lines(uploads.parse_batch_lines(lines_df), warehouse)
    return jobs.backfill_hourly_totals(warehouse)


def refresh_hourly_weather(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Merge new weather responses into a stored hourly table and return the updated hours."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = warehouse[HOURLY_ENRICHED]
    existing_weather_df = conform_weather(data["weather_hours"], "stored")
    recent_df = filter_lookback_window(
        data["readings"], as_of, timedelta(days=hourly.VIEW_DAYS)
    )
    table.replace(
        hourly.add_mean_weather(hourly.hourly_totals(recent_df), existing_weather_df)
    )

    weather_df = existing_weather_df.unionByName(
        combine_provider_weather(data["weather_responses"])
    )
    stale_df = (
        jobs.WeatherRefresher(warehouse).refresh(weather_df).drop(*hourly.WEATHER_MEANS)
    )
    refreshed_df = table.read(table.days_of(stale_df)).select(
        "hour_ts", *hourly.WEATHER_MEANS
    )
    return stale_df.join(refreshed_df.distinct(), "hour_ts")


def regularize_hourly_series(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Resample each device's last 30 days onto a gap-free hourly grid."""
    observed_df = series.hourly_series(Dataset(spark, data_dir)["readings"], as_of)
    return series.regularize_hourly(observed_df)


def decompose_hourly_series(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Decompose each device's hourly temperature into trend, daily seasonality and residual."""
    return series.decompose_series(regularize_hourly_series(spark, data_dir, as_of))


def reporting_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Return each device's reporting gaps over the last 30 days."""
    return series.find_reporting_gaps(
        series.hourly_series(Dataset(spark, data_dir)["readings"], as_of)
    )
