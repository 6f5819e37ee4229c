"""Queries on weather responses and stored weather forecasts."""

from pyspark.sql import DataFrame, SparkSession

from roomcast.jobs import weather as jobs
from roomcast.operators import weather
from roomcast.sources.inputs import Dataset
from roomcast.sources.warehouse import LIST_WEATHER, WEATHER, Warehouse


def ingest_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and store the nested day/hour responses and return the stored hourly rows."""
    warehouse = Warehouse.scratch(spark)
    jobs.ingest_daily_weather(Dataset(spark, data_dir)["weather_responses"], warehouse)
    return warehouse[WEATHER].read().drop("pressure_mb", "event_date")


def ingest_list_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and store the list-format responses and return the stored rows."""
    warehouse = Warehouse.scratch(spark)
    jobs.ingest_list_weather(Dataset(spark, data_dir)["weather_responses"], warehouse)
    return warehouse[LIST_WEATHER].read().drop("event_date")


def weather_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome and row count of every weather fetch."""
    return weather.build_fetch_report(Dataset(spark, data_dir)["weather_responses"])


def unify_weather_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored weather and both providers' rows under a common schema."""
    data = Dataset(spark, data_dir)
    stored_df = weather.conform_weather(data["weather_hours"], "stored")
    return stored_df.unionByName(
        weather.combine_provider_weather(data["weather_responses"])
    )


def latest_weather_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast for each location and hour."""
    value_cols = ("temp_c", "humidity", "condition_text", "fetched_at")
    stored_df = Dataset(spark, data_dir)["weather_hours"]
    return weather.get_latest_per_location(
        stored_df.select("location_name", "forecast_hour", *value_cols)
    )
