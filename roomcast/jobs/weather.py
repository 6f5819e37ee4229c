"""Jobs that ingest landed weather responses. Each response is stored atomically and only once."""

from pyspark.sql import DataFrame

from roomcast.operators.weather import (
    conform_weather,
    flatten_daily_forecast,
    flatten_list_forecast,
)
from roomcast.sources.day_table import Load
from roomcast.sources.warehouse import LIST_WEATHER, WEATHER, Warehouse


def ingest_daily_weather(responses: DataFrame, warehouse: Warehouse) -> Load:
    """Append hourly rows from the ``daily`` provider, keeping every version of a refetched hour."""
    return warehouse[WEATHER].append_missing(
        flatten_daily_forecast(responses), ["response_id"]
    )


def ingest_list_weather(responses: DataFrame, warehouse: Warehouse) -> Load:
    """Append forecast entries from the ``list`` provider, projected to its table's schema."""
    entries = flatten_list_forecast(responses).select(
        *warehouse[LIST_WEATHER].schema.names
    )
    return warehouse[LIST_WEATHER].append_missing(entries, ["response_id"])


def read_stored_weather(warehouse: Warehouse) -> DataFrame:
    """Return the union of both providers' stored rows, conformed to the common schema."""
    daily_weather = conform_weather(warehouse[WEATHER].current(), "stored")
    return daily_weather.unionByName(
        conform_weather(warehouse[LIST_WEATHER].current(), "list")
    )
