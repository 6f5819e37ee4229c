"""Parse weather forecasts from both providers and deduplicate repeated fetches."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomcast.execution import with_columns_no_pushdown
from roomcast.functions.json_values import (
    is_missing,
    strict_integer,
    strict_number,
    strict_text,
    with_json_object,
)
from roomcast.functions.text import first_non_empty
from roomcast.functions.times import from_epoch
from roomcast.operators.ordered import max_row_per_key, top_n_per_key
from roomcast.sources.inputs import INPUT_SCHEMAS

HORIZON_HOURS = 24

# Schemas for the fields read from each provider's response. Leaf fields stay VARIANT until their
# JSON type is validated, because a cast would coerce the string "21" to a number.
DAILY_SCHEMA = """
    location STRUCT<name: VARIANT>,
    forecast STRUCT<forecastday: ARRAY<STRUCT<hour: ARRAY<STRUCT<
        time_epoch: VARIANT, temp_c: VARIANT, humidity: VARIANT, feelslike_c: VARIANT,
        wind_kph: VARIANT, condition: STRUCT<text: STRING>>>>>>"""
LIST_ENTRIES_SCHEMA = (
    "ARRAY<STRUCT<dt: VARIANT, main: STRUCT<temp: VARIANT, humidity: VARIANT>>>"
)

_DAILY_MEASURES = ("temp_c", "humidity", "feelslike_c", "wind_kph")

# Maps each source format's column names to the common schema. Unlisted columns keep their names.
SOURCE_COLUMN_MAPPINGS = {
    "stored": {"timestamp": "forecast_hour"},
    "daily": {"location": "location_name"},
    "list": {"temp": "temp_c", "requested_location": "location_name"},
}


def parse_daily_responses(responses: DataFrame) -> DataFrame:
    """Parse each ``daily`` provider response into an ``hours`` array, null if it is rejected."""
    parsed = _parse_bodies(responses, "daily", DAILY_SCHEMA)

    def parse_entry(entry: Column) -> Column:
        measures = [entry[name] for name in _DAILY_MEASURES]
        return F.struct(
            from_epoch(strict_integer(entry["time_epoch"])).alias("forecast_hour"),
            *(
                strict_number(value).alias(name)
                for name, value in zip(_DAILY_MEASURES, measures)
            ),
            F.coalesce(entry["condition"]["text"], F.lit("")).alias("condition_text"),
            F.array(*map(is_missing, measures)).alias("missing"),
        )

    def is_valid(row: Column) -> Column:
        null_flags = F.array(*(F.isnull(row[name]) for name in _DAILY_MEASURES))
        return F.isnotnull(row["forecast_hour"]) & (null_flags == row["missing"])

    location = first_non_empty(strict_text(F.col("_json.location.name")))
    parsed = parsed.withColumn(
        "location_name", F.coalesce(location, "requested_location")
    )
    hours = F.transform(F.flatten("_json.forecast.forecastday.hour"), parse_entry)
    return _validate_hourly_entries(parsed, hours, is_valid)


def parse_list_responses(responses: DataFrame) -> DataFrame:
    """Parse each ``list`` provider response into an ``hours`` array, null if it is rejected."""
    parsed = _parse_bodies(responses, "list", "list VARIANT")

    def parse_entry(entry: Column) -> Column:
        return F.struct(
            from_epoch(strict_integer(entry["dt"])).alias("forecast_hour"),
            F.bround(strict_number(entry["main"]["temp"]), 2).alias("temp"),
            strict_number(entry["main"]["humidity"])
            .try_cast("bigint")
            .alias("humidity"),
        )

    def is_valid(row: Column) -> Column:
        return F.least(
            *(F.isnotnull(row[name]) for name in ("forecast_hour", "temp", "humidity"))
        )

    is_list_missing = F.isnotnull("_json") & F.isnull("_json.list")
    hours = F.transform(F.col("_json.list").try_cast(LIST_ENTRIES_SCHEMA), parse_entry)
    return _validate_hourly_entries(
        parsed, F.when(is_list_missing, F.array()).otherwise(hours), is_valid
    )


def _parse_bodies(responses: DataFrame, provider: str, schema: str) -> DataFrame:
    provider_responses = responses.where(F.col("provider") == provider)
    return with_json_object(
        provider_responses, "_json", F.when(_is_http_success(), F.col("body")), schema
    )


def _is_http_success() -> Column:
    return F.col("http_status").between(200, 299)


def _validate_hourly_entries(
    parsed: DataFrame, hours: Column, is_valid: Callable[[Column], Column]
) -> DataFrame:
    """Add ``hours``, set to null to reject the whole response if any entry is invalid."""
    parsed = with_columns_no_pushdown(parsed, {"hours": hours}).drop("_json", "body")
    return with_columns_no_pushdown(
        parsed, {"hours": F.when(F.forall("hours", is_valid), F.col("hours"))}
    )


def flatten_daily_forecast(responses: DataFrame) -> DataFrame:
    """Explode valid ``daily`` responses into one row per forecast hour."""
    exploded = parse_daily_responses(responses).select("*", F.inline("hours"))
    return exploded.select(
        "response_id",
        "forecast_hour",
        "location_name",
        *_DAILY_MEASURES,
        "condition_text",
        "fetched_at",
    )


def flatten_list_forecast(responses: DataFrame) -> DataFrame:
    """Explode valid ``list`` responses into one row per entry."""
    parsed = parse_list_responses(responses)
    return parsed.select(
        "response_id", F.inline("hours"), "requested_location", "fetched_at"
    )


def build_fetch_report(responses: DataFrame) -> DataFrame:
    """Report each fetch's status (``http_error``, ``invalid``, ``empty``, ``ok``) and coverage."""
    daily_responses, list_responses = (
        parse(responses).select(
            "response_id", "provider", "http_status", "hours.forecast_hour"
        )
        for parse in (parse_daily_responses, parse_list_responses)
    )
    row_count = F.array_size("forecast_hour")
    status = (
        F.when(~_is_http_success(), "http_error")
        .when(row_count.isNull(), "invalid")
        .when(row_count == 0, "empty")
        .otherwise("ok")
    )
    return daily_responses.unionByName(list_responses).select(
        "response_id",
        "provider",
        status.alias("status"),
        F.coalesce(row_count, F.lit(0)).cast("bigint").alias("rows_inserted"),
        F.array_min("forecast_hour").alias("first_hour"),
        F.array_max("forecast_hour").alias("last_hour"),
    )


def conform_weather(df: DataFrame, source_format: str) -> DataFrame:
    """Conform weather rows to the common schema, filling missing columns with null."""
    renamed = df.withColumnsRenamed(SOURCE_COLUMN_MAPPINGS[source_format])
    available_cols = set(renamed.columns)
    return renamed.select(
        F.lit(source_format).alias("source_shape"),
        *(
            (F.col(f.name) if f.name in available_cols else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in StructType.fromDDL(INPUT_SCHEMAS["weather_hours"])
        ),
    )


def combine_provider_weather(responses: DataFrame) -> DataFrame:
    """Union both providers' rows in the common schema."""
    daily = conform_weather(flatten_daily_forecast(responses), "daily")
    return daily.unionByName(conform_weather(flatten_list_forecast(responses), "list"))


def get_latest_per_location(weather: DataFrame) -> DataFrame:
    """Return the latest fetch per location and hour, with the number of ``versions`` fetched."""
    versions = F.count_distinct("fetched_at").alias("versions")
    return max_row_per_key(
        weather, ["location_name", "forecast_hour"], ["fetched_at"], versions
    )


def deduplicate_response_rows(df: DataFrame) -> DataFrame:
    """Keep the latest provider row per location and hour.

    Fetch times can tie and a response can repeat an hour, so the extra columns act as tie-breakers.
    """
    order_by = ["fetched_at", "response_id", "temp_c", "humidity"]
    key_cols = ["location_name", "forecast_hour"]
    return max_row_per_key(df.select(*key_cols, *order_by), key_cols, order_by)


def get_forecast_horizon(
    weather: DataFrame, as_of: datetime, hours: int = HORIZON_HOURS
) -> DataFrame:
    """Return the latest fetched row for each forecast time in ``(as_of, as_of + hours]``."""
    forecast_hour = F.col("forecast_hour")
    upcoming = weather.where(
        (forecast_hour > as_of) & (forecast_hour <= as_of + timedelta(hours=hours))
    )
    newest_first = [F.desc("fetched_at"), "location_name"]
    return top_n_per_key(upcoming, ["forecast_hour"], newest_first, 1).drop("row_no")


def mean_weather(weather: DataFrame) -> DataFrame:
    """Average temperature and humidity per forecast time, across all locations and fetches."""
    return weather.groupBy(F.col("forecast_hour").alias("hour_ts")).agg(
        F.avg("temp_c").alias("weather_temp"),
        F.avg("humidity").alias("weather_humidity"),
    )
