"""End-to-end pipeline from live and late-arriving sensor data to per-device forecasts."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.execution import cached, run_concurrently
from roomcast.jobs.files import ingest_upload_folder, load_batch_folder
from roomcast.jobs.forecasts import replace_forecasts, train_forecasters
from roomcast.jobs.hourly import publish_hourly_view
from roomcast.jobs.ingest import PAYLOAD_KEY, store_dead_letters
from roomcast.jobs.weather import read_stored_weather
from roomcast.operators.hourly import HOUR_KEY, VIEW_DAYS, hourly_enriched
from roomcast.operators.payloads import filter_accepted, normalize_payloads
from roomcast.operators.readings import to_narrow_format, conform_readings
from roomcast.operators.series import series_from_hourly
from roomcast.sources.inputs import read_input
from roomcast.sources.warehouse import FORECASTS, HISTORY, Warehouse


def ingest_to_forecasts(
    spark: SparkSession,
    payload_source: str,
    bucket: str,
    target: Warehouse | str,
    as_of: datetime,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Ingest payloads, batch files and uploads into the history and forecast from its hourly view.

    Each stage skips data that is already stored, so the job is safe to rerun after a failure at any
    point. Returns the ``observed`` hours, including how many of their rows came from files, and the
    ``forecast`` hours. For ``arrivals``, see ``landing.with_arrival_times``.
    """
    warehouse = Warehouse.at(spark, target)
    ingest_tasks = (
        partial(_ingest_payloads, payload_source, warehouse),
        partial(load_batch_folder, bucket, warehouse, arrivals=arrivals),
        partial(ingest_upload_folder, bucket, warehouse, arrivals),
    )
    run_concurrently(spark, ingest_tasks)

    warehouse[HISTORY].refresh()
    history = warehouse[HISTORY].read_since(as_of - timedelta(days=VIEW_DAYS))
    weather = read_stored_weather(warehouse)
    hourly_view = publish_hourly_view(history, weather, as_of)
    train_forecasters(series_from_hourly(hourly_view, as_of), warehouse)
    replace_forecasts(warehouse, as_of)
    hourly_df = hourly_enriched(history, weather, as_of, extras=_row_count_aggs())
    return _union_observed_and_forecast(hourly_df, warehouse[FORECASTS].read())


def _ingest_payloads(source: str, warehouse: Warehouse) -> None:
    """Store payloads in the narrow format. Fields outside that schema are never extracted."""
    raw_payloads = read_input(warehouse.spark, "payloads", source)
    required_columns = (
        *raw_payloads.columns,
        "error_type",
        "device_id",
        "ts",
        "temp_interior_c",
    )
    with cached(normalize_payloads(raw_payloads).select(*required_columns)) as payloads:
        # Materialize before locking the history table, so parsing does not block concurrent loads.
        payloads.count()
        live_readings = conform_readings(
            to_narrow_format(filter_accepted(payloads)), "narrow"
        )
        warehouse[HISTORY].append_new(live_readings, PAYLOAD_KEY)
        store_dead_letters(payloads, warehouse)


def _row_count_aggs() -> dict[str, Column]:
    return {"reading_count": F.count("*"), "file_rows": F.count("file_source")}


def _union_observed_and_forecast(
    hourly_df: DataFrame, forecasts: DataFrame
) -> DataFrame:
    observed_df = hourly_df.select(
        F.lit("observed").alias("kind"),
        *HOUR_KEY,
        *_row_count_aggs(),
        "temperature_in",
        "weather_temp"
    )
    forecast_df = forecasts.withColumnRenamed("forecast_timestamp", "hour_ts").select(
        F.lit("forecast").alias("kind"),
        *HOUR_KEY,
        "predicted_temp",
        "lower_bound",
        "upper_bound"
    )
    return observed_df.unionByName(forecast_df, allowMissingColumns=True)
