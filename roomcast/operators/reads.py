"""Read queries for the apps, scoped to one device or user, or fleet-wide when the ID is None."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions.numbers import is_finite
from roomcast.operators.alerts import get_latest_run_time
from roomcast.operators.ordered import (
    earliest_first_rank,
    max_row_per_key,
    top_n_per_key,
)
from roomcast.operators.readings import filter_lookback_window

DEVICE_LIST_LIMIT = 100
HISTORY_HOURS, MAX_HISTORY_HOURS = 24, 168
HISTORY_ROWS, MAX_HISTORY_ROWS = 100, 2880
UPCOMING_HOURS = 24
UPCOMING_ROW_LIMIT = 24

HISTORY_COLUMNS = (
    "user_id",
    "ts",
    "temp_interior_c",
    "temp_exterior_c",
    "samples_averaged",
    "uptime_s",
    "wifi_rssi_dbm",
    "firmware_version",
    "ingest_source",
)
PREDICTION_COLUMNS = (
    "prediction_hour",
    "predicted_temp_c",
    "will_increase_6h",
    "created_at",
)


def get_user_devices(
    devices: DataFrame, user_id: str | None = None, limit: int = DEVICE_LIST_LIMIT
) -> DataFrame:
    """Return the first ``limit`` devices that a user owns, ordered by device ID."""
    owned_devices = _apply_optional_filter(devices, "user_id", user_id).where(
        F.isnotnull("user_id")
    )
    return top_n_per_key(owned_devices, ["user_id"], ["device_id"], limit)


def get_latest_device_state(
    devices: DataFrame, device_id: str | None = None
) -> DataFrame:
    """Return a device's last known state as flattened columns, or no rows for an unknown device."""
    return _apply_optional_filter(devices, "device_id", device_id).select(
        "device_id",
        "user_id",
        "firmware_version",
        "last_seen",
        "last_telemetry.*",
        "diagnostics.*",
    )


def get_device_history(
    readings: DataFrame,
    as_of: datetime,
    device_id: str | None = None,
    hours: int = HISTORY_HOURS,
    limit: int = HISTORY_ROWS,
) -> DataFrame:
    """Return a device's latest readings from the last ``hours``, ranked newest first in ``row_no``."""
    lookback = timedelta(hours=min(hours, MAX_HISTORY_HOURS))
    recent = filter_lookback_window(
        _apply_optional_filter(readings, "device_id", device_id), as_of, lookback
    )
    newest_first = [F.desc("ts"), F.desc("reading_id")]
    latest_readings = top_n_per_key(
        recent, ["device_id"], newest_first, min(limit, MAX_HISTORY_ROWS)
    )
    return latest_readings.select("device_id", "row_no", *HISTORY_COLUMNS)


def get_latest_prediction(
    predictions: DataFrame, device_id: str | None = None
) -> DataFrame:
    """Return the first-hour prediction of a device's latest run, even if that hour has passed."""
    df = _apply_optional_filter(predictions, "device_id", device_id).select(
        "device_id", *PREDICTION_COLUMNS
    )
    return max_row_per_key(
        df, ["device_id"], ["created_at", earliest_first_rank("prediction_hour")]
    )


def get_upcoming_predictions(
    predictions: DataFrame,
    as_of: datetime,
    device_id: str | None = None,
    latest_only: bool = False,
) -> DataFrame:
    """Return a device's first 24 predictions in the 24 hours from ``as_of``.

    Runs overlap, so each hour appears once per run, newest first, unless ``latest_only`` is set.
    """
    in_window = F.col("prediction_hour").between(
        as_of, as_of + timedelta(hours=UPCOMING_HOURS)
    )
    upcoming = _apply_optional_filter(predictions, "device_id", device_id).where(
        in_window
    )
    if latest_only:
        upcoming = max_row_per_key(
            upcoming, ["device_id", "prediction_hour"], ["created_at"]
        )
    order = ["prediction_hour", F.desc("created_at")]
    ranked = top_n_per_key(upcoming, ["device_id"], order, UPCOMING_ROW_LIMIT)
    return ranked.select("device_id", "row_no", *PREDICTION_COLUMNS)


def preview_forecasts(forecasts: DataFrame, limit: int = 5) -> DataFrame:
    """Return the hottest forecasts of the latest run, rounded to two decimal places."""
    in_latest_run = F.col("generated_at") == get_latest_run_time(forecasts)
    return (
        forecasts.where(in_latest_run & is_finite("predicted_temp"))
        .select("device_id", "forecast_timestamp", "predicted_temp")
        .distinct()
        .orderBy(F.desc("predicted_temp"), "device_id", "forecast_timestamp")
        .limit(limit)
        .withColumn("predicted_temp", F.round("predicted_temp", 2))
    )


def _apply_optional_filter(df: DataFrame, column: str, value: str | None) -> DataFrame:
    return df if value is None else df.where(F.col(column) == value)
