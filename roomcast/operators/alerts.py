"""Generate alerts from forecasts.

The two alert rules intentionally differ. The nearest-forecast rule selects one row per device and
then applies the threshold, so a room that only gets hot later does not trigger an alert yet. The
first-breach rule applies the threshold to every row and then selects the earliest breach.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.functions.json_values import encode_json
from roomcast.functions.numbers import finite, is_finite, round_to_tenths
from roomcast.functions.text import encode_base64
from roomcast.functions.times import from_micros, to_iso
from roomcast.operators.ordered import earliest_first_rank, max_row_per_key
from roomcast.operators.registry import add_owner

NEAREST_THRESHOLD_C = 30.0
BREACH_THRESHOLD_C = 28.0
DEVIATION_C = 3.0

# Above this threshold, the feels-like temperature is the temperature plus a fixed offset.
FEELS_LIKE_THRESHOLD_C = 28.0
FEELS_LIKE_OFFSET_C = 1.5

# Message payload fields for each rule.
MESSAGE_FIELDS = {
    "nearest": (
        "device_id",
        "predicted_temp",
        "feels_like",
        "lower_bound",
        "upper_bound",
        "forecast_for",
        "user_id",
        "generated_at",
    ),
    "first_breach": ("device_id", "predicted_temp", "feels_like", "forecast_for"),
}


def is_hot(threshold: float | Column) -> Column:
    """Return whether the unrounded forecast reaches the threshold (false for a failed fit)."""
    meets_threshold = is_finite("predicted_temp") & (
        F.col("predicted_temp") >= threshold
    )
    return F.isnotnull("predicted_temp") & meets_threshold


def feels_like(temp: Column) -> Column:
    """Return the unrounded feels-like temperature."""
    return F.when(temp > FEELS_LIKE_THRESHOLD_C, temp + FEELS_LIKE_OFFSET_C).otherwise(
        temp
    )


def filter_runs_after(forecasts: DataFrame, cursor: datetime | None) -> DataFrame:
    """Keep runs generated strictly after the cursor, or all runs if the cursor is None."""
    return (
        forecasts if cursor is None else forecasts.where(F.col("generated_at") > cursor)
    )


def filter_forecasts_since(
    forecasts: DataFrame, cursor: datetime | None, as_of: datetime | Column
) -> DataFrame:
    """Keep forecasts for ``as_of`` or later from runs generated after the cursor."""
    return filter_runs_after(forecasts, cursor).where(
        F.col("forecast_timestamp") >= as_of
    )


def filter_fresh_forecasts(
    forecasts: DataFrame,
    as_of: datetime,
    max_age_minutes: int = 65,
    horizon_hours: int = 6,
) -> DataFrame:
    """Keep forecasts in ``[as_of, as_of + horizon_hours]`` less than ``max_age_minutes`` old."""
    fresh_forecasts = filter_forecasts_since(
        forecasts, as_of - timedelta(minutes=max_age_minutes), as_of
    )
    return fresh_forecasts.where(
        F.col("forecast_timestamp") <= as_of + timedelta(hours=horizon_hours)
    )


def get_nearest_forecasts(
    forecasts: DataFrame, key: Sequence[str] = ("device_id",), *extra_aggs: Column
) -> DataFrame:
    """Return the earliest forecast hour of the latest run for each key (by default, device)."""
    return max_row_per_key(
        forecasts,
        key,
        ["generated_at", earliest_first_rank("forecast_timestamp")],
        *extra_aggs
    )


def nearest_forecast_alerts(
    forecasts: DataFrame,
    devices: DataFrame,
    threshold: float = NEAREST_THRESHOLD_C,
    per_run: bool = False,
) -> DataFrame:
    """Return alerts for devices with an owner whose nearest forecast reaches the threshold.

    Only each device's latest run is evaluated unless ``per_run`` is set.
    """
    key = ["device_id", "generated_at"] if per_run else ["device_id"]
    breaches = get_nearest_forecasts(forecasts, key).where(is_hot(threshold))
    return _format_alerts(add_owner(breaches, devices).where(F.isnotnull("user_id")))


def first_breach_alerts(
    fresh_forecasts: DataFrame, threshold: float = BREACH_THRESHOLD_C
) -> DataFrame:
    """Return an alert for each device's earliest breach, from the latest run that predicts it."""
    rank = [earliest_first_rank("forecast_timestamp"), "generated_at"]
    return _format_alerts(
        max_row_per_key(fresh_forecasts.where(is_hot(threshold)), ["device_id"], rank)
    )


def _format_alerts(breaches: DataFrame) -> DataFrame:
    temp = F.col("predicted_temp")
    return (
        breaches.withColumns(
            {
                "predicted_temp": round_to_tenths(temp),
                "feels_like": round_to_tenths(feels_like(temp)),
            }
        )
        .withColumnRenamed("forecast_timestamp", "forecast_for")
        .drop("confidence_level")
    )


def add_alert_messages(
    alerts: DataFrame, rule: str, published_at: datetime
) -> DataFrame:
    """Add each alert's JSON ``message`` and a deterministic ID that is stable across reruns."""
    json_overrides = {
        "forecast_for": to_iso("forecast_for"),
        "generated_at": to_iso("generated_at"),
        "lower_bound": finite(F.col("lower_bound")),
        "upper_bound": finite(F.col("upper_bound")),
    }
    fields = (
        json_overrides.get(name, F.col(name)).alias(name)
        for name in MESSAGE_FIELDS[rule]
    )
    return alerts.withColumns(
        {
            "rule": F.lit(rule),
            "published_at": F.lit(published_at),
            "message_id": F.xxhash64(
                F.lit(rule), "device_id", "generated_at", "forecast_for"
            ),
            "message": encode_json(F.struct(*fields)),
        }
    )


def to_deliveries(outbox: DataFrame) -> DataFrame:
    """Convert outbox rows to the subscriber format: base64-encoded data in a message envelope."""
    message = F.struct(encode_base64("message").alias("data"))
    envelope = F.struct(message.alias("message"))
    return outbox.select("message_id", "published_at", envelope.alias("envelope"))


def get_latest_run_time(forecasts: DataFrame) -> datetime | None:
    """Return the maximum ``generated_at``, or None if there are no rows."""
    return from_micros(forecasts.agg(F.unix_micros(F.max("generated_at"))).first()[0])


def alert_run_summary(
    forecasts: DataFrame,
    devices: DataFrame,
    cursor: datetime | None,
    threshold: float = NEAREST_THRESHOLD_C,
) -> DataFrame:
    """Summarize a nearest-forecast run in one row: row, device and alert counts and next cursor."""
    nearest = get_nearest_forecasts(
        forecasts, ["device_id"], F.count("*").alias("rows")
    )
    return add_owner(nearest, devices).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total_rows"),
        F.count("*").alias("devices_processed"),
        F.count_if(is_hot(threshold) & F.isnotnull("user_id")).alias("published"),
        F.greatest(F.max("generated_at"), F.lit(cursor).cast("timestamp")).alias(
            "next_cursor"
        ),
    )


def deviation_alerts(
    forecasts: DataFrame,
    devices: DataFrame,
    as_of: datetime,
    max_deviation: float = DEVIATION_C,
) -> DataFrame:
    """Return devices whose nearest forecast is over ``max_deviation`` from their last reading."""
    nearest = get_nearest_forecasts(filter_forecasts_since(forecasts, None, as_of))
    last_readings = devices.select(
        "device_id", F.col("last_telemetry.temp_interior_c").alias("last_temp_c")
    )
    return (
        nearest.where(is_finite("predicted_temp"))
        .join(last_readings, "device_id")
        .select(
            "device_id",
            F.col("forecast_timestamp").alias("forecast_for"),
            "predicted_temp",
            "last_temp_c",
            (F.col("predicted_temp") - F.col("last_temp_c")).alias("deviation"),
        )
        .where(F.abs("deviation") > max_deviation)
    )


def compare_alert_rules(
    fresh_forecasts: DataFrame, thresholds: Sequence[int] = (28, 30)
) -> DataFrame:
    """Evaluate both rules for each device and threshold in a single pass over the forecasts."""
    breaches = F.array(
        *(
            F.struct(
                F.lit(threshold).alias("threshold"),
                F.min(F.when(is_hot(threshold), F.col("forecast_timestamp"))).alias(
                    "first_breach_at"
                ),
            )
            for threshold in thresholds
        )
    )
    nearest = get_nearest_forecasts(
        fresh_forecasts, ["device_id"], breaches.alias("breaches")
    )
    return nearest.select("*", F.inline("breaches")).select(
        "device_id",
        "threshold",
        is_hot(F.col("threshold")).alias("nearest_alerts"),
        F.isnotnull("first_breach_at").alias("breach_alerts"),
        "first_breach_at",
    )
