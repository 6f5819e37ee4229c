"""Hourly forecast cycle between training runs: update model state, forecast and publish alerts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions.times import shift_hours
from roomcast.jobs.alerts import check_fresh_forecasts, read_cursor, store_cursor
from roomcast.jobs.forecasts import train_forecasters
from roomcast.operators.alerts import BREACH_THRESHOLD_C
from roomcast.operators.forecasting import update_model_state, forecast
from roomcast.operators.hourly import hourly_means
from roomcast.operators.readings import filter_before, filter_lookback_window
from roomcast.operators.series import hourly_series
from roomcast.sources.warehouse import (
    ALERT_OUTBOX,
    CYCLE_CURSOR,
    FORECAST_LOG,
    FORECASTERS,
    FORECASTS,
    TRAINING_CURSOR,
    Warehouse,
)

ONE_HOUR = timedelta(hours=1)


def run_forecast_cycle(
    readings: DataFrame,
    warehouse: Warehouse,
    trained_at: datetime,
    first_run: datetime,
    last_run: datetime,
    threshold: float = BREACH_THRESHOLD_C,
) -> list[datetime]:
    """Execute pending hourly runs from ``first_run`` to ``last_run`` and return their timestamps.

    Models are trained once per ``trained_at``, on the readings before it. Each run updates the
    model state with the hours observed since, and forecasts the devices that reported in the
    previous hour. Readings at or after the run time are excluded. The cursor advances only after
    the run has overwritten the forecast table and published its alerts.
    """
    if not trained_at < first_run or any(
        ts.timestamp() % 3600 for ts in (trained_at, first_run)
    ):
        raise ValueError(
            "training and runs must be on the hour, and the runs must come later"
        )
    last_completed = read_cursor(warehouse, CYCLE_CURSOR) or trained_at
    scheduled_runs = (
        first_run + step * ONE_HOUR
        for step in range((last_run - first_run) // ONE_HOUR + 1)
    )
    if not (pending_runs := [run for run in scheduled_runs if run > last_completed]):
        return []

    if read_cursor(warehouse, TRAINING_CURSOR) != trained_at:
        training_readings = filter_before(readings, trained_at)
        train_forecasters(hourly_series(training_readings, trained_at), warehouse)
        store_cursor(warehouse, trained_at, trained_at, TRAINING_CURSOR)

    # A single pass over the models and new hours covers all runs, however many were missed.
    new_readings = filter_lookback_window(
        filter_before(readings, pending_runs[-1]), trained_at, timedelta(0)
    )
    states = update_model_state(
        warehouse[FORECASTERS].read(), hourly_means(new_readings)
    )
    states = states.withColumn("generated_at", shift_hours("last_hour", 1))
    pending_states = states.where(F.col("generated_at") >= pending_runs[0])
    forecast_log = warehouse[FORECAST_LOG]
    forecast_table = warehouse[FORECASTS]
    forecasts = forecast(pending_states, keep=["generated_at", "last_temp"])
    forecast_log.append_new(
        forecasts, ["device_id", "generated_at", "forecast_timestamp"]
    )

    for run in pending_runs:
        forecast_table.replace(
            forecast_log.read_since(run)
            .where(F.col("generated_at") == run)
            .drop("last_temp")
        )
        # Only the first pending run can have been interrupted after publishing its alerts.
        check_fresh_forecasts(
            forecast_table.read(),
            warehouse,
            run,
            threshold,
            skip_repeats=run == pending_runs[0],
        )
        store_cursor(warehouse, run, run, CYCLE_CURSOR)
    return pending_runs


def get_cycle_outcomes(warehouse: Warehouse, first_run: datetime) -> DataFrame:
    """Return all forecasts since ``first_run``, flagging those with a published alert."""
    join_keys = ["device_id", "generated_at", "forecast_timestamp"]
    published_alerts = (
        warehouse[ALERT_OUTBOX]
        .read_since(first_run)
        .where(F.col("rule") == "first_breach")
    )
    alerted_keys = published_alerts.withColumnRenamed(
        "forecast_for", "forecast_timestamp"
    ).select(*join_keys)
    forecasts = warehouse[FORECAST_LOG].read_since(first_run)
    return (
        forecasts.join(
            alerted_keys.distinct().withColumn("alerted", F.lit(True)),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            "last_temp",
            "predicted_temp",
            "lower_bound",
            "upper_bound",
            "alerted",
        )
        .fillna({"alerted": False})
    )
