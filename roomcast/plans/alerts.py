"""Queries that generate alerts from stored forecasts and evaluate alert accuracy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roomcast.jobs import alerts as jobs
from roomcast.operators import accuracy, alerts
from roomcast.operators.notifications import filter_valid_alerts
from roomcast.operators.series import hourly_series
from roomcast.plans.clocks import ALERT_CURSOR, MODEL_TIME, SENSOR_TIME
from roomcast.sources.inputs import Dataset
from roomcast.sources.warehouse import Warehouse


def check_new_forecasts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = MODEL_TIME,
    cursor: datetime = ALERT_CURSOR,
) -> DataFrame:
    """Publish and return owner alerts for nearest-forecast threshold breaches since the cursor."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    jobs.store_cursor(warehouse, cursor, cursor)
    published = jobs.check_new_forecasts(
        dataset["forecast_runs"], dataset["devices"], warehouse, as_of
    )
    return published.select(*alerts.MESSAGE_FIELDS["nearest"])


def check_fresh_forecasts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = MODEL_TIME,
    threshold: float = alerts.BREACH_THRESHOLD_C,
) -> DataFrame:
    """Publish and return an alert for each device's first threshold breach in the next 6 hours."""
    forecasts = Dataset(spark, data_dir)["forecast_runs"]
    published = jobs.check_fresh_forecasts(
        forecasts, Warehouse.scratch(spark), as_of, threshold
    )
    return published.select(*alerts.MESSAGE_FIELDS["first_breach"])


def alert_run_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = MODEL_TIME,
    cursor: datetime = ALERT_CURSOR,
) -> DataFrame:
    """Summarize an alert run from the cursor: forecasts fetched, alerts published, next cursor."""
    dataset = Dataset(spark, data_dir)
    new_forecasts = alerts.filter_forecasts_since(
        dataset["forecast_runs"], cursor, as_of
    )
    return alerts.alert_run_summary(new_forecasts, dataset["devices"], cursor)


def deviation_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = MODEL_TIME
) -> DataFrame:
    """Return devices whose nearest forecast deviates over 3 degrees from their last temperature."""
    dataset = Dataset(spark, data_dir)
    return alerts.deviation_alerts(dataset["forecast_runs"], dataset["devices"], as_of)


def compare_alert_rules(
    spark: SparkSession, data_dir: str, as_of: datetime = MODEL_TIME
) -> DataFrame:
    """Compare the nearest-forecast and first-breach rules per device at 28 and 30 degrees."""
    fresh_forecasts = alerts.filter_fresh_forecasts(
        Dataset(spark, data_dir)["forecast_runs"], as_of
    )
    return alerts.compare_alert_rules(fresh_forecasts)


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's published alerts that were confirmed by its readings."""
    dataset = Dataset(spark, data_dir)
    return accuracy.alert_outcomes(
        filter_valid_alerts(dataset["alert_messages"]), dataset["readings"]
    )


def tune_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare misses and false alarms on stored forecasts for thresholds of 26 to 34 degrees."""
    dataset = Dataset(spark, data_dir)
    return accuracy.evaluate_alert_thresholds(
        dataset["forecast_runs"], dataset["readings"]
    )


def heat_episodes(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Return episodes of 28+ degrees in the last 30 days and whether an alert predicted each."""
    dataset = Dataset(spark, data_dir)
    series = hourly_series(dataset["readings"], as_of)
    return accuracy.heat_episodes(
        series, filter_valid_alerts(dataset["alert_messages"])
    )
