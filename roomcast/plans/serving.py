"""Queries that serve logged API read requests or run the same reads fleet-wide."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roomcast.operators import reads, serving
from roomcast.plans.clocks import MODEL_TIME, SENSOR_TIME
from roomcast.sources.inputs import Dataset


def authorize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of the ownership check for every logged request."""
    data = Dataset(spark, data_dir)
    auth_results_df = serving.authorize(data["api_requests"], data["devices"])
    return auth_results_df.select(
        "request_id", "route", "caller_id", "target_id", "verdict"
    )


def serve_user_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each authorized request for a user's devices."""
    data = Dataset(spark, data_dir)
    return serving.serve_user_devices(data["api_requests"], data["devices"])


def serve_device_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each request for a device's last known state."""
    data = Dataset(spark, data_dir)
    return serving.serve_device_latest(data["api_requests"], data["devices"])


def serve_device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each authenticated request for a device's recent readings."""
    data = Dataset(spark, data_dir)
    return serving.serve_device_history(data["api_requests"], data["readings"])


def serve_owned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device history responses, enforcing the ownership check used by all other reads."""
    data = Dataset(spark, data_dir)
    auth_results_df = serving.authorize(data["api_requests"], data["devices"])
    return serving.serve_device_history(
        auth_results_df.where("verdict = 'ok'"), data["readings"]
    )


def serve_latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each authorized request for a device's latest prediction."""
    data = Dataset(spark, data_dir)
    predictions_df = data["prediction_runs"]
    return serving.serve_latest_prediction(
        data["api_requests"], data["devices"], predictions_df
    )


def serve_upcoming_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each authorized request for a device's 24-hour predictions."""
    data = Dataset(spark, data_dir)
    predictions_df = data["prediction_runs"]
    return serving.serve_upcoming_predictions(
        data["api_requests"], data["devices"], predictions_df
    )


def fleet_recent_history(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Return up to 100 of each device's latest readings from the last 24 hours."""
    return reads.get_device_history(Dataset(spark, data_dir)["readings"], as_of)


def fleet_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first hour of each device's latest prediction run."""
    return reads.get_latest_prediction(Dataset(spark, data_dir)["prediction_runs"])


def fleet_current_predictions(
    spark: SparkSession, data_dir: str, as_of: datetime = MODEL_TIME
) -> DataFrame:
    """Return each device's latest prediction for each of the next 24 hours."""
    predictions_df = Dataset(spark, data_dir)["prediction_runs"]
    return reads.get_upcoming_predictions(predictions_df, as_of, latest_only=True).drop(
        "row_no"
    )
