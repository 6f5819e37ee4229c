"""Queries on the regression models: features, training, scoring and evaluation."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.execution import run_concurrently
from roomcast.jobs import predictions as jobs
from roomcast.operators import accuracy, features, regression
from roomcast.operators.readings import active_devices
from roomcast.operators.regression import RISE_TASK, TEMPERATURE_TASK, RegressionTask
from roomcast.operators.series import hourly_series
from roomcast.plans.clocks import FIRST_MISSED_RUN, SENSOR_TIME
from roomcast.sources.inputs import Dataset
from roomcast.sources.warehouse import DEVICE_REGRESSIONS, PREDICTIONS, Warehouse


def temperature_training_set(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Return 30 days of readings with hourly calendar and weather features."""
    data = Dataset(spark, data_dir)
    return features.temperature_training_set(
        data["readings"], data["weather_hours"], as_of
    )


def capped_training_set(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SENSOR_TIME,
    limit: int = 100_000,
) -> DataFrame:
    """Deterministically select the latest ``limit`` rows of the temperature training set."""
    return features.cap_training_rows(
        temperature_training_set(spark, data_dir, as_of), limit
    )


def rise_training_set(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Return 30 days of readings with features, labelled by the temperature six readings later."""
    data = Dataset(spark, data_dir)
    return features.rise_training_set(data["readings"], data["weather_hours"], as_of)


def rise_labels_by_time(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Label each device-hour by whether the temperature is higher six hours later."""
    return features.rise_labels_by_time(
        hourly_series(Dataset(spark, data_dir)["readings"], as_of)
    )


def prediction_inputs(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Return the features for each active device and upcoming weather forecast hour."""
    data = Dataset(spark, data_dir)
    features_df = features.build_forecast_features(data["weather_hours"], as_of)
    return features.build_prediction_grid(
        features_df, active_devices(data["readings"], as_of), as_of
    )


def train_temperature_model(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Train and save the fleet-wide linear indoor temperature model and return its coefficients."""
    return _train_and_load_model(TEMPERATURE_TASK, spark, data_dir, as_of).drop(
        "mean_label", "training_error"
    )


def train_rise_model(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Train and save the fleet-wide logistic rise model and return its coefficients and loss."""
    positive_count = F.round(F.col("mean_label") * F.col("training_rows")).cast(
        "bigint"
    )
    return (
        _train_and_load_model(RISE_TASK, spark, data_dir, as_of)
        .withColumns(
            {"positive_rows": positive_count, "log_loss": F.col("training_error")}
        )
        .drop("mean_label", "training_error")
    )


def per_device_temperature_models(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Fit, save and return one temperature regression for each device."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    jobs.train_device_regressions(
        data["readings"], data["weather_hours"], warehouse, as_of
    )
    return warehouse[DEVICE_REGRESSIONS].read()


def run_predictions(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Train and save both models, score the next 24 hours and return the predictions."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    readings_df = data["readings"]
    weather_df = data["weather_hours"]
    jobs.train_models(readings_df, weather_df, warehouse, as_of)
    return jobs.run_predictions(readings_df, weather_df, warehouse, as_of).drop(
        "event_date"
    )


def catch_up_prediction_runs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SENSOR_TIME,
    first: datetime = FIRST_MISSED_RUN,
) -> DataFrame:
    """Backfill missed training and scoring from ``first`` to ``as_of`` and return the new runs."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse[PREDICTIONS].append(data["prediction_runs"])
    return jobs.catch_up(
        data["readings"], data["weather_hours"], warehouse, first, as_of
    ).select(
        "created_at",
        "prediction_hour",
        "device_id",
        "predicted_temp_c",
        "will_increase_6h",
    )


def evaluate_fleet_models(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Evaluate both models against a constant baseline, using the last day as the holdout set."""
    data = Dataset(spark, data_dir)
    eval_args = (
        data["readings"],
        data["weather_hours"],
        as_of,
        as_of - timedelta(days=1),
    )
    evaluations = (
        partial(regression.evaluate, task, *eval_args)
        for task in (TEMPERATURE_TASK, RISE_TASK)
    )
    return DataFrame.unionByName(*run_concurrently(spark, evaluations))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored regression run against the actual sensor readings."""
    data = Dataset(spark, data_dir)
    return accuracy.prediction_accuracy(data["prediction_runs"], data["readings"])


def _train_and_load_model(
    task: RegressionTask, spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    jobs.train_model(task, data["readings"], data["weather_hours"], warehouse, as_of)
    return warehouse[jobs.MODEL_TABLES[task]].read()
