"""Queries that train, run and evaluate the per-device forecasting models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roomcast.jobs import cycle
from roomcast.jobs import forecasts as jobs
from roomcast.operators import accuracy, reads
from roomcast.operators.forecasting import backtest
from roomcast.operators.series import hourly_series
from roomcast.plans.clocks import MODEL_TIME, SENSOR_TIME
from roomcast.sources.inputs import Dataset
from roomcast.sources.warehouse import FORECASTERS, FORECASTS, Warehouse


def train_device_forecasters(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Fit and save one ARIMA model per device; return each model's order and residual RMSE."""
    models = _create_warehouse_with_models(spark, data_dir, as_of)[FORECASTERS].read()
    fit_cols = ("status", "p", "d", "q", "residual_rmse")
    return models.select(
        "device_id", "first_hour", "last_hour", "observed_hours", *fit_cols
    )


def forecast_next_6h(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Forecast six hours ahead with each device's saved model; return the new forecast table."""
    warehouse = _create_warehouse_with_models(spark, data_dir, as_of)
    jobs.replace_forecasts(warehouse, as_of)
    return warehouse[FORECASTS].read()


def hourly_forecast_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = MODEL_TIME
) -> DataFrame:
    """Train once, then forecast and alert hourly for a day; return the forecasts of every run."""
    readings = Dataset(spark, data_dir)["readings"]
    warehouse = Warehouse.scratch(spark)
    first_run_at = as_of + cycle.ONE_HOUR
    last_run_at = as_of + 24 * cycle.ONE_HOUR
    cycle.run_forecast_cycle(readings, warehouse, as_of, first_run_at, last_run_at)
    return cycle.get_cycle_outcomes(warehouse, first_run_at)


def backtest_device_forecasters(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Hold out each device's last six hours and return their forecasts alongside the actuals."""
    return backtest(hourly_series(Dataset(spark, data_dir)["readings"], as_of))


def forecast_with_weather(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Backtest the forecasters with outdoor temperature and humidity as exogenous variables."""
    dataset = Dataset(spark, data_dir)
    return backtest(
        hourly_series(dataset["readings"], as_of), weather=dataset["weather_hours"]
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored forecasts against actual sensor readings, by lead time."""
    dataset = Dataset(spark, data_dir)
    return accuracy.forecast_accuracy(dataset["forecast_runs"], dataset["readings"])


def preview_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest forecast temperatures from the latest run, as a spot check."""
    return reads.preview_forecasts(Dataset(spark, data_dir)["forecast_runs"])


def _create_warehouse_with_models(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    jobs.train_forecasters(
        hourly_series(Dataset(spark, data_dir)["readings"], as_of), warehouse
    )
    return warehouse
