"""Jobs that train the per-device forecasters and write the six-hour forecast table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.operators.forecasting import (
    CONFIDENCE,
    HORIZON,
    fit_forecasters,
    forecast,
)
from roomcast.sources.warehouse import FORECASTERS, FORECASTS, Warehouse


def train_forecasters(series: DataFrame, warehouse: Warehouse) -> None:
    """Fit a model to each device's hourly series and overwrite all saved models."""
    warehouse[FORECASTERS].replace(fit_forecasters(series))


def replace_forecasts(
    warehouse: Warehouse,
    as_of: datetime,
    horizon: int = HORIZON,
    confidence: float = CONFIDENCE,
) -> None:
    """Generate forecasts from the saved models and overwrite the forecast table."""
    forecasts = forecast(warehouse[FORECASTERS].read(), horizon, confidence)
    warehouse[FORECASTS].replace(forecasts.withColumn("generated_at", F.lit(as_of)))
