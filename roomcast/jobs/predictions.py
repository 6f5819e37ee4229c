"""Jobs that train the regression models daily and run day-ahead scoring every six hours."""

from dataclasses import replace
from datetime import UTC, datetime, time, timedelta
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.execution import run_concurrently
from roomcast.functions.times import from_micros
from roomcast.operators import features, regression
from roomcast.operators.device_regression import fit_device_regressions
from roomcast.operators.regression import (
    RISE_TASK,
    TEMPERATURE_TASK,
    FleetModel,
    RegressionTask,
)
from roomcast.sources.day_table import EMPTY_LOAD
from roomcast.sources.warehouse import (
    DEVICE_REGRESSIONS,
    PREDICTIONS,
    RISE_MODEL,
    TEMPERATURE_MODEL,
    Warehouse,
)

SCORING_INTERVAL = timedelta(hours=6)
MODEL_TABLES = {TEMPERATURE_TASK: TEMPERATURE_MODEL, RISE_TASK: RISE_MODEL}


def train_model(
    task: RegressionTask,
    readings: DataFrame,
    weather: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
) -> FleetModel | None:
    """Train one fleet-wide model and overwrite the saved version.

    Without training data, the saved model is cleared so that scoring cannot use a stale model.
    """
    table = warehouse[MODEL_TABLES[task]]
    if model := regression.train(task, readings, weather, as_of):
        table.replace(model.to_frame(warehouse.spark))
    else:
        table.replace(table.read().limit(0))
    return model


def train_models(
    readings: DataFrame, weather: DataFrame, warehouse: Warehouse, as_of: datetime
) -> None:
    """Train and save both fleet-wide models."""
    inputs = (readings, weather, warehouse, as_of)
    run_concurrently(
        warehouse.spark, (partial(train_model, task, *inputs) for task in MODEL_TABLES)
    )


def load_model(task: RegressionTask, warehouse: Warehouse) -> FleetModel | None:
    """Return the saved model for ``task``, or ``None`` if there is none."""
    return FleetModel.from_frame(warehouse[MODEL_TABLES[task]].read())


def train_device_regressions(
    readings: DataFrame, weather: DataFrame, warehouse: Warehouse, as_of: datetime
) -> None:
    """Fit one temperature regression per device and overwrite the saved models."""
    training_df = features.temperature_training_set(readings, weather, as_of)
    warehouse[DEVICE_REGRESSIONS].replace(fit_device_regressions(training_df))


def run_predictions(
    readings: DataFrame, weather: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Append the next 24 hours' predictions for all active devices, and return the new rows.

    Nothing is written if either model or the weather forecast is missing, or if this run is
    already stored.
    """
    table, load = warehouse[PREDICTIONS], EMPTY_LOAD
    if _get_pending_runs([as_of], warehouse) and (
        models := _load_saved_models(warehouse)
    ):
        load = table.append(
            regression.predict_day_ahead(readings, weather, *models, as_of)
        )
    return table.read_loads(load)


def catch_up(
    readings: DataFrame,
    weather: DataFrame,
    warehouse: Warehouse,
    first_run: datetime,
    last_run: datetime,
) -> DataFrame:
    """Backfill the six-hourly runs from ``first_run`` to ``last_run`` and return the new rows.

    Each run uses models trained as of the preceding UTC midnight, and each step sees only
    point-in-time data. These models are not saved, so the live models are unaffected. Runs that
    are already stored are skipped, so the job is safe to restart.
    """

    def get_inputs_as_of(moment: datetime) -> tuple[DataFrame, DataFrame]:
        return readings.where(F.col("ts") <= moment), weather.where(
            F.col("fetched_at") <= moment
        )

    scheduled_runs = [
        first_run + step * SCORING_INTERVAL
        for step in range((last_run - first_run) // SCORING_INTERVAL + 1)
    ]
    pending_runs = _get_pending_runs(scheduled_runs, warehouse)
    loads = []
    if not pending_runs:
        return warehouse[PREDICTIONS].read_loads()

    skewed_devices = features.find_skewed_devices(
        get_inputs_as_of(last_run)[0], _start_of_utc_day(pending_runs[0])
    )
    rise_task = replace(
        RISE_TASK,
        labelled_readings=partial(features.rise_labels, crowds=skewed_devices),
    )
    for midnight, runs in groupby(pending_runs, key=_start_of_utc_day):
        inputs = *get_inputs_as_of(midnight), midnight
        train_fns = (
            partial(regression.train, task, *inputs)
            for task in (TEMPERATURE_TASK, rise_task)
        )
        if all(models := run_concurrently(warehouse.spark, train_fns)):
            predictions = (
                regression.predict_day_ahead(*get_inputs_as_of(run), *models, run)
                for run in runs
            )
            loads.append(
                warehouse[PREDICTIONS].append(
                    reduce(DataFrame.unionByName, predictions)
                )
            )
    return warehouse[PREDICTIONS].read_loads(*loads)


def _load_saved_models(warehouse: Warehouse) -> tuple[FleetModel, FleetModel] | None:
    temperature_model = load_model(TEMPERATURE_TASK, warehouse)
    rise_model = load_model(RISE_TASK, warehouse)
    return (temperature_model, rise_model) if temperature_model and rise_model else None


def _get_pending_runs(runs: list[datetime], warehouse: Warehouse) -> list[datetime]:
    days = {run.astimezone(UTC).date().isoformat() for run in runs}
    stored_predictions = (
        warehouse[PREDICTIONS].read(days).where(F.col("created_at").isin(runs))
    )
    completed_runs = (
        stored_predictions.select(F.unix_micros("created_at")).distinct().collect()
    )
    return sorted({*runs} - {from_micros(row[0]) for row in completed_runs})


def _start_of_utc_day(moment: datetime) -> datetime:
    return datetime.combine(moment.astimezone(UTC).date(), time(), UTC)
