"""Per-device indoor temperature forecasts with prediction intervals.

A device's temperature is modelled as a baseline (a level, smooth daily seasonality and optional
weather covariates) plus ARIMA(p, d, q) errors. Spark joins the weather, collects each device's
series and later computes the forecasts with column expressions. Only the estimation runs in Python,
on Arrow batches of series that have one value per hour, regardless of a device's reporting rate.
"""

import json
from collections import ChainMap, defaultdict
from collections.abc import Callable, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.numbers import finite
from roomcast.functions.times import (
    hour_bucket,
    to_epoch_hour,
    hour_of_day,
    from_epoch_hour,
    shift_hours,
)
from roomcast.operators import arima
from roomcast.operators.weather import mean_weather
from roomcast.session import apply_performance_settings

HORIZON = 6
CONFIDENCE = 0.9

# Three days of data are needed to distinguish daily seasonality from drift.
MIN_FIT_HOURS = 72

# The baseline's first regressors for each hour of the day: an intercept and two daily harmonics.
_ANGLES = 2 * np.pi * np.arange(24) / 24
_DAILY_FOURIER_TERMS = np.column_stack(
    [
        np.ones(24),
        np.sin(_ANGLES),
        np.cos(_ANGLES),
        np.sin(2 * _ANGLES),
        np.cos(2 * _ANGLES),
    ]
)

# Indoor temperature lags the outdoor temperature by up to this many hours.
WEATHER_LAG_HOURS = 3

# Default standard deviation of the hourly change, in degrees, for series too short to estimate it.
_DEFAULT_SIGMA = 0.5

# Maximum number of series fitted per batch, which keeps the intermediate arrays small.
_FIT_BATCH_SIZE = 128

_FIT_SCHEMA = """
    p INT, d INT, q INT, residual_rmse DOUBLE, sigma DOUBLE, baseline ARRAY<DOUBLE>,
    ar ARRAY<DOUBLE>, ma ARRAY<DOUBLE>, recent_errors ARRAY<DOUBLE>, recent_shocks ARRAY<DOUBLE>"""
_STATE_SCHEMA = (
    "STRUCT<hour: BIGINT, temp: DOUBLE, errors: ARRAY<DOUBLE>, shocks: ARRAY<DOUBLE>>"
)

# Serialize the arima module with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(arima)


def fit_forecasters(series: DataFrame, weather: DataFrame | None = None) -> DataFrame:
    """Fit one model per device and return it as a row with everything ``forecast`` needs.

    A series that is short, constant or fails to fit gets the status ``fallback`` and a random walk
    from its last value. If ``weather`` is given, the baseline includes weather covariates.
    """
    return _fit_models(_collect_device_series(series, weather))


def _collect_device_series(series: DataFrame, weather: DataFrame | None) -> DataFrame:
    """Return one row per device, with its hourly ``points`` sorted by time."""
    point = F.struct(
        to_epoch_hour("hour_ts").alias("hour"), "temperature_in", "covariates"
    )
    partitioned_df = _add_covariates(series, "hour_ts", weather).repartition(
        "device_id"
    )
    return partitioned_df.groupBy("device_id").agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )


def _fit_models(device_series_df: DataFrame) -> DataFrame:
    """Replace each row's ``points`` with fitted model columns, in batches of a few megabytes."""
    apply_performance_settings(device_series_df.sparkSession)
    hours = F.col("points.hour")
    values = F.col("points.temperature_in")
    can_fit = (F.size("points") >= MIN_FIT_HOURS) & (
        F.array_min(values) < F.array_max(values)
    )
    fit = _estimator()(F.when(can_fit, hours), values, F.flatten("points.covariates"))

    is_fitted = F.isnotnull("fit.sigma")
    return device_series_df.withColumn("fit", fit).select(
        *device_series_df.drop("points").columns,
        from_epoch_hour(F.array_min(hours)).alias("first_hour"),
        from_epoch_hour(F.array_max(hours)).alias("last_hour"),
        F.size("points").cast("bigint").alias("observed_hours"),
        F.when(is_fitted, "fitted").otherwise("fallback").alias("status"),
        *(f"fit.{name}" for name in ("p", "d", "q", "residual_rmse")),
        *(
            F.coalesce(f"fit.{name}", fallback).alias(name)
            for name, fallback in _build_random_walk_model(hours, values).items()
        ),
    )


def _estimator() -> Callable[..., Column]:
    """Build a pandas UDF that aligns series to an hourly grid and batch-fits them by length."""
    null_fit = dict.fromkeys(column.split()[0] for column in _FIT_SCHEMA.split(","))

    def build_hourly_grid(
        hours: np.ndarray, temperatures: np.ndarray, covariates: np.ndarray
    ) -> np.ndarray:
        """Return one row per hour used in the estimation: the epoch hour, the temperature or NaN,
        and the regressors. The grid is left-padded with earlier hours to a whole number of days.
        """
        gaps = np.diff(hours, prepend=hours[0] - 1)
        capped_gaps = np.minimum(gaps, arima.MAX_ORDER + arima.LOOKBACK + 1)
        steps = np.ones(capped_gaps.sum(), int)
        is_long_gap = gaps > capped_gaps
        steps[capped_gaps.cumsum()[is_long_gap] - arima.LOOKBACK - 1] += (
            gaps - capped_gaps
        )[is_long_gap]
        required_hours = hours[0] - 1 + steps.cumsum()
        grid_hours = np.append(
            hours[0] + np.arange(-(-len(required_hours) % 24), 0), required_hours
        )
        regressors = _DAILY_FOURIER_TERMS[hours % 24], covariates.reshape(
            len(hours), -1
        )
        observed = np.column_stack([hours, temperatures, *regressors])
        grid = np.zeros((len(grid_hours), observed.shape[1]))
        grid[:, 0], grid[:, 1] = grid_hours, np.nan
        grid[np.searchsorted(grid_hours, hours)] = observed
        return grid

    def fit_grid_batch(grids: dict[int, np.ndarray]) -> dict[int, dict]:
        """Return the fits with finite values. If the batch fails, retry each series on its own."""
        batch = np.stack(list(grids.values()))
        try:
            with np.errstate(all="ignore"):
                fits = arima.fit_batch(batch[..., 1], batch[..., 2:], batch[..., 0])
        except np.linalg.LinAlgError:
            individual_fits = [
                fit_grid_batch({index: grids[index]})
                for index in grids
                if len(grids) > 1
            ]
            return dict(ChainMap(*individual_fits))
        is_finite = np.isfinite(np.column_stack(list(fits.values()))).all(axis=1)
        rows = (dict(zip(fits, values)) for values in zip(*fits.values()))
        return {
            index: fit
            for index, fit, is_valid in zip(grids, rows, is_finite)
            if is_valid
        }

    @F.pandas_udf(_FIT_SCHEMA)
    def estimate(
        hours: pd.Series, temperatures: pd.Series, covariates: pd.Series
    ) -> pd.DataFrame:
        fits, batches_by_length = {}, defaultdict(dict)
        for index, series in enumerate(zip(hours, temperatures, covariates)):
            if series[0] is not None:
                grid = build_hourly_grid(*series)
                batches_by_length[len(grid)][index] = grid
                if len(batches_by_length[len(grid)]) == _FIT_BATCH_SIZE:
                    fits |= fit_grid_batch(batches_by_length.pop(len(grid)))
        for batch in batches_by_length.values():
            fits |= fit_grid_batch(batch)
        return pd.DataFrame([fits.get(index, null_fit) for index in range(len(hours))])

    return estimate


def _build_random_walk_model(hours: Column, values: Column) -> dict[str, Column]:
    """Build a random walk from the last value, with sigma estimated from the hourly changes."""
    num_diffs = F.size(values) - 1
    diffs = F.zip_with(
        F.slice(values, 2, num_diffs), F.slice(values, 1, num_diffs), lambda a, b: a - b
    )
    variance = F.try_divide(_dot(diffs, diffs), F.array_max(hours) - F.array_min(hours))
    return {
        "sigma": F.coalesce(finite(F.sqrt(variance)), F.lit(_DEFAULT_SIGMA)),
        "baseline": F.array(F.element_at(values, -1)),
        "ar": F.lit([1.0]),
        "ma": F.lit([0.0]),
        "recent_errors": F.lit([0.0]),
        "recent_shocks": F.lit([0.0]),
    }


def update_model_state(models: DataFrame, series: DataFrame) -> DataFrame:
    """Return each model's state and ``last_temp`` for every observed hour after its ``last_hour``.

    Models must be fitted without weather, and their coefficients stay fixed. Only the recent errors
    and shocks are updated, so no state depends on future data. Gaps are interpolated as in the
    estimation.
    """

    def append_state(states: Column, point: Column) -> Column:
        prev_state = F.element_at(states, -1)
        gap = point["hour"] - prev_state["hour"]
        prev_error = prev_state["errors"][0]

        def advance_state(state: Column, step: Column) -> Column:
            error = prev_error + (point["error"] - prev_error) * step / gap
            expected_error = _dot(F.col("ar"), state["errors"]) + _dot(
                F.col("ma"), state["shocks"]
            )
            shock = F.when(
                (step <= arima.MAX_ORDER) | (step == gap), error - expected_error
            ).otherwise(0)
            updated_lags = _prepend_and_truncate(
                state["errors"], error
            ), _prepend_and_truncate(state["shocks"], shock)
            return F.struct(point["hour"], point["temp"], *updated_lags).cast(
                _STATE_SCHEMA
            )

        return F.array_append(
            states, F.aggregate(F.sequence(F.lit(1), gap), prev_state, advance_state)
        )

    def add_baseline_error(point: Column) -> Column:
        baseline_temp = _dot(
            F.col("baseline"), _daily_fourier_terms(from_epoch_hour(point["hour"]))
        )
        return point.withField("error", point["temp"] - baseline_temp)

    point = F.struct(
        to_epoch_hour("hour_ts").alias("hour"), F.col("temperature_in").alias("temp")
    )
    points_df = series.groupBy("device_id").agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    new_points = F.filter(
        "points", lambda point: point["hour"] > to_epoch_hour("last_hour")
    )
    fitted_state = F.struct(
        to_epoch_hour("last_hour"), F.lit(None), "recent_errors", "recent_shocks"
    )
    initial_states = F.array(fitted_state).cast(f"ARRAY<{_STATE_SCHEMA}>")
    states = F.aggregate(
        F.transform(new_points, add_baseline_error), initial_states, append_state
    )
    states_df = models.join(points_df, "device_id").withColumn(
        "state", F.explode(states)
    )
    updated_columns = {
        "last_hour": from_epoch_hour(F.col("state.hour")),
        "last_temp": F.col("state.temp"),
        "recent_errors": F.col("state.errors"),
        "recent_shocks": F.col("state.shocks"),
    }
    return (
        states_df.where(F.isnotnull("state.temp"))
        .withColumns(updated_columns)
        .drop("points", "state")
    )


def forecast(
    models: DataFrame,
    horizon: int = HORIZON,
    confidence: float = CONFIDENCE,
    weather: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Forecast the ``horizon`` hours after each device's last hour, even if they are in the past.

    Pass ``weather`` if and only if the models were fitted with it. Columns in ``keep`` are passed
    through to the output.
    """
    # The impulse response determines how much each future shock adds to the forecast variance.
    unit_impulse = F.lit([1.0])
    paths_df = models.withColumns(
        {
            "errors": _forecast_errors(
                F.col("recent_errors"), F.col("recent_shocks"), horizon
            ),
            "response": F.concat(
                unit_impulse, _forecast_errors(unit_impulse, unit_impulse, horizon)
            ),
        }
    )
    steps_df = paths_df.select(
        "*", F.posexplode("errors").alias("index", "error")
    ).withColumn("forecast_timestamp", shift_hours("last_hour", F.col("index") + 1))
    impulse_response = F.slice("response", 1, F.col("index") + 1)
    z_score = NormalDist().inv_cdf((1 + confidence) / 2)
    # A fallback has no daily seasonality, so its hourly errors share a sign and add up linearly.
    fallback_scale = F.when(F.col("status") == "fallback", F.col("index") + 1)
    margin = (
        fallback_scale.otherwise(F.sqrt(_dot(impulse_response, impulse_response)))
        * F.col("sigma")
        * z_score
    )
    regressors = F.concat(_daily_fourier_terms("forecast_timestamp"), "covariates")
    predicted_temp = F.col("predicted_temp")
    return (
        _add_covariates(
            steps_df.withColumn("margin", margin), "forecast_timestamp", weather
        )
        .withColumn(
            "predicted_temp", _dot(F.col("baseline"), regressors) + F.col("error")
        )
        .select(
            "device_id",
            "forecast_timestamp",
            predicted_temp,
            (predicted_temp - F.col("margin")).alias("lower_bound"),
            (predicted_temp + F.col("margin")).alias("upper_bound"),
            F.lit(confidence).alias("confidence_level"),
            *keep,
        )
    )


def backtest(
    series: DataFrame, horizon: int = HORIZON, weather: DataFrame | None = None
) -> DataFrame:
    """Hold out each device's last ``horizon`` hours and forecast them from the earlier hours.

    A device is included only if its cutoff is an observed hour with enough history for a fit. Each
    forecast row also has the hour's ``actual_temp`` and ``naive_temp``, the value at the cutoff.
    """
    hours, cutoff = F.col("points.hour"), F.col("cut")
    points_from_cutoff = F.filter("points", lambda point: point["hour"] >= cutoff)
    split_df = (
        _collect_device_series(series, weather)
        .withColumn("cut", F.array_max(hours) - horizon)
        .withColumn(
            "measured",
            F.map_from_arrays(
                points_from_cutoff["hour"], points_from_cutoff["temperature_in"]
            ),
        )
        .where(F.array_position(hours, cutoff) >= MIN_FIT_HOURS)
        .withColumn("points", F.filter("points", lambda point: point["hour"] <= cutoff))
    )
    return forecast(
        _fit_models(split_df), horizon, weather=weather, keep=["cut", "measured"]
    ).select(
        "device_id",
        "forecast_timestamp",
        F.try_element_at("measured", to_epoch_hour("forecast_timestamp")).alias(
            "actual_temp"
        ),
        F.try_element_at("measured", cutoff).alias("naive_temp"),
        "predicted_temp",
        "lower_bound",
        "upper_bound",
    )


def _add_covariates(rows: DataFrame, time: str, weather: DataFrame | None) -> DataFrame:
    if weather is None:
        return rows.withColumn("covariates", F.array().cast("ARRAY<DOUBLE>"))
    anomalies_df = weather_anomalies(weather).withColumnRenamed("hour_ts", time)
    covariate_columns = anomalies_df.drop(time).columns
    joined_df = rows.join(anomalies_df, time, "left").fillna(0.0, covariate_columns)
    return joined_df.withColumn("covariates", F.array(*covariate_columns)).drop(
        *covariate_columns
    )


def weather_anomalies(weather: DataFrame) -> DataFrame:
    """Return each hour's humidity and lagged temperatures as deviations from the hour-of-day mean.

    A device's daily seasonality already captures the mean weather, so hours with missing weather
    can be filled with zero.
    """
    hour_of_day_window = Window.partitionBy(hour_of_day("hour_ts"))
    on_the_hour_df = weather.where(
        F.col("forecast_hour") == hour_bucket("forecast_hour")
    )
    anomalies_df = mean_weather(on_the_hour_df).withColumns(
        {
            name: F.col(name) - F.avg(name).over(hour_of_day_window)
            for name in ("weather_temp", "weather_humidity")
        }
    )
    lags = list(range(WEATHER_LAG_HOURS + 1))

    def value_at_lag(name: str, lag: int) -> Column:
        return F.max(F.when(F.col("lag") == lag, F.col(name))).alias(
            f"{name}_{lag}h_ago"
        )

    return (
        anomalies_df.withColumn("lag", F.explode(F.lit(lags)))
        .groupBy(shift_hours("hour_ts", F.col("lag")).alias("hour_ts"))
        .agg(
            *(value_at_lag("weather_temp", lag) for lag in lags),
            value_at_lag("weather_humidity", 0),
        )
    )


def _forecast_errors(errors: Column, shocks: Column, horizon: int) -> Column:
    """Forecast ``horizon`` errors from the latest errors and shocks, assuming no future shocks."""

    def prepend_next_error(path: Column, step: Column) -> Column:
        remaining_ma_coefs = F.slice("ma", step, arima.MAX_ORDER)
        return F.array_prepend(
            path, _dot(F.col("ar"), path) + _dot(remaining_ma_coefs, shocks)
        )

    path = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)),
        errors.cast("ARRAY<DOUBLE>"),
        prepend_next_error,
    )
    return F.reverse(F.slice(path, 1, horizon))


def _daily_fourier_terms(ts: Column | str) -> Column:
    terms_by_hour = F.from_json(
        F.lit(json.dumps(_DAILY_FOURIER_TERMS.tolist())), "ARRAY<ARRAY<DOUBLE>>"
    )
    return F.get(terms_by_hour, hour_of_day(ts))


def _prepend_and_truncate(values: Column, new_value: Column) -> Column:
    return F.slice(F.array_prepend(values, new_value), 1, F.size(values))


def _dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays, zero-padding the shorter one."""
    products = F.zip_with(left, right, lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
