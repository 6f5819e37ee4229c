"""Tests for the forecasters on simulated series and for their holdout accuracy on fleet data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roomcast.jobs import forecasts as jobs
from roomcast.jobs.notifications import readings_to_notifications
from roomcast.operators import arima, forecasting
from roomcast.operators.forecasting import backtest, fit_forecasters, forecast
from roomcast.plans import sql
from roomcast.plans import forecasts as plans
from roomcast.sources.warehouse import FORECASTERS, FORECASTS
from tests.building import NOW, at, make_df, make_reading, values, make_weather
from tests.comparing import run_sql

FORECAST_INTERVAL_COLUMNS = [
    "device_id",
    "forecast_timestamp",
    "predicted_temp",
    "lower_bound",
    "upper_bound",
]


def make_series(spark, temps_by_device):
    """Build an hourly series per device ending at ``NOW``, omitting hours whose value is NaN."""
    rows = [
        {"device_id": device, "hour_ts": at(hour), "temperature_in": float(temp)}
        for device, temps in temps_by_device.items()
        for hour, temp in enumerate(temps, 1 - len(temps))
        if not np.isnan(temp)
    ]
    return make_df(
        spark, "device_id STRING, hour_ts TIMESTAMP, temperature_in DOUBLE", rows
    )


def simulate_arma(seed, hours, ar=0.7, ma=0.0, sigma=0.2):
    shocks = np.random.default_rng(seed).normal(0, sigma, hours)
    errors = shocks.copy()
    for hour in range(1, hours):
        errors[hour] += ar * errors[hour - 1] + ma * shocks[hour - 1]
    return errors


def simulate_room_temperatures(seed, hours=120):
    return 25 + 3 * np.sin(np.arange(hours) * np.pi / 12) + simulate_arma(seed, hours)


def fit_levels(series):
    shape = np.shape(series)
    return arima.fit_batch(np.array(series), np.ones((*shape, 1)), np.indices(shape)[1])


def test_fit_recovers_known_arma_parameters():
    fits = fit_levels([simulate_arma(seed, 720, ar=0.5, ma=0.4) for seed in range(40)])
    assert np.median(fits["d"]) == 0
    assert np.median(fits["sigma"]) == pytest.approx(0.2, rel=0.05)
    assert np.median(fits["ar"][:, 0] + fits["ma"][:, 0]) == pytest.approx(
        0.9, abs=0.05
    )
    assert (fits["p"] + fits["q"]).max() <= arima.MAX_ORDER


@pytest.mark.parametrize("sums", [1, 2])
def test_differencing_order_matches_integration_order(sums):
    series = np.array(
        [simulate_arma(seed, 500, ar=0, sigma=0.01) for seed in range(20)]
    )
    for _ in range(sums):
        series = series.cumsum(axis=1)
    fits = fit_levels(series)
    assert np.median(fits["d"]) == sums
    assert fits["ar"].sum(axis=1) == pytest.approx(1)


def test_forecasts_and_bounds_follow_the_arma_recursion(spark):
    model = {
        "device_id": "a",
        "first_hour": at(-99),
        "last_hour": NOW,
        "observed_hours": 100,
        "status": "fitted",
        "sigma": 2.0,
        "baseline": [20.0],
        "ar": [0.5, 0.25],
        "ma": [0.4, 0.1],
        "recent_errors": [2.0, 4.0],
        "recent_shocks": [1.0, -1.0],
    }
    rows = values(
        forecast(make_df(spark, FORECASTERS.columns, [model]), 3, 0.95),
        *FORECAST_INTERVAL_COLUMNS[1:],
    )
    errors = [2.3, 1.75, 1.45]
    impulse_responses = np.array([1, 0.9, 0.8])
    margins = 1.959964 * 2 * np.sqrt(np.cumsum(impulse_responses**2))
    assert [row[0] for row in rows] == [at(1), at(2), at(3)]
    for row, error, margin in zip(rows, errors, margins):
        assert row[1:] == pytest.approx(
            (20 + error, 20 + error - margin, 20 + error + margin)
        )


def test_edge_case_series_fit_or_fall_back_without_failing(spark):
    hours = np.arange(600)
    fitted_cases = {
        "just enough": simulate_room_temperatures(1, 72),
        "five-hourly": np.where(
            hours % 5 == 4, simulate_room_temperatures(2, 600), np.nan
        ),
        "long outage": np.where(
            (hours < 40) | (hours > 560), simulate_room_temperatures(3, 600), np.nan
        ),
        "ends in a fault": [*simulate_room_temperatures(4), -127],
        "stuck but once": [22] * 50 + [85] + [22] * 50,
        "ramp": 20 + hours[:100] / 20,
    }
    fallback_cases = {
        "short": simulate_room_temperatures(5, 71),
        "one": [21],
        "stuck": [22] * 99,
        "overflow": simulate_room_temperatures(6) * 1e200,
    }
    models_df = fit_forecasters(make_series(spark, fitted_cases | fallback_cases))
    expected_statuses = dict.fromkeys(fitted_cases, "fitted") | dict.fromkeys(
        fallback_cases, "fallback"
    )
    assert dict(values(models_df, "device_id", "status")) == expected_statuses

    for device, forecast_pdf in (
        forecast(models_df)
        .toPandas()
        .sort_values(FORECAST_INTERVAL_COLUMNS)
        .groupby("device_id")
    ):
        assert len(forecast_pdf) == 6 and np.isfinite(
            forecast_pdf[FORECAST_INTERVAL_COLUMNS[2:]]
        ).all(axis=None)
        assert (
            np.diff(
                forecast_pdf.upper_bound - forecast_pdf.lower_bound, prepend=0
            ).min()
            >= -1e-12
        )
        if device in fallback_cases:
            assert set(forecast_pdf.predicted_temp) == {fallback_cases[device][-1]}
        elif device != "ends in a fault":
            assert forecast_pdf.predicted_temp.between(20, 30).all(), device


def test_upward_level_shift_raises_forecast_and_triggers_alert(spark, warehouse):
    temps = 21 + simulate_arma(0, 720) + 12 * (np.arange(720) >= 696)
    rows = [
        make_reading("a", at(hour), float(temp))
        for hour, temp in enumerate(temps, -719)
    ]
    tables = {"readings": rows, "weather_hours": [], "app_users": [], "devices": []}
    input_dfs = (make_df(spark, name, rows) for name, rows in tables.items())
    alerts_df, _ = readings_to_notifications(*input_dfs, warehouse, NOW)
    assert values(warehouse[FORECASTS].read(), "predicted_temp") == pytest.approx(
        [33] * 6, abs=1
    )
    assert values(alerts_df, "device_id", "forecast_for") == [("a", at(1))]


def test_residual_rmse_matches_saved_model_on_observed_hours():
    temps = 21 + simulate_arma(3, 300, ar=0.5, ma=0.4)
    temps[[50, 51, 120]], temps[200] = np.nan, 40
    fit = {name: value[0] for name, value in fit_levels([temps]).items()}
    observed_idx = np.flatnonzero(~np.isnan(temps))
    errors = np.interp(
        np.arange(300), observed_idx, temps[observed_idx] - fit["baseline"][0]
    )
    shocks = []
    for hour, error in enumerate(errors):
        lag_terms = zip(fit["ar"], errors[:hour][::-1]), zip(fit["ma"], shocks[::-1])
        shocks.append(
            error
            - sum(weight * value for terms in lag_terms for weight, value in terms)
        )
    assert fit["residual_rmse"] == pytest.approx(
        np.sqrt(np.mean(np.array(shocks)[observed_idx] ** 2))
    )
    assert fit["residual_rmse"] > 1


def test_fit_with_long_gaps_matches_fit_on_full_hourly_grid(spark):
    temps = simulate_room_temperatures(3, 720)
    epoch_hours = int(NOW.timestamp()) // 3600 + np.arange(-719, 1)
    temps[60:400] = temps[470:717] = np.nan
    full_grid_fit = arima.fit_batch(
        temps[None],
        forecasting._DAILY_FOURIER_TERMS[epoch_hours % 24][None],
        epoch_hours[None],
    )
    series_df = make_series(spark, {"a": temps, "wrong clock": temps})
    far_future_df = (
        series_df.where("device_id != 'a'")
        .limit(1)
        .withColumn("hour_ts", F.lit(at(6e7)))
    )
    model, wrong_clock_model = (
        fit_forecasters(series_df.union(far_future_df)).orderBy("device_id").collect()
    )
    for name in (
        "residual_rmse",
        "sigma",
        "ar",
        "ma",
        "recent_errors",
        "recent_shocks",
    ):
        assert model[name] == pytest.approx(full_grid_fit[name][0], abs=1e-9)
    assert wrong_clock_model.status == "fitted"


def test_solver_failure_is_isolated_to_the_failing_series(spark, monkeypatch):
    def fit_or_raise(temperatures, regressors, hours, original_fit=arima.fit_batch):
        if np.nanmax(temperatures) > 100:
            raise np.linalg.LinAlgError("simulated singular matrix")
        return original_fit(temperatures, regressors, hours)

    monkeypatch.setattr(arima, "fit_batch", fit_or_raise)
    models_df = fit_forecasters(
        make_series(
            spark,
            {
                "a": simulate_room_temperatures(0),
                "b": simulate_room_temperatures(1) + 100,
                "c": simulate_room_temperatures(2),
            },
        )
    )
    statuses = dict(values(models_df, "device_id", "status"))
    assert statuses == {"a": "fitted", "b": "fallback", "c": "fitted"}


def test_model_is_independent_of_other_devices(spark):
    single_device_df = fit_forecasters(
        make_series(spark, {"a": simulate_room_temperatures(0)})
    )
    other_series = {
        f"other {n}": simulate_room_temperatures(n, 100 + 3 * n) for n in range(1, 30)
    }
    multi_device_df = fit_forecasters(
        make_series(spark, {"a": simulate_room_temperatures(0), **other_series})
    )
    assert values(multi_device_df.where("device_id = 'a'")) == values(single_device_df)


def test_prediction_interval_coverage_is_about_90_percent(spark):
    backtest_pdf = backtest(
        make_series(
            spark, {str(n): simulate_room_temperatures(n, 300) for n in range(150)}
        )
    ).toPandas()
    assert (
        0.86
        < backtest_pdf.actual_temp.between(
            backtest_pdf.lower_bound, backtest_pdf.upper_bound
        ).mean()
        < 0.95
    )


def test_backtest_does_not_leak_data_after_the_cutoff(spark):
    train_temps = list(simulate_room_temperatures(0, 72))
    temps_by_device = {
        "calm": train_temps + [25, 25, np.nan, 25, 25, 25],
        "wild": train_temps + [99] * 6,
        "too short": train_temps[1:] + [25] * 6,
        "cut unobserved": train_temps + [np.nan] + [25] * 6,
    }
    rows = values(backtest(make_series(spark, temps_by_device)))
    assert [row[0] for row in rows] == ["calm"] * 6 + ["wild"] * 6
    assert [row[2:4] for row in rows[:6]] == [
        (t, train_temps[-1]) for t in (25, 25, None, 25, 25, 25)
    ]
    assert [row[4:] for row in rows[:6]] == [row[4:] for row in rows[6:]]


def test_warmer_weather_raises_forecast_and_missing_weather_drops_no_rows(spark):
    outdoor_temps = 25 + simulate_arma(9, 200, ar=0.9, sigma=1)
    series_df = make_series(
        spark, {"a": simulate_room_temperatures(0, 200) + 0.4 * (outdoor_temps - 25)}
    )
    rows = [
        make_weather(at(hour), temp)
        for hour, temp in enumerate(outdoor_temps, -199)
        if hour % 50 != 20
    ]
    baseline_df = make_df(spark, "weather_hours", rows)
    warmer_df = baseline_df.withColumn(
        "temp_c", F.col("temp_c") + 5 * (F.col("forecast_hour") > at(-6)).cast("int")
    )

    means = [
        np.mean(values(backtest(series_df, weather=w), "predicted_temp"))
        for w in (baseline_df, warmer_df)
    ]
    assert means[1] - means[0] == pytest.approx(0.4 * 5, abs=0.5)
    without_weather = values(
        backtest(series_df, weather=baseline_df.limit(0)), "predicted_temp"
    )
    assert np.isfinite(without_weather).sum() == 6


def test_each_run_replaces_the_models_and_forecasts(spark, warehouse):
    for device, run_ts in [("old", at(-1)), ("new", NOW)]:
        jobs.train_forecasters(make_series(spark, {device: [20]}), warehouse)
        jobs.replace_forecasts(warehouse, run_ts)
    assert (
        values(warehouse[FORECASTS].read(), "device_id", "generated_at")
        == [("new", NOW)] * 6
    )


@pytest.fixture(scope="module")
def fleet_series(data_dir):
    hourly_pdf = run_sql(sql.statements()["hourly_series"], data_dir).to_pandas()
    return hourly_pdf.set_index(["device_id", "hour_ts"]).temperature_in.sort_index()


def test_fleet_models_match_series_metadata_and_beat_naive_baseline(
    spark, data_dir, fleet_series
):
    models_pdf = plans.train_device_forecasters(spark, data_dir).toArrow().to_pandas()
    assert sorted(models_pdf.device_id) == list(fleet_series.index.levels[0])
    beats_naive = []
    for model in models_pdf.itertuples():
        device_series = fleet_series[model.device_id]
        assert (model.first_hour, model.last_hour) == (
            device_series.index[0],
            device_series.index[-1],
        )
        assert model.observed_hours == len(device_series)
        assert (model.status == "fitted") == (
            len(device_series) >= 72 and device_series.nunique() > 1
        )
        if model.status == "fitted":
            beats_naive.append(
                model.residual_rmse**2 < (device_series.asfreq("h").diff() ** 2).mean()
            )
    assert np.mean(beats_naive) > 0.9


def test_fleet_forecasts_follow_daily_seasonality(spark, data_dir, fleet_series):
    forecast_pdf = plans.forecast_next_6h(spark, data_dir).toArrow().to_pandas()
    first_forecast_ts = forecast_pdf.groupby("device_id").forecast_timestamp.transform(
        "min"
    )
    last_hour = first_forecast_ts - pd.Timedelta(hours=1)

    def get_observed(timestamps):
        return fleet_series.reindex(
            pd.MultiIndex.from_arrays([forecast_pdf.device_id, timestamps])
        ).to_numpy()

    day = pd.Timedelta(days=1)
    prior_day_change = get_observed(
        forecast_pdf.forecast_timestamp - day
    ) - get_observed(last_hour - day)
    median_deviation = np.nanmedian(
        abs(forecast_pdf.predicted_temp - get_observed(last_hour) - prior_day_change)
    )
    assert median_deviation < min(1, 0.6 * np.nanmedian(abs(prior_day_change)))


@pytest.mark.parametrize(
    "query", [plans.backtest_device_forecasters, plans.forecast_with_weather]
)
def test_holdout_accuracy_on_fleet_data(spark, data_dir, query):
    backtest_pdf = query(spark, data_dir).toPandas().dropna()
    error, naive_error = (
        abs(backtest_pdf[c] - backtest_pdf.actual_temp)
        for c in ("predicted_temp", "naive_temp")
    )
    assert error.median() < 0.45 * naive_error.median()
    assert (
        0.75
        < backtest_pdf.actual_temp.between(
            backtest_pdf.lower_bound, backtest_pdf.upper_bound
        ).mean()
        < 0.97
    )
    assert (backtest_pdf.upper_bound - backtest_pdf.lower_bound).median() < 2
