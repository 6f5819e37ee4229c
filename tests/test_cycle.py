"""Tests for the hourly forecast cycle using saved models, and for alert threshold evaluation."""

import math

import numpy as np
import pytest

from roomcast.jobs import cycle
from roomcast.operators.accuracy import evaluate_alert_thresholds
from roomcast.operators.forecasting import update_model_state
from roomcast.plans import sql
from roomcast.plans.forecasts import hourly_forecast_cycle
from roomcast.sources.warehouse import (
    ALERT_OUTBOX,
    CYCLE_CURSOR,
    FORECASTERS,
    FORECASTS,
)
from tests.building import NOW, at, fail, make_forecast, make_df, make_reading, values
from tests.comparing import run_sql


def test_model_state_update_matches_hand_computed_values_across_gaps(spark):
    metadata = {
        "device_id": "a",
        "first_hour": at(-99),
        "last_hour": NOW,
        "observed_hours": 100,
    }
    params = {
        "status": "fitted",
        "sigma": 1.0,
        "baseline": [20.0],
        "ar": [0.5],
        "ma": [0.25],
    }
    state = {"recent_errors": [2.0, 0.0], "recent_shocks": [4.0]}
    models_df = make_df(spark, FORECASTERS.columns, [metadata | params | state])
    hourly_rows = [
        ("a", NOW, 99.0),
        ("a", at(1), 24.0),
        ("a", at(3), 28.0),
        ("untrained", at(1), 5.0),
    ]
    series_df = spark.createDataFrame(
        hourly_rows, ["device_id", "hour_ts", "temperature_in"]
    )
    assert values(
        update_model_state(models_df, series_df), "last_hour", "last_temp", *state
    ) == [
        (at(1), 24.0, [4.0, 2.0], [2.0]),
        (at(3), 28.0, [8.0, 6.0], [4.125]),
    ]


def test_restart_skips_completed_runs_and_publishes_no_duplicates(
    spark, warehouse, monkeypatch
):
    rows = [make_reading("a", at(hour), 27.0 + hour) for hour in (-1, 0, 1, 2)]
    rows += [
        make_reading("untrained", at(1), 40.0),
        make_reading("broken", at(-1), 1e308),
    ]
    readings = make_df(spark, "readings", [*rows, make_reading("broken", NOW, -1e308)])
    assert cycle.run_forecast_cycle(readings, warehouse, NOW, at(1), at(1)) == [at(1)]

    monkeypatch.setattr(cycle, "train_forecasters", fail)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse[CYCLE_CURSOR], "replace", fail)
        cycle.run_forecast_cycle(readings, warehouse, NOW, at(1), at(3))
    assert cycle.run_forecast_cycle(readings, warehouse, NOW, at(1), at(3)) == [
        at(2),
        at(3),
    ]
    stored_forecasts = values(
        warehouse[FORECASTS].read(), "generated_at", "predicted_temp"
    )
    assert stored_forecasts == [(at(3), 29.0)] * 6

    assert cycle.run_forecast_cycle(readings, warehouse, NOW, at(1), at(4)) == [at(4)]
    assert warehouse[FORECASTS].read().isEmpty()
    published_alerts = values(
        warehouse[ALERT_OUTBOX].read(), "forecast_for", "predicted_temp"
    )
    assert published_alerts == [(at(2), 28.0), (at(3), 29.0)]
    assert (
        cycle.get_cycle_outcomes(warehouse, at(1)).where("device_id = 'a'").count()
        == 18
    )


def test_rejects_run_times_not_aligned_to_the_hour(spark, warehouse):
    with pytest.raises(ValueError):
        cycle.run_forecast_cycle(
            make_df(spark, "readings", []), warehouse, NOW, at(1.5), at(3)
        )


def test_full_day_of_runs_beats_naive_baseline_and_alerts_on_first_breach(
    spark, data_dir
):
    runs = hourly_forecast_cycle(spark, data_dir).toArrow().to_pandas()
    runs["lead"] = (
        runs.forecast_timestamp - runs.generated_at
    ).dt.total_seconds() // 3600
    run_key = ["device_id", "generated_at"]
    assert runs.generated_at.nunique() == 24 and set(
        runs.groupby(run_key).lead.sum()
    ) == {15}
    first_breaches = (
        runs[runs.predicted_temp >= 28].sort_values("lead").groupby(run_key).head(1)
    )
    assert set(runs.index[runs.alerted]) == set(first_breaches.index) != set()

    hourly_means = run_sql(sql.statements()["hourly_means"], data_dir).to_pandas()
    actuals = hourly_means.set_index(["device_id", "hour_ts"]).temperature_in
    previous_hour_temps = actuals.reindex(
        [*zip(runs.device_id, runs.generated_at - cycle.ONE_HOUR)]
    )
    assert np.allclose(previous_hour_temps, runs.last_temp)
    scored = runs.join(actuals, on=["device_id", "forecast_timestamp"], how="inner")
    abs_errors = (scored.predicted_temp - scored.temperature_in).abs()
    assert (
        0.8
        < scored.temperature_in.between(scored.lower_bound, scored.upper_bound).mean()
        < 0.97
    )
    assert (
        abs_errors.median()
        < 0.7 * (scored.last_temp - scored.temperature_in).abs().median()
    )
    assert (
        abs_errors[scored.lead == 0].median()
        < 0.7 * abs_errors[scored.lead == 5].median()
    )


def test_threshold_misses_and_false_alarms_match_hand_computed_values(spark):
    actual_temps = {"hot": 32.0, "failed": 28.0, "mild": 27.9}
    readings = [
        make_reading(device_id, at(hour), temp)
        for device_id, temp in actual_temps.items()
        for hour in (0, 7)
    ]
    runs = [
        *[make_forecast("hot", NOW, 28.49, at(-6))] * 2,
        make_forecast("hot", NOW, 28.5),
        make_forecast("hot", at(1), 40.0),
        make_forecast("hot", at(7), 40.0),
        make_forecast("failed", NOW, math.nan),
        make_forecast("mild", NOW, 28.5),
    ]
    inputs = make_df(spark, "forecast_runs", runs), make_df(spark, "readings", readings)
    assert values(
        evaluate_alert_thresholds(*inputs, thresholds=[28.5, 29], heat_levels=[28, 33])
    ) == [
        (28, 28.5, 1, 2, 1, 0, 2, 1 / 3, 0.5),
        (28, 29.0, 0, 3, 0, 1, 2, 0.0, None),
        (33, 28.5, 0, 0, 2, 2, 0, None, 1.0),
        (33, 29.0, 0, 0, 0, 4, 0, None, None),
    ]
