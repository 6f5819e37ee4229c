import math

import pytest

from roomcast.operators import accuracy
from roomcast.operators.notifications import filter_valid_alerts
from roomcast.operators.series import hourly_series
from tests.building import (
    NOW,
    at,
    make_delivery,
    make_forecast,
    make_df,
    make_reading,
    values,
)


@pytest.fixture
def readings(spark):
    points = [(0, 27.0), (0.5, 29.0), (1, 31.0), (2, 20.0), (6, 29.0), (8, 30.0)]
    return make_df(
        spark, "readings", [make_reading("a", at(hour), temp) for hour, temp in points]
    )


@pytest.fixture
def alerts(spark):
    def make_alert(message_id, forecast_for, published_at):
        fields = {"device_id": "a", "predicted_temp": 30, "forecast_for": forecast_for}
        return make_delivery(fields, message_id=message_id, published_at=published_at)

    rows = [
        *[make_alert(1, at(1.5).isoformat(), at(-3))] * 2,
        make_alert(2, at(2).isoformat(), at(-3)),
        make_alert(3, at(6).isoformat(), at(7)),
        make_alert(4, "luego", at(-3)),
    ]
    return filter_valid_alerts(make_df(spark, "alert_messages", rows))


def test_forecast_accuracy_deduplicates_and_scores_only_finite_intervals(
    spark, readings
):
    rows = [
        *[make_forecast("a", NOW, 29.0, at(-0.1), lower_bound=28.0, upper_bound=30.0)]
        * 2,
        make_forecast("a", at(1), 24.0, NOW, lower_bound=20.0, upper_bound=math.nan),
        make_forecast("a", at(2), math.nan, NOW),
        make_forecast("a", at(3), 25.0, NOW),
        make_forecast("a", NOW, 99.0, NOW),
    ]
    scores = accuracy.forecast_accuracy(make_df(spark, "forecast_runs", rows), readings)
    assert values(scores) == [(1, 2, -3.0, 4.0, 5.0, 1.0)]


def test_increase_predictions_require_both_actuals_and_unscored_runs_are_kept(
    spark, readings
):
    predictions = [
        (-9, 0, 27.0, True),
        (-9, 1, 34.0, True),
        (-9, 2, None, False),
        (-3, 3, 20.0, True),
    ]
    rows = [
        {"device_id": "a", "created_at": at(run_hour), "prediction_hour": at(hour)}
        | {"predicted_temp_c": temp, "will_increase_6h": will_increase}
        for run_hour, hour, temp, will_increase in predictions
    ]
    scores = accuracy.prediction_accuracy(
        make_df(spark, "prediction_runs", rows), readings
    )
    assert values(scores) == [
        (at(-9), 2, 2.0, 1, 0, 1, 0),
        (at(-3), 0, None, 0, 0, 0, 0),
    ]


def test_alert_outcomes(alerts, readings):
    assert values(accuracy.alert_outcomes(alerts, readings)) == [("a", 4, 3, 2, 4.0)]


def test_heat_episodes_end_at_cool_hour_or_long_gap_and_are_scored_only_within_log_range(
    spark,
):
    temps = {-20: 29, 0: 30, 5: 31, 10: 29, 11: 20, 12: 33, 19: 28, 40: 30}
    readings_df = make_df(
        spark,
        "readings",
        [make_reading("a", at(hour), temp) for hour, temp in temps.items()],
    )
    # The first alert targets an hour with no readings inside an episode; the second is sent too late.
    alert_rows = [
        {
            "device_id": "a",
            "published_at": at(published_hour),
            "forecast_for": at(forecast_hour).isoformat(),
        }
        for published_hour, forecast_hour in [(-3, 3), (20, 12)]
    ]
    alert_log_df = make_df(
        spark,
        "device_id STRING, published_at TIMESTAMP, forecast_for STRING",
        alert_rows,
    )
    assert values(
        accuracy.heat_episodes(hourly_series(readings_df, NOW), alert_log_df)
    ) == [
        ("a", at(-20), at(-20), 1, 29.0, None, "unknown"),
        ("a", NOW, at(10), 3, 31.0, at(-3), "warned"),
        ("a", at(12), at(12), 1, 33.0, None, "missed"),
        ("a", at(19), at(19), 1, 28.0, None, "missed"),
        ("a", at(40), at(40), 1, 30.0, None, "unknown"),
    ]
