import json
import math

import pytest

from roomcast.jobs import alerts as jobs
from roomcast.operators import alerts
from roomcast.sources.warehouse import ALERT_CURSOR, ALERT_OUTBOX
from tests.building import NOW, at, fail, make_forecast, make_df, values


@pytest.fixture
def devices(spark):
    rows = [
        {
            "device_id": "a",
            "user_id": "ana",
            "last_telemetry": {"temp_interior_c": 25.0},
        },
        {"device_id": "ownerless", "user_id": "", "userid": "bo"},
    ]
    return make_df(spark, "devices", rows)


@pytest.fixture
def runs(spark):
    return lambda *rows: make_df(spark, "forecast_runs", list(rows))


def test_later_breach_triggers_only_first_breach_rule(runs, devices):
    warming_df = runs(
        *(
            make_forecast("a", at(hour), temp)
            for hour, temp in enumerate([27.0, 31.0, 33.0])
        )
    )
    assert alerts.nearest_forecast_alerts(warming_df, devices, 30).count() == 0
    assert values(alerts.first_breach_alerts(warming_df, 30), "forecast_for") == [at(1)]


def test_thresholds_and_feels_like_use_unrounded_temperature(runs):
    temps = [27.96, 28.0, 28.04, 31.96, math.nan, math.inf, None]
    alerts_df = alerts.first_breach_alerts(
        runs(*(make_forecast(str(t), NOW, t) for t in temps))
    )
    expected = [("28.0", 28.0, 28.0), ("28.04", 28.0, 29.5), ("31.96", 32.0, 33.5)]
    assert values(alerts_df, "device_id", "predicted_temp", "feels_like") == expected


def test_freshness_filter_boundaries(runs):
    forecasts_df = runs(
        make_forecast("now", NOW, 30.0, at(minutes=-64)),
        make_forecast("six hours", at(6), 30.0),
        make_forecast("too far", at(6, seconds=1), 30.0),
        make_forecast("passed", at(seconds=-1), 30.0),
        make_forecast("stale", NOW, 30.0, at(minutes=-65)),
    )
    assert values(alerts.filter_fresh_forecasts(forecasts_df, NOW), "device_id") == [
        "now",
        "six hours",
    ]


@pytest.mark.parametrize(
    ("temp", "alerted"), [(28.0, 0), (28.25, 1), (21.75, 1), (math.nan, 0)]
)
def test_deviation_alert_requires_more_than_three_degrees(runs, devices, temp, alerted):
    forecasts_df = runs(make_forecast("a", NOW, temp), make_forecast("a", at(1), 40.0))
    assert alerts.deviation_alerts(forecasts_df, devices, NOW).count() == alerted


def test_messages_preserve_null_fields_and_require_device_owner(
    runs, devices, warehouse
):
    hot_rows = (
        make_forecast(device_id, at(1), 30.04, upper_bound=math.nan)
        for device_id in ("a", "ownerless", "stray")
    )
    (message,) = values(
        jobs.check_new_forecasts(runs(*hot_rows), devices, warehouse, NOW), "message"
    )
    assert json.loads(message) == {
        "device_id": "a",
        "predicted_temp": 30.0,
        "feels_like": 31.5,
        "lower_bound": None,
        "upper_bound": None,
        "forecast_for": "2025-03-12T16:00:00.000Z",
        "user_id": "ana",
        "generated_at": "2025-03-12T15:00:00.000Z",
    }


def test_cursor_advances_without_alerts_but_not_without_new_runs(
    runs, devices, warehouse
):
    jobs.check_new_forecasts(
        runs(make_forecast("a", at(1), 20.0, at(-1))), devices, warehouse, NOW
    )
    assert jobs.read_cursor(warehouse) == at(-1)

    generation = warehouse[ALERT_CURSOR].generation
    processed_df = runs(make_forecast("a", at(1), 40.0, at(-1)))
    assert jobs.check_new_forecasts(processed_df, devices, warehouse, NOW).count() == 0
    assert warehouse[ALERT_CURSOR].generation == generation


def test_retry_after_failed_cursor_update_does_not_duplicate_alerts(
    runs, devices, warehouse, monkeypatch
):
    hot_df = runs(make_forecast("a", at(1), 35.0))
    monkeypatch.setattr(jobs, "store_cursor", fail)
    with pytest.raises(OSError):
        jobs.check_new_forecasts(hot_df, devices, warehouse, NOW)
    monkeypatch.undo()
    jobs.check_new_forecasts(hot_df, devices, warehouse, at(0.5))
    assert warehouse[ALERT_OUTBOX].read().count() == 1
    assert jobs.read_cursor(warehouse) == NOW


def test_stateless_check_publishes_four_fields_on_every_run(runs, warehouse):
    hot_df = runs(make_forecast("stray", at(1), 29.0))
    first, second = (
        values(jobs.check_fresh_forecasts(hot_df, warehouse, NOW)) for _ in range(2)
    )
    assert first == second
    messages = [
        json.loads(text) for text in values(warehouse[ALERT_OUTBOX].read(), "message")
    ]
    fields = ["device_id", "predicted_temp", "feels_like", "forecast_for"]
    assert [list(message) for message in messages] == [fields, fields]
    assert (
        jobs.check_fresh_forecasts(hot_df, warehouse, NOW, skip_repeats=True).count()
        == 0
    )
