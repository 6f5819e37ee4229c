"""Test named queries on a small device fleet against hand-computed results.

All fleet data, including tokens and malformed inputs, is synthetic.
"""

import pytest

from roomcast.plans.catalog import QUERIES
from roomcast.sources.inputs import INPUT_SCHEMAS
from tests import building
from tests.building import (
    NOW,
    at,
    make_delivery,
    payload,
    make_reading,
    values,
    make_weather,
)

TODAY, WEEK_AGO = NOW.date(), at(days=-7).date()


def previous_day_at(hours):
    """Return a timestamp offset from one day before ``NOW``, when stored forecasts are checked."""
    return at(hours - 24)


def forecast(device_id, hour, temp, run=-0.5):
    return building.make_forecast(
        device_id, previous_day_at(hour), temp, previous_day_at(run)
    )


def make_request(route, target_id, caller_id, **overrides):
    return {
        "route": route,
        "target_id": target_id,
        "caller_id": caller_id,
        "requested_at": NOW,
        **overrides,
    }


def make_prediction(hour, run, temp):
    timestamps = {"prediction_hour": at(hour), "created_at": at(run)}
    return {"device_id": "a", "predicted_temp_c": temp, **timestamps}


FLEET_TABLES = dict.fromkeys(INPUT_SCHEMAS, []) | {
    "devices": [
        {
            "device_id": "a",
            "user_id": "ana",
            "last_telemetry": {"temp_interior_c": 21.0},
        },
        {"device_id": "b", "user_id": "ana", "userid": "gone", "fcm_token": "b-token"},
        {"device_id": "", "user_id": ""},
    ],
    "app_users": [{"user_id": "ana", "fcmtoken": "", "fcm_token": "ana-token"}],
    "readings": [
        make_reading("a", at(-0.5), 20.0),
        make_reading("a", at(-0.5), None),
        make_reading("a", at(-0.75), 26.0),
        make_reading("b", at(days=-7), 10.0),
        make_reading("device-sim-1", at(days=-7, seconds=-1), 5.0),
    ],
    "weather_hours": [
        *[make_weather(at(-1), 10.0, 40.0, fetched_at=at(-9))] * 2,
        make_weather(at(-1), 16.0, None, fetched_at=at(-2)),
        make_weather(at(-0.5), 99.0),
    ],
    "weather_responses": [
        building.make_response(
            "daily",
            building.make_daily_body(
                {"time_epoch": int(NOW.timestamp()), "temp_c": 10}
            ),
        ),
        building.make_response(
            "list",
            {
                "list": [
                    {"dt": int(NOW.timestamp()), "main": {"temp": 20, "humidity": 60}}
                ]
            },
        ),
    ],
    "payloads": [
        *(payload({"device_id": "a", "value": value}) for value in (20, 23)),
        *(payload("broken", at(-1, seconds=offset)) for offset in (0, -1)),
    ],
    "forecast_runs": [
        *[forecast("a", 0, 31.956)] * 2,
        forecast("b", 0, 27.0),
        forecast("b", 2, 29.0),
        forecast("", 1, 28.0),
        forecast("", 2, float("nan")),
        forecast("checked already", 1, 40.0, run=-3),
    ],
    "prediction_runs": [
        make_prediction(-9, -9, 1.0),
        make_prediction(-2, -3, 2.0),
        make_prediction(1, -3, 3.0),
        make_prediction(4, 3, 4.0),
    ],
    "alert_messages": [
        *(
            make_delivery({"device_id": "a", "predicted_temp": 10 + n})
            for n in range(22)
        ),
        make_delivery({"device_id": "unregistered", "predicted_temp": 30}),
    ],
    "api_requests": [
        make_request("latest", "a", "ana"),
        make_request("latest", "a", "Ana"),
        make_request("latest", "A", "api-key-user"),
        make_request("latest", "A", None),
        make_request("history", "a", "ana", limit_param=2),
        make_request("history", "a", "stranger"),
        *(
            make_request("prediction_latest", "a", "ana", requested_at=at(hour))
            for hour in (0, 3)
        ),
        make_request("prediction_latest", "b", "ana"),
    ],
}

EXPECTED = {
    "hourly_with_latest_weather": (
        "device_id temperature_in weather_temp weather_humidity",
        [
            ("a", 23.0, 16.0, None),
            ("b", 10.0, None, None),
            ("device-sim-1", 5.0, None, None),
        ],
    ),
    "serve_owned_history": (
        "request_id row_no temp_interior_c",
        [(4, 1, None), (4, 2, 20.0)],
    ),
    "serve_device_latest": (
        "request_id verdict temp_interior_c",
        [
            (0, "ok", 21.0),
            (1, "forbidden", None),
            (2, "not_found", None),
            (3, "unauthorized", None),
        ],
    ),
    "serve_latest_prediction": (
        "request_id predicted_temp_c",
        [(6, 2.0), (7, 4.0), (8, None)],
    ),
    "alert_run_summary": (
        "total_rows devices_processed published next_cursor",
        [(6, 3, 1, previous_day_at(-0.5))],
    ),
    "compare_alert_rules": (
        "device_id threshold nearest_alerts breach_alerts first_breach_at",
        [
            ("", 28, True, True, previous_day_at(1)),
            ("", 30, False, False, None),
            ("a", 28, True, True, previous_day_at(0)),
            ("a", 30, True, True, previous_day_at(0)),
            ("b", 28, False, True, previous_day_at(2)),
            ("b", 30, False, False, None),
        ],
    ),
    "forecasts_to_notifications": (
        "device_id predicted_temp feels_like push_token outcome notification_title",
        [
            ("", 28.0, 28.0, None, "invalid", None),
            ("a", 32.0, 33.5, "ana-token", "sent", "Alerta de calor"),
            ("b", 29.0, 30.5, "b-token", "sent", "Temperatura alta proxima"),
        ],
    ),
    "resolve_push_targets": (
        "device_id user_id push_token token_source",
        [
            ("", None, None, "none"),
            ("a", "ana", "ana-token", "user"),
            ("b", "gone", "b-token", "device"),
        ],
    ),
    "recent_notifications": ("row_no message_id", [(n, 22 - n) for n in range(1, 21)]),
    "preview_forecasts": (
        "device_id predicted_temp",
        [("", 28.0), ("a", 31.96), ("b", 27.0), ("b", 29.0)],
    ),
    "data_health_report": (
        "reading_rows reporting_devices simulated_devices registered_devices errors_last_hour",
        [(5, 3, 1, 3, 1)],
    ),
    "raw_inputs_to_hourly": (
        "hour_ts reading_count temperature_in weather_temp weather_humidity",
        [(NOW, 2, 21.5, 15.0, 60.0)],
    ),
    "unify_weather_shapes": (
        "source_shape temp_c humidity",
        [
            ("daily", 10.0, None),
            ("list", 20.0, 60.0),
            *[("stored", 10.0, 40.0)] * 2,
            ("stored", 16.0, None),
            ("stored", 99.0, 50.0),
        ],
    ),
    "latest_weather_per_hour": (
        "forecast_hour temp_c humidity versions",
        [(at(-1), 16.0, None, 2), (at(-0.5), 99.0, 50.0, 1)],
    ),
    "readings_with_weather": (
        "reading_id temp_c",
        [(n, temp) for n in range(3) for temp in (10.0, 10.0, 16.0)]
        + [(3, None), (4, None)],
    ),
    "refresh_latest_per_device": (
        "device_id temp_interior_c updated_at",
        [("a", None, NOW), ("b", 10.0, NOW), ("device-sim-1", 5.0, NOW)],
    ),
    "partitioned_history_scan": (
        "device_id event_date reading_count min_temp_c mean_temp_c max_temp_c",
        [("a", TODAY, 3, 20.0, 23.0, 26.0), ("b", WEEK_AGO, 1, 10.0, 10.0, 10.0)],
    ),
}


@pytest.fixture(scope="module")
def fleet_dir(spark, tmp_path_factory):
    return building.write_tables(spark, tmp_path_factory.mktemp("fleet"), FLEET_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, fleet_dir, name):
    columns, expected = EXPECTED[name]
    assert values(QUERIES[name](spark, fleet_dir), *columns.split()) == expected
