"""Tests for weather response parsing and stored forecasts. Malformed responses are synthetic."""

import json

from roomcast.jobs.weather import ingest_daily_weather
from roomcast.operators import weather as operators
from roomcast.sources.warehouse import WEATHER
from tests.building import (
    NOW,
    at,
    make_daily_body,
    make_df,
    make_response,
    values,
    make_weather,
)

EPOCH = int(NOW.timestamp())
HOUR_ENTRY = {"time_epoch": EPOCH, "temp_c": 21.5}
LIST_ENTRY = {"dt": EPOCH, "main": {"temp": 21.125, "humidity": 81.75}}


def assert_statuses(spark, provider, cases):
    responses_df = make_df(
        spark, "weather_responses", [make_response(provider, body) for body, _ in cases]
    )
    report = values(operators.build_fetch_report(responses_df), "response_id", "status")
    assert [(body, status) for (body, _), (_, status) in zip(cases, report)] == cases


def test_daily_response_is_rejected_if_any_entry_is_invalid(spark):
    bad_fields = [{"time_epoch": v} for v in (None, 1.5, str(EPOCH), 10**18)]
    bad_fields += [
        {"temp_c": "21"},
        {"wind_kph": True},
        {"humidity": [1]},
        {"feelslike_c": "NaN"},
    ]
    invalid = [
        make_daily_body(HOUR_ENTRY, HOUR_ENTRY | override) for override in bad_fields
    ]
    invalid += [
        make_daily_body(HOUR_ENTRY, None),
        make_daily_body(HOUR_ENTRY, 5),
        json.dumps(make_daily_body(HOUR_ENTRY)) + "}",
    ]
    invalid += [
        {"forecast": {"forecastday": days}}
        for days in (None, {}, [{"hour": [HOUR_ENTRY]}, {}])
    ]
    invalid += [None, "", "[]", {}, f"[{json.dumps(make_daily_body(HOUR_ENTRY))}]"]
    empty = [make_daily_body(), {"forecast": {"forecastday": []}}]
    valid = [
        make_daily_body(HOUR_ENTRY | override)
        for override in ({"temp_c": None}, {"condition": 5}, {"other": "x"})
    ]
    valid += [make_daily_body(HOUR_ENTRY) | {"location": "somewhere"}]
    by_status = {"invalid": invalid, "empty": empty, "ok": valid}
    assert_statuses(
        spark,
        "daily",
        [(body, s) for s, bodies in by_status.items() for body in bodies],
    )


def test_list_response_requires_all_fields(spark):
    bad_fields = [
        {"dt": None},
        {"main": {"temp": 1}},
        {"main": {"temp": "1", "humidity": 1}},
        {"main": 1},
    ]
    invalid = [{"list": [LIST_ENTRY, LIST_ENTRY | override]} for override in bad_fields]
    invalid += [{"list": None}, {"list": {}}, {"list": "[]"}, None, "null"]
    by_status = {
        "invalid": invalid,
        "empty": [{}, {"list": []}],
        "ok": [{"list": [LIST_ENTRY]}],
    }
    assert_statuses(
        spark, "list", [(body, s) for s, bodies in by_status.items() for body in bodies]
    )


def test_http_error_takes_precedence_over_valid_body(spark):
    rows = [
        make_response("daily", make_daily_body(HOUR_ENTRY), http_status=status)
        for status in (199, 299, 300)
    ]
    report_df = operators.build_fetch_report(make_df(spark, "weather_responses", rows))
    assert values(report_df, "status", "rows_inserted") == [("http_error", 0)] * 2 + [
        ("ok", 1)
    ]


def test_list_forecast_rounds_temp_half_even_and_truncates_humidity(spark):
    responses_df = make_df(
        spark, "weather_responses", [make_response("list", {"list": [LIST_ENTRY]})]
    )
    assert values(
        operators.flatten_list_forecast(responses_df), "temp", "humidity"
    ) == [(21.12, 81)]


def test_daily_ingest_applies_defaults_and_is_idempotent(spark, warehouse):
    bodies = [
        make_daily_body(HOUR_ENTRY | {"condition": {"text": "Sun"}})
        | {"location": {"name": "named"}},
        make_daily_body(HOUR_ENTRY, HOUR_ENTRY) | {"location": {"name": 5}},
    ]
    responses_df = make_df(
        spark, "weather_responses", [make_response("daily", body) for body in bodies]
    )
    for _ in range(2):
        ingest_daily_weather(responses_df, warehouse)
    stored_rows = values(
        warehouse[WEATHER].read(), "location_name", "condition_text", "humidity"
    )
    assert stored_rows == [("asked", "", None)] * 2 + [("named", "Sun", None)]


def test_forecast_horizon_excludes_now_and_keeps_latest_fetch_per_hour(spark):
    rows = [
        make_weather(NOW, 1.0),
        make_weather(at(0.5), 2.0),
        make_weather(at(24), 3.0),
        make_weather(at(24), None, fetched_at=NOW, location_name="A"),
        make_weather(at(24), 5.0, fetched_at=NOW, location_name="B"),
        make_weather(at(24, seconds=1), 6.0),
    ]
    horizon_df = operators.get_forecast_horizon(
        make_df(spark, "weather_hours", rows), NOW
    )
    assert values(horizon_df, "forecast_hour", "temp_c") == [
        (at(0.5), 2.0),
        (at(24), None),
    ]
