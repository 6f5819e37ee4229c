"""Test serving queries against a Python reference, on random requests with ties and duplicates."""

import random
from datetime import timedelta

import pytest

from roomcast.operators import reads, serving
from roomcast.operators.serving import ADMIN_USER_ID
from tests.building import NOW, at, make_df, make_reading, values


def make_request(route, target_id, caller_id=ADMIN_USER_ID, time=NOW, **extra_fields):
    return {
        "route": route,
        "target_id": target_id,
        "caller_id": caller_id,
        "requested_at": time,
        **extra_fields,
    }


@pytest.fixture
def devices(spark):
    rows = [{"device_id": "a", "user_id": "ana"}, {"device_id": "b", "userid": "ana"}]
    return make_df(spark, "devices", rows)


@pytest.fixture(scope="module")
def prediction_rows():
    rows = [
        {
            "device_id": "a",
            "created_at": at(run_hour),
            "prediction_hour": at(run_hour + lead_hours),
        }
        for run_hour in range(-24, 1, 6)
        for lead_hours in range(1, 26)
    ]
    return rows + rows[::5] + [rows[40]] * 30


def test_authorize_returns_expected_status(spark, devices):
    cases = [
        (make_request("latest", "a", None), "unauthorized"),
        (make_request("latest", "A"), "not_found"),
        (make_request("latest", "b"), "ok"),
        (make_request("history", "a", "ana"), "ok"),
        (make_request("history", "a", "Ana"), "forbidden"),
        (make_request("history", "b", "ana"), "forbidden"),
        (make_request("devices", "nobody", "nobody"), "ok"),
        (make_request("devices", "a", "ana"), "forbidden"),
    ]
    result_df = serving.authorize(
        make_df(spark, "api_requests", [row for row, _ in cases]), devices
    )
    assert values(result_df, "request_id", "verdict") == [
        (n, status) for n, (_, status) in enumerate(cases)
    ]


def test_device_list_is_limited_to_100_rows(spark):
    devices_df = make_df(
        spark,
        "devices",
        [{"device_id": f"{n:03}", "user_id": "ana"} for n in range(120)],
    )
    requests_df = make_df(
        spark,
        "api_requests",
        [make_request("devices", "ana", caller_id) for caller_id in ("ana", "bo")],
    )
    actual = values(
        serving.serve_user_devices(requests_df, devices_df),
        "request_id",
        "device_id",
        "device_count",
    )
    assert actual == [(0, f"{n:03}", 100) for n in range(100)]


def test_history_responses_match_reference(spark, crowding):
    rng = random.Random(5)
    rows = [
        make_reading(
            rng.choice("aaab"), at(rng.randint(-100, 2) * 2), float(n), reading_id=n
        )
        for n in range(130)
    ]
    rows += rng.sample(rows, 20)
    requests = [
        make_request(
            "history",
            rng.choice("aabc"),
            rng.choice(["anyone"] * 5 + [None]),
            at(rng.randint(-30, 0)),
            hours_param=rng.choice([None, -4, -(2**63), 0, 50, 999, 2**62]),
            limit_param=rng.choice([None, -1, 0, 1, 33, 2**62]),
        )
        for _ in range(150)
    ]
    expected = []
    for request_id, request in enumerate(requests):
        hours = request["hours_param"]
        limit = request["limit_param"]
        lookback_seconds = 3600 * min(24 if hours is None else hours, 168)
        device_rows = [
            (r["ts"], r["reading_id"])
            for r in rows
            if r["device_id"] == request["target_id"]
        ]
        window_rows = [
            r
            for r in device_rows
            if 0 <= (request["requested_at"] - r[0]).total_seconds() <= lookback_seconds
        ]
        window_rows.sort(reverse=True)
        response_rows = (
            window_rows[: max(100 if limit is None else limit, 0)]
            if request["caller_id"]
            else []
        )
        expected += [
            (request_id, row_no, *row) for row_no, row in enumerate(response_rows, 1)
        ]

    inputs = make_df(spark, "api_requests", requests), make_df(spark, "readings", rows)
    responses_df = serving.serve_device_history(*inputs)
    assert (
        values(responses_df, "request_id", "row_no", "ts", "temp_interior_c")
        == expected
    )


def test_prediction_responses_match_reference(
    spark, devices, prediction_rows, crowding
):
    request_times = [at(half_hours / 2) for half_hours in range(-52, 56, 3)] + [NOW]
    stored_rows = [
        (row["prediction_hour"], row["created_at"]) for row in prediction_rows
    ]
    expected_latest, expected_upcoming = [], []
    for request_id, time in enumerate(request_times):
        available_rows = [row for row in stored_rows if row[1] <= time]
        expected_latest.append(
            (
                request_id,
                *min(
                    available_rows,
                    key=lambda r: (NOW - r[1], r[0]),
                    default=(None, None),
                ),
            )
        )
        upcoming_rows = [
            row
            for row in available_rows
            if time <= row[0] <= time + timedelta(hours=24)
        ]
        upcoming_rows.sort(key=lambda row: (row[0], NOW - row[1]))
        expected_upcoming += [
            (request_id, row_no, *row)
            for row_no, row in enumerate(upcoming_rows[:24], 1)
        ]

    def collect_responses(serve, route, *columns):
        requests = [make_request(route, "a", time=time) for time in request_times] + [
            make_request(route, "a", "bo")
        ]
        predictions_df = make_df(spark, "prediction_runs", prediction_rows)
        responses_df = serve(
            make_df(spark, "api_requests", requests), devices, predictions_df
        )
        return values(
            responses_df, "request_id", *columns, "prediction_hour", "created_at"
        )

    assert (
        collect_responses(serving.serve_latest_prediction, "prediction_latest")
        == expected_latest
    )
    assert (
        collect_responses(
            serving.serve_upcoming_predictions, "prediction_today", "row_no"
        )
        == expected_upcoming
    )


def test_single_key_lookups(spark, devices, prediction_rows):
    predictions_df = make_df(spark, "prediction_runs", prediction_rows)
    assert values(reads.get_user_devices(devices, "ana"), "device_id") == ["a"]
    assert values(reads.get_latest_device_state(devices, "a"), "user_id") == ["ana"]
    assert reads.get_latest_device_state(devices, "unknown").count() == 0
    assert values(
        reads.get_latest_prediction(predictions_df, "a"), "prediction_hour"
    ) == [at(1)]

    all_run_hours = values(
        reads.get_upcoming_predictions(predictions_df, NOW, "a"), "prediction_hour"
    )
    latest_df = reads.get_upcoming_predictions(
        predictions_df, NOW, "a", latest_only=True
    )
    assert len(all_run_hours) == 24 and all_run_hours.count(NOW) > 1
    assert values(latest_df, "prediction_hour") == [at(hour) for hour in range(24)]


def test_device_history_caps_row_count_and_lookback(spark):
    rows = [make_reading("busy", at(seconds=-n), 20.0) for n in range(3000)]
    rows += [make_reading("quiet", at(hours), 20.0) for hours in (-168, -169)]
    history_df = reads.get_device_history(
        make_df(spark, "readings", rows), NOW, hours=999, limit=9999
    )
    min_ts_df = history_df.groupBy("device_id").agg({"ts": "min"})
    assert values(min_ts_df) == [("busy", at(seconds=-2879)), ("quiet", at(-168))]
