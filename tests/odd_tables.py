"""Small synthetic edge-case datasets for every input table.

Timestamps fall on and around every window boundary, values hit every threshold, some IDs differ
only in case or whitespace, and rows include duplicates and ties. Any column may be null unless its
declared schema requires a value.
"""

import json
import math
import random

from tests.building import (
    at,
    make_daily_body,
    make_delivery,
    make_forecast,
    payload,
    make_response,
    make_weather,
)

DEVICES = ["a", "A", "a ", "", "ñ", "😀", "￮", "device-sim-1", "device-2", "b_1"]
USERS = ["ana", "Ana", "", "api-key-user", "gone", None]
TOKENS = ["token-1", "token-2", " ", "", None]
TEMPERATURES = [
    -127.0,
    0.0,
    25.0,
    27.5,
    28.0,
    28.5,
    30.0,
    31.0,
    32.0,
    35.0,
    35.5,
    85.0,
    None,
]
EDGE_HOURS = [-366 * 24, -365 * 24, -90 * 24, -30 * 24, -7 * 24, -24, -1, 0, 24]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return the generated rows for each input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_ts(min_hour=-30, max_hour=2):
        hour = (
            choice(EDGE_HOURS)
            if rng.random() < 0.3
            else rng.randint(min_hour, max_hour)
        )
        return at(hour, microseconds=choice([0, 0, 0, -1, 1, 1_800_000_000]))

    def make_rows(count, row_factory, key_columns=None):
        """Generate rows. With ``key_columns``, deduplicate by key, then inject exact duplicates."""
        rows = [row_factory(index) for index in range(count)]
        if key_columns is None:
            return rows
        unique_rows = list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )
        return rng.sample(
            unique_rows * 2 + [unique_rows[0]] * 30, len(unique_rows) * 3 // 2
        )

    def make_tokens():
        return {"fcmtoken": choice(TOKENS), "fcm_token": choice(TOKENS)}

    def sample_fields(**fields):
        return {name: value for name, value in fields.items() if rng.random() < 0.85}

    def make_reading(index):
        ts = random_ts()
        return {
            "reading_id": index * choice([1, -1]) * 10**15,
            "device_id": choice(DEVICES + ["a"] * 5),
            "user_id": choice(USERS),
            "ts": ts,
            "temp_interior_c": choice(TEMPERATURES),
            "temp_exterior_c": choice(TEMPERATURES),
            "uptime_s": choice([None, 0, 5, 2**62]),
            "wifi_rssi_dbm": choice([None, -60, -75]),
            "firmware_version": choice([None, "", "1", "2"]),
            "processed_at": choice([None, ts, random_ts()]),
            "ingest_source": choice([None, "unknown", "http", "HTTP"]),
        }

    def make_payload_body():
        document = sample_fields(
            device_id=choice([*DEVICES, 0, 7, None]),
            value=choice([*TEMPERATURES, "21", True]),
            hardware=choice(
                [
                    None,
                    "x",
                    sample_fields(
                        device_id=choice(DEVICES), firmware_version=choice(TOKENS)
                    ),
                ]
            ),
            tenant=sample_fields(user_id=choice([*USERS, 5])),
            telemetry=sample_fields(
                temp_interior_c=choice([*TEMPERATURES, " 36 ", "0o17", "1d"]),
                temp_exterior_c=choice([1, "2.", "x", [3]]),
                samples_averaged=choice([3, 3.0, 3.5, "3"]),
            ),
            diagnostics=sample_fields(
                uptime_s=choice([1, 1.5, "1"]), wifi_rssi_dbm=choice([-60, False])
            ),
        )
        return choice([json.dumps(document)] * 9 + ["", "{", "[]"])

    def make_upload_file(index):
        def make_batch_line():
            timestamp = choice(
                [random_ts().isoformat()] * 20 + ["1970-01-01T00:00:05", None, "soon"]
            )
            return json.dumps(
                sample_fields(
                    device_id=choice(DEVICES),
                    timestamp=timestamp,
                    value=choice(TEMPERATURES),
                )
            )

        folder = choice(
            [
                "batch",
                "batch",
                "Batch",
                "uploads/ana/2025-03-11",
                "uploads/ana/2025-02-30",
            ]
        )
        lines = [
            make_batch_line() if folder == "batch" else make_payload_body()
            for _ in range(rng.randint(0, 9))
        ]
        text = choice(["\n", "\r\n", "\n \n"]).join(lines) + choice(["", "\n"])
        return {
            "object_path": f"{folder}/b_1_{index}.ndjson",
            "landed_at": at(-index),
            "body": text,
        }

    def make_weather_response(_):
        entries = [
            (int(random_ts().timestamp()), choice(TEMPERATURES))
            for _ in range(rng.randint(0, 6))
        ]
        hours = (
            {"time_epoch": epoch, **sample_fields(temp_c=temp, humidity=choice([1, 2]))}
            for epoch, temp in entries
        )
        bodies = {
            "daily": make_daily_body(*hours)
            | sample_fields(location={"name": choice(["x", "", None])}),
            "list": {
                "list": [
                    {"dt": epoch, "main": {"temp": temp, "humidity": 5.9}}
                    for epoch, temp in entries
                ]
            },
            "other": {},
        }
        provider = choice(list(bodies))
        body = choice([bodies[provider]] * 6 + [*bodies.values(), None])
        return make_response(
            provider,
            body,
            http_status=choice([200] * 5 + [500]),
            fetched_at=random_ts(0),
        )

    def make_device(index):
        last_telemetry = choice(
            [None, {"temp_interior_c": choice(TEMPERATURES)}, {"temp_interior_c": 25.0}]
        )
        owner_fields = {"user_id": choice(["ana", *USERS]), "userid": choice(USERS)}
        return {
            "device_id": DEVICES[index],
            "last_telemetry": last_telemetry,
            **owner_fields,
            **make_tokens(),
        }

    def make_device_update(index):
        fields = {
            "device_id": choice([*DEVICES[3:], "new"]),
            "user_id": choice(USERS),
            **make_tokens(),
        }
        return {"update_id": index, "updated_at": at(choice([0, -1])), **fields}

    def make_stored_forecast(_):
        generated_at = at(-24, minutes=choice([-180, -125, -66, -65, -64, -10, 0, 5]))
        temp = choice([*TEMPERATURES, 28.04, 31.96, math.nan, math.inf])
        bounds = {
            "lower_bound": choice([None, math.nan, 28.0]),
            "upper_bound": choice([None, 35.0]),
        }
        return make_forecast(
            choice(DEVICES), random_ts(-26, -17), temp, generated_at, **bounds
        )

    def make_prediction(_):
        values = {
            "predicted_temp_c": choice(TEMPERATURES),
            "will_increase_6h": choice([None, True, False]),
        }
        timestamps = {
            "prediction_hour": random_ts(),
            "created_at": at(choice([-36, -30, -24, -12])),
        }
        return {"device_id": choice(DEVICES[:4]), **values, **timestamps}

    def make_alert_message(index):
        alert = sample_fields(
            device_id=choice([*DEVICES, "a", "a", "a", 7]),
            predicted_temp=choice(TEMPERATURES),
            feels_like=choice([*TEMPERATURES, "hot"]),
            forecast_for=choice(
                [random_ts().isoformat()] * 3 + ["2025-03-12T10:00:00", "", None, 5]
            ),
            user_id=choice(USERS),
        )
        return make_delivery(
            choice([alert] * 9 + [b"", b"\xff"]),
            message_id=index,
            published_at=random_ts(),
        )

    def make_api_request(_):
        route = choice(
            [
                "devices",
                "latest",
                "history",
                "prediction_latest",
                "prediction_today",
                "x",
            ]
        )
        return {
            "requested_at": random_ts(),
            "caller_id": choice(["ana", "api-key-user", *USERS]),
            "route": route,
            "target_id": choice(USERS[:-1] if route == "devices" else DEVICES),
            "hours_param": choice([None, None, -1, 0, 1, 168, 169]),
            "limit_param": choice([None, None, -1, 0, 1, 5, 9999]),
        }

    def make_weather_hour(_):
        fetch_metadata = {
            "location_name": choice(["x", "X", "é"]),
            "fetched_at": at(choice([-40, -2])),
        }
        return make_weather(
            random_ts(-30, 26),
            choice(TEMPERATURES),
            choice([None, 40.0, 50.0]),
            **fetch_metadata,
        )

    return {
        "readings": make_rows(700, make_reading, ["reading_id"]),
        "payloads": make_rows(
            300,
            lambda _: payload(choice([make_payload_body()] * 20 + [None]), random_ts()),
        ),
        "upload_files": make_rows(50, make_upload_file),
        "weather_responses": make_rows(80, make_weather_response),
        "weather_hours": make_rows(
            200, make_weather_hour, ["forecast_hour", "location_name", "fetched_at"]
        ),
        "devices": make_rows(len(DEVICES) - 1, make_device),
        "device_updates": make_rows(20, make_device_update, ["update_id"]),
        "app_users": make_rows(
            4, lambda index: {"user_id": USERS[index], **make_tokens()}
        ),
        "forecast_runs": make_rows(
            400,
            make_stored_forecast,
            ["device_id", "forecast_timestamp", "generated_at"],
        ),
        "prediction_runs": make_rows(
            500, make_prediction, ["device_id", "prediction_hour", "created_at"]
        ),
        "alert_messages": make_rows(250, make_alert_message, ["message_id"]),
        "api_requests": make_rows(400, make_api_request),
    }
