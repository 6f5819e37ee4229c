import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomcast.operators import monitoring
from tests.building import NOW, at, make_df, make_reading, values


def test_check_schema_reports_missing_unknown_and_null_columns(spark):
    df = make_df(
        spark, "id STRING, note STRING, `a.b` INT", [{"id": ""}, {"note": "x"}]
    )
    expected_schema = StructType.fromDDL(
        "id STRING NOT NULL, note STRING, ID2 INT NOT NULL"
    )
    assert values(monitoring.check_schema(df, expected_schema)) == [
        ("ID2", "missing", None, 2),
        ("a.b", "unknown", 2, 2),
        ("id", "null_in_required", 1, 2),
        ("note", "ok", 1, 2),
    ]


def test_detects_restarts_despite_null_uptimes_and_duplicates(spark, crowding):
    uptimes = [50, None, 10, 10, 90, None, None, 5, 6, 7, None]
    rows = [
        make_reading("a", at(n // 2), 20.0, reading_id=n, uptime_s=uptime)
        for n, uptime in enumerate(uptimes)
    ]
    rows[0] |= {"firmware_version": "9", "wifi_rssi_dbm": -80}
    rows[1] |= {"firmware_version": "2", "wifi_rssi_dbm": -60}
    health_df = monitoring.device_health(
        make_df(spark, "readings", rows + [rows[0]] * 9 + rows[5:])
    )
    assert values(health_df) == [("a", 11, at(5), 2, -70.0, "2")]


def test_detects_each_sensor_fault_type(spark):
    rows = [
        make_reading("stuck", at(hour), temp)
        for hour, temp in [(-24, 22.0), (-9, 85.0), (0, 22.0)]
    ]
    rows += [make_reading("briefly steady", at(hour), 22.0) for hour in (-23, 0)]
    rows += [
        make_reading("no probe", NOW, 20.1, temp_exterior_c=25.1),
        make_reading("mute", NOW, None),
    ]
    faults_df = monitoring.detect_sensor_faults(make_df(spark, "readings", rows))
    assert values(faults_df) == [("no probe", 1, 0, 1, False), ("stuck", 3, 1, 0, True)]


def test_detects_faults_affecting_only_part_of_the_window(spark):
    rows = [
        make_reading("got stuck", at(days=day), min(day + 40.0, 20.0))
        for day in range(-29, 0)
    ]
    rows += [
        make_reading("flickers", at(step / 2), 20.0 + step % 2)
        for step in range(-100, 0)
    ]
    for hour in range(20):
        firmware, offset = ("old", 5) if hour < 9 else ("new", 5 if hour == 15 else 2)
        extra_fields = {
            "temp_exterior_c": float(hour + offset),
            "firmware_version": firmware,
        }
        rows.append(make_reading("updated", at(hour), float(hour), **extra_fields))
    faults_df = monitoring.detect_sensor_faults(make_df(spark, "readings", rows))
    assert values(faults_df) == [
        ("got stuck", 29, 0, 0, True),
        ("updated", 20, 0, 9, False),
    ]


def test_registry_mismatches_use_the_latest_non_empty_owner(spark):
    owners_by_device = {
        "fine": ["bo", "ana", ""],
        "moved": ["ana", "bo", None],
        "stray": [None],
    }
    rows = [
        make_reading(device, at(hour), 20.0, user_id=user)
        for device, users in owners_by_device.items()
        for hour, user in enumerate(users)
    ]
    registry_rows = [
        {"device_id": device, "user_id": "ana"} for device in ("fine", "moved", "quiet")
    ]
    input_dfs = make_df(spark, "readings", rows), make_df(
        spark, "devices", registry_rows
    )
    findings = dict(
        values(monitoring.find_registry_mismatches(*input_dfs), "device_id", "finding")
    )
    assert findings == {
        "moved": "owner_differs",
        "quiet": "silent",
        "stray": "unregistered",
    }


def test_late_arrivals_use_exclusive_threshold_and_handle_negative_or_null_delays(
    spark,
):
    arrival_times = [at(2), at(2, microseconds=1), at(-1), None]
    readings_df = make_df(
        spark,
        "readings",
        [make_reading("a", NOW, 20.0, processed_at=t) for t in arrival_times],
    )
    assert values(monitoring.count_late_arrivals(readings_df)) == [
        (NOW.date(), "unknown", 4, 1, 1, 7200.000001)
    ]


def test_active_device_estimates_cover_seven_calendar_days(spark):
    ids_by_day = {
        0: range(20_000),
        3: range(15_000, 30_000),
        7: range(10),
        20: range(1),
    }
    rows = [
        make_reading(str(n or ""), at(days=day), None)
        for day, ids in ids_by_day.items()
        for n in ids
    ]
    estimates = values(
        monitoring.approx_active_devices(make_df(spark, "readings", rows * 2))
    )
    assert len(estimates) == len(ids_by_day)
    for (day, ids), (date, count, daily, weekly) in zip(ids_by_day.items(), estimates):
        weekly_ids = {
            n
            for other_day, other_ids in ids_by_day.items()
            if 0 <= day - other_day < 7
            for n in other_ids
        }
        assert (date, count) == (NOW.date() + timedelta(days=day), 2 * len(ids))
        assert (daily, weekly) == pytest.approx((len(ids), len(weekly_ids)), rel=0.02)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark):
    sizes = {"one": 1, "few": 7, "many": 30_000}
    rows = [
        make_reading(name, NOW, float(rank + 1))
        for name, n in sizes.items()
        for rank in range(n)
    ]
    random.Random(2).shuffle(rows)
    readings_df = make_df(
        spark, "readings", [*rows, make_reading("silent", NOW, None)]
    ).repartition(7)
    quantiles = {"low": 0.05, "middle": 0.5, "high": 0.95}
    estimates_df = monitoring.temperature_quantiles(readings_df, quantiles)
    assert dict(values(estimates_df, "device_id", "value_count")) == sizes
    for name, probability in quantiles.items():
        rank_error = F.abs(F.col(name) - probability * F.col("value_count"))
        is_invalid = (rank_error > 0.002 * F.col("value_count") + 1) | (
            F.col(name) % 1 != 0
        )
        assert estimates_df.where(is_invalid).count() == 0
