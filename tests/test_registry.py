"""Tests for upserts into the device registry. All push tokens are dummy values."""

from concurrent.futures import ThreadPoolExecutor
from itertools import permutations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from roomcast.jobs import registry
from roomcast.sources.warehouse import REGISTRY
from tests.building import NOW, at, make_df, make_reading, values

PAYLOAD_COLUMNS = """
    payload_id BIGINT NOT NULL, device_id STRING, user_id STRING, ts TIMESTAMP,
    temp_interior_c DOUBLE, temp_exterior_c DOUBLE, samples_averaged BIGINT, uptime_s DOUBLE,
    wifi_rssi_dbm DOUBLE, firmware_version STRING"""
EXISTING_DEVICE = {
    "device_id": "a",
    "user_id": "ana",
    "fcmtoken": "token-a",
    "firmware_version": "1.0",
    "last_seen": "2030-01-01T00:00:00.000Z",
    "diagnostics": {"uptime_s": 5.0},
}


@pytest.fixture
def devices(spark, warehouse):
    warehouse[REGISTRY].replace(
        make_df(spark, "devices", [EXISTING_DEVICE, {"device_id": "idle"}])
    )
    return warehouse[REGISTRY]


def merge(spark, warehouse, row, keep_owner=False):
    registry.merge_snapshot(
        make_df(spark, PAYLOAD_COLUMNS, [row]), warehouse, keep_owner
    )


def test_registration_overwrites_fields_with_nulls_and_preserves_telemetry(
    spark, warehouse, devices
):
    updates = [
        {
            "device_id": "a",
            "updated_at": NOW,
            "user_id": "loses the tie",
            "fcmtoken": "x",
        },
        {"device_id": "a", "updated_at": NOW, "user_id": "bo"},
        {"device_id": "a", "updated_at": at(-1), "user_id": "older"},
        {"device_id": "new", "updated_at": NOW, "fcmtoken": ""},
    ]
    merged_df = registry.register_devices(
        make_df(spark, "device_updates", updates), warehouse
    )
    columns = ("device_id", "user_id", "fcmtoken", "diagnostics.uptime_s")
    assert values(merged_df, *columns, "merge_action") == [
        ("a", "bo", None, 5.0, "updated"),
        ("idle", None, None, None, "kept"),
        ("new", None, "", None, "inserted"),
    ]
    first_run_rows = values(devices.read())
    registry.register_devices(make_df(spark, "device_updates", updates), warehouse)
    assert values(devices.read()) == first_run_rows


def test_minimal_payload_clears_owner_and_firmware_but_preserves_token(
    spark, warehouse, devices
):
    merge(spark, warehouse, make_reading("a", NOW, 21.0))
    assert values(
        devices.read(), "last_seen", "user_id", "firmware_version", "fcmtoken"
    ) == [
        (None, None, None, None),
        ("2025-03-12T15:00:00.000Z", None, None, "token-a"),
    ]


@pytest.mark.parametrize(("keep_owner", "owner"), [(False, None), (True, "cy")])
def test_merges_are_order_independent(spark, warehouse, keep_owner, owner):
    payloads = [
        make_reading("a", at(-1), 20.0, payload_id=9, user_id="bo"),
        make_reading("a", NOW, 21.0, payload_id=1, user_id="cy"),
        make_reading("a", NOW, 22.0, payload_id=2),
    ]
    for permutation in permutations(payloads):
        warehouse[REGISTRY].replace(make_df(spark, "devices", [EXISTING_DEVICE]))
        for row in permutation:
            merge(spark, warehouse, row, keep_owner)
        stored_rows = values(
            warehouse[REGISTRY].read(), "user_id", "last_telemetry.temp_interior_c"
        )
        assert stored_rows == [(owner, 22.0)]


def test_merge_rewrites_one_bucket_without_shuffling_existing_rows(
    spark, warehouse, monkeypatch
):
    table = warehouse[REGISTRY]
    plans = []
    original_insert = DataFrameWriter.insertInto

    def record_and_insert(writer, table_name):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_insert(writer, table_name)

    table.replace(
        spark.range(500).select(F.col("id").cast("string").alias("device_id"))
    )
    files_before = set(values(table.read().select(F.input_file_name())))
    monkeypatch.setattr(DataFrameWriter, "insertInto", record_and_insert)
    merge(spark, warehouse, make_reading("7", NOW, 21.0))

    files_after = set(values(table.read().select(F.input_file_name())))
    assert (
        len(files_before) == len(files_after) == table.n_buckets
        and len(files_after - files_before) == 1
    )
    plan_above_scan, _, scan_plan = plans[0].partition("FileScan")
    assert "Exchange" not in plan_above_scan and "Bucketed: true" in scan_plan
    assert table.read().count() == 500


def test_concurrent_writers_do_not_lose_updates(spark, warehouse, devices):
    def write(index):
        if index % 2:
            merge(
                spark,
                warehouse,
                make_reading("a", at(index), 20.0 + index, user_id="sensor"),
            )
        else:
            update = {
                "device_id": "a",
                "updated_at": at(index),
                "device_name": f"room {index}",
            }
            registry.register_devices(
                make_df(spark, "device_updates", [update]), warehouse
            )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(4)))
    merged_rows = values(
        devices.read(), "device_name", "last_telemetry.temp_interior_c", "user_id"
    )
    assert merged_rows == [(None, None, None), ("room 2", 23.0, "sensor")]
