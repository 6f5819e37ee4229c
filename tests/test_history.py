from datetime import timedelta

import pytest

from roomcast.jobs import history, maintenance
from roomcast.operators import readings
from roomcast.sources.inputs import Dataset
from roomcast.sources.warehouse import HISTORY, Warehouse
from tests.building import (
    NOW,
    at,
    make_df,
    payload,
    make_reading,
    values,
    make_weather,
    write_tables,
)

ROWS_BY_SOURCE_SHAPE = {
    "wide": (
        "timestamp TIMESTAMP, temp_interior_c DOUBLE",
        {"timestamp": NOW, "temp_interior_c": 21},
    ),
    "batch": ("timestamp TIMESTAMP, value DOUBLE", {"timestamp": NOW, "value": 21}),
    "narrow": (
        "event_timestamp TIMESTAMP, temperature_celsius DOUBLE",
        {"event_timestamp": NOW, "temperature_celsius": 21},
    ),
    "nested": (
        "timestamp TIMESTAMP, telemetry STRUCT<temp_interior_c: DOUBLE, temp_exterior_c: DOUBLE>",
        {"timestamp": NOW, "telemetry": {"temp_interior_c": 21}},
    ),
}


@pytest.mark.parametrize("shape", ROWS_BY_SOURCE_SHAPE)
def test_each_source_shape_is_normalized_to_the_history_schema(spark, warehouse, shape):
    columns_ddl, row = ROWS_BY_SOURCE_SHAPE[shape]
    source_df = make_df(
        spark, f"device_id INT, {columns_ddl}", [{"device_id": 7, **row}]
    )
    history.append_readings(source_df, warehouse, shape)
    stored_rows = values(
        warehouse[HISTORY].read(), "device_id", "ts", "temp_interior_c", "user_id"
    )
    assert stored_rows == [("7", NOW, 21.0, None)]


def test_purge_drops_empty_partitions_keeps_similar_ids_and_is_idempotent(
    spark, warehouse
):
    ids_by_day = {
        0: ["device-1", "Device-1"],
        -1: ["device-sim-2"],
        -2: ["device_1", " device-1"],
    }
    rows = [
        make_reading(name, at(days=day), 20.0)
        for day, ids in ids_by_day.items()
        for name in ids
    ]
    history.append_readings(make_df(spark, "readings", rows), warehouse)

    assert history.purge_devices(warehouse) == {"2025-03-11", "2025-03-12"}
    assert values(warehouse[HISTORY].read(), "device_id") == [
        " device-1",
        "Device-1",
        "device_1",
    ]
    assert warehouse[HISTORY].days() == {"2025-03-10", "2025-03-12"}
    assert history.purge_devices(warehouse) == set()


def test_retention_drops_only_fully_expired_partitions(spark, warehouse):
    rows = [
        make_reading("gone", at(-15.01, days=-365), 20.0),
        make_reading("kept", at(-15, days=-365), 20.0),
    ]
    history.append_readings(make_df(spark, "readings", rows), warehouse)
    assert history.expire_readings(warehouse, NOW) == {"2024-03-11"}
    assert values(warehouse[HISTORY].read(), "device_id") == ["kept"]
    assert history.expire_readings(warehouse, NOW) == set()


def test_maintenance_is_idempotent_and_tables_are_queryable_with_sql(
    spark, tmp_path, warehouse
):
    reading_rows = [
        *[make_reading("a", NOW, 20.0, reading_id=9)] * 2,
        make_reading("device-1", at(days=-1), 21.0),
        make_reading("retired", at(days=-400), 22.0),
        make_reading("b", at(days=-2), None),
    ]
    payload_bodies = [
        {"device_id": "a", "value": 26},
        {"device_id": "device-2", "value": 1},
        "{",
    ]
    inputs = {
        "readings": reading_rows,
        "payloads": [*map(payload, payload_bodies)],
        "weather_hours": [make_weather(at(days=-500), 5.0)] * 2,
        "prediction_runs": [
            {"device_id": "device-1", "prediction_hour": at(9), "created_at": NOW}
        ],
    }
    dataset = Dataset(spark, write_tables(spark, tmp_path, inputs))
    for _ in range(2):
        maintenance.maintain_tables(dataset, warehouse, NOW)
        assert values(
            maintenance.summarize_tables_by_day(spark.newSession(), warehouse.database)
        ) == [
            ("errors", NOW.date(), 1, None, None),
            ("latest_per_device", at(days=-2).date(), 1, 1, None),
            ("latest_per_device", NOW.date(), 1, 1, 26.0),
            ("raw_telemetry", at(days=-2).date(), 1, 1, None),
            ("raw_telemetry", NOW.date(), 3, 1, 22.0),
            ("temperature_predictions", NOW.date(), 1, 1, None),
            ("weather_forecast", at(days=-500).date(), 2, None, 5.0),
        ]

    analyst_session = spark.newSession()
    Warehouse(analyst_session, warehouse.root, database="fleet").use()
    assert values(
        analyst_session.sql("SELECT DISTINCT device_id FROM raw_telemetry")
    ) == ["a", "b"]


def test_lookback_window_has_no_upper_bound_and_prunes_partitions(
    spark, warehouse, capsys
):
    ts_by_device = {
        "old": at(days=-7, microseconds=-1),
        "edge": at(days=-7),
        "ahead": at(2),
    }
    rows = [make_reading(name, ts, None) for name, ts in ts_by_device.items()]
    history.append_readings(make_df(spark, "readings", rows), warehouse)
    recent_df = readings.filter_lookback_window(
        warehouse[HISTORY].read(), NOW, timedelta(days=7)
    )
    assert values(recent_df, "device_id") == ["ahead", "edge"]
    recent_df.explain("formatted")
    assert ">= 2025-03-05)]" in capsys.readouterr().out.partition("PartitionFilters")[2]


def test_dedupe_keeps_the_first_insert_even_if_it_is_null(spark):
    rows = [
        make_reading("a", NOW, None, reading_id=-5),
        *[make_reading("a", NOW, 21.0, reading_id=3)] * 2,
    ]
    deduped_df = readings.dedupe_readings(make_df(spark, "readings", rows))
    assert values(deduped_df, "reading_id", "temp_interior_c", "copies") == [
        (-5, None, 3)
    ]


def test_hot_readings_threshold_is_exclusive(spark):
    readings_df = make_df(
        spark,
        "readings",
        [make_reading("a", NOW, t) for t in (35.0, 35.01, None, 85.0)],
    )
    assert values(readings.hot_readings(readings_df), "temp_interior_c") == [
        35.01,
        85.0,
    ]
