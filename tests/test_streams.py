"""Test each stream across multiple input batches, including restarts and replayed batches.

All tokens and malformed inputs are synthetic test data.
"""

import os
import random
import time
from collections import Counter
from functools import partial
from itertools import chain, count

import pytest
from pyspark.errors import StreamingQueryException
from roomcast.jobs.loads import reconcile_loads
from roomcast.operators.hourly import hourly_enriched
from roomcast.operators.ordered import SORT_ROWS_SETTING
from roomcast.sources import landing
from roomcast.sources import warehouse as tables
from roomcast.sources.inputs import stream_input
from roomcast.streaming import ingest, readings, runner
from tests import building
from tests.building import NOW, at, fail, make_df, payload, make_reading, values


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that appends rows to an input table's directory and returns its stream."""

    def write(table, rows):
        make_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / table)
        )
        return stream_input(spark, table, str(tmp_path / table))

    return write


@pytest.fixture
def bucket(tmp_path):
    return tmp_path / "the bucket"


PAYLOADS = (
    [
        payload({"device_id": "a", "value": 36}, payload_id=1),
        payload("{", payload_id=2),
    ],
    [
        payload({"device_id": "a", "value": 35}, at(days=-9), payload_id=3),
        payload({"value": 99}, payload_id=4),
    ],
)


def test_failed_history_write_leaves_registry_unchanged(land, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse[tables.HISTORY], "append", fail)
    with pytest.raises(StreamingQueryException):
        ingest.ingest_payloads(
            land("payloads", PAYLOADS[0]), warehouse
        ).awaitTermination()
    assert warehouse[tables.REGISTRY].read().isEmpty()


def test_failed_snapshot_write_does_not_block_ingestion_and_is_retried(
    land, warehouse, monkeypatch
):
    registry_table = warehouse[tables.REGISTRY]
    body = {"device_id": "b", "value": 1, "diagnostics": {"uptime_s": 1.5}}
    with monkeypatch.context() as patch:
        patch.setattr(registry_table, "merge", fail)
        for rows in (PAYLOADS[0], [payload(body, at(days=-1), payload_id=7)]):
            ingest.ingest_payloads(
                stream_df := land("payloads", rows), warehouse
            ).awaitTermination()
    assert (
        warehouse[tables.HISTORY].read().count() == 2
        and registry_table.read().isEmpty()
    )

    for _ in range(2):
        ingest.ingest_payloads(stream_df, warehouse).awaitTermination()
    assert values(registry_table.read(), "device_id", "diagnostics.uptime_s") == [
        ("a", None),
        ("b", 1.5),
    ]
    assert registry_table.generation == 1


def test_backlog_respects_max_bytes_per_batch(spark, tmp_path, warehouse):
    input_dir = str(tmp_path / "backlog")
    for payload_id in range(3):
        payloads_df = make_df(
            spark, "payloads", [PAYLOADS[0][0] | {"payload_id": payload_id}]
        )
        payloads_df.write.mode("append").parquet(input_dir)
    stream_df = stream_input(spark, "payloads", input_dir, max_bytes_per_batch=1)
    ingest.emit_hot_events(stream_df, warehouse).awaitTermination()
    assert values(warehouse[tables.HOT_EVENTS].read(), "payload_id") == [0, 1, 2]
    assert len({*values(warehouse[tables.HOT_EVENTS].snapshot(), "load_id")}) == 3


def test_backlog_respects_max_files_per_batch(spark, bucket, warehouse, monkeypatch):
    def record_batch(batch_df, _):
        batches.append(values(batch_df, "object_path"))

    monkeypatch.setattr(landing, "FILES_PER_BATCH", 2)
    batches = []
    paths = [f"batch/{i}" for i in range(5)]
    for path in paths:
        building.write_file(bucket, path, {"value": 1})
    stream_df = landing.stream_files(spark, str(bucket), "batch")
    runner.start("backlog", stream_df, record_batch, warehouse, None).awaitTermination()
    assert list(map(len, batches)) == [2, 2, 1] and sorted(chain(*batches)) == paths


def test_redefining_stream_does_not_relist_bucket(spark, bucket):
    for i in range(40):
        building.write_file(bucket, f"batch/{i}/file", {"value": 1})
    landing.stream_files(spark, str(bucket), "batch")
    building.write_file(bucket, "batch/later/file", {"value": 1})

    # A distributed file listing would allocate RDD IDs between these two emptyRDD() calls.
    rdd_id_before = spark.sparkContext.emptyRDD().id()
    stream_df = landing.stream_files(spark, str(bucket), "batch")
    assert spark.sparkContext.emptyRDD().id() == rdd_id_before + 1
    query = stream_df.writeStream.format("noop").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 41


def test_maintenance_runs_while_stream_is_idle_and_retries_on_failure(
    land, warehouse, setting
):
    setting(runner.MAINTENANCE_INTERVAL_SETTING, "1")
    attempts = []

    def failing_maintenance_task():
        attempts.append(True)
        fail()

    query = runner.start(
        "idle",
        land("payloads", []),
        print,
        warehouse,
        "1 hour",
        chore=failing_maintenance_task,
    )
    wait_until(lambda: len(attempts) > 1)
    assert query.isActive and not query.awaitTermination(0.01)
    query.stop()
    with pytest.raises(OSError):
        query.awaitTermination()


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


READINGS = (
    [
        make_reading("a", NOW, None, reading_id=1),
        make_reading("a", at(days=-3), 20.0, reading_id=2),
    ],
    [
        *[make_reading("a", at(days=-3), 26.0, reading_id=3)] * 2,
        make_reading("b", at(days=-200), 5.0, reading_id=4),
    ],
)


def make_out_of_order_deliveries():
    """Build batches of readings whose event times mostly increase.

    They include readings that arrive days late, duplicates, and a device clock 70 years ahead.
    """
    rng, batches = random.Random(1), []
    for hour in (-9, -8, -1, 0):
        lags = rng.choices([0, 0.25, 0.5, 1, 1.5, 7, 8, 50], k=40)
        rows = [
            make_reading(rng.choice("ab"), at(hour - lag), rng.choice([None, lag]))
            for lag in lags
        ]
        rows += [
            make_reading("fast", at(days=70 * 365), 1.0),
            make_reading("a", at(-0.5), 2.0),
        ]
        batches.append([row | {"processed_at": at(hour)} for row in rows])
    return batches


def get_state_metric(query, name):
    return [progress["stateOperators"][0][name] for progress in query.recentProgress]


def test_hourly_table_matches_batch_view_despite_state_eviction(spark, land, warehouse):
    weather_df = make_df(spark, "weather_hours", [building.make_weather(at(-9), 30.0)])
    ingested_rows = []
    for rows in make_out_of_order_deliveries():
        stream_df = land("readings", rows)
        query = readings.maintain_hourly_table(
            stream_df, lambda: weather_df, warehouse, at(days=-90)
        )
        query.awaitTermination()
        view_df = hourly_enriched(
            make_df(spark, "readings", ingested_rows := ingested_rows + rows),
            weather_df,
            NOW,
        )
        stored_df = spark.table(f"{warehouse.database}.hourly_enriched")
        common_columns = view_df.drop("temperature_out").columns
        assert values(stored_df, *common_columns) == values(view_df, *common_columns)
        assert sum(values(stored_df, "reading_count")) == len(ingested_rows)
    assert sum(get_state_metric(query, "numRowsDroppedByWatermark")) > 0
    assert 3 < get_state_metric(query, "numRowsTotal")[-1] <= 7


def test_deduplication_queries_table_only_for_late_rows(land, warehouse, monkeypatch):
    looked_up_rows = []
    original_lookup = readings._stored_in_hours_of
    expected_keys = set()

    def record_and_look_up(df, table):
        looked_up_rows.extend(values(df, "ts", "processed_at"))
        return original_lookup(df, table)

    monkeypatch.setattr(readings, "_stored_in_hours_of", record_and_look_up)
    for rows in make_out_of_order_deliveries():
        readings.pass_on_first_sightings(
            land("readings", rows), warehouse
        ).awaitTermination()
        expected_keys |= {(row["device_id"], row["ts"]) for row in rows}
    assert values(
        warehouse[tables.UNIQUE_READINGS].read(), "device_id", "ts"
    ) == sorted(expected_keys)
    assert (
        min(processed_at - ts for ts, processed_at in looked_up_rows).total_seconds()
        >= 2 * 3600
    )


def test_streams_resume_after_batch_seeding_and_checkpoint_loss(
    spark, tmp_path, warehouse, monkeypatch
):
    weather_df = make_df(spark, "weather_hours", [building.make_weather(at(-9), 30.0)])
    since = at(days=-90)
    ids, (first_batch, _, *recent_batches) = count(), make_out_of_order_deliveries()
    seed_rows, *stream_batches = (
        [row | {"reading_id": next(ids)} for row in batch]
        for batch in (*recent_batches, first_batch)
    )
    seed_df = make_df(spark, "readings", seed_rows)
    seed = partial(readings.seed_tables, seed_df, weather_df, warehouse, since)
    assert seed() == ["latest_state", "hourly_enriched", "unique_readings"]

    stream_batches[-1] = [
        row for row in stream_batches[-1] if row["ts"] < at(-8)
    ] + stream_batches[0][:9]
    for i, rows in enumerate(stream_batches):
        monkeypatch.setattr(
            warehouse, "checkpoint", f"{tmp_path}/progress {i}/{{}}".format
        )
        make_df(spark, "readings", rows).write.parquet(
            input_dir := f"{tmp_path}/landed {i}"
        )
        stream_df = stream_input(spark, "readings", input_dir)
        for query in (
            readings.track_latest_state(stream_df, warehouse),
            readings.maintain_hourly_table(
                stream_df, lambda: weather_df, warehouse, since
            ),
            readings.pass_on_first_sightings(stream_df, warehouse),
        ):
            query.awaitTermination()
    assert seed() == []

    input_rows = [*chain(seed_rows, *stream_batches)]
    sorted_rows = sorted(
        (row["device_id"], row["ts"], row["reading_id"]) for row in input_rows
    )
    reading_counts = Counter(row[0] for row in sorted_rows)
    latest_ids = {row[0]: row[2] for row in sorted_rows}
    states = values(
        warehouse[tables.LATEST_STATE].read(), "reading_id", "readings_seen"
    )
    assert states == sorted(
        (latest_ids[device], reading_counts[device]) for device in reading_counts
    )
    unique_keys = values(warehouse[tables.UNIQUE_READINGS].read(), "device_id", "ts")
    assert unique_keys == sorted({row[:2] for row in sorted_rows})
    view_df = hourly_enriched(make_df(spark, "readings", input_rows), weather_df, NOW)
    hourly_df = warehouse[tables.HOURLY_ENRICHED].read()
    common_columns = view_df.drop("temperature_out").columns
    assert values(hourly_df, *common_columns) == values(view_df, *common_columns)
    assert sum(values(hourly_df, "reading_count")) == len(sorted_rows)


def test_deduplication_keeps_first_rows_and_reuses_range_partitions_for_write(
    land, warehouse, setting
):
    setting(SORT_ROWS_SETTING, "40")
    rows = [
        make_reading("a", at(minutes=-10 * i), 20.0, processed_at=NOW)
        for i in range(60)
    ]
    for batch in (rows[::2] * 4, rows * 2):
        readings.pass_on_first_sightings(
            land("readings", batch), warehouse
        ).awaitTermination()
    stored_df = warehouse[tables.UNIQUE_READINGS].read()
    first_occurrences = [
        (row["ts"], i if i % 2 else i // 2) for i, row in enumerate(rows)
    ]
    assert values(stored_df, "ts", "reading_id") == sorted(first_occurrences)
    assert len(stored_df.inputFiles()) >= 6
