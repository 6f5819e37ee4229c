"""Tests for ingesting uploaded files from a local directory. The invalid lines are synthetic."""

import os

import pytest
from roomcast.jobs.hourly import backfill_hourly_totals, initialize_hourly_totals
from roomcast.jobs.pipeline import ingest_to_forecasts
from roomcast.sources import landing
from roomcast.sources.warehouse import (
    DEAD_LETTERS,
    HISTORY,
)
from tests.building import at, make_df, payload, values, write_file

VALID_RECORD = {"device_id": "a", "timestamp": "2025-03-12T11:10:00-04:00", "value": 20}
BAD_LINES = {
    '{"device_id":"a"': "malformed_json",
    "22.5": "malformed_json",
    '{"value":1}\r{"value":2}': "malformed_json",
    '{"battery":null,"value":"x"}': "unknown_field",
    '{"Value":1}': "unknown_field",
    '{"device_id":7}': "invalid_value",
    '{"value":"20"}': "invalid_value",
    '{"timestamp":1741792200}': "invalid_value",
    '{"processed_at":"2025-02-30T10:00:00Z"}': "invalid_value",
}


@pytest.fixture
def bucket(tmp_path):
    return tmp_path / "the bucket"


@pytest.mark.parametrize("split_bytes", [1, 4, 100])
def test_each_line_of_a_split_file_is_read_once(spark, bucket, split_bytes):
    lines = ["abc", "", "ñandú", "x" * 20, "end"]
    write_file(bucket, "batch/large", *lines)
    files = landing.list_files(spark, str(bucket), "batch")
    assert values(
        landing.read_lines(files, str(bucket), split_bytes), "line"
    ) == sorted(lines)


def test_observed_hours_and_counts_use_a_single_history_scan(
    spark, bucket, warehouse, capsys
):
    payloads_path = str(bucket.parent / "payloads")
    live_record = {"device_id": "a", "value": 26}
    make_df(spark, "payloads", [payload(live_record), payload("{")]).write.parquet(
        payloads_path
    )
    write_file(bucket, "batch/a.ndjson", VALID_RECORD, VALID_RECORD)
    result_df = ingest_to_forecasts(spark, payloads_path, str(bucket), warehouse, at(1))
    observed_df = result_df.where("kind = 'observed'")
    assert values(observed_df, "reading_count", "file_rows", "temperature_in") == [
        (3, 2, 22.0)
    ]
    assert values(warehouse[DEAD_LETTERS].read(), "raw_payload") == ["{"]
    result_df.explain()
    assert capsys.readouterr().out.count(f"{warehouse[HISTORY].name}[") == 1
