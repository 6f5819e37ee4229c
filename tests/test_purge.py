"""Tests for purging devices from tables derived from readings."""

from roomcast import cli
from roomcast.jobs.history import purge_derived_tables
from roomcast.sources.warehouse import BATCH_READINGS, LATEST_PER_DEVICE, LATEST_STATE
from tests.building import NOW, at, make_df, values


def test_purge_rewrites_only_affected_partitions_and_buckets(spark, warehouse):
    def populate_table(spec, rows, **defaults):
        warehouse[spec].replace(
            make_df(spark, spec.columns, [defaults | row for row in rows])
        )
        return warehouse[spec]

    retained_ids = [f"room-{number:02}" for number in range(30)]
    device_rows = [{"device_id": name} for name in [*retained_ids, "device-1"]]
    extra_rows = [{"device_id": None}, {"device_id": "old", "landed_at": at(days=-1)}]
    batch_table = populate_table(
        BATCH_READINGS, device_rows + extra_rows, object_path="file", landed_at=NOW
    )
    latest_table = populate_table(
        LATEST_PER_DEVICE, device_rows, ts=NOW, updated_at=NOW
    )
    state_table = populate_table(
        LATEST_STATE, device_rows, ts=NOW, reading_id=1, readings_seen=1
    )
    prior_day_folders = batch_table.folders(["2025-03-11"])
    bucket_files = set(state_table.read().inputFiles())

    cli.main(["purge-devices", "--derived", "--warehouse", warehouse.root])
    assert values(batch_table.read(), "device_id") == [None, "old", *retained_ids]
    assert (
        values(latest_table.read(), "device_id")
        == values(state_table.read(), "device_id")
        == retained_ids
    )
    assert batch_table.folders(["2025-03-11"]) == prior_day_folders
    assert (
        len(bucket_files - set(state_table.read().inputFiles()))
        == 1
        < len(bucket_files)
    )

    purge_derived_tables(warehouse)
    assert [table.generation for table in (batch_table, latest_table, state_table)] == [
        2,
        2,
        2,
    ]
