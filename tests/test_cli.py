"""End-to-end CLI tests, including a full day of commands against a single warehouse."""

import shlex

import pytest

from roomcast import cli
from roomcast.sources.inputs import INPUT_SCHEMAS, Dataset
from roomcast.sources.warehouse import FORECASTERS, HOURLY_TOTALS, TABLES
from tests.building import NOW, at, make_df, payload, values, write_file

DAILY_COMMANDS = """
    import-tables --data {data}
    ingest-payloads --source {data}/payloads.parquet --keep-owner
    ingest-uploads --bucket {bucket}
    load-batch-files --bucket {bucket}
    ingest-weather --source {data}/weather_responses.parquet
    register-devices --source {data}/device_updates.parquet
    refresh-latest --as-of {now}
    backfill-hourly
    train-models --as-of {now}
    train-device-regressions --as-of {now}
    run-predictions --as-of {now}
    catch-up --since {now} --as-of {now}
    stream-alerts --source {data}/forecast_runs.parquet
    train-forecasters --as-of {now}
    forecast --as-of {now}
    ingest-and-forecast --source {data}/payloads.parquet --bucket {bucket} --as-of {now}
    check-new-forecasts --as-of {now} --threshold 25
    check-fresh-forecasts --as-of {now}
    notify --as-of {now}
    forecast-and-notify --as-of {now} --generator builtins:str
    purge-devices
    expire-readings --as-of {now} --days 30
    compact --table raw_telemetry
    list-unused-folders --table raw_telemetry
    maintain-tables --data {data} --as-of {now}
    sql --statement "SELECT count(*) FROM raw_telemetry JOIN devices USING (device_id)"
    forecast-cycle --trained-at 2025-03-12T14:00 --as-of {now}
    stream-bucket --bucket {bucket}
    stream-registry --source {data}/payloads.parquet --updates {updates}
    stream-intake --source {data}/payloads.parquet --updates {updates} --bucket {bucket}
    stream-payloads --source {data}/payloads.parquet
    stream-batch-files --bucket {bucket} --lenient
    stream-hot-events --source {data}/payloads.parquet
    stream-rejection-rates --source {data}/payloads.parquet
    stream-current-weather --source {data}/weather_responses.parquet
    stream-latest-state --source {data}/readings.parquet
    stream-hourly-table --source {data}/readings.parquet --since 2025-03-11
    refresh-hourly-weather
    stream-unique-readings --source {data}/readings.parquet
    seed-stream-tables --since 2025-03-11
    stream-notifications --source {data}/alert_messages.parquet --named-user-only
    reconcile-loads --since {now}
"""


def test_timestamps_default_to_utc():
    assert (
        cli.instant("2025-03-12T15:00") == cli.instant("2025-03-12T11:00-04:00") == NOW
    )


def test_lists_queries_and_runs_them_as_of_given_time(
    spark, tiny_data_dir, tmp_path, capsys
):
    cli.main(["list-queries"])
    assert "active_devices" in capsys.readouterr().out

    query_args = ["query", "--data", tiny_data_dir, "--name"]
    cli.main([*query_args, "active_devices", "--output", f"{tmp_path}/now"])
    cli.main(
        [
            *query_args,
            "active_devices",
            "--output",
            f"{tmp_path}/later",
            "--as-of",
            "2030-01-01",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/now").count() > 0
    assert spark.read.parquet(f"{tmp_path}/later").count() == 0
    with pytest.raises(SystemExit, match="run time"):
        cli.main([*query_args, "hot_readings", "--as-of", "2030-01-01"])


def test_daily_commands_populate_every_table(spark, tiny_data_dir, tmp_path, warehouse):
    for name in INPUT_SCHEMAS:
        Dataset(spark, tiny_data_dir)[name].write.parquet(f"{tmp_path}/{name}.parquet")
    bucket = tmp_path / "bucket"
    updates = tmp_path / "device_updates.parquet"
    for path in ("batch/a.ndjson", "uploads/ana/2025-03-12/a_1.ndjson"):
        write_file(
            bucket, path, {"device_id": "a", "value": 20, "timestamp": NOW.isoformat()}
        )

    script = DAILY_COMMANDS.format(
        data=tmp_path, bucket=bucket, updates=updates, now=NOW.isoformat()
    )
    commands = [shlex.split(line) for line in script.strip().splitlines()]
    for command in commands:
        cli.main([*command, "--warehouse", warehouse.root])

    assert {command[0] for command in commands} == cli.COMMANDS.keys() - {
        "query",
        "list-queries",
    }
    empty_tables = [
        spec for spec in TABLES.values() if warehouse[spec].read().isEmpty()
    ]
    assert empty_tables == []


def test_late_arriving_file_is_counted_once_in_view_models_and_totals(
    spark, tmp_path, warehouse
):
    lines = (
        {"device_id": "a", "value": 20, "timestamp": at(hour).isoformat()}
        for hour in (-9, 0)
    )
    write_file(tmp_path, "batch/late.ndjson", *lines)
    live_df = make_df(spark, "payloads", [payload({"device_id": "a", "value": 30})])
    live_df.write.parquet(f"{tmp_path}/live")
    pipeline_command = f"ingest-and-forecast --source {tmp_path}/live --bucket {tmp_path} --as-of '{NOW}'"
    for command in (
        f"load-batch-files --bucket {tmp_path}",
        *[pipeline_command, "backfill-hourly"] * 2,
    ):
        cli.main([*shlex.split(command), "--warehouse", warehouse.root])

    assert values(spark.table("hourly_enriched"), "temperature_in") == [20.0, 25.0]
    assert values(warehouse[FORECASTERS].read(), "first_hour", "observed_hours") == [
        (at(-9), 2)
    ]
    assert values(warehouse[HOURLY_TOTALS].read(), "reading_count") == [1, 2]
