"""Tests for late-arriving weather forecasts, stored after the hours they cover."""

from roomcast import cli
from roomcast.jobs.hourly import WeatherRefresher
from roomcast.operators.hourly import hourly_totals, add_mean_weather
from roomcast.sources.day_table import Batch
from roomcast.sources.inputs import stream_input
from roomcast.sources.warehouse import HOURLY_ENRICHED, WEATHER
from roomcast.streaming.readings import maintain_hourly_table
from tests.building import NOW, at, make_df, make_reading, values, make_weather

READINGS = [
    make_reading(device, at(days=day), 20.0) for device in "ab" for day in (-2, -1, 0)
]
INITIAL_WEATHER = [make_weather(at(days=-2), 10.0), make_weather(at(days=-1), 10.0)]


def test_refresh_reads_and_rewrites_only_partitions_with_changed_weather(
    spark, warehouse, monkeypatch
):
    table = warehouse[HOURLY_ENRICHED]
    refresher = WeatherRefresher(warehouse)
    hourly_df = hourly_totals(make_df(spark, "readings", READINGS))
    table.append(
        add_mean_weather(hourly_df, make_df(spark, "weather_hours", INITIAL_WEATHER)),
        Batch("first", 3),
    )
    unchanged_folders = table.folders(["2025-03-10"])

    def run_refresh(weather_rows):
        stale_df = refresher.refresh(make_df(spark, "weather_hours", weather_rows))
        return values(stale_df, "hour_ts", "devices", "temp_before", "weather_temp")

    updated_weather = [
        *INITIAL_WEATHER,
        make_weather(at(days=-1), 20.0),
        make_weather(NOW, 30.0),
    ]
    assert run_refresh(updated_weather) == [
        (at(days=-1), 2, 10.0, 15.0),
        (NOW, 2, None, 30.0),
    ]
    assert values(table.read(), "weather_temp") == [10.0, 10.0, 15.0, 15.0, 30.0, 30.0]
    assert table.folders(["2025-03-10"]) == unchanged_folders
    assert table.last_batch("first", ["2025-03-12"]) == 3

    read_calls, original_read = [], table.read
    monkeypatch.setattr(
        table, "read", lambda days: read_calls.append(days) or original_read(days)
    )
    assert run_refresh(updated_weather[:-1]) == [
        (NOW, 2, 30.0, None)
    ] and read_calls == [{"2025-03-12"}]


def test_stream_and_cli_apply_late_weather_without_new_readings(
    spark, tmp_path, warehouse
):
    hourly_table = warehouse[HOURLY_ENRICHED]
    weather_table = warehouse[WEATHER]
    make_df(spark, "readings", READINGS[-1:]).write.parquet(
        landing_dir := f"{tmp_path}/landed"
    )
    for temp in (10.0, 20.0):
        stream_df = stream_input(spark, "readings", landing_dir)
        maintain_hourly_table(
            stream_df, weather_table.current, warehouse, at(days=-9)
        ).awaitTermination()
        weather_table.append(make_df(spark, "weather_hours", [make_weather(NOW, temp)]))
    assert values(hourly_table.read(), "reading_count", "weather_temp") == [(1, 10.0)]

    cli.main(["refresh-hourly-weather", "--warehouse", warehouse.root])
    assert values(hourly_table.read(), "reading_count", "weather_temp") == [(1, 15.0)]
