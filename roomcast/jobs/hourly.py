"""Jobs that publish the hourly view and update hourly tables with late readings and weather."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.execution import broadcast_if_small, cached, pin
from roomcast.functions.times import event_date
from roomcast.jobs.ingest import store_dead_letters
from roomcast.operators import hourly
from roomcast.operators.payloads import filter_accepted, normalize_payloads
from roomcast.operators.weather import combine_provider_weather
from roomcast.sources.day_table import LOAD_ID_COLUMN, Batch
from roomcast.sources.warehouse import (
    BACKFILLED_LOADS,
    BATCH_READINGS,
    HOURLY_ENRICHED,
    HOURLY_TOTALS,
    Warehouse,
)

VIEW_NAME = "hourly_enriched"


def publish_hourly_view(
    readings: DataFrame, weather: DataFrame, as_of: datetime, view_name: str = VIEW_NAME
) -> DataFrame:
    """Create or replace the temp view of hourly temperatures and weather, and return it."""
    hourly.hourly_enriched(readings, weather, as_of).createOrReplaceTempView(view_name)
    return readings.sparkSession.table(view_name)


def rebuild_hourly_from_raw(
    payloads: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> None:
    """Rebuild the enriched hourly table directly from raw payloads and weather responses."""
    required_columns = (
        *payloads.columns,
        "error_type",
        "device_id",
        "ts",
        "temp_interior_c",
    )
    with cached(normalize_payloads(payloads).select(*required_columns)) as normalized:
        store_dead_letters(normalized, warehouse)
        totals = hourly.hourly_totals(filter_accepted(normalized))
        warehouse[HOURLY_ENRICHED].replace(
            hourly.add_mean_weather(totals, combine_provider_weather(responses))
        )


class WeatherRefresher:
    """Updates the weather columns of ``hourly_enriched`` with late-arriving forecasts.

    The first call scans every partition. Later calls use per-day checksums to read only the
    partitions whose forecasts changed. Only partitions with stale hours are rewritten. Rows keep
    their ``load_id``, so a micro-batch replayed afterwards is not double-counted.
    """

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse[HOURLY_ENRICHED]
        self._checked: set[tuple] | None = None

    def refresh(self, weather: DataFrame) -> DataFrame:
        """Update the table from ``weather`` and return the hours that were stale."""
        table, weather = self._table, pin(
            weather.select("forecast_hour", "temp_c", "humidity")
        )
        by_day = weather.groupBy(event_date("forecast_hour").cast("string"))
        checksums = set(
            by_day.agg(F.sum(F.hash(*weather.columns)), F.count("*")).collect()
        )
        changed_days = (
            None
            if self._checked is None
            else {row[0] for row in checksums ^ self._checked}
        )

        def recompute_weather(df: DataFrame) -> DataFrame:
            return hourly.add_mean_weather(df.drop(*hourly.WEATHER_MEANS), weather)

        table.refresh()
        stale_hours = pin(
            hourly.find_stale_weather_hours(table.read(changed_days), weather)
        )
        if stale_days := table.days_of(stale_hours):
            table.rewrite(recompute_weather, stale_days)
        self._checked = checksums
        return stale_hours


def initialize_hourly_totals(readings: DataFrame, warehouse: Warehouse) -> None:
    """Populate the hourly totals table from historical readings if it is empty.

    Rows from batch files are excluded because the backfill would double-count them.
    """
    if "source_shape" in readings.columns:
        readings = readings.where(~F.col("source_shape").eqNullSafe("batch"))
    if not warehouse[HOURLY_TOTALS].days():
        warehouse[HOURLY_TOTALS].append(hourly.hourly_totals(readings))


def backfill_hourly_totals(warehouse: Warehouse) -> DataFrame:
    """Merge newly loaded batch files into the hourly totals and return the updated hours.

    Each load is first assigned a run number, which is recorded with the merged totals. An
    interrupted run is therefore retried without double-counting any file.
    """
    totals = warehouse[HOURLY_TOTALS]
    assignments = warehouse[BACKFILLED_LOADS]
    totals.refresh()
    run = Batch("backfill", totals.last_batch("backfill") + 1, may_repeat=False)
    batch_readings = warehouse[BATCH_READINGS].snapshot()
    loads = (
        batch_readings.select(LOAD_ID_COLUMN)
        .distinct()
        .join(assignments.current(), LOAD_ID_COLUMN, "left")
    )
    assignments.replace(loads.fillna({"run": run.number}))

    pending_loads = broadcast_if_small(
        assignments.read().where(F.col("run") == run.number)
    )
    late_readings = batch_readings.join(
        pending_loads, LOAD_ID_COLUMN, "left_semi"
    ).dropna(subset=["device_id", "ts", "value"])
    with cached(
        hourly.hourly_totals(
            late_readings.withColumnRenamed("value", "temp_interior_c")
        )
    ) as increments:
        previous_totals = totals.snapshot(totals.days_of(increments))
        updated_days = totals.merge(increments, hourly.add_totals, run)
    return hourly.diff_hourly_totals(previous_totals, totals.snapshot(updated_days))
