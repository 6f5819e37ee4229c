"""Loading, retention and cleanup for the five catalog tables that analysts query."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roomcast.jobs.history import expire_readings, purge_devices
from roomcast.jobs.ingest import append_payloads
from roomcast.jobs.registry import refresh_latest_per_device
from roomcast.operators.payloads import normalize_payloads
from roomcast.operators.readings import conform_readings
from roomcast.sources.inputs import Dataset
from roomcast.sources.warehouse import HISTORY, IMPORTED_TABLES, Warehouse

# Depends only on table names, so it also runs in any other SQL client connected to the catalog.
DAILY_SUMMARY_SQL = """
SELECT table_name, event_date, count(*) AS row_count,
    nullif(count(DISTINCT device_id), 0) AS device_count, avg(temp_c) AS mean_temp_c
FROM (
    SELECT 'raw_telemetry' AS table_name, event_date, device_id, temp_interior_c AS temp_c
    FROM {database}.raw_telemetry
    UNION ALL
    SELECT 'latest_per_device', date_from_unix_date(int(floor(unix_seconds(ts) / 86400))),
        device_id, temp_interior_c
    FROM {database}.latest_per_device
    UNION ALL
    SELECT 'errors', event_date, NULL, NULL FROM {database}.errors
    UNION ALL
    SELECT 'weather_forecast', event_date, NULL, temp_c FROM {database}.weather_forecast
    UNION ALL
    SELECT 'temperature_predictions', event_date, device_id, predicted_temp_c
    FROM {database}.temperature_predictions
)
GROUP BY table_name, event_date
"""


def import_table(dataset: Dataset, name: str, warehouse: Warehouse) -> None:
    """Idempotently import an existing table into the warehouse.

    Date-partitioned tables receive only missing rows. Other tables are loaded only if empty.
    """
    spec = IMPORTED_TABLES[name]
    source_df = dataset[name]
    if spec.day_of:
        warehouse[spec].append_missing(
            conform_readings(source_df, "wide") if spec is HISTORY else source_df
        )
    elif warehouse[spec].read().isEmpty():
        warehouse[spec].replace(source_df)


def maintain_tables(dataset: Dataset, warehouse: Warehouse, as_of: datetime) -> None:
    """Import, ingest, enforce retention, purge test devices and rebuild the latest readings.

    Every step is idempotent, so a rerun gives the same result wherever the previous run stopped.
    """
    for name in ("readings", "weather_hours", "prediction_runs"):
        import_table(dataset, name, warehouse)
    append_payloads(normalize_payloads(dataset["payloads"]), warehouse)
    expire_readings(warehouse, as_of)
    purge_devices(warehouse)
    refresh_latest_per_device(warehouse[HISTORY].read(), warehouse, as_of)


def summarize_tables_by_day(spark: SparkSession, database: str) -> DataFrame:
    """Return the daily row count, device count and mean temperature for each of the five tables."""
    return spark.sql(DAILY_SUMMARY_SQL.format(database=database))
