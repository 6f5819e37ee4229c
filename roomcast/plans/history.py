"""Queries that read and maintain the reading history."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.execution import pin
from roomcast.jobs import history, maintenance
from roomcast.operators import readings
from roomcast.operators.hourly import VIEW_DAYS
from roomcast.operators.monitoring import daily_summary, row_counts
from roomcast.operators.registry import add_owner
from roomcast.plans.clocks import SENSOR_TIME
from roomcast.sources.inputs import Dataset
from roomcast.sources.warehouse import HISTORY, TABLES, Warehouse
from roomcast.streaming.readings import seed_tables


def partitioned_history_scan(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Write the history partitioned by day and summarize the last week using partition pruning."""
    history_table = _create_warehouse_with_history(spark, data_dir)[HISTORY]
    return daily_summary(history_table.read_since(as_of - timedelta(days=7)))


def purge_test_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete test devices from the history table; return daily row counts before and after."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    counts_before = row_counts(
        warehouse[HISTORY].snapshot(), ["event_date"], "rows_before"
    )
    history.purge_devices(warehouse)
    remaining = warehouse[HISTORY].read()
    counts_after = remaining.groupBy("event_date").agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("device_id").alias("devices_after"),
    )
    return counts_before.join(counts_after, "event_date", "left").fillna(0)


def purge_derived_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Delete test devices from the streaming tables; return their row counts before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    since = as_of - timedelta(days=VIEW_DAYS)
    table_names = seed_tables(
        dataset["readings"], dataset["weather_hours"], warehouse, since
    )

    def count_rows_per_table(count_col: str) -> DataFrame:
        table_dfs = (
            warehouse[TABLES[name]].read().select(F.lit(name)) for name in table_names
        )
        return row_counts(
            reduce(DataFrame.union, table_dfs).toDF("table_name"),
            ["table_name"],
            count_col,
        )

    counts_before = pin(count_rows_per_table("rows_before"))
    history.purge_derived_tables(warehouse)
    return counts_before.join(
        count_rows_per_table("rows_after"), "table_name", "left"
    ).fillna(0)


def expire_old_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Drop history partitions past retention; return daily row counts before and after."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    counts_before = row_counts(
        warehouse[HISTORY].snapshot(), ["event_date"], "rows_before"
    )
    is_expired = (
        F.col("event_date")
        .cast("string")
        .isin(history.expire_readings(warehouse, as_of))
    )
    counts_after = row_counts(warehouse[HISTORY].read(), ["event_date"], "rows_after")
    daily_counts = counts_before.join(counts_after, "event_date", "left").fillna(0)
    return daily_counts.select(
        "event_date", is_expired.alias("expired"), "rows_before", "rows_after"
    )


def maintain_sql_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Load, ingest, purge and expire five tables; return a daily summary queried with plain SQL."""
    warehouse = Warehouse.scratch(spark)
    maintenance.maintain_tables(Dataset(spark, data_dir), warehouse, as_of)
    return maintenance.summarize_tables_by_day(spark, warehouse.database)


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by device and timestamp, with the original row count for each key."""
    value_cols = ("user_id", "temp_interior_c", "temp_exterior_c", "ingest_source")
    raw_readings = Dataset(spark, data_dir)["readings"]
    return readings.dedupe_readings(
        raw_readings.select("device_id", "ts", "reading_id", *value_cols)
    )


def active_devices(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Return the devices that reported in the last seven days."""
    return readings.active_devices(Dataset(spark, data_dir)["readings"], as_of)


def hot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings above 35 degrees, each with the device's current owner."""
    dataset = Dataset(spark, data_dir)
    enriched = add_owner(
        readings.hot_readings(dataset["readings"]), dataset["devices"], "owner_id"
    )
    return enriched.select(
        "reading_id", "device_id", "ts", "temp_interior_c", "owner_id"
    )


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    history.append_readings(Dataset(spark, data_dir)["readings"], warehouse)
    return warehouse
