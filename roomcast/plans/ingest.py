"""Queries on raw payloads and uploaded files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roomcast.jobs import files, history, ingest, weather
from roomcast.jobs.loads import logged_loads, reconcile_loads
from roomcast.operators import payloads, uploads
from roomcast.operators.readings import to_narrow_format
from roomcast.plans.clocks import SENSOR_TIME
from roomcast.sources.inputs import Dataset
from roomcast.sources.landing import split_lines
from roomcast.sources.warehouse import DEAD_LETTERS, HISTORY, REGISTRY, Warehouse


def ingest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all payloads into history, dead letters and snapshot, and return the new history."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse[REGISTRY].replace(data["devices"])
    ingest.ingest_payload_folder(spark, data.path("payloads"), warehouse)
    return to_narrow_format(warehouse[HISTORY].read())


def normalize_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted payloads with every field parsed into a typed column."""
    normalized_df = payloads.normalize_payloads(Dataset(spark, data_dir)["payloads"])
    return payloads.filter_accepted(normalized_df).select(*payloads.NORMALIZED_COLUMNS)


def payload_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each rejected payload with its rejection reason and return the dead-letter table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest.store_dead_letters(payloads.normalize_payloads(data["payloads"]), warehouse)
    return warehouse[DEAD_LETTERS].read().drop("event_date")


def quarantine_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines from all batch files and return the quarantined lines."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    parsed_df = uploads.parse_batch_lines(
        split_lines(uploads.batch_files(data["upload_files"]))
    )
    files.store_batch_lines(parsed_df, warehouse, strict=False)
    quarantined_df = warehouse[DEAD_LETTERS].read()
    return quarantined_df.select(
        "file_source", "raw_payload", "error_type", "received_at"
    )


def batch_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch file would load and how many of its lines are invalid."""
    batch_files_df = uploads.batch_files(Dataset(spark, data_dir)["upload_files"])
    parsed_df = uploads.parse_batch_lines(split_lines(batch_files_df))
    return uploads.file_report(parsed_df, files=batch_files_df).drop("landed_at")


def unify_reading_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all four telemetry formats in one history table and return their common columns."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    lines_df = split_lines(data["upload_files"])
    files.unify_reading_shapes(data["readings"], data["payloads"], lines_df, warehouse)
    measure_cols = ("temp_interior_c", "temp_exterior_c")
    history_df = warehouse[HISTORY].read()
    return history_df.select(
        "source_shape", "device_id", "user_id", "ts", *measure_cols, "processed_at"
    )


def load_row_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Count each load's written and rejected rows, and those left after retention and purging."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    with logged_loads("payloads", warehouse):
        ingest.append_payloads(payloads.normalize_payloads(data["payloads"]), warehouse)
    with logged_loads("files", warehouse):
        files.store_files(data["upload_files"], split_lines, warehouse)
    with logged_loads("weather", warehouse):
        weather.ingest_daily_weather(data["weather_responses"], warehouse)
        weather.ingest_list_weather(data["weather_responses"], warehouse)
    history.expire_readings(warehouse, as_of)
    history.purge_devices(warehouse)
    return reconcile_loads(warehouse).drop("write_id", "logged_at")
