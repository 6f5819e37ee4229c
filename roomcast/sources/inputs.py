"""Schemas and batch and streaming readers for the device fleet's input tables."""

from pyspark.sql import DataFrame, SparkSession

from roomcast.execution import repartition_if_small
from roomcast.session import apply_performance_settings
from roomcast.sources.storage import Folder

INPUT_SCHEMAS = {
    "readings": """
        reading_id BIGINT NOT NULL, device_id STRING NOT NULL, user_id STRING,
        ts TIMESTAMP NOT NULL, temp_interior_c DOUBLE, temp_exterior_c DOUBLE,
        samples_averaged BIGINT, uptime_s BIGINT, wifi_rssi_dbm BIGINT, firmware_version STRING,
        processed_at TIMESTAMP, ingest_source STRING""",
    "payloads": "payload_id BIGINT NOT NULL, received_at TIMESTAMP NOT NULL, body STRING",
    "upload_files": """
        object_path STRING NOT NULL, landed_at TIMESTAMP NOT NULL, body STRING NOT NULL""",
    "weather_responses": """
        response_id BIGINT NOT NULL, provider STRING NOT NULL, requested_location STRING NOT NULL,
        fetched_at TIMESTAMP NOT NULL, http_status BIGINT NOT NULL, body STRING""",
    "weather_hours": """
        forecast_hour TIMESTAMP NOT NULL, location_name STRING NOT NULL, temp_c DOUBLE,
        humidity DOUBLE, feelslike_c DOUBLE, wind_kph DOUBLE, pressure_mb DOUBLE,
        condition_text STRING, fetched_at TIMESTAMP NOT NULL""",
    "devices": """
        device_id STRING NOT NULL, user_id STRING, userid STRING, device_name STRING,
        firmware_version STRING, last_seen STRING,
        last_telemetry
            STRUCT<temp_interior_c: DOUBLE, temp_exterior_c: DOUBLE, samples_averaged: BIGINT>,
        diagnostics STRUCT<uptime_s: DOUBLE, wifi_rssi_dbm: DOUBLE>,
        fcmtoken STRING, fcm_token STRING, updated_at TIMESTAMP""",
    "device_updates": """
        update_id BIGINT NOT NULL, device_id STRING NOT NULL, device_name STRING, user_id STRING,
        fcmtoken STRING, fcm_token STRING, updated_at TIMESTAMP NOT NULL""",
    "app_users": "user_id STRING NOT NULL, fcmtoken STRING, fcm_token STRING",
    "forecast_runs": """
        device_id STRING NOT NULL, forecast_timestamp TIMESTAMP NOT NULL, predicted_temp DOUBLE,
        lower_bound DOUBLE, upper_bound DOUBLE, confidence_level DOUBLE NOT NULL,
        generated_at TIMESTAMP NOT NULL""",
    "prediction_runs": """
        prediction_hour TIMESTAMP NOT NULL, device_id STRING NOT NULL, predicted_temp_c DOUBLE,
        will_increase_6h BOOLEAN, created_at TIMESTAMP NOT NULL""",
    "alert_messages": """
        message_id BIGINT NOT NULL, published_at TIMESTAMP NOT NULL,
        envelope STRUCT<message: STRUCT<data: STRING>>""",
    "api_requests": """
        request_id BIGINT NOT NULL, requested_at TIMESTAMP NOT NULL, caller_id STRING,
        route STRING NOT NULL, target_id STRING NOT NULL, hours_param BIGINT, limit_param BIGINT""",
}

# JSON compresses well, so even a small file from these tables can be expensive to parse.
JSON_TABLES = {"payloads", "weather_responses", "alert_messages"}


def read_input(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read Parquet files using the declared schema of the input table ``name``."""
    df = (
        apply_performance_settings(spark).read.schema(INPUT_SCHEMAS[name]).parquet(path)
    )
    return repartition_if_small(df) if name in JSON_TABLES else df


def stream_input(
    spark: SparkSession, name: str, path: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files of the input table ``name`` as they arrive in ``path``.

    A backlog is processed as one micro-batch unless ``max_bytes_per_batch`` is set. Leave it unset
    for forecast runs, which must not be split across batches.
    """
    reader = apply_performance_settings(spark).readStream.schema(INPUT_SCHEMAS[name])
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


class Dataset:
    """A directory of input tables stored as ``NAME.parquet``; ``data["readings"]`` reads one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def names(self) -> set[str]:
        """Return the names of the input tables present in the directory."""
        folder = Folder(self.spark, self.folder)
        return {name for name in INPUT_SCHEMAS if folder.exists(f"{name}.parquet")}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_input(self.spark, name, self.path(name))
