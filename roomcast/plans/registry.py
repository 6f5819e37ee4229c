"""Queries that merge into the device registry or rebuild a per-device table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.functions.text import first_non_empty
from roomcast.jobs import registry
from roomcast.operators.payloads import filter_accepted, normalize_payloads
from roomcast.operators.registry import REGISTRATION_FIELDS
from roomcast.plans.clocks import SENSOR_TIME
from roomcast.sources.inputs import Dataset
from roomcast.sources.warehouse import LATEST_PER_DEVICE, REGISTRY, Warehouse


def register_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bulk registrations and return the registry with each device's merge action."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse[REGISTRY].replace(data["devices"])
    return registry.register_devices(data["device_updates"], warehouse).select(
        "device_id",
        *REGISTRATION_FIELDS,
        "userid",
        "firmware_version",
        "last_seen",
        F.col("last_telemetry.temp_interior_c").alias("last_temp_interior_c"),
        "merge_action",
    )


def upsert_device_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each device's latest payload and return the registry with its structs flattened."""
    return _merged_snapshot(spark, data_dir, keep_owner=False).select(
        "device_id",
        "user_id",
        "firmware_version",
        "last_seen",
        "last_telemetry.*",
        "diagnostics.*",
        "userid",
        "device_name",
        "fcmtoken",
        "fcm_token",
    )


def upsert_snapshot_keep_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert payloads without clearing owners, and return each device's owner and its source."""
    owner = first_non_empty("user_id")
    owner_source = F.when(F.isnotnull("owner_from"), "payload").when(
        owner.isNotNull(), "registry"
    )
    return _merged_snapshot(spark, data_dir, keep_owner=True).select(
        "device_id",
        owner.alias("user_id"),
        owner_source.otherwise("none").alias("owner_source"),
        "last_seen",
        "last_telemetry.temp_interior_c",
    )


def refresh_latest_per_device(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Rebuild and return the table of each device's latest reading."""
    warehouse = Warehouse.scratch(spark)
    registry.refresh_latest_per_device(
        Dataset(spark, data_dir)["readings"], warehouse, as_of
    )
    return warehouse[LATEST_PER_DEVICE].read()


def _merged_snapshot(spark: SparkSession, data_dir: str, keep_owner: bool) -> DataFrame:
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse[REGISTRY].replace(data["devices"])
    registry.merge_snapshot(
        filter_accepted(normalize_payloads(data["payloads"])), warehouse, keep_owner
    )
    return warehouse[REGISTRY].read()
