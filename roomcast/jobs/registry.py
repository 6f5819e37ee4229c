"""Jobs that maintain tables with one row per device. Merges are atomic for readers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.operators import registry
from roomcast.operators.readings import latest_per_device
from roomcast.sources.warehouse import LATEST_PER_DEVICE, REGISTRY, Warehouse


def merge_changes(changes: DataFrame, warehouse: Warehouse) -> None:
    """Upsert changes into the registry. Late or duplicate changes never overwrite newer values."""
    warehouse[REGISTRY].merge(
        registry.get_latest_changes(changes), registry.apply_changes
    )


def register_devices(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert registrations and return the registry with each device's ``merge_action``."""
    actions = registry.classify_merge_actions(warehouse[REGISTRY].current(), updates)
    merge_changes(registry.build_registration_changes(updates), warehouse)
    return warehouse[REGISTRY].read().join(actions, "device_id")


def merge_snapshot(
    payloads: DataFrame, warehouse: Warehouse, keep_owner: bool = False
) -> None:
    """Upsert each device's latest accepted payload into the registry."""
    merge_changes(registry.build_snapshot_changes(payloads, keep_owner), warehouse)


def refresh_latest_per_device(
    readings: DataFrame, warehouse: Warehouse, as_of: datetime
) -> None:
    """Rebuild the table that holds the latest reading for each device."""
    table = warehouse[LATEST_PER_DEVICE]
    data_columns = [name for name in table.schema.names if name != "updated_at"]
    id_columns = [
        name for name in ("reading_id", "payload_id") if name in readings.columns
    ]
    latest_readings = latest_per_device(readings.select(*id_columns, *data_columns))
    table.replace(
        latest_readings.select(*data_columns, F.lit(as_of).alias("updated_at"))
    )
