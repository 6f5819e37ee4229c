"""Device registry upserts. Registrations and telemetry each write their own fields of a device.

Both write the owner. A *change* is a ``device_id`` with one struct per field group that it sets.
Each struct starts with the version of its write, which the registry also stores, so comparing
structs gives last-write-wins semantics. Applying changes is therefore idempotent and independent
of ordering and batching.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.functions.text import first_non_empty
from roomcast.functions.times import to_iso

REGISTRATION_FIELDS = ("device_name", "user_id", "fcmtoken", "fcm_token", "updated_at")


def build_registration_changes(updates: DataFrame) -> DataFrame:
    """Build changes that overwrite the name, tokens and owner, even with null or empty values."""
    version = F.struct("updated_at", "update_id").alias("registration_from")
    non_owner_fields = (name for name in REGISTRATION_FIELDS if name != "user_id")
    registration = F.struct(version, *non_owner_fields).alias("registration")
    owner = _build_owner_change("updated_at", "update", "update_id").alias("owner")
    return updates.select("device_id", registration, owner)


def build_snapshot_changes(payloads: DataFrame, keep_owner: bool = False) -> DataFrame:
    """Build changes from accepted payloads that overwrite telemetry and owner, even with nulls.

    A payload without a tenant therefore clears the owner, unless ``keep_owner`` is set.
    """
    state = F.struct(
        F.struct("ts", "payload_id").alias("state_from"),
        "firmware_version",
        F.struct("temp_interior_c", "temp_exterior_c", "samples_averaged").alias(
            "last_telemetry"
        ),
        F.struct("uptime_s", "wifi_rssi_dbm").alias("diagnostics"),
    )
    sets_owner = F.isnotnull("user_id") | F.lit(not keep_owner)
    owner = F.when(sets_owner, _build_owner_change("ts", "payload", "payload_id"))
    return payloads.select("device_id", state.alias("state"), owner.alias("owner"))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return one change per device, containing the latest write for each field group."""
    field_groups = changes.drop("device_id").columns
    return changes.groupBy("device_id").agg(
        *(F.max(group).alias(group) for group in field_groups)
    )


def apply_changes(devices: DataFrame, newest: DataFrame) -> DataFrame:
    """Upsert changes: insert new devices and update field groups that have a newer version."""
    field_groups = newest.drop("device_id").schema
    merged_columns = {}
    for group in field_groups:
        change, names = F.col(group.name), group.dataType.names
        is_newer = F.coalesce(change[names[0]] > F.col(names[0]), change.isNotNull())
        merged_columns |= {
            name: F.when(is_newer, change[name]).otherwise(F.col(name))
            for name in names
        }
    merged = (
        devices.join(newest, "device_id", "full")
        .withColumns(merged_columns)
        .drop(*field_groups.names)
    )
    return merged.withColumn(
        "last_seen", F.coalesce(to_iso("state_from.ts"), "last_seen")
    )


def classify_merge_actions(devices: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each device as ``inserted``, ``updated`` or ``kept`` by the registration updates."""
    device_ids = devices.select("device_id", F.lit(True).alias("known")).unionByName(
        updates.select("device_id", F.lit(False).alias("known"))
    )
    action = (
        F.when(F.every("known"), "kept")
        .when(F.some("known"), "updated")
        .otherwise("inserted")
    )
    return device_ids.groupBy("device_id").agg(action.alias("merge_action"))


def flatten_registry(devices: DataFrame) -> DataFrame:
    """Flatten the registry and add ``owner_source`` (``payload``, ``update`` or ``registry``)."""
    return devices.select(
        "device_id",
        "user_id",
        F.coalesce("owner_from.source", F.lit("registry")).alias("owner_source"),
        "firmware_version",
        "last_seen",
        "last_telemetry.*",
        "diagnostics.*",
        "device_name",
        "userid",
        "fcmtoken",
        "fcm_token",
        "updated_at",
    )


def add_owner(
    df: DataFrame, devices: DataFrame, output_col: str = "user_id"
) -> DataFrame:
    """Add each device's current owner, or null if the device is unregistered or has no owner."""
    owners = devices.select("device_id", first_non_empty("user_id").alias(output_col))
    return df.join(owners, "device_id", "left")


def _build_owner_change(ts_col: str, source: str, id_col: str) -> Column:
    """Build the versioned owner struct. On timestamp ties, ``update`` wins over ``payload``."""
    version_fields = (
        F.col(ts_col).alias("ts"),
        F.lit(source).alias("source"),
        F.col(id_col).alias("id"),
    )
    return F.struct(F.struct(*version_fields).alias("owner_from"), "user_id")
