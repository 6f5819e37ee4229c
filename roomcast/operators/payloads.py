"""Parse flat or nested JSON sensor payloads into typed columns and validate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.execution import with_columns_no_pushdown
from roomcast.functions.json_values import (
    lenient_number,
    strict_integer,
    strict_number,
    strict_text,
    with_json_object,
)
from roomcast.functions.text import first_non_empty
from roomcast.functions.times import hour_bucket

# Flat payloads use the first two fields and nested ones the four structs. Some payloads mix both.
PAYLOAD_SCHEMA = """
    device_id VARIANT,
    value VARIANT,
    hardware STRUCT<device_id: VARIANT, firmware_version: VARIANT>,
    tenant STRUCT<user_id: VARIANT>,
    telemetry STRUCT<temp_interior_c: VARIANT, temp_exterior_c: VARIANT, samples_averaged: VARIANT>,
    diagnostics STRUCT<uptime_s: VARIANT, wifi_rssi_dbm: VARIANT>"""

# Rejection reasons, in the order they are checked.
PAYLOAD_ERRORS = ("malformed_json", "missing_device_id", "invalid_temperature")

ERROR_MESSAGES = {
    "malformed_json": "The text is not exactly one JSON object.",
    "missing_device_id": "Neither device_id nor hardware.device_id names a device.",
    "invalid_temperature": "Neither value nor telemetry.temp_interior_c is a finite number.",
    "unknown_field": "The line has a key that the batch table does not declare.",
    "invalid_value": "A field has the wrong type or an impossible time.",
    "missing_device_or_time": "The history needs both a device and a time.",
}

NORMALIZED_COLUMNS = (
    "payload_id",
    "device_id",
    "user_id",
    "ts",
    "temp_interior_c",
    "temp_exterior_c",
    "samples_averaged",
    "uptime_s",
    "wifi_rssi_dbm",
    "firmware_version",
)


def normalize_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each ``body`` into typed columns and add ``error_type``, which is null for valid rows.

    A top-level ``device_id`` takes precedence over ``hardware.device_id``. A top-level ``value`` is
    used as the temperature only if it is a JSON number; nested temperatures may also be numeric
    strings. Sensor clocks are unreliable, so ``ts`` is the server's ``received_at``. Invalid optional
    fields become null without rejecting the payload. ``body`` is retained only for rejected payloads.
    """
    parsed = with_json_object(payloads, "_json", F.col("body"), PAYLOAD_SCHEMA)

    def field(path: str) -> Column:
        return F.col(f"_json.{path}")

    device_id = F.coalesce(
        _parse_device_id(field("device_id")),
        _parse_device_id(field("hardware.device_id")),
    )
    temperature = F.coalesce(
        strict_number(field("value")),
        lenient_number(field("telemetry.temp_interior_c")),
    )
    parsed = with_columns_no_pushdown(
        parsed, {"device_id": device_id, "temp_interior_c": temperature}
    )
    required_columns = ("_json", "device_id", "temp_interior_c")
    error = F.coalesce(
        *(
            F.when(F.isnull(name), reason)
            for name, reason in zip(required_columns, PAYLOAD_ERRORS)
        )
    )

    return parsed.withColumns(
        {
            "error_type": error,
            "body": F.when(error.isNotNull(), F.col("body")),
            "ts": F.col("received_at"),
            "user_id": first_non_empty(strict_text(field("tenant.user_id"))),
            "temp_exterior_c": lenient_number(field("telemetry.temp_exterior_c")),
            "samples_averaged": strict_integer(field("telemetry.samples_averaged")),
            "uptime_s": strict_number(field("diagnostics.uptime_s")),
            "wifi_rssi_dbm": strict_number(field("diagnostics.wifi_rssi_dbm")),
            "firmware_version": first_non_empty(
                strict_text(field("hardware.firmware_version"))
            ),
        }
    ).drop("_json")


def _parse_device_id(variant: Column) -> Column:
    """Parse a device ID from a non-empty string or a non-zero integer, returning it as a string."""
    numeric_id = F.nullif(strict_integer(variant, "decimal(38, 0)"), F.lit(0)).cast(
        "string"
    )
    return F.coalesce(first_non_empty(strict_text(variant)), numeric_id)


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the payloads or batch lines that passed validation."""
    return validated.where(F.isnull("error_type")).drop("error_type")


def to_dead_letters(validated: DataFrame) -> DataFrame:
    """Convert rejected payloads or batch lines to dead letters, keeping the raw text for replay."""

    def column_or_null(name: str, data_type: str) -> Column:
        return F.col(name) if name in validated.columns else F.lit(None).cast(data_type)

    messages = F.create_map(
        *(F.lit(text) for pair in ERROR_MESSAGES.items() for text in pair)
    )
    return validated.where(F.isnotnull("error_type")).select(
        column_or_null("payload_id", "bigint").alias("payload_id"),
        F.col("body").alias("raw_payload"),
        "error_type",
        messages[F.col("error_type")].alias("error_message"),
        column_or_null("object_path", "string").alias("file_source"),
        "received_at",
    )


def trace_payloads(
    history: DataFrame, rejected: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return each payload's destination and whether the current device snapshot holds its values."""
    snapshot_keys = registry.select(
        "device_id",
        F.col("state_from.payload_id").alias("reading_id"),
        F.lit(True).alias("in_snapshot"),
    )
    accepted = history.join(snapshot_keys, ["device_id", "reading_id"], "left").select(
        F.col("reading_id").alias("payload_id"),
        F.lit("history").alias("destination"),
        "device_id",
        F.col("temp_interior_c").alias("temperature_celsius"),
        F.lit(None).cast("string").alias("error_type"),
        F.col("ts").alias("received_at"),
        "in_snapshot",
    )
    dead_letters = rejected.select(
        "payload_id",
        F.lit("dead_letter").alias("destination"),
        "error_type",
        "received_at",
    )
    return accepted.unionByName(dead_letters, allowMissingColumns=True).fillna(
        {"in_snapshot": False}
    )


def hourly_rejection_rates(normalized: DataFrame) -> DataFrame:
    """Compute payload count, rejections by reason and error rate per arrival hour (batch or stream)."""
    return normalized.groupBy(hour_bucket("received_at").alias("hour_ts")).agg(
        F.count("*").alias("payload_count"),
        *(
            F.count_if(F.col("error_type") == error).alias(error)
            for error in PAYLOAD_ERRORS
        ),
        (F.count("error_type") / F.count("*")).alias("error_rate"),
    )
