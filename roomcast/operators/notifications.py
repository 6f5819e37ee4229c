"""Build push notifications from alert messages: decode, resolve recipients and generate text."""

from collections.abc import Callable, Mapping
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.execution import with_columns_no_pushdown
from roomcast.functions import wording
from roomcast.functions.json_values import strict_number, strict_text, with_json_object
from roomcast.functions.numbers import format_plain_decimal
from roomcast.functions.text import decode_base64, first_non_empty, strip
from roomcast.functions.times import from_iso, format_local_time
from roomcast.operators.ordered import top_n_per_key

ALERT_SCHEMA = """
    device_id VARIANT, predicted_temp VARIANT, feels_like VARIANT, forecast_for VARIANT,
    user_id VARIANT"""

# Takes the GENERATOR_FIELDS of one alert and returns its text. Runs on the executors. If it also
# defines ``generate_many``, that method is called with batches of alerts instead.
TextGenerator = Callable[[Mapping[str, Any]], str | None]

GENERATOR_FIELDS = (
    "prompt",
    "device_id",
    "predicted_temp",
    "temp_text",
    "feels_text",
    "local_time",
    "severity",
)


def decode_alerts(deliveries: DataFrame) -> DataFrame:
    """Decode and validate each message. Alert fields are null unless ``status`` is ``ok``.

    The other statuses are ``no_data``, ``unparsable`` and ``missing_fields``.
    """
    data = F.col("envelope.message.data")
    parsed = with_json_object(deliveries, "_json", decode_base64(data), ALERT_SCHEMA)
    alert = F.col("_json")
    fields = {
        "device_id": first_non_empty(strict_text(alert["device_id"])),
        "predicted_temp": strict_number(alert["predicted_temp"]),
        "feels_like": strict_number(alert["feels_like"]),
        "forecast_for": strict_text(alert["forecast_for"]),
        "user_id": first_non_empty(strict_text(alert["user_id"])),
    }
    status = (
        F.when(first_non_empty(data).isNull(), "no_data")
        .when(F.isnull("_json"), "unparsable")
        .when(
            fields["device_id"].isNull() | fields["predicted_temp"].isNull(),
            "missing_fields",
        )
        .otherwise("ok")
    )
    return with_columns_no_pushdown(parsed, {"status": status}).select(
        "message_id",
        "published_at",
        "status",
        *(
            F.when(F.col("status") == "ok", value).alias(name)
            for name, value in fields.items()
        ),
    )


def filter_valid_alerts(deliveries: DataFrame) -> DataFrame:
    """Return the valid alerts. Invalid messages are dropped, since a retry would fail again."""
    return decode_alerts(deliveries).where(F.col("status") == "ok").drop("status")


def resolve_alert_recipients(
    alerts: DataFrame, users: DataFrame, devices: DataFrame, resolve_owner: bool
) -> DataFrame:
    """Add the user's ``push_token``, falling back to the device's token, or null if neither exists.

    With ``resolve_owner``, a null ``user_id`` defaults to the device's owner.
    """
    with_contacts = alerts.join(_get_device_contacts(devices), "device_id", "left")
    if resolve_owner:
        with_contacts = with_contacts.withColumn(
            "user_id", F.coalesce("user_id", "owner_id")
        )
    return _add_push_token(with_contacts.drop("owner_id"), users)


def get_push_targets(devices: DataFrame, users: DataFrame) -> DataFrame:
    """Return the recipient, push token and token source for each registered device."""
    targets = _add_push_token(
        _get_device_contacts(devices).withColumnRenamed("owner_id", "user_id"), users
    )
    return targets.select("device_id", "user_id", "push_token", "token_source")


def _get_device_contacts(devices: DataFrame) -> DataFrame:
    owner = first_non_empty("userid", "user_id")
    return devices.select(
        "device_id",
        owner.alias("owner_id"),
        _coalesce_token_columns().alias("device_token"),
    )


def _coalesce_token_columns() -> Column:
    """Return the first non-empty token, since apps have stored it under two column names."""
    return first_non_empty("fcmtoken", "fcm_token")


def _add_push_token(df: DataFrame, users: DataFrame) -> DataFrame:
    source = F.when(F.isnotnull("user_token"), "user").when(
        F.isnotnull("device_token"), "device"
    )
    return (
        df.join(
            users.select("user_id", _coalesce_token_columns().alias("user_token")),
            "user_id",
            "left",
        )
        .withColumn("push_token", F.coalesce("user_token", "device_token"))
        .withColumn("token_source", source.otherwise("none"))
        .drop("user_token", "device_token")
    )


def add_prompts(alerts: DataFrame) -> DataFrame:
    """Add the text generator's inputs: local time, severity, formatted temperatures and prompt."""
    temp = F.col("predicted_temp")
    feels_like = F.coalesce("feels_like", "predicted_temp")
    with_time = with_columns_no_pushdown(
        alerts, {"_due": from_iso(F.col("forecast_for"))}
    )
    with_time = with_time.withColumn("local_time", format_local_time("_due")).drop(
        "_due"
    )
    return with_time.withColumns(
        {
            "severity": wording.severity(temp),
            "temp_text": format_plain_decimal(temp),
            "feels_text": format_plain_decimal(feels_like),
            "prompt": wording.build_prompt(
                F.col("device_id"), temp, feels_like, F.col("local_time")
            ),
        }
    )


def compose_bodies(
    alerts: DataFrame,
    generate: TextGenerator | None = None,
    fallback: str = wording.FALLBACK_BODY,
) -> DataFrame:
    """Add ``notification_body``, ``used_fallback`` and the ``generator_error``, if any.

    The fallback text is used when there is no generator, or when it raises or returns no text.
    Failures are isolated per alert.
    """
    text = F.col("_draft")
    body = F.coalesce(text, wording.fallback_text(F.col("predicted_temp"), fallback))
    return _add_generated_text(
        add_prompts(alerts) if generate else alerts, generate
    ).select(
        *alerts.columns,
        body.alias("notification_body"),
        text.isNull().alias("used_fallback"),
        "generator_error",
    )


def generate_advice(alerts: DataFrame, generate: TextGenerator | None) -> DataFrame:
    """Add a short ``notification_body`` with one concrete action, and its source as ``written_by``.

    Language ``model`` output is collapsed to one line. Text over the word limit is kept and flagged
    with ``is_too_long``. A ``template`` is used if the generator is missing, fails or returns no text.
    """
    text = F.regexp_replace("_draft", r"\s+", " ")
    template = wording.advice_text(F.col("predicted_temp"), F.col("local_time"))
    return (
        _add_generated_text(add_prompts(alerts), generate)
        .withColumn("notification_body", F.coalesce(text, template))
        .withColumn("written_by", F.when(text.isNull(), "template").otherwise("model"))
        .withColumn("is_too_long", wording.is_too_long(F.col("notification_body")))
        .drop("_draft")
    )


def _add_generated_text(df: DataFrame, generate: TextGenerator | None) -> DataFrame:
    if generate is None:
        null_string = F.lit(None).cast("string")
        return df.withColumns({"_draft": null_string, "generator_error": null_string})
    generated = df.withColumn(
        "_draft", _make_generator_udf(generate)(F.struct(*GENERATOR_FIELDS))
    )
    columns = {
        "_draft": first_non_empty(strip("_draft.text")),
        "generator_error": F.col("_draft.error"),
    }
    return generated.withColumns(columns)


def _make_generator_udf(generate: TextGenerator) -> Callable[[Column], Column]:
    generate_many = getattr(generate, "generate_many", None)

    def process_batch(alerts: list[dict]) -> list[tuple[str | None, str | None]]:
        """Return (text, error) pairs, bisecting a failed batch to isolate the failing alerts."""
        try:
            pairs = zip(
                alerts,
                generate_many(alerts) if generate_many else map(generate, alerts),
                strict=True,
            )
            return [
                (text if isinstance(text, str) else None, None) for _, text in pairs
            ]
        except Exception as error:
            if mid := len(alerts) // 2:
                return process_batch(alerts[:mid]) + process_batch(alerts[mid:])
            return [(None, repr(error))]

    @F.pandas_udf("text STRING, error STRING")
    def generate_text(alerts: pd.DataFrame) -> pd.DataFrame:
        rows = alerts.to_dict("records")
        batches = [rows] if generate_many and rows else [[row] for row in rows]
        results = [result for batch in batches for result in process_batch(batch)]
        return pd.DataFrame(results, columns=["text", "error"], dtype=object)

    return generate_text.asNondeterministic()


def build_notifications(
    alerts: DataFrame,
    users: DataFrame,
    devices: DataFrame,
    resolve_owner: bool,
    generate: TextGenerator | None = None,
) -> DataFrame:
    """Build a notification with a title and body for each valid alert that has a push token."""
    with_recipients = resolve_alert_recipients(alerts, users, devices, resolve_owner)
    deliverable = with_recipients.where(F.isnotnull("push_token"))
    fallback = wording.UNACCENTED_BODY if resolve_owner else wording.FALLBACK_BODY
    return compose_bodies(deliverable, generate, fallback).select(
        "message_id",
        "device_id",
        "user_id",
        "push_token",
        "predicted_temp",
        F.coalesce("feels_like", "predicted_temp").alias("feels_like"),
        "forecast_for",
        wording.title(F.col("predicted_temp")).alias("notification_title"),
        "notification_body",
        "published_at",
    )


def recent_notifications(notification_log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest ``limit`` notifications per device, ranked newest first in ``row_no``."""
    return top_n_per_key(
        notification_log,
        ["device_id"],
        [F.desc("sent_at"), F.desc("message_id")],
        limit,
    )
