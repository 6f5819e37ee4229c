"""Queries that decode alerts, resolve their recipients, and compose and send notifications."""

import pkgutil
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.functions.wording import PUSH_MESSAGE_SCHEMA
from roomcast.jobs import notifications as jobs
from roomcast.operators import notifications
from roomcast.operators.alerts import MESSAGE_FIELDS, to_deliveries
from roomcast.operators.notifications import TextGenerator
from roomcast.plans.clocks import MODEL_TIME, SENSOR_TIME
from roomcast.sources.inputs import Dataset
from roomcast.sources.warehouse import FORECASTS, PUSH_OUTBOX, Warehouse

GENERATOR_SETTING = "spark.roomcast.textGenerator"

_TEXT_COLUMNS = ("notification_title", "notification_body")


def decode_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every delivered alert message, with a rejection reason for invalid ones."""
    return notifications.decode_alerts(Dataset(spark, data_dir)["alert_messages"])


def resolve_push_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipient and push token for each registered device."""
    data = Dataset(spark, data_dir)
    return notifications.get_push_targets(data["devices"], data["app_users"])


def notification_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local time, severity and text generator prompt for each valid alert."""
    alerts_df = notifications.filter_valid_alerts(
        Dataset(spark, data_dir)["alert_messages"]
    )
    return notifications.add_prompts(alerts_df).select(
        "message_id",
        "device_id",
        "local_time",
        "severity",
        "temp_text",
        "feels_text",
        "prompt",
    )


def notification_bodies(
    spark: SparkSession, data_dir: str, generate: TextGenerator | None = None
) -> DataFrame:
    """Compose a body for each valid alert with ``generate``, falling back to the default text."""
    alerts_df = notifications.filter_valid_alerts(
        Dataset(spark, data_dir)["alert_messages"]
    )
    bodies_df = notifications.compose_bodies(alerts_df, generate)
    return bodies_df.select(
        "message_id", "device_id", "notification_body", "used_fallback"
    )


def generated_notification_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a short, friendly Spanish message with one concrete action for each valid alert.

    Set ``spark.roomcast.textGenerator`` to the language model's ``module:function``. The library
    does not bundle a model, so all text comes from a template when this is unset. Duplicate
    deliveries of an alert are removed before generation.
    """
    generator_name = spark.conf.get(GENERATOR_SETTING, None)
    alerts_df = notifications.filter_valid_alerts(
        Dataset(spark, data_dir)["alert_messages"]
    ).distinct()
    advice_df = notifications.generate_advice(
        alerts_df, pkgutil.resolve_name(generator_name) if generator_name else None
    )
    generated_cols = "notification_body", "written_by", "is_too_long", "generator_error"
    return advice_df.select("message_id", "device_id", "severity", *generated_cols)


def build_push_messages(
    spark: SparkSession, data_dir: str, as_of: datetime = MODEL_TIME
) -> DataFrame:
    """Write each deliverable alert's push message to the outbox and return the flattened fields."""
    warehouse = Warehouse.scratch(spark)
    jobs.send_notifications(
        _build_notifications(spark, data_dir, resolve_owner=False), warehouse, as_of
    )
    outbox_df = warehouse[PUSH_OUTBOX].read()
    data_keys = ("predicted_temp", "feels_like", "forecast_for", "device_id")
    return outbox_df.withColumn(
        "push", F.from_json("message", PUSH_MESSAGE_SCHEMA)
    ).select(
        "message_id",
        F.col("push.token").alias("push_token"),
        F.col("push.notification.title").alias("notification_title"),
        F.col("push.notification.body").alias("notification_body"),
        *(F.col("push.data")[name].alias(f"data_{name}") for name in data_keys),
        F.col("push.android.priority").alias("android_priority"),
        F.col("push.android.notification.channelId").alias("android_channel"),
        F.col("push.android.notification.sound").alias("sound"),
        F.col("push.apns.payload.aps.badge").alias("apns_badge"),
    )


def recent_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 notifications per device, using alert publish time as ``sent_at``."""
    sent_df = _build_notifications(spark, data_dir, resolve_owner=True)
    recent_df = notifications.recent_notifications(
        sent_df.withColumnRenamed("published_at", "sent_at")
    )
    passthrough_cols = (
        "message_id",
        "sent_at",
        "user_id",
        "predicted_temp",
        "notification_title",
    )
    return recent_df.select("device_id", "row_no", *passthrough_cols)


def forecasts_to_notifications(
    spark: SparkSession, data_dir: str, as_of: datetime = MODEL_TIME
) -> DataFrame:
    """Alert on stored forecasts, log notifications and return each alert's recipient and outcome.

    The outcome is ``invalid`` if the alert message fails validation (for example, on an empty
    device ID), and otherwise ``sent`` or ``no_token``.
    """
    data = Dataset(spark, data_dir)
    alerts_df, sent_df = jobs.forecasts_to_notifications(
        data["forecast_runs"],
        data["app_users"],
        data["devices"],
        Warehouse.scratch(spark),
        as_of,
    )
    message_cols = MESSAGE_FIELDS["first_breach"]
    statuses_df = notifications.decode_alerts(to_deliveries(alerts_df)).select(
        "message_id", "status"
    )
    outcome = (
        F.when(F.col("status") != "ok", "invalid")
        .when(F.isnotnull("notification_title"), "sent")
        .otherwise("no_token")
    )
    return (
        alerts_df.select("message_id", *message_cols)
        .join(statuses_df, "message_id")
        .join(resolve_push_targets(spark, data_dir), "device_id", "left")
        .join(sent_df.select("device_id", *_TEXT_COLUMNS), "device_id", "left")
        .select(
            *message_cols,
            "user_id",
            "push_token",
            outcome.alias("outcome"),
            *_TEXT_COLUMNS,
        )
    )


def readings_to_notifications(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Run the readings-to-notifications pipeline and return each forecast with its alert status."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    inputs = (
        data[name] for name in ("readings", "weather_hours", "app_users", "devices")
    )
    alerts_df, sent_df = jobs.readings_to_notifications(*inputs, warehouse, as_of)
    titles_df = sent_df.select("device_id", "notification_title")
    alerted_df = alerts_df.join(titles_df, "device_id", "left").select(
        "device_id",
        F.col("forecast_for").alias("forecast_timestamp"),
        F.lit(True).alias("alerted"),
        "notification_title",
    )
    join_keys = ["device_id", "forecast_timestamp"]
    return (
        warehouse[FORECASTS]
        .read()
        .join(alerted_df, join_keys, "left")
        .fillna({"alerted": False})
        .join(resolve_push_targets(spark, data_dir), "device_id", "left")
        .select(
            *join_keys,
            "predicted_temp",
            "alerted",
            "user_id",
            "push_token",
            "notification_title",
        )
    )


def _build_notifications(
    spark: SparkSession, data_dir: str, resolve_owner: bool
) -> DataFrame:
    data = Dataset(spark, data_dir)
    alerts_df = notifications.filter_valid_alerts(data["alert_messages"])
    return notifications.build_notifications(
        alerts_df, data["app_users"], data["devices"], resolve_owner
    )
