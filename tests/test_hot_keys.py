"""Tests that skewed partitions are split across tasks when neither join side can be broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from roomcast.execution import BROADCAST_BYTES_CONF, pin
from roomcast.jobs.notifications import send_notifications
from roomcast.operators import notifications, registry, serving
from roomcast.operators.ordered import SKEW_THRESHOLD_SETTING
from roomcast.sources.warehouse import NOTIFICATION_LOG, PUSH_OUTBOX
from tests.building import NOW, make_df, make_reading, values


@pytest.fixture
def split_joins(setting, capsys):
    """Return a function that runs a query and lists the first join key of each AQE skew join.

    Broadcast joins are disabled and the skew thresholds lowered to simulate large inputs.
    """
    setting(BROADCAST_BYTES_CONF, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")

    def get_skew_join_keys(df):
        df.collect()
        df.explain()
        return sorted(
            re.findall(r"Join\(skew=true\) \[(\w+)#", capsys.readouterr().out)
        )

    return get_skew_join_keys


@pytest.fixture
def crowd(spark):
    """Return a factory for skewed DataFrames whose rows differ only by ID.

    The rows are materialized to prevent constant folding.
    """

    def build(id_column, **constants):
        ids_df = spark.range(8000, numPartitions=4).toDF(id_column)
        return pin(
            ids_df.withColumns(
                {name: F.lit(value) for name, value in constants.items()}
            )
        )

    return build


@pytest.fixture
def requests(crowd):
    def build(route, target_id):
        return crowd(
            "request_id",
            route=route,
            target_id=target_id,
            caller_id="ana",
            requested_at=NOW,
        )

    return build


@pytest.fixture
def devices(spark):
    return make_df(
        spark, "devices", [{"device_id": name, "user_id": "ana"} for name in "ab"]
    )


def test_requests_for_a_hot_user_use_a_skew_join(split_joins, requests, devices):
    responses_df = serving.serve_user_devices(requests("devices", "ana"), devices)
    assert split_joins(responses_df) == ["target_id"]


def test_requests_for_a_hot_device_are_split_across_tasks(
    spark, split_joins, requests, devices, setting
):
    rows = [
        {"device_id": name, "prediction_hour": NOW, "created_at": NOW} for name in "ab"
    ]
    runs_df = make_df(spark, "prediction_runs", rows)
    responses_df = serving.serve_upcoming_predictions(
        requests("prediction_today", "a"), devices, runs_df
    )
    assert split_joins(responses_df) == ["device_id", "target_id"]

    # This query does not join with the prediction runs. It handles skew by splitting the
    # device's timeline into ranges instead.
    setting(SKEW_THRESHOLD_SETTING, "4000")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    responses_df = serving.serve_latest_prediction(
        requests("prediction_latest", "a"), devices, runs_df
    )
    partition_counts_df = (
        responses_df.where(F.col("created_at") == NOW)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert (
        sum(sizes := values(partition_counts_df, "count")) == 8000 and max(sizes) < 6000
    )


def test_readings_from_a_hot_device_use_a_skew_join(split_joins, crowd, devices):
    readings_df = crowd("reading_id", **make_reading("a", NOW, 36.0))
    assert split_joins(registry.add_owner(readings_df, devices)) == ["device_id"]


def test_alerts_for_a_hot_device_and_owner_use_skew_joins(
    spark, split_joins, crowd, devices
):
    alerts_df = crowd("message_id", device_id="a", user_id="ana")
    users_df = make_df(spark, "app_users", [{"user_id": "ana"}, {"user_id": "bo"}])
    recipients_df = notifications.resolve_alert_recipients(
        alerts_df, users_df, devices, resolve_owner=True
    )
    assert split_joins(recipients_df) == ["device_id", "user_id"]


def test_push_messages_for_one_day_are_split_across_files(crowd, warehouse):
    # The push token and notification text are synthetic.
    push_fields = {
        "push_token": "token",
        "notification_title": "Calor",
        "notification_body": "Ventila",
    }
    alert_fields = {
        "predicted_temp": 30.0,
        "feels_like": 31.5,
        "forecast_for": NOW.isoformat(),
    }
    send_notifications(
        crowd("message_id", device_id="a", **push_fields, **alert_fields),
        warehouse,
        NOW,
    )
    for spec in (PUSH_OUTBOX, NOTIFICATION_LOG):
        stored_df = warehouse[spec].read()
        assert values(stored_df, "message_id") == list(range(8000))
        assert (
            max(values(stored_df.groupBy(F.input_file_name()).count(), "count")) <= 4000
        )
