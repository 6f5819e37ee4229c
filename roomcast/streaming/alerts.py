"""Streaming jobs that turn forecast runs into alerts, and alert messages into notifications."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions.times import from_micros
from roomcast.jobs.alerts import check_new_forecasts
from roomcast.jobs.notifications import send_notifications
from roomcast.operators.alerts import NEAREST_THRESHOLD_C
from roomcast.operators.notifications import (
    TextGenerator,
    build_notifications,
    filter_valid_alerts,
)
from roomcast.sources.day_table import Batch
from roomcast.sources.warehouse import Warehouse
from roomcast.streaming.runner import Lookup, Stream, start


def check_forecast_runs(
    runs: DataFrame,
    load_devices: Lookup,
    warehouse: Warehouse,
    threshold: float = NEAREST_THRESHOLD_C,
    every: str | None = None,
) -> Stream:
    """Publish each forecast run's alerts exactly once. Runs must arrive complete and in time order."""

    def write_batch(batch_df: DataFrame, _: Batch) -> None:
        check_new_forecasts(
            batch_df,
            load_devices(),
            warehouse,
            datetime.now(UTC),
            threshold,
            each_run=True,
        )

    return start("check_forecast_runs", runs, write_batch, warehouse, every)


def notify(
    deliveries: DataFrame,
    load_users: Lookup,
    load_devices: Lookup,
    warehouse: Warehouse,
    resolve_owner: bool = True,
    text_generator: TextGenerator | None = None,
    every: str | None = None,
) -> Stream:
    """Send and log a notification for each delivered alert that is valid and has a recipient."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if first_row := batch_df.select("batch_time").first():
            notifications = build_notifications(
                filter_valid_alerts(batch_df),
                load_users(),
                load_devices(),
                resolve_owner,
                text_generator,
            )
            send_notifications(
                notifications, warehouse, from_micros(first_row.batch_time), batch
            )

    # In a stream, current_timestamp() is the micro-batch timestamp, which is stable across retries.
    timestamped_df = deliveries.withColumn(
        "batch_time", F.unix_micros(F.current_timestamp())
    )
    return start("notify", timestamped_df, write_batch, warehouse, every)
