"""Streaming ingestion of sensor payloads and weather provider responses."""

from pyspark.sql import DataFrame

from roomcast.execution import cached
from roomcast.jobs.ingest import append_payloads
from roomcast.operators.payloads import (
    filter_accepted,
    hourly_rejection_rates,
    normalize_payloads,
)
from roomcast.operators.readings import hot_readings
from roomcast.operators.weather import flatten_daily_forecast, deduplicate_response_rows
from roomcast.sources.day_table import Batch
from roomcast.sources.warehouse import (
    CURRENT_WEATHER,
    HOT_EVENTS,
    INGEST_RATES,
    Warehouse,
)
from roomcast.streaming.registry import SnapshotFeed
from roomcast.streaming.runner import Stream, start


def ingest_payloads(
    payloads: DataFrame,
    warehouse: Warehouse,
    keep_owner: bool = False,
    every: str | None = None,
) -> Stream:
    """Write a stream of payloads to the history, dead-letter and device registry tables.

    The registry is updated last, so it never reflects a reading that was not stored. If the
    registry write fails, ingestion continues and the registry catches up later.
    """
    name = "ingest_payloads"
    snapshot_feed = SnapshotFeed(name, warehouse, keep_owner)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            report = append_payloads(batch_df, warehouse, batch)
            snapshot_feed.merge(filter_accepted(batch_df), report.written, batch)

    normalized_df = normalize_payloads(payloads)
    return start(
        name, normalized_df, write_batch, warehouse, every, chore=snapshot_feed.catch_up
    )


def emit_hot_events(
    payloads: DataFrame, warehouse: Warehouse, every: str | None = None
) -> Stream:
    """Append a follow-up event for each accepted payload above the hot-reading threshold."""
    outbox = warehouse[HOT_EVENTS]
    events = hot_readings(filter_accepted(normalize_payloads(payloads))).select(
        *outbox.schema.names
    )
    return start("raise_hot_events", events, outbox.append, warehouse, every)


def monitor_rejections(
    payloads: DataFrame, warehouse: Warehouse, every: str | None = None
) -> Stream:
    """Maintain hourly payload and rejection counts.

    The state holds only one row per hour, so no watermark is needed and late data is never dropped.
    """

    def write_batch(batch_df: DataFrame, _: Batch) -> None:
        warehouse[INGEST_RATES].replace(batch_df)

    rates = hourly_rejection_rates(normalize_payloads(payloads))
    return start("monitor_rejections", rates, write_batch, warehouse, every, "complete")


def track_current_weather(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> Stream:
    """Upsert the latest forecast for each location and hour, regardless of arrival order."""

    def merge_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return deduplicate_response_rows(existing_df.unionByName(incoming_df))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        warehouse[CURRENT_WEATHER].merge(
            deduplicate_response_rows(batch_df), merge_latest, batch
        )

    return start(
        "track_current_weather",
        flatten_daily_forecast(responses),
        write_batch,
        warehouse,
        every,
    )
