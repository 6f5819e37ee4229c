"""Run all history and registry writers in one application, so their writes can be serialized."""

from collections.abc import Collection
from contextlib import ExitStack
from datetime import UTC, datetime
from time import monotonic

from pyspark.sql import DataFrame

from roomcast.jobs.history import compact, expire_readings
from roomcast.sources.warehouse import (
    BATCH_READINGS,
    DEAD_LETTERS,
    FILE_LOADS,
    HISTORY,
    LOAD_LOG,
    Warehouse,
)
from roomcast.streaming.files import watch_bucket
from roomcast.streaming.ingest import ingest_payloads
from roomcast.streaming.registry import track_registry
from roomcast.streaming.runner import Stream

MAINTENANCE_INTERVAL_SECONDS = 6 * 3600


def run_intake(
    payloads: DataFrame,
    updates: DataFrame,
    bucket: str,
    warehouse: Warehouse,
    keep_owner: bool = False,
    every: str | None = None,
    retention_days: int | None = None,
) -> None:
    """Run the payload, registration and file streams until all terminate or one fails.

    Small files are compacted every six hours, while the streams keep appending, and again at the
    end. If ``retention_days`` is set, expired history partitions are dropped on the same schedule.
    """
    with ExitStack() as stack:

        def stop_on_exit(stream: Stream) -> Stream:
            stack.callback(stream.stop)
            return stream

        streams = (
            stop_on_exit(ingest_payloads(payloads, warehouse, keep_owner, every)),
            stop_on_exit(track_registry(None, updates, warehouse, every=every)),
            stop_on_exit(watch_bucket(bucket, warehouse, every=every)),
        )
        all_terminated = False
        while not all_terminated:
            all_terminated = _await_all(streams, MAINTENANCE_INTERVAL_SECONDS)
            if retention_days is not None:
                expire_readings(warehouse, datetime.now(UTC), retention_days)
            for spec in (HISTORY, DEAD_LETTERS, BATCH_READINGS, FILE_LOADS, LOAD_LOG):
                compact(warehouse[spec])


def _await_all(streams: Collection[Stream], timeout_seconds: float) -> bool:
    """Return whether all streams terminate in time, polling each so failures surface quickly."""
    deadline = monotonic() + timeout_seconds
    while streams and monotonic() < deadline:
        streams = [stream for stream in streams if not stream.awaitTermination(1)]
    return not streams
