"""Streaming upserts to the device registry, leaving one current row per device after each batch."""

import json
import logging

from pyspark.sql import DataFrame
from roomcast.jobs.registry import merge_changes, merge_snapshot
from roomcast.operators.payloads import filter_accepted, normalize_payloads
from roomcast.operators.registry import (
    build_registration_changes,
    build_snapshot_changes,
)
from roomcast.sources.day_table import Batch, Load
from roomcast.sources.storage import Folder
from roomcast.sources.warehouse import Warehouse
from roomcast.streaming.runner import Stream, start

log = logging.getLogger(__name__)


def track_registry(
    payloads: DataFrame | None,
    updates: DataFrame,
    warehouse: Warehouse,
    keep_owner: bool = False,
    every: str | None = None,
) -> Stream:
    """Merge the raw payload and registration streams into the registry.

    Each source updates its own fields. The owner is last-write-wins, regardless of arrival order.
    Pass ``None`` for ``payloads`` if ``ingest_payloads`` runs alongside this stream.
    """
    name = "track_registrations"
    changes = build_registration_changes(updates)
    if payloads is not None:
        snapshot_changes = build_snapshot_changes(
            filter_accepted(normalize_payloads(payloads)), keep_owner
        )
        name = "track_registry"
        changes = changes.unionByName(snapshot_changes, allowMissingColumns=True)
    return start(
        name,
        changes,
        lambda batch_df, _: merge_changes(batch_df, warehouse),
        warehouse,
        every,
    )
