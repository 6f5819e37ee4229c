"""Audit logging and row count reconciliation for appends made by jobs and streams.

Row counts are observed during the write, so logging needs no extra scan. Rows written to ``errors``
are a load's rejected records. ``write_id`` in the log matches the ``load_id`` of the stored rows.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.execution import create_literal_df
from roomcast.operators.monitoring import row_counts
from roomcast.sources.day_table import LOAD_ID_COLUMN, Load, watching_loads
from roomcast.sources.warehouse import LOAD_LOG, TABLES, Warehouse

log = logging.getLogger(__name__)

_WRITE_KEY = ["table_name", "write_id"]
_LOG_ENTRY_SCHEMA = "job STRING, table_name STRING, write_id STRING, days ARRAY<STRING>, rows_written BIGINT"


@contextmanager
def logged_loads(job: str, warehouse: Warehouse) -> Iterator[None]:
    """Record the block's appends in ``load_log``, including those completed before a failure.

    Nothing is logged if no rows were appended. A failure to write the log does not fail the job.
    """
    loads: list[tuple[str, Load]] = []
    try:
        with watching_loads(loads):
            yield
    finally:
        if entries := [
            (job, table_name, *load) for table_name, load in loads if load.rows
        ]:
            _append_load_log(entries, warehouse)


def reconcile_loads(warehouse: Warehouse, since: datetime | None = None) -> DataFrame:
    """Return each write logged at or after ``since`` with its current ``rows_stored`` count.

    Compaction preserves the count, while purges and retention lower it. ``rows_stored`` exceeds
    ``rows_written`` only if a micro-batch attempt failed to log its rows. The scan is limited to
    one column of the partitions affected by these writes.
    """
    log_table = warehouse[LOAD_LOG]
    log_table.refresh()
    entries = log_table.read_since(since) if since else log_table.read()
    days_by_table = entries.select(
        "table_name", F.explode("days").alias("day")
    ).groupBy("table_name")

    stored_counts = create_literal_df(
        warehouse.spark, [], "table_name STRING, write_id STRING, n BIGINT"
    )
    for table_name, days in days_by_table.agg(F.collect_set("day")).collect():
        write_keys = (
            warehouse[TABLES[table_name]]
            .snapshot(days)
            .select(F.lit(table_name), LOAD_ID_COLUMN)
            .toDF(*_WRITE_KEY)
        )
        stored_counts = stored_counts.union(row_counts(write_keys, _WRITE_KEY))

    # A write has multiple log entries only if its micro-batch was retried.
    distinct_days = F.array_distinct(F.flatten(F.collect_list("days")))
    writes = entries.groupBy("job", *_WRITE_KEY).agg(
        F.max("logged_at").alias("logged_at"),
        F.size(distinct_days).cast("bigint").alias("days_written"),
        F.sum("rows_written").alias("rows_written"),
    )
    rows_stored = F.zeroifnull("n").alias("rows_stored")
    return writes.join(stored_counts, _WRITE_KEY, "left").select(
        *writes.columns, rows_stored
    )


def _append_load_log(entries: list[tuple], warehouse: Warehouse) -> None:
    try:
        entries_df = create_literal_df(warehouse.spark, entries, _LOG_ENTRY_SCHEMA)
        warehouse[LOAD_LOG].append(
            entries_df.withColumn("logged_at", F.current_timestamp())
        )
    except Exception:
        log.exception("These loads are stored, but could not be logged: %s", entries)
