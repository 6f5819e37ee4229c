"""Start streaming queries that write their micro-batches to warehouse tables.

After a restart, Spark replays the uncommitted micro-batch. To keep writes idempotent, each
micro-batch is passed with a ``Batch``, which tables store with the rows and use to detect replays.
"""

import logging
from collections.abc import Callable
from concurrent.futures import Future, wait
from threading import Lock, Thread

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roomcast.jobs.loads import logged_loads
from roomcast.session import set_active_session, scratch_scope
from roomcast.sources.day_table import Batch
from roomcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAINTENANCE_INTERVAL_SETTING = "spark.roomcast.choreSeconds"
DEFAULT_MAINTENANCE_INTERVAL_SECONDS = 600

# Reloads a lookup table for each micro-batch, so that a long-running stream picks up changes.
Lookup = Callable[[], DataFrame]


class QueryWithMaintenance:
    """A ``StreamingQuery`` wrapper that runs a maintenance task even when no data arrives.

    The task (``chore``) runs periodically, and once more when the query catches up or terminates
    cleanly. Only that final run can fail the stream. Everything else is delegated to the query.
    """

    def __init__(
        self, query: StreamingQuery, chore: Callable[[], object], seconds: int
    ):
        self._query = query
        self._chore = chore
        self._ended = Future()
        Thread(target=self._attend, args=[seconds], daemon=True).start()

    def __getattr__(self, name: str):
        return getattr(self._query, name)

    def awaitTermination(self, timeout: float | None = None) -> bool:
        return bool(wait([self._ended], timeout).done) and self._ended.result()

    def processAllAvailable(self) -> None:
        self._query.processAllAvailable()
        self._chore()

    def stop(self) -> None:
        self._query.stop()
        wait([self._ended])

    def _attend(self, seconds: int) -> None:
        try:
            while not self._query.awaitTermination(seconds):
                try:
                    self._chore()
                except Exception:
                    log.exception(
                        "A chore of stream %s failed, and will be repeated.", self.id
                    )
            self._chore()
            self._ended.set_result(True)
        except Exception as error:
            self._ended.set_exception(error)


Stream = StreamingQuery | QueryWithMaintenance


def start(
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, Batch], object],
    warehouse: Warehouse,
    every: str | None,
    output_mode: str = "append",
    chore: Callable[[], object] | None = None,
) -> Stream:
    """Start ``stream``, or resume it from the warehouse checkpoint saved under ``name``.

    ``every`` is a trigger interval such as ``"30 seconds"``. Without it, the stream processes all
    available data and stops. Micro-batches and the ``chore`` maintenance task never run
    concurrently. Each logs its appends and frees its scratch space, since a stream may run
    indefinitely.
    """
    write_lock, is_first_batch = Lock(), True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        # A new checkpoint resets batch IDs but also gets a new query ID, so the pair stays unique.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with write_lock, scratch_scope(), logged_loads(name, warehouse):
            write_batch(
                batch_df,
                Batch(f"{name}/{query_id}", batch_id, may_repeat=is_first_batch),
            )
        is_first_batch = False

    def run_maintenance() -> None:
        set_active_session(warehouse.spark)
        with write_lock, scratch_scope(), logged_loads(name, warehouse):
            chore()

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.checkpoint(name))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
        .start()
    )
    interval_seconds = int(
        warehouse.spark.conf.get(
            MAINTENANCE_INTERVAL_SETTING, str(DEFAULT_MAINTENANCE_INTERVAL_SECONDS)
        )
    )
    return (
        QueryWithMaintenance(query, run_maintenance, interval_seconds)
        if chore
        else query
    )
