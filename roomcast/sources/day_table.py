"""Tables partitioned by UTC date. Rows are appended; whole partitions are replaced or dropped.

Each row carries the ``load_id`` of the write that produced it. This lets a retried write find the
rows it already stored, and lets a job read back what it just appended. Days are passed as
``yyyy-MM-dd`` strings. Replacing a partition is atomic: readers see either the old or the new data.
"""

import logging
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from roomcast.execution import (
    cached,
    is_broadcastable,
    prepare_skew_join_lookup,
    small_splits,
)
from roomcast.functions.times import event_date
from roomcast.sources.table import (
    DATE_COLUMN,
    GENERATION_COLUMN,
    ConcurrentWriteError,
    Table,
    quote_sql_string,
    parse_partition_value,
)

log = logging.getLogger(__name__)

LOAD_ID_COLUMN = "load_id"


class Batch(NamedTuple):
    """A writer's batch, identified by an increasing number. A table applies each at most once.

    Set ``may_repeat=False`` when the batch is known to be new, to skip the idempotency check.
    """

    writer: str
    number: int
    may_repeat: bool = True

    @property
    def load_id(self) -> str:
        return f"{self.writer}/{self.number}"


class Load(NamedTuple):
    """The result of an append: its date partitions and the row count observed during the write."""

    load_id: str
    days: list[str]
    rows: int


EMPTY_LOAD = Load("", [], 0)

_tracked_loads: ContextVar[list[tuple[str, Load]]] = ContextVar("watched_loads")


@contextmanager
def watching_loads(loads: list[tuple[str, Load]]) -> Iterator[None]:
    """Record this thread's appends within the block in ``loads``, as ``(table name, load)``."""
    token = _tracked_loads.set(loads)
    try:
        yield
    finally:
        _tracked_loads.reset(token)


class DayTable(Table):
    """A table partitioned by ``event_date``."""

    def days(self) -> set[str]:
        """Return the partition dates from the catalog, without scanning any data."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {parse_partition_value(row.partition) for row in partitions}

    def days_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition dates of the rows in ``df``."""
        dates_df = df.select(event_date(self.spec.day_of).alias(DATE_COLUMN)).distinct()
        return {
            row[0]
            for row in dates_df.select(F.col(DATE_COLUMN).cast("string")).collect()
        }

    def days_of_others(self, writer: str, days: Collection[str]) -> set[str]:
        """Return the subset of ``days`` containing rows not written by ``writer``."""
        return self.days_of(
            self._stored(days).where(~F.col(LOAD_ID_COLUMN).startswith(f"{writer}/"))
        )

    def last_batch(self, writer: str, days: Collection[str] | None = None) -> int:
        """Return the writer's latest batch number with stored rows, or -1 if there is none."""
        writer_df = self._stored(days).where(
            F.col(LOAD_ID_COLUMN).startswith(f"{writer}/")
        )
        batch_number = F.substring_index(LOAD_ID_COLUMN, "/", -1).try_cast("bigint")
        return writer_df.agg(F.coalesce(F.max(batch_number), F.lit(-1))).first()[0]

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the declared columns and ``event_date``, optionally filtered to ``days``."""
        return self._stored(days).drop(LOAD_ID_COLUMN)

    def read_since(self, start: datetime) -> DataFrame:
        """Read rows at or after ``start``. Older partitions are pruned without being listed."""
        recent_df = self.read().where(F.col(DATE_COLUMN) >= event_date(F.lit(start)))
        return recent_df.where(F.col(self.spec.day_of) >= start)

    def read_loads(self, *loads: Load) -> DataFrame:
        """Read the rows written by the given loads."""
        stored_df = self._stored({day for load in loads for day in load.days})
        return stored_df.where(
            F.col(LOAD_ID_COLUMN).isin([load.load_id for load in loads])
        ).drop(LOAD_ID_COLUMN)

    def snapshot(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, including ``load_id``, isolated from later writes."""
        with self._writing:
            return self._read_paths(self.folders(days))

    def folders(self, days: Collection[str] | None = None) -> list[str]:
        """Return the partition directories, optionally filtered to ``days``."""
        return sorted(
            {posixpath.dirname(file) for file in _get_input_files(self._stored(days))}
        )

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        key: Sequence[str] = (),
        as_is: bool = False,
    ) -> Load:
        """Append rows. A retried ``batch`` adds only the rows that earlier attempts did not write.

        Rows are compared on all columns; pass ``key`` if other values may differ between attempts.
        ``as_is`` skips rebalancing by date, so the input partitioning determines the output files.
        """
        if batch is None or not batch.may_repeat:
            return self._append(df, batch, as_is)
        with self._days_meeting(df) as days:
            written_df = self.read_loads(Load(batch.load_id, days, 0)).drop(DATE_COLUMN)
            if not days or written_df.count() == 0:
                return self._append(df, batch, as_is)
            df = self._conform(df)
            missing_df = (
                df.join(written_df, list(key), "left_anti")
                if key
                else df.exceptAll(written_df)
            )
            load = self._append(missing_df, batch)
            return load._replace(days=sorted({*days, *load.days}))

    def append_new(self, df: DataFrame, key: Sequence[str]) -> Load:
        """Append rows whose key is not yet stored. Only partitions overlapping ``df`` are checked."""
        with self._days_meeting(df) as days:
            if days:
                existing_keys_df = self._narrowed(days, df, key).select(*key).distinct()
                df = df.join(
                    prepare_skew_join_lookup(existing_keys_df, *key),
                    list(key),
                    "left_anti",
                )
            return self._append(df)

    def append_missing(self, df: DataFrame, source_columns: Sequence[str] = ()) -> Load:
        """Complete a partial load by appending the multiset difference of ``df`` and the table.

        ``source_columns`` identify where a row came from, and only narrow the search. If none of
        the sources is stored yet, the row comparison is skipped. That check scans ``df`` twice more.
        """
        with self._writing:
            if source_columns and not self._holds_any(df, source_columns):
                return self._append(df)
            with self._days_meeting(df) as days:
                if days:
                    df = self._conform(df).exceptAll(
                        self._narrowed(days, df, source_columns)
                    )
                return self._append(df)

    def replace(self, df: DataFrame, as_is: bool = False) -> None:
        """Overwrite the table with ``df``. With ``as_is``, its partitioning determines the files."""
        with self._replacing, self._writing:
            self.refresh()
            with self._next_generation(_to_partition_names(self.days())) as generation:
                self._write(_with_load_id(df, uuid.uuid4().hex), generation, as_is)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Collection[str],
        as_is: bool = False,
    ) -> None:
        """Rewrite the partitions for ``days`` with ``transform``, preserving concurrent appends.

        With ``as_is``, the partitioning produced by ``transform`` determines the output files.
        """
        with ExitStack() as lock_stack, self._next_generation(
            _to_partition_names(days)
        ) as generation:
            snapshot_df = self.snapshot(days)
            self._write(transform(snapshot_df), generation, as_is)
            lock_stack.enter_context(self._writing)
            self.refresh()
            if appended_files := _get_input_files(
                self._stored(days)
            ) - _get_input_files(snapshot_df):
                self._write(self._read_paths(appended_files), generation)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> set[str]:
        """Rewrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        Return the affected dates, or an empty set if ``batch`` was already merged.
        """
        with self._replacing, self._writing, cached(changes_df):
            self.refresh()
            days = self.days_of(changes_df)
            may_repeat = batch and batch.may_repeat and days & self.days()
            if (
                not days
                or may_repeat
                and self.last_batch(batch.writer, days) >= batch.number
            ):
                return set()
            with self._next_generation(_to_partition_names(days)) as generation:
                merged_df = merge_fn(self.read(days).drop(DATE_COLUMN), changes_df)
                self._write(
                    _with_load_id(
                        merged_df, batch.load_id if batch else uuid.uuid4().hex
                    ),
                    generation,
                )
            return days

    def delete(self, condition: Column) -> set[str]:
        """Delete rows matching ``condition`` and return the affected dates.

        The remaining rows are already partitioned by date, so they are copied without a shuffle.
        """
        if days := self.days_of(self.current().where(condition)):
            with small_splits(self.spark):
                self.rewrite(
                    lambda df: df.where(~condition.eqNullSafe(True)), days, as_is=True
                )
        return days

    def drop_days(self, days: Collection[str]) -> None:
        """Drop whole date partitions without reading or writing any rows."""
        if days:
            with self._next_generation(_to_partition_names(days)):
                log.info("%s: dropping %d days", self.name, len(days))

    def _create(self) -> None:
        extra_columns = f"{LOAD_ID_COLUMN} STRING", f"{DATE_COLUMN} DATE"
        self._create_table(
            self.name,
            self._location(0),
            *extra_columns,
            layout=f"PARTITIONED BY ({DATE_COLUMN})",
        )

    def _register(self, current_generation: int, new_generations: list[int]) -> None:
        """Update the catalog's partitions and table location. New partitions are written under that
        location, so advancing it keeps a dropped and reloaded date from picking up its old files.
        """
        registered_days = self.days()
        to_add = []
        to_drop = []
        for part, generation in self._homes(
            [current_generation, *new_generations]
        ).items():
            is_registered = parse_partition_value(part) in registered_days
            if is_registered and generation == current_generation:
                continue
            partition_spec = (
                f"PARTITION ({DATE_COLUMN} = '{parse_partition_value(part)}')"
            )
            location_clause = (
                f"LOCATION {quote_sql_string(self._location(generation, part))}"
            )
            if self._folder.is_empty(f"{GENERATION_COLUMN}={generation}/{part}"):
                to_drop += [partition_spec] if is_registered else []
            elif is_registered:
                self._alter(f"{partition_spec} SET {location_clause}")
            else:
                to_add.append(f"{partition_spec} {location_clause}")
        if to_add:
            self._alter(f"ADD IF NOT EXISTS {' '.join(to_add)}")
        super()._register(current_generation, new_generations)
        if to_drop:
            self._alter(f"DROP IF EXISTS {', '.join(to_drop)}")

    def _stored(self, days: Collection[str] | None) -> DataFrame:
        df = self.spark.table(self.name)
        if days is None:
            return df
        date_literals = (f"DATE '{day}'" for day in sorted(days))
        return df.where(
            f"{DATE_COLUMN} IN ({', '.join(date_literals)})" if days else "false"
        )

    def _read_paths(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return self._stored([])
        reader = self.spark.read.schema(f"{self.spec.columns}, {LOAD_ID_COLUMN} STRING")
        df = reader.option("recursiveFileLookup", "true").parquet(*paths)
        return df.withColumn(DATE_COLUMN, event_date(self.spec.day_of))

    @contextmanager
    def _days_meeting(self, df: DataFrame) -> Iterator[list[str]]:
        """Hold the write lock and yield the stored dates overlapping ``df``, caching it if scanned."""
        with self._writing:
            self.refresh()
            if stored_days := self.days():
                with cached(df):
                    yield sorted(stored_days & self.days_of(df))
            else:
                yield []

    def _holds_any(self, df: DataFrame, source_columns: Sequence[str]) -> bool:
        """Check whether any source in ``df`` is stored for its dates, without shuffling full rows."""
        self.refresh()
        if not (days := self.days()) or not (days := days & self.days_of(df)):
            return False
        stored_df, incoming_df = (
            side.select(*source_columns).distinct() for side in (self.read(days), df)
        )
        return incoming_df.intersect(stored_df.hint("merge")).count() > 0

    def _narrowed(
        self, days: list[str], df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Read ``days``, filtering to a small batch's keys by broadcast join to avoid a shuffle."""
        stored_df = self.read(days)
        incoming_keys_df = df.select(*key).distinct()
        if key and is_broadcastable(incoming_keys_df):
            stored_df = stored_df.join(
                F.broadcast(incoming_keys_df), list(key), "left_semi"
            )
        return stored_df.select(self.schema.names)

    def _append(
        self, df: DataFrame, batch: Batch | None = None, as_is: bool = False
    ) -> Load:
        load_id = batch.load_id if batch else uuid.uuid4().hex
        observation = Observation()
        metrics = F.collect_set(DATE_COLUMN).cast("array<string>").alias(
            "days"
        ), F.count("*").alias("rows")
        # Observe after the shuffle, where Spark counts each task once regardless of retries.
        output_df = self._by_day(_with_load_id(df, load_id), as_is).observe(
            observation, *metrics
        )
        with self._writing:
            current_generation = self.refresh()
            self._insert(
                output_df.sortWithinPartitions(DATE_COLUMN, *self.spec.sort_by),
                self.name,
            )
            if self.refresh() != current_generation:
                raise ConcurrentWriteError(
                    f"{self.name} was rewritten during an append"
                )
        load = Load(load_id, **observation.get)
        log.info("%s: added %d rows to %d days", self.name, load.rows, len(load.days))
        _tracked_loads.get([]).append((self.spec.name, load))
        return load

    def _write(self, df: DataFrame, generation: int, as_is: bool = False) -> None:
        sorted_df = self._by_day(df, as_is).sortWithinPartitions(
            DATE_COLUMN, *self.spec.sort_by
        )
        sorted_df.write.mode("append").partitionBy(DATE_COLUMN).parquet(
            self._location(generation)
        )

    def _by_day(self, df: DataFrame, as_is: bool = False) -> DataFrame:
        """Add ``event_date`` and, unless ``as_is``, rebalance on it to avoid small files and skew."""
        dated_df = self._conform(df, LOAD_ID_COLUMN).withColumn(
            DATE_COLUMN, event_date(self.spec.day_of)
        )
        return dated_df if as_is else dated_df.hint("rebalance", DATE_COLUMN)


def _with_load_id(df: DataFrame, load_id: str) -> DataFrame:
    return df.withColumn(LOAD_ID_COLUMN, F.lit(load_id))


def _to_partition_names(days: Iterable[str]) -> list[str]:
    return [f"{DATE_COLUMN}={day}" for day in days]


def _get_input_files(df: DataFrame) -> set[str]:
    return set(map(unquote, df.inputFiles()))
