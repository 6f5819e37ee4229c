"""External Parquet tables in Spark's session catalog, queryable by name with plain SQL.

Parquet files are immutable, and ``INSERT OVERWRITE`` deletes the old files before writing the new
ones. Updates therefore go to a new generation directory, and ``ALTER TABLE`` repoints the catalog::

    raw_telemetry/generation=0/event_date=2025-03-11/    appended to, never rewritten
    raw_telemetry/generation=4/event_date=2025-03-12/    rewritten by a purge

No files are deleted, so running queries finish on their original snapshot. A stale catalog, such as
a new session's in-memory one, is synced to the latest committed generations when the table is
opened, similar to ``MSCK REPAIR TABLE``.

As with any Parquet table, only one application may write at a time. Locks serialize its threads.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from roomcast.sources.storage import Folder

DATE_COLUMN = "event_date"
GENERATION_COLUMN = "generation"
_COMPLETE_MARKER = "_COMPLETE"

# Two locks per table: a rewrite lock, and a shorter-held write lock for reader-visible changes.
_table_locks: dict[str, tuple[RLock, RLock]] = {}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    ``columns`` is Spark DDL, and ``NOT NULL`` is enforced on every write. The table is partitioned
    by the UTC date of the ``day_of`` column, bucketed by its unique key ``bucket_by``, or, if
    neither is set, only overwritten in full. Each file is sorted by ``sort_by``.
    """

    name: str
    columns: str
    day_of: str | None = None
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = ()


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table during a write. The job can be retried."""


class Table:
    """A table that is overwritten in full. It is created empty if missing from the catalog."""

    def __init__(self, spark: SparkSession, database: str, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.name = f"{database}.{spec.name}"
        self.schema = StructType.fromDDL(spec.columns)
        self._folder = Folder(spark, path)
        self.uri = self._folder.uri
        self._replacing, self._writing = _table_locks.setdefault(
            self.uri, (RLock(), RLock())
        )
        with self._writing:
            if is_new := not self._folder.exists(""):
                self._folder.make(f"{GENERATION_COLUMN}=0")
            if spark.catalog.tableExists(self.name):
                self._check_definition()
            else:
                self._create()
            if not is_new:
                self.refresh()

    @property
    def generation(self) -> int:
        """The latest generation registered in the catalog. It increases with every rewrite."""
        return int(self._properties()[GENERATION_COLUMN])

    def read(self) -> DataFrame:
        """Read the table as currently registered in the catalog."""
        return self.spark.table(self.name)

    def current(self) -> DataFrame:
        """Refresh the table to pick up other applications' writes, then read it."""
        self.refresh()
        return self.read()

    def refresh(self) -> int:
        """Sync the catalog to the latest committed generation and return its number."""
        with self._writing:
            current_generation = self.generation
            new_generations = self._complete_generations(after=current_generation)
            self._register(current_generation, new_generations)
            if new_generations:
                self._set_property(GENERATION_COLUMN, new_generations[-1])
            self.spark.catalog.refreshTable(self.name)
            return max(new_generations, default=current_generation)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        with self._next_generation() as generation:
            df = self._conform(df)
            df = (
                df.sortWithinPartitions(*self.spec.sort_by) if self.spec.sort_by else df
            )
            df.write.mode("append").parquet(self._location(generation))

    def delete(self, condition: Column) -> None:
        """Delete rows matching ``condition``. Nothing is written if no rows match."""
        if not self.current().where(condition).isEmpty():
            self.replace(self.read().where(~condition.eqNullSafe(True)))

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted directories; safe to delete while the table is idle."""
        partition_generations = self._homes([0, *self._complete_generations()])
        active_generations = {self.refresh(), *partition_generations.values()}
        unused_paths = []
        for gen in self._generations():
            stale_partitions = [
                part
                for part in self._parts(gen)
                if partition_generations.get(part) != gen
            ]
            unused_paths += [
                self._location(gen, part)
                for part in stale_partitions
                if gen in active_generations
            ]
            unused_paths += [] if gen in active_generations else [self._location(gen)]
        return unused_paths

    def _create(self) -> None:
        self._create_table(self.name, self._location(0))

    def _register(self, current_generation: int, new_generations: list[int]) -> None:
        """Update the catalog, which is at ``current_generation``, with ``new_generations``."""
        if new_generations:
            self._alter(
                f"SET LOCATION {quote_sql_string(self._location(new_generations[-1]))}"
            )

    @contextmanager
    def _next_generation(
        self, replaced_partitions: Collection[str] = ()
    ) -> Iterator[int]:
        """Yield a new generation number and commit that generation if the block succeeds.

        Any ``replaced_partitions`` that receive no rows are recorded as empty directories.
        """
        with self._replacing:
            current_generation = self.refresh()
            generation = max(self._generations(), default=0) + 1
            self._folder.make(f"{GENERATION_COLUMN}={generation}")
            yield generation
            with self._writing:
                if self._complete_generations(after=current_generation):
                    raise ConcurrentWriteError(
                        f"{self.name} changed while it was being rewritten"
                    )
                for part in set(replaced_partitions) - set(self._parts(generation)):
                    self._folder.make(f"{GENERATION_COLUMN}={generation}/{part}")
                self._folder.make(
                    f"{GENERATION_COLUMN}={generation}/{_COMPLETE_MARKER}"
                )
                self.refresh()

    def _insert(self, df: DataFrame, table_name: str) -> None:
        # A streaming micro-batch runs in its own session, which has a separate table cache.
        if df.sparkSession is not self.spark:
            df.sparkSession.catalog.refreshTable(table_name)
        df.write.insertInto(table_name)

    def _conform(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        input_columns = set(df.columns)
        if unknown_columns := input_columns - {
            *self.schema.names,
            *passthrough_columns,
            DATE_COLUMN,
        }:
            raise ValueError(
                f"{self.spec.name} has no columns {sorted(unknown_columns)}"
            )

        def build_cast_expr(field: StructField) -> str:
            value_expr = field.name if field.name in input_columns else "NULL"
            if not field.nullable:
                error_expr = f"raise_error('{self.spec.name}.{field.name} is required')"
                value_expr = f"coalesce({value_expr}, {error_expr})"
            return (
                f"CAST({value_expr} AS {field.dataType.simpleString()}) AS {field.name}"
            )

        return df.selectExpr(*map(build_cast_expr, self.schema), *passthrough_columns)

    def _create_table(
        self, table_name: str, location: str, *extra_columns: str, layout: str = ""
    ) -> None:
        column_defs = (
            f"{field.name} {field.dataType.simpleString()}" for field in self.schema
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({", ".join([*column_defs, *extra_columns])})
            USING parquet {layout} LOCATION {quote_sql_string(location)} {self._first_properties()}"""
        )

    def _check_definition(self) -> None:
        expected_dtypes = [
            (field.name, field.dataType.simpleString()) for field in self.schema
        ]
        if (actual_dtypes := self.read().drop(DATE_COLUMN).dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.name} has {actual_dtypes}, but its spec declares {expected_dtypes}"
            )
        if self._properties().get("folder") != self._folder.digest:
            raise ValueError(
                f"The catalog declares {self.name} in another folder than {self.uri}"
            )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _first_properties(self) -> str:
        # Store a hash because Spark would redact a path containing a word such as "url" or "token".
        return f"TBLPROPERTIES ('folder' = '{self._folder.digest}', '{GENERATION_COLUMN}' = '0')"

    def _properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def _set_property(self, name: str, value: object) -> None:
        self._alter(f"SET TBLPROPERTIES ('{name}' = {quote_sql_string(str(value))})")

    def _generations(self) -> list[int]:
        return sorted(
            int(parse_partition_value(name))
            for name in self._folder.glob(f"{GENERATION_COLUMN}=*")
        )

    def _complete_generations(self, after: int = 0) -> list[int]:
        candidates = (gen for gen in self._generations() if gen > after)
        return [
            gen
            for gen in candidates
            if self._folder.exists(f"{GENERATION_COLUMN}={gen}/{_COMPLETE_MARKER}")
        ]

    def _parts(self, generation: int) -> list[str]:
        """List the partitions in a generation's directory, each as ``column=value``."""
        return [
            name.split("/")[1]
            for name in self._folder.glob(f"{GENERATION_COLUMN}={generation}/*=*")
        ]

    def _homes(self, generations: list[int]) -> dict[str, int]:
        """Map each partition to its latest generation. ``generations`` must be in ascending order."""
        return {part: gen for gen in generations for part in self._parts(gen)}

    def _location(self, generation: int, partition: str = "") -> str:
        return f"{self.uri}/{GENERATION_COLUMN}={generation}/{partition}".rstrip("/")


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_partition_value(partition: str) -> str:
    """Return the value from a ``column=value`` partition name."""
    return partition.partition("=")[2]
