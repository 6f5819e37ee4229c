"""Tables with one row per key, bucketed for efficient merges.

A merge shuffles only the incoming changes and rewrites only the affected buckets. The catalog
cannot swap multiple partitions atomically, so the data is stored in ``NAME_buckets``, partitioned
by generation and bucket, and ``NAME`` is a view over each bucket's latest partition. A single
``ALTER VIEW`` then publishes the whole merge to readers.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.execution import cached, pin
from roomcast.sources.table import GENERATION_COLUMN, Table, parse_partition_value

BUCKETS_SETTING = "spark.roomcast.buckets"
MIN_DEFAULT_BUCKETS = 8
BUCKET_COLUMN = "bucket"


class BucketedTable(Table):
    """A table bucketed by ``spec.bucket_by``."""

    @cached_property
    def n_buckets(self) -> int:
        """The bucket count, fixed at table creation and persisted in a marker directory's name."""
        if markers := self._folder.glob("_buckets=*"):
            return int(parse_partition_value(markers[0]))
        default = max(MIN_DEFAULT_BUCKETS, self.spark.sparkContext.defaultParallelism)
        bucket_count = int(self.spark.conf.get(BUCKETS_SETTING, str(default)))
        self._folder.make(f"_buckets={bucket_count}")
        return bucket_count

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        with self._next_generation(
            _to_partition_names(range(self.n_buckets))
        ) as generation:
            self._write(self._dealt(self._conform(df)), generation)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the affected buckets with ``merge_fn(existing_df, changes_df)``.

        ``changes_df`` must have one row per key. Both inputs are co-partitioned, so ``merge_fn``
        can join them on the key without a shuffle.
        """
        with cached(changes_df):
            affected_buckets = [
                row[0] for row in changes_df.select(self._bucket()).distinct().collect()
            ]
            if partitions := _to_partition_names(affected_buckets):
                with self._next_generation(partitions) as generation:
                    partition_generations = {
                        part: gen
                        for part, gen in self._live().items()
                        if part in partitions
                    }
                    existing_df = self.spark.sql(self._selection(partition_generations))
                    self._write(
                        self._conform(merge_fn(existing_df, self._dealt(changes_df))),
                        generation,
                    )

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        key = self.spec.bucket_by
        row_struct = F.struct(*self.schema.names)

        def apply_upsert(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
            old_df = old_df.select(key, row_struct.alias("old"))
            new_df = new_df.select(key, row_struct.alias("new"))
            return old_df.join(new_df, key, "full").select(
                F.inline(F.array(F.coalesce("new", "old")))
            )

        self.merge(self._conform(df), apply_upsert)

    def delete(self, condition: Column) -> None:
        """Delete rows matching ``condition``, rewriting only the affected buckets."""
        key = self.spec.bucket_by
        delete_keys_df = pin(self.current().where(condition).select(key))
        self.merge(
            delete_keys_df,
            lambda existing_df, keys_df: existing_df.join(keys_df, key, "left_anti"),
        )

    def unused_folders(self) -> list[str]:
        """Return directories that are safe to delete, and drop stale partitions from the catalog."""
        with self._replacing:
            folders = super().unused_folders()
            active_partitions = {
                f"{GENERATION_COLUMN}={gen}/{part}"
                for part, gen in self._live().items()
            }
            partition_rows = self.spark.sql(
                f"SHOW PARTITIONS {self._buckets}"
            ).collect()
            if stale_partitions := sorted(
                {row.partition for row in partition_rows} - active_partitions
            ):
                partition_specs = ", ".join(
                    f"PARTITION ({part.replace('/', ', ')})"
                    for part in stale_partitions
                )
                self.spark.sql(f"ALTER TABLE {self._buckets} DROP {partition_specs}")
            return folders

    @property
    def _buckets(self) -> str:
        return f"{self.name}_buckets"

    def _create(self) -> None:
        key = self.spec.bucket_by
        partition_columns = (f"{GENERATION_COLUMN} BIGINT", f"{BUCKET_COLUMN} INT")
        layout = f"""PARTITIONED BY ({GENERATION_COLUMN}, {BUCKET_COLUMN})
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.n_buckets} BUCKETS"""
        self._create_table(self._buckets, self.uri, *partition_columns, layout=layout)
        view_definition = f"{self._first_properties()} AS {self._selection({})}"
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} {view_definition}")

    def _register(self, current_generation: int, new_generations: list[int]) -> None:
        if new_partitions := self._homes(new_generations):
            partition_specs = (
                f"PARTITION ({GENERATION_COLUMN}={gen}, {part})"
                for part, gen in new_partitions.items()
            )
            self.spark.sql(
                f"ALTER TABLE {self._buckets} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
            active_partitions = self._live() | new_partitions
            self._alter(f"AS {self._selection(active_partitions)}")
            self._set_property("homes", json.dumps(active_partitions))

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER VIEW {self.name} {clause}")

    def _live(self) -> dict[str, int]:
        return json.loads(self._properties().get("homes", "{}"))

    def _selection(self, partition_generations: dict[str, int]) -> str:
        buckets = defaultdict(list)
        for part, gen in partition_generations.items():
            buckets[gen].append(parse_partition_value(part))
        predicates = (
            f"{GENERATION_COLUMN} = {gen} AND {BUCKET_COLUMN} IN ({', '.join(buckets[gen])})"
            for gen in buckets
        )
        columns = ", ".join(self.schema.names)
        condition = " OR ".join(predicates) or "false"
        return f"SELECT {columns} FROM {self._buckets} WHERE {condition}"

    def _bucket(self) -> Column:
        """Return the key's bucket ID, matching Spark's built-in bucketing."""
        return F.pmod(F.hash(self.spec.bucket_by), F.lit(self.n_buckets))

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_buckets, self.spec.bucket_by)

    def _write(self, df: DataFrame, generation: int) -> None:
        output_df = df.withColumns(
            {GENERATION_COLUMN: F.lit(generation), BUCKET_COLUMN: self._bucket()}
        )
        self._insert(output_df, self._buckets)


def _to_partition_names(buckets: Iterable[int]) -> list[str]:
    return [f"{BUCKET_COLUMN}={bucket}" for bucket in buckets]
