"""Incremental, reversible deduplication of lines repeated across documents.

A line's key is its 128-bit hash after stripping ASCII whitespace and lowercasing A-Z. The index has
three tables. ``references`` holds exact reference counts per key and document. ``repeated`` lists
the keys found in at least ``min_docs`` documents, each with its owner (the largest document id).
``filters`` stores those keys in one cuckoo filter per shard, so nearly all other lines skip the join.

Inserting or deleting documents appends references, recounts the affected keys, and adds keys to or
removes them from their filter when they cross the threshold. The exact tables make this safe: they
ensure that a filter only deletes keys it contains, and they rule out false positives. Texts are
never modified in place, so deleting a document restores the lines dropped as its duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from roomcast.execution import (
    broadcast_if_small,
    is_broadcastable,
    prepare_skew_join_lookup,
    pin,
    create_literal_df,
)
from roomcast.llm.cuckoo import CuckooFilter, FilterFullError
from roomcast.llm.decisions import join_decisions
from roomcast.llm.frames import (
    Columns,
    map_text_partitions,
    configure_session,
    row_key,
    make_temp_column_name,
)

LINE_KEY_COLUMNS = ["key_high", "key_low"]
KEYS_PER_SHARD = 2_000_000
MIN_SHARDS = 256
_FILTER_SCHEMA = "shard BIGINT, buckets BINARY"
_SETTINGS_SCHEMA = "min_chars INT, min_docs INT, n_shards INT"
_TABLE_NAMES = "references", "repeated", "filters"


@dataclass(frozen=True)
class LineIndex:
    """An immutable line index: ``insert`` and ``delete`` return a new one and leave this one valid.

    Ids are integers. Rows with the same id count as one document, as do all rows with a null id,
    which has the lowest ownership priority. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    min_chars: int
    min_docs: int
    n_shards: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_chars: int = 20,
        min_docs: int = 3,
        n_shards: int | None = None,
    ) -> LineIndex:
        """Index lines that have at least ``min_chars`` code points after normalization.

        A line counts as repeated once it appears in ``min_docs`` documents. By default ``n_shards``
        is sized for ``docs``; pass a larger value if the corpus is expected to grow severalfold.
        """
        references = pin(_extract_line_references(docs, min_chars))
        n_shards = n_shards or max(
            MIN_SHARDS, math.ceil(references.count() / KEYS_PER_SHARD)
        )
        repeated = pin(_find_repeated_lines(references, min_docs))
        filters = pin(_build_filters(repeated, n_shards))
        return cls(references, repeated, filters, min_chars, min_docs, n_shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        tables = (
            configure_session(spark).read.parquet(f"{path}/{name}")
            for name in _TABLE_NAMES
        )
        return cls(*tables, *spark.read.parquet(f"{path}/settings").first())

    def save(self, path: str) -> None:
        """Write the index to a new directory, compacting inserts and deletes into net counts."""
        settings = self.min_chars, self.min_docs, self.n_shards
        tables = _sum_active_references(self.references), self.repeated, self.filters
        for name, df in zip(_TABLE_NAMES, tables):
            df.write.parquet(f"{path}/{name}")
        spark = self.references.sparkSession
        create_literal_df(spark, [settings], _SETTINGS_SCHEMA).write.parquet(
            f"{path}/settings"
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        return self._changed(_extract_line_references(docs, self.min_chars))

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove documents by ``doc_id``. ``text`` is not required, and unknown ids are ignored."""
        deleted_ids = broadcast_if_small(
            docs.select(F.col("doc_id").alias("gone")).distinct()
        )
        deleted_refs = self.references.join(
            deleted_ids, F.col("doc_id").eqNullSafe(F.col("gone")), "left_semi"
        )
        return self._changed(
            _sum_active_references(deleted_refs).withColumn("refs", -F.col("refs"))
        )

    def dedupe(self, docs: DataFrame) -> DataFrame:
        """Drop each repeated line from ``text`` in every document except its owner.

        Adds ``n_lines`` (before dropping) and ``n_dropped``, overwriting columns with those names.
        All rows are retained, even if all their lines are dropped. A null or empty text counts as
        one empty line and is left unchanged.
        """
        repeated_lines = self._probe(docs).join(self.repeated, LINE_KEY_COLUMNS)
        duplicates = repeated_lines.filter(~F.col("doc_id").eqNullSafe(F.col("owner")))
        temp_column = make_temp_column_name(docs)
        lines_to_drop = pin(
            duplicates.groupBy("row_key").agg(F.collect_set("line").alias(temp_column))
        )

        text = F.col("text")
        dropped_lines = F.col(temp_column)
        output_columns = {
            "n_lines": F.size(F.split(F.coalesce(text, F.lit("")), "\n")).cast(
                "bigint"
            ),
            "n_dropped": F.zeroifnull(F.array_size(dropped_lines)).cast("bigint"),
            "text": F.when(dropped_lines.isNull(), text).otherwise(
                _remove_lines(text, dropped_lines)
            ),
        }
        return (
            join_decisions(docs, lines_to_drop, row_key(), "left")
            .withColumns(output_columns)
            .drop(temp_column)
        )

    def _probe(self, docs: DataFrame) -> DataFrame:
        """Return the lines whose key may be in its shard's cuckoo filter. Broadcast the filters if
        they are small enough; otherwise cogroup the distinct keys with the filters by shard.
        """
        if is_broadcastable(self.filters):
            filter_rows = self.filters.collect()
            filters = {
                shard: CuckooFilter.from_bytes(buckets)
                for shard, buckets in filter_rows
            }
            broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
            return _lines(
                docs,
                self.min_chars,
                partial(_might_contain, broadcast_filters, self.n_shards),
            )

        def probe_shard(filter_table: pa.Table, keys: pa.Table) -> pa.Table:
            return keys.filter(
                _load_filter(filter_table).contains(keys["key_low"].to_numpy())
            )

        lines = pin(_lines(docs, self.min_chars))
        keys = _group_by_shard(lines.select(LINE_KEY_COLUMNS).distinct(), self.n_shards)
        schema = "key_high BIGINT, key_low BIGINT, shard BIGINT"
        candidate_keys = (
            self.filters.groupBy("shard")
            .cogroup(keys)
            .applyInArrow(probe_shard, schema)
        )
        return lines.join(candidate_keys, LINE_KEY_COLUMNS, "left_semi")

    def _changed(self, changes: DataFrame) -> LineIndex:
        changes = pin(changes)
        references = self.references.unionByName(changes)
        affected_keys = broadcast_if_small(
            prepare_skew_join_lookup(
                changes.select(LINE_KEY_COLUMNS).distinct(), *LINE_KEY_COLUMNS
            )
        )
        old_repeated = self.repeated.join(affected_keys, LINE_KEY_COLUMNS, "left_semi")
        new_repeated = pin(
            _find_repeated_lines(
                references.join(affected_keys, LINE_KEY_COLUMNS, "left_semi"),
                self.min_docs,
            )
        )
        repeated = pin(
            self.repeated.join(
                affected_keys, LINE_KEY_COLUMNS, "left_anti"
            ).unionByName(new_repeated)
        )

        def update_filter(
            shard: tuple, filter_table: pa.Table, keys: pa.Table
        ) -> pa.Table:
            key_low = keys["key_low"].to_numpy()
            is_new = keys["is_new"].to_numpy()
            try:
                buckets = (
                    _load_filter(filter_table)
                    .delete(key_low[~is_new])
                    .insert(key_low[is_new])
                    .to_bytes()
                )
            except FilterFullError:
                buckets = None
            return pa.table(
                {"shard": list(shard), "buckets": pa.array([buckets], pa.binary())}
            )

        added_keys = new_repeated.join(
            old_repeated, LINE_KEY_COLUMNS, "left_anti"
        ).withColumn("is_new", F.lit(True))
        removed_keys = old_repeated.join(
            new_repeated, LINE_KEY_COLUMNS, "left_anti"
        ).withColumn("is_new", F.lit(False))
        updates_by_shard = _group_by_shard(
            added_keys.unionByName(removed_keys), self.n_shards
        )
        shards = self.filters.groupBy("shard").cogroup(updates_by_shard)
        filters = pin(shards.applyInArrow(update_filter, _FILTER_SCHEMA))

        # Rebuild filters that exceeded their capacity from the exact table of repeated keys.
        full_filters = filters.filter(F.col("buckets").isNull())
        rebuild_keys = repeated.join(
            full_filters, _shard_id(self.n_shards) == F.col("shard"), "left_semi"
        )
        filters = filters.dropna().union(
            pin(_build_filters(rebuild_keys, self.n_shards))
        )
        return replace(self, references=references, repeated=repeated, filters=filters)


def dedupe_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Index a corpus and apply ``LineIndex.dedupe`` to it. Empty input gives an empty result."""
    return LineIndex.build(docs, min_chars, min_docs).dedupe(docs)


def _lines(
    docs: DataFrame,
    min_chars: int,
    key_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Return one row per line of at least ``min_chars`` code points, with its line number and key."""

    def hash_lines(
        batches: Iterator[tuple[list[bytes], pa.RecordBatch]],
    ) -> Iterator[Columns]:
        for texts, batch in batches:
            positions, digests = [], []
            for row_idx, text in enumerate(texts):
                for line_number, line in enumerate(text.lower().split(b"\n")):
                    normalized = line.strip()
                    if (
                        len(normalized) >= min_chars
                        and len(normalized.decode(errors="replace")) >= min_chars
                    ):
                        positions.append((row_idx, line_number))
                        digests.append(xxhash.xxh3_128_digest(normalized))
            keys = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            records = np.hstack([np.array(positions, np.int64).reshape(-1, 2), keys])
            row_indices, *columns = (
                records[key_filter(keys)] if key_filter else records
            ).T
            id_columns = {
                name: batch[name].take(row_indices) for name in ("doc_id", "row_key")
            }
            yield id_columns | dict(zip(["line", *LINE_KEY_COLUMNS], columns))

    schema = "doc_id BIGINT, row_key STRING, line INT, key_high BIGINT, key_low BIGINT"
    return map_text_partitions(
        docs, [F.col("doc_id").cast("bigint"), row_key()], schema, hash_lines
    )


def _extract_line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    return _lines(docs, min_chars).select(
        *LINE_KEY_COLUMNS, "doc_id", F.lit(1).cast("bigint").alias("refs")
    )


def _sum_active_references(references: DataFrame) -> DataFrame:
    return (
        references.groupBy(*LINE_KEY_COLUMNS, "doc_id")
        .agg(F.sum("refs").alias("refs"))
        .filter("refs > 0")
    )


def _find_repeated_lines(references: DataFrame, min_docs: int) -> DataFrame:
    aggregations = F.count("*").alias("n_docs"), F.max("doc_id").alias("owner")
    return (
        _sum_active_references(references)
        .groupBy(LINE_KEY_COLUMNS)
        .agg(*aggregations)
        .filter(F.col("n_docs") >= min_docs)
    )


def _shard_id(n_shards: int) -> Column:
    return F.pmod("key_high", F.lit(n_shards))


def _group_by_shard(keys: DataFrame, n_shards: int) -> GroupedData:
    return keys.withColumn("shard", _shard_id(n_shards)).groupBy("shard")


def _build_filters(repeated: DataFrame, n_shards: int) -> DataFrame:
    def build_filter(shard: tuple, keys: pa.Table) -> pa.Table:
        buckets = CuckooFilter.holding(keys["key_low"].to_numpy()).to_bytes()
        return pa.table({"shard": list(shard), "buckets": [buckets]})

    return _group_by_shard(repeated.select(LINE_KEY_COLUMNS), n_shards).applyInArrow(
        build_filter, _FILTER_SCHEMA
    )


def _load_filter(filter_table: pa.Table) -> CuckooFilter:
    """Deserialize a shard's filter. A shard with no row has never had a key, so its filter is empty."""
    if not len(filter_table):
        return CuckooFilter.holding(np.zeros(0, np.int64))
    return CuckooFilter.from_bytes(filter_table["buckets"][0].as_py())


def _might_contain(filters: Broadcast, n_shards: int, keys: np.ndarray) -> np.ndarray:
    shard_ids = keys[:, 0] % n_shards
    is_candidate = np.zeros(len(keys), bool)
    order = np.argsort(shard_ids)
    unique_shards, starts = np.unique(shard_ids[order], return_index=True)
    for shard, key_indices in zip(unique_shards.tolist(), np.split(order, starts[1:])):
        if shard in filters.value:
            is_candidate[key_indices] = filters.value[shard].contains(
                keys[key_indices, 1]
            )
    return is_candidate


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given zero-based line numbers from ``text``, in time linear in its length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    # Wrap in a single-element array so the text is split once rather than once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
