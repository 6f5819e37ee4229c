"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is partitioned by document, as in search engines. Each segment covers a few megabytes of
whole texts, assigns their words sequential positions, and stores the positions of each term. This
keeps posting lists short even for the most frequent terms, lets the index be built without a
shuffle, and makes each segment independently searchable.

A search shuffles only the postings of its query terms. For each phrase, it takes the posting list
of the rarest term in the segment, subtracts that term's offset to get candidate start positions,
and intersects these with the other terms' lists in order of increasing frequency.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from roomcast.execution import pin
from roomcast.llm.arrays import RaggedArray, ranges, slice_by_budget
from roomcast.llm.frames import (
    Columns,
    as_list,
    map_text_partitions,
    configure_session,
    row_key,
    text_bytes,
)
from roomcast.llm.words import ALPHANUMERIC, split_lowercase_words

SEGMENT_BYTES = 2**23
QUERY_BLOCK_BYTES = 2**23
_WINDOW_BATCH_SIZE = 500_000

# A segment is stored as one row per term and one row per document.
_POSTING_SCHEMA = "term BINARY, positions BINARY"
_DOCUMENT_SCHEMA = "doc_id BIGINT, row_key STRING, first_word BIGINT, n_words BIGINT"
_INDEX_SCHEMA = f"segment BIGINT, {_POSTING_SCHEMA}, {_DOCUMENT_SCHEMA}"


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index stored as Parquet.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
    Every row is indexed, including those with null or duplicate ids, which ``segment`` and
    ``first_word`` distinguish. A null text has no words. Ids are integers, and extra columns are
    ignored.
    """

    postings: DataFrame
    documents: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PhraseIndex:
        """Index every word of every text and write the index to a new folder."""
        passthrough_cols = F.col("doc_id").cast("bigint"), row_key()
        index_df = map_text_partitions(
            docs, passthrough_cols, _INDEX_SCHEMA, _build_segments, segment_bytes
        )
        options = {"compression": "zstd", "parquet.enable.dictionary": "false"}
        index_df.write.options(**options).parquet(folder)
        return cls.load(docs.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PhraseIndex:
        postings = (
            configure_session(spark)
            .read.schema(f"segment BIGINT, {_POSTING_SCHEMA}")
            .parquet(folder)
        )
        documents = spark.read.schema(f"segment BIGINT, {_DOCUMENT_SCHEMA}").parquet(
            folder
        )
        return cls(
            postings.filter("term IS NOT NULL"), documents.filter("row_key IS NOT NULL")
        )

    def search(self, items: DataFrame, window: int, slop: int = 0) -> DataFrame:
        """Find all occurrences of any ``window`` consecutive words from each item's ``text``.

        A shorter item is searched as one phrase, and a null or wordless item matches nothing. With
        ``slop``, the words must stay in order but may be separated by up to that many other words
        in total. The result has the columns of ``documents``, ``item_id``, and the zero-based word
        span from ``start`` (inclusive) to ``end`` (exclusive). Overlapping matches for an item are
        merged into one span.

        Items are split by total size into blocks small enough to broadcast. With multiple blocks,
        each result is materialized before the next block is collected, so only one is in memory.
        """
        items = items.select("item_id", text_bytes()).distinct()
        (estimated_bytes,) = items.agg(F.sum(F.length("text") + 64)).first()
        n_blocks = max(1, math.ceil((estimated_bytes or 0) / QUERY_BLOCK_BYTES))
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        blocks = (items.filter(block_id == i).toArrow() for i in range(n_blocks))
        spans = (self._search(block, window, slop) for block in blocks)
        if n_blocks == 1:
            return next(spans)
        return reduce(lambda acc, df: acc.union(df), map(pin, spans))

    def _search(self, items: pa.Table, window: int, slop: int) -> DataFrame:
        spark = self.postings.sparkSession
        phrases = _PhraseBatch.of(items, window)
        broadcast_phrases = spark.sparkContext.broadcast(phrases)

        def search_segment(postings: pa.Table, documents: pa.Table) -> pa.Table:
            documents = documents.sort_by("first_word")
            batch = broadcast_phrases.value
            first_words = documents["first_word"].to_numpy()
            item_idx, start, end = _Segment(postings, batch.terms, first_words).find(
                batch, slop
            )
            doc_idx = np.searchsorted(first_words, start, "right") - 1
            matches = documents.take(doc_idx).append_column(
                "item_id", batch.item_ids.take(item_idx)
            )
            matches = matches.append_column(
                "start", pa.array(start - first_words[doc_idx])
            )
            return matches.append_column("end", pa.array(end - first_words[doc_idx]))

        terms = spark.createDataFrame(pa.table({"term": phrases.terms}))
        postings = self.postings.join(F.broadcast(terms), "term", "left_semi")
        segments = postings.groupBy("segment").cogroup(
            self.documents.groupBy("segment")
        )
        id_type = from_arrow_type(phrases.item_ids.type).simpleString()
        schema = f"{self.documents.schema.toDDL()}, item_id {id_type}, start BIGINT, end BIGINT"
        return segments.applyInArrow(search_segment, schema)


class _PhraseBatch(NamedTuple):
    """Sliding windows over a block of items, each with its start in ``words``, length and item."""

    terms: pa.BinaryArray
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _PhraseBatch:
        ids, terms = split_lowercase_words(as_list(items["text"]), ALPHANUMERIC)
        starts = ranges(
            ids.offsets[:-1], np.maximum(ids.lengths - window + 1, ids.lengths > 0)
        )
        lengths = np.minimum(ids.lengths, window)[starts.rows]
        item_ids = items["item_id"].combine_chunks()
        return cls(terms, ids.values, starts.values, lengths, starts.rows, item_ids)


class _Segment:
    """A segment's postings for the query terms, as a sorted array of packed (term, position)."""

    def __init__(
        self, postings: pa.Table, terms: pa.BinaryArray, first_words: np.ndarray
    ):
        deltas = RaggedArray.from_bytes(as_list(postings["positions"]), np.dtype("<u4"))
        prefix_sums = np.cumsum(deltas.values, dtype=np.int64)
        positions = prefix_sums - np.append(0, prefix_sums)[deltas.offsets[deltas.rows]]
        term_ids = pc.index_in(postings["term"], terms).to_numpy().astype(np.int64)
        self._sizes = np.bincount(term_ids, deltas.lengths, len(terms)).astype(np.int64)
        self._keys = np.sort(
            np.r_[-(2**62), term_ids[deltas.rows] << 40 | positions, 2**62]
        )
        self._first_words = first_words

    def find(self, phrases: _PhraseBatch, slop: int) -> np.ndarray:
        """Return the merged matches as an array with three rows: item index, start and end."""
        missing_counts = np.append(0, np.cumsum(self._sizes[phrases.words] == 0))
        has_all_terms = (
            missing_counts[phrases.starts + phrases.lengths]
            == missing_counts[phrases.starts]
        )
        matches = [np.zeros((3, 0), np.int64)]
        for length in np.unique(phrases.lengths[has_all_terms]):
            candidates = np.flatnonzero(has_all_terms & (phrases.lengths == length))
            terms = phrases.words[
                phrases.starts[candidates, None] + np.arange(length)
            ].astype(np.int64)
            for batch_slice in slice_by_budget(
                self._sizes[terms].min(axis=1) * (slop + 1), _WINDOW_BATCH_SIZE
            ):
                phrase_idx, start, end = self._match(terms[batch_slice], slop)
                matches.append(
                    _merged(
                        phrases.items[candidates[batch_slice][phrase_idx]], start, end
                    )
                )
        return _merged(*np.hstack(matches))

    def _match(
        self, terms: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase index, start and end of each match. Rows of ``terms`` are phrases."""
        anchor_offsets, *other_offsets = np.argsort(self._sizes[terms], axis=1).T
        anchors = terms[np.arange(len(terms)), anchor_offsets]
        key_indices = ranges(
            np.searchsorted(self._keys, anchors << 40), self._sizes[anchors]
        )
        phrase_idx = key_indices.rows
        start = (
            self._keys[key_indices.values]
            - (anchors << 40)[phrase_idx]
            - anchor_offsets[phrase_idx]
        )
        for offsets in other_offsets:
            expected = start + offsets[phrase_idx]
            within_slop = (
                self._next(terms[phrase_idx, offsets[phrase_idx]], expected - slop)
                <= expected + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]

        end = start + terms.shape[1]
        if slop:
            # Each term is near its expected position. Check term order from every possible start.
            candidate_starts = ranges(start - slop, np.full(len(start), slop + 1))
            phrase_idx = phrase_idx[candidate_starts.rows]
            start = candidate_starts.values
            is_start = self._next(terms[phrase_idx, 0], start) == start
            phrase_idx, start, end = (
                phrase_idx[is_start],
                start[is_start],
                start[is_start],
            )
            for term in terms.T:
                end = np.minimum(self._next(term[phrase_idx], end), 2**39) + 1
        doc_idx = np.searchsorted(self._first_words, [start, end - 1], "right")
        is_valid = (end - start <= terms.shape[1] + slop) & (doc_idx[0] == doc_idx[1])
        return phrase_idx[is_valid], start[is_valid], end[is_valid]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position.

        If there is none, return a position past the end of the segment.
        """
        return self._keys[np.searchsorted(self._keys, (terms << 40) + positions)] - (
            terms << 40
        )


def _build_segments(
    runs: Iterator[tuple[list[bytes], pa.RecordBatch]],
) -> Iterator[Columns]:
    """Yield posting and document rows for each segment, with delta-encoded positions.

    One position is skipped after each text so that every text has a unique start position.
    """
    for batch_idx, (texts, rows) in enumerate(runs):
        segment = TaskContext.get().partitionId() << 32 | batch_idx
        ids, terms = split_lowercase_words(texts, ALPHANUMERIC)
        positions = np.arange(len(ids.values)) + ids.rows
        positions = np.sort(ids.values.astype(np.int64) << 32 | positions).astype("<u4")
        deltas = RaggedArray.from_lengths(
            positions - np.roll(positions, 1), np.bincount(ids.values)
        )
        deltas.values[deltas.offsets[:-1]] = positions[deltas.offsets[:-1]]
        yield _to_index_rows(segment, term=terms, positions=deltas.to_binary())
        yield _to_index_rows(
            segment,
            doc_id=rows["doc_id"],
            row_key=rows["row_key"],
            first_word=ids.offsets[:-1] + np.arange(len(ids)),
            n_words=ids.lengths,
        )


def _to_index_rows(segment: int, **columns: pa.Array | np.ndarray) -> Columns:
    n_rows = max(map(len, columns.values()))
    return defaultdict(
        lambda: pa.nulls(n_rows), segment=np.full(n_rows, segment), **columns
    )


def _merged(item_idx: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Merge the overlapping spans of each item."""
    order = np.lexsort((start, item_idx))
    item_idx = item_idx[order]
    start = start[order]
    end = end[order]
    running_max_end = np.maximum.accumulate(item_idx << 40 | end)
    group_starts = np.flatnonzero(
        (item_idx << 40 | start) >= np.append(0, running_max_end)[:-1]
    )
    return np.array(
        [
            item_idx[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ],
        np.int64,
    )
