"""Mine hard negatives for contrastive training: rows of other labels scoring just below a positive.

All rows are indexed in shards of bounded size, with one ``Gnat`` per shard. Rows are hash
partitioned by id, so neither a frequent label nor a heavily duplicated vector causes skew. Queries
are broadcast in blocks to avoid shuffling the index. All results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomcast.execution import pin, create_literal_df
from roomcast.llm.frames import broadcast_bytes, configure_session
from roomcast.llm.gnat import MAX_SCORE, Gnat, RangeQueries
from roomcast.operators.ordered import top_n_per_key
from roomcast.session import create_scratch_folder

SHARD_BYTES = 16 * 2**20
_QUERY_BATCH_SIZE = 2048
_QUERY_COLUMNS = "vec_id", "label", "same_label", "low", "high"
# Guards against double overflow when squaring components. Finite float32 values never exceed it.
_MAX_COMPONENT = 1e100


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id``, ``label`` and a ``vector`` with components ``floor(scale * x)``.

    Rows with a null id, label or ``embedding``, or with a null or non-finite component, are
    dropped. Rows are deduplicated by id, keeping the greatest label and vector.
    """
    values = F.col("embedding").cast("array<double>")
    valid_df = embeddings.filter(F.forall(values, lambda x: F.abs(x) <= _MAX_COMPONENT))

    def safe_floor(x: Column) -> Column:
        return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)

    vector = F.transform(values, lambda x: safe_floor(x * scale)).alias("vector")
    row = F.struct(F.col("label").cast("bigint").alias("label"), vector)
    grouped_by_id = valid_df.dropna(subset=["vec_id", "label"]).groupBy(
        F.col("vec_id").cast("bigint")
    )
    return grouped_by_id.agg(F.max(row)).toDF("vec_id", "row").select("vec_id", "row.*")


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index: the serialized ``trees`` and the maximum vector ``dimension``."""

    trees: DataFrame
    dimension: int

    @classmethod
    def build(
        cls, vectors_df: DataFrame, shard_bytes: int = SHARD_BYTES
    ) -> VectorIndex:
        """Index the output of ``quantize``. Shorter vectors are zero-padded."""
        spark = configure_session(vectors_df.sparkSession)
        n_rows, dimension = vectors_df.agg(
            F.count("*"), F.zeroifnull(F.max(F.size("vector")))
        ).first()
        min_shards = math.ceil(n_rows * _estimate_row_bytes(dimension) / shard_bytes)
        n_shards = max(min_shards, spark.sparkContext.defaultParallelism)

        def build_tree(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            ids = shard["vec_id"].to_numpy()
            labels = shard["label"].to_numpy()
            tree = Gnat.build(ids, labels, _to_matrix(shard["vector"], dimension))
            return pa.table({"tree": [tree.to_bytes()]})

        shard_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
        shards = (
            vectors_df.withColumn("shard", shard_id)
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
        )
        return cls(pin(shards.applyInArrow(build_tree, "tree BINARY")), dimension)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        (dimension,) = configure_session(spark).read.parquet(f"{path}/settings").first()
        return cls(spark.read.parquet(f"{path}/trees"), dimension)

    def save(self, path: str) -> None:
        """Write the index to a new directory. A partially written index cannot be loaded."""
        self.trees.write.parquet(f"{path}/trees")
        settings = create_literal_df(
            self.trees.sparkSession, [(self.dimension,)], "dimension INT"
        )
        settings.write.parquet(f"{path}/settings")

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` other rows as ``found_id``, ``score`` and 1-based ``rank``.

        A query has the columns of an indexed row, the score bounds ``low`` and ``high``, and a
        ``same_label`` flag that selects its own label or all others. Its ``vec_id`` and any extra
        columns form the query key and are returned. Ranking is by descending score, then by id.
        """
        spark = queries.sparkSession
        key_df = queries.drop(*_QUERY_COLUMNS[1:], "vector")
        result_schema = StructType(
            [*key_df.schema, *StructType.fromDDL("found_id BIGINT, score BIGINT")]
        )
        scratch_path = create_scratch_folder(spark, "neighbours")
        queries = pin(queries)
        # Target half the broadcast limit, since hash partitioning gives slightly uneven blocks.
        block_rows = max(
            1, broadcast_bytes(queries) // (2 * _estimate_row_bytes(self.dimension))
        )
        n_blocks = max(1, math.ceil(queries.count() / block_rows))
        for block_id in range(n_blocks):
            block = queries.filter(
                F.pmod(F.xxhash64(*key_df.columns), F.lit(n_blocks)) == block_id
            )
            broadcast_block = spark.sparkContext.broadcast(block.toArrow())
            search_fn = _make_search_fn(
                broadcast_block, key_df.columns, self.dimension, k
            )
            order_by = F.desc("score"), "found_id"
            top_k_df = top_n_per_key(
                self.trees.mapInArrow(search_fn, result_schema),
                key_df.columns,
                order_by,
                k,
            )
            top_k_df.withColumnRenamed("row_no", "rank").write.mode("append").parquet(
                scratch_path
            )
            broadcast_block.destroy()
        return spark.read.schema(result_schema.add("rank", "integer")).parquet(
            scratch_path
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    min_percent: int = 80,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores per triplet.

    A score is the inner product with the anchor after ``quantize``, which also drops invalid rows.
    Scores are exact and clamped to the range of a long. An anchor's positives are the top-scoring
    other rows with its label. A positive's negatives are the top-scoring rows with other labels
    that score between ``min_percent`` and 100 percent of its score, so a positive that scores below
    zero has none. Ties go to the smaller id. ``is_anchor`` may reference ``vec_id`` and ``label``.
    Extra columns are ignored, and empty input gives an empty result.
    """
    vectors_df = pin(quantize(embeddings))
    index = VectorIndex.build(vectors_df, shard_bytes)
    anchors = vectors_df.filter(is_anchor)
    return mine_from_index(index, anchors, n_positives, n_negatives, min_percent)


def mine_from_index(
    index: VectorIndex,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 5,
    min_percent: int = 80,
) -> DataFrame:
    """Mine hard negatives from an existing index; see ``mine_hard_negatives``.

    ``anchors`` may be any output of ``quantize`` and need not be in the index.
    """
    # Indexed vectors are implicitly zero-padded, so truncating the anchors changes no score.
    anchors = anchors.withColumn("vector", F.slice("vector", 1, index.dimension))
    positive_criteria = {
        "same_label": F.lit(True),
        "low": F.lit(-MAX_SCORE),
        "high": F.lit(MAX_SCORE),
    }
    positives = index.search(anchors.withColumns(positive_criteria), n_positives).drop(
        "rank"
    )
    positives = positives.toDF("vec_id", "positive_id", "positive_score")

    score = F.col("positive_score")
    min_score = F.call_function(
        "div", score.cast("decimal(20, 0)") * min_percent + 99, F.lit(100)
    )
    negative_criteria = {"same_label": F.lit(False), "low": min_score, "high": score}
    negative_queries = (
        positives.filter(score >= 0)
        .withColumns(negative_criteria)
        .join(anchors, "vec_id")
    )
    return index.search(negative_queries, n_negatives).select(
        F.col("vec_id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _make_search_fn(
    broadcast_block: Broadcast, key_columns: list[str], dimension: int, k: int
) -> Callable:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for serialized_tree in (value for batch in batches for value in batch["tree"]):
            tree = Gnat.from_bytes(serialized_tree.as_py())
            for query_batch in broadcast_block.value.combine_chunks().to_batches(
                _QUERY_BATCH_SIZE
            ):
                fields = (
                    query_batch[name].to_numpy(zero_copy_only=False)
                    for name in _QUERY_COLUMNS
                )
                queries = RangeQueries(
                    *fields, _to_matrix(query_batch["vector"], dimension)
                )
                query_idx, ids, scores = tree.best(queries, k)
                key_arrays = query_batch.select(key_columns).take(query_idx).columns
                yield pa.record_batch(
                    [*key_arrays, ids, scores], [*key_columns, "found_id", "score"]
                )

    return search_partition


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimension))
    has_value = np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _estimate_row_bytes(dimension: int) -> int:
    return 8 * (dimension + 8)
