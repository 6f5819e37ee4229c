"""Near-duplicate clustering with SimHash fingerprints (Charikar, 2002) and BK-tree search.

Two fingerprints within the Hamming radius differ in at most ``radius`` bit blocks (Manku et al.,
2007). Each fingerprint is therefore assigned to one cell (hash bucket) per combination of matching
blocks. Each cell is indexed as a BK-tree, and a fingerprint probes only the trees of its own cells.
The search has no false negatives.

Cells are packed into shards of bounded size, and oversized cells are split into several trees. The
trees are joined to the probes with a broadcast join if small enough, or a shuffle join otherwise.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.execution import broadcast_if_small, prepare_skew_join_lookup, pin
from roomcast.llm.bk_tree import HASH_BITS, BkForest
from roomcast.llm.components import connected_components, union_components
from roomcast.llm.decisions import drop_rows_by_key
from roomcast.llm.frames import (
    Columns,
    with_text_metrics,
    configure_session,
    row_key,
    task_count,
)

SEED = 42
_HASH_BATCH_SIZE = 2**15
_FOREST_SCHEMA = ", ".join(f"{name} ARRAY<BIGINT>" for name in BkForest._fields)


@dataclass(frozen=True)
class SimHashConfig:
    """Matching criteria and search partitioning. Partitioning does not affect which texts match.

    Increasing ``agreeing_blocks`` produces more, smaller cells. A value of 2 gives ten 26-bit cells
    per fingerprint, suitable for billions of distinct texts; 3 gives twenty 32-bit cells.
    """

    shingle_words: int = 3
    radius: int = 3
    agreeing_blocks: int = 2
    tree_size: int = 2**14

    def __post_init__(self):
        if not 0 <= self.radius < self.radius + self.agreeing_blocks <= HASH_BITS:
            raise ValueError("the radius and the agreeing blocks must fit into 64 bits")

    def cells(self, fingerprint: Column) -> Column:
        """Return a fingerprint's cell keys. Fingerprints within the radius share at least one."""
        n_blocks = self.radius + self.agreeing_blocks
        blocks = [
            sum(1 << bit for bit in range(i, HASH_BITS, n_blocks))
            for i in range(n_blocks)
        ]
        masks = np.array(
            [*map(sum, combinations(blocks, self.agreeing_blocks))], np.uint64
        )
        literals = (
            F.lit(mask).cast("bigint") for mask in masks.view(np.int64).tolist()
        )
        return F.array(
            *(F.xxhash64(mask, fingerprint.bitwiseAND(mask)) for mask in literals)
        )


def fingerprint_texts(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the bitwise majority vote of each text's shingle hashes.

    Words are split on ASCII whitespace, only A-Z is lowercased, and every occurrence of a shingle
    counts. A text shorter than a shingle is treated as one shingle. Null or blank texts get a zero
    fingerprint, and tied bits resolve to zero. All rows are preserved, and any existing
    ``fingerprint`` column is replaced.
    """

    def fingerprint_batch(texts: list[bytes]) -> Columns:
        return {
            "fingerprint": [_compute_fingerprint(text, shingle_words) for text in texts]
        }

    return with_text_metrics(docs, "fingerprint BIGINT", fingerprint_batch)


def cluster_by_simhash(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's lowest id).

    Texts are never truncated. Blank texts have a zero fingerprint and are matched like any other.
    Each row is treated as a document even if its id is duplicated, and non-null ids take precedence
    over null ids as the ``component_id``. Extra columns are ignored. Empty input returns no rows.
    """
    fingerprinted = fingerprint_texts(
        docs.select("doc_id", "text"), config.shingle_words
    )
    return cluster_fingerprints(fingerprinted.drop("text"), config)


def drop_simhash_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the rows with the lowest id in each cluster, preserving all columns.

    Clusters are the same as in ``cluster_by_simhash``, so null and blank texts are duplicates of
    each other. All rows tied for the lowest id are kept. Empty input returns no rows.
    """
    fingerprinted = fingerprint_texts(
        docs.select("doc_id", row_key(), "text"), config.shingle_words
    )
    clusters = cluster_fingerprints(fingerprinted.drop("text"), config)
    duplicates = clusters.filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    return drop_rows_by_key(
        docs, pin(duplicates.select("row_key").distinct()), row_key()
    )


def cluster_fingerprints(
    df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add or replace ``component_id`` on a DataFrame with ``doc_id`` and ``fingerprint`` columns.

    This allows stored results to be clustered with new documents without rereading their texts.
    Rows with a null fingerprint are dropped.
    """
    df = pin(df.drop("component_id")).filter(F.isnotnull("fingerprint"))
    # Collapse all rows with the same fingerprint into a single graph node.
    nodes = pin(df.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected_components(pin(find_spanning_edges(nodes, config))).toDF(
        "fingerprint", "root"
    )
    clusters = nodes.join(roots, "fingerprint", "left")
    clusters = clusters.withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = prepare_skew_join_lookup(
        clusters.groupBy("root").agg(F.min("first").alias("component_id")), "root"
    )
    by_fingerprint = clusters.join(component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return df.join(by_fingerprint, "fingerprint").select(*df.columns, "component_id")


def find_spanning_edges(
    nodes: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges between distinct fingerprints that preserve the match graph's connectivity.

    Each search task emits at most one edge per fingerprint, regardless of graph density. Edges
    found in multiple cells are deduplicated.
    """

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, probes, *forest_arrays in _iter_array_rows(batches):
            forest = BkForest(*forest_arrays)
            all_fingerprints = np.append(forest.fingerprints, probes)
            values, vertex_ids = np.unique(all_fingerprints, return_inverse=True)
            node_vertices, probe_vertices = np.split(vertex_ids, [len(forest.cells)])
            roots = np.arange(len(values))
            for probe_idx, node_idx, distances in forest.visits(
                cells, probes, config.radius
            ):
                is_match = distances <= config.radius
                union_components(
                    roots,
                    probe_vertices[probe_idx[is_match]],
                    node_vertices[node_idx[is_match]],
                )
            is_non_root = roots != np.arange(len(values))
            yield pa.record_batch(
                {"a": values[is_non_root], "b": values[roots[is_non_root]]}
            )

    trees = pin(build_sharded_trees(nodes, config))
    # Within a shard, each part's fingerprints probe the trees of that part and all earlier parts.
    target_part = F.explode(F.sequence(F.lit(0), "part")).alias("part")
    probe_cols = F.col("cells").alias("probe_cells"), F.col("fingerprints").alias(
        "probes"
    )
    probes = trees.select("shard", target_part, *probe_cols).repartition(
        task_count(nodes), "shard", "part"
    )
    joined = probes.join(broadcast_if_small(trees), ["shard", "part"])
    return (
        joined.drop("shard", "part")
        .mapInArrow(search_trees, "a BIGINT, b BIGINT")
        .distinct()
    )


def build_sharded_trees(
    nodes: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``shard``, ``part`` and ``BkForest`` arrays for cells with multiple fingerprints."""
    configure_session(nodes.sparkSession)
    cell = F.explode(config.cells(F.col("fingerprint"))).alias("cell")
    entries = nodes.select("fingerprint", cell)
    cell_sizes = pin(entries.groupBy("cell").count().filter("count > 1"))
    (n_entries,) = cell_sizes.agg(F.sum("count")).first()
    n_shards = max(
        math.ceil((n_entries or 0) / config.tree_size), 4 * task_count(nodes)
    )

    n_parts = F.ceil(F.col("count") / config.tree_size)
    shard = F.when(n_parts > 1, F.col("cell")).otherwise(
        F.pmod("cell", F.lit(n_shards))
    )
    part = F.pmod(F.xxhash64("fingerprint"), n_parts)
    members = F.collect_list(F.struct("cell", "fingerprint")).alias("members")
    shards = entries.join(cell_sizes, "cell").groupBy(
        shard.alias("shard"), part.alias("part")
    )

    @F.arrow_udf(_FOREST_SCHEMA)
    def build_forest(cells: pa.Array, fingerprints: pa.Array) -> pa.Array:
        rows = _iter_array_rows(
            [pa.record_batch([cells, fingerprints], ["cells", "fingerprints"])]
        )
        forest_type = pa.struct(dict.fromkeys(BkForest._fields, pa.list_(pa.int64())))
        return pa.array([BkForest.build(*row)._asdict() for row in rows], forest_type)

    forest = build_forest("members.cell", "members.fingerprint").alias("forest")
    return (
        shards.agg(members)
        .select("shard", "part", forest)
        .select("shard", "part", "forest.*")
    )


def _iter_array_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield [array.values.to_numpy() for array in row]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(HASH_BITS, np.int64)
    n_hashes = 0
    while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, HASH_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_hashes += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_hashes).tobytes(), signed=True)
