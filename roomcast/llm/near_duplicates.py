"""Near-duplicate clustering with bottom-k MinHash sketches.

A document's sketch is the ``k`` smallest values of one hash function over its word shingles.
Candidate pairs come from an inverted index on these values. The bottom ``k`` of the union of two
sketches is a uniform sample of the union of the sets, and the fraction present in both estimates
their Jaccard similarity. Pairs that this estimate cannot rule out are verified on their full
shingle sets.

Posting lists are never expanded into all pairs. In each round, a few pivots per list are compared
with the members of other clusters and then removed from the list. A list is resolved once its
members form one cluster or provably cannot match, and rounds continue until all lists are resolved.
A group of near duplicates therefore costs about one comparison per member, and no candidates are
truncated.

Lists still unresolved after the first round hold texts that are similar but may fall just below the
threshold. For these, the sketch is replaced by the full hash set and comparisons are batched into
tiles, with each set sent once per tile. Only pairs that would merge two clusters are then verified
on their texts.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.execution import prepare_skew_join_lookup, pin
from roomcast.llm.arrays import (
    RaggedArray,
    encode_composite_keys,
    ranges,
    slice_by_budget,
    sorted_unique,
)
from roomcast.llm.components import connected_components, union_components
from roomcast.llm.decisions import drop_rows_by_key, join_decisions
from roomcast.llm.frames import (
    SLICE_BYTES,
    Columns,
    as_list,
    with_text_metrics,
    row_key,
    task_count,
    text_bytes,
    make_temp_column_name,
)
from roomcast.llm.words import TokenizedBatch, split_lowercase_words
from roomcast.operators.ordered import max_row_per_key

# Pivots per posting list in the second round and in later rounds. The first round uses one.
FEW_PIVOTS = 100
MANY_PIVOTS = 1000
# Target number of hash values on each side of a tile, and of candidate pairs per tile.
TILE_VALUES = 500_000
TILE_PAIRS = 250_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and sketch settings for near-duplicate detection.

    ``miss_chance`` bounds the false-negative probability for a pair at the threshold. That
    probability drops steeply for more similar pairs, and is zero when the union of both sets fits
    in a sketch.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.min_shared_values < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and the sketch large enough for it"
            )

    @property
    def min_shared_values(self) -> int:
        """Minimum overlap of a matching pair within a full union sketch.

        The bound fails with probability at most ``miss_chance``.
        """
        k, p = self.sketch_size, float(self.threshold)
        binomial_cdf = accumulate(
            math.comb(k, i) * p**i * (1 - p) ** (k - i) for i in range(k)
        )
        return sum(probability <= self.miss_chance for probability in binomial_cdf)

    def reaches(self, shared: Column, union_size: Column) -> Column:
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return shared * ratio.denominator >= union_size * ratio.numerator

    def may_reach(self, shared: Column, sample_size: Column) -> Column:
        """Return whether ``shared`` of ``sample_size`` sketch values could indicate a match."""
        return (shared >= self.min_shared_values) | self.reaches(shared, sample_size)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle, and a null or wordless text matches nothing. ``component_id`` is the smallest id
    in the connected component, and ``kept`` is true when it equals the row's id. Each row is a
    separate document, even if its id is duplicated. Null ids sort last. Extra columns are ignored,
    and empty input returns no rows.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return _assign_clusters(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per cluster, keeping the smallest id and all columns.

    Null and wordless texts belong to no cluster and are all kept. Empty input returns no rows.
    """
    clustered = _assign_clusters(docs, similarity).filter("n_shingles > 0")
    key_counts = clustered.groupBy("row_key", "first_key").count()
    is_representative = F.col("row_key") == F.col("first_key")
    duplicate_keys = pin(key_counts.filter(~is_representative | (F.col("count") > 1)))

    key_col = make_temp_column_name(docs)
    exact_duplicates = join_decisions(
        docs, duplicate_keys.filter(is_representative), row_key(), "left_semi"
    )
    deduplicated = exact_duplicates.withColumn(key_col, row_key()).dropDuplicates(
        [key_col]
    )
    return drop_rows_by_key(docs, duplicate_keys.select("row_key"), row_key()).union(
        deduplicated.drop(key_col)
    )


def sketch_texts(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, the sorted ``sketch``, and a 128-bit ``fingerprint`` of the full set."""

    def compute_sketches(texts: list[bytes]) -> Columns:
        hash_sets = [
            sorted_unique(hashes)
            for hashes in _hash_shingles(texts, similarity.shingle_words)
        ]
        return {
            "n_shingles": [len(hashes) for hashes in hash_sets],
            "sketch": [hashes[: similarity.sketch_size] for hashes in hash_sets],
            "fingerprint": [xxhash.xxh3_128_digest(hashes) for hashes in hash_sets],
        }

    schema = "n_shingles BIGINT, sketch ARRAY<BIGINT>, fingerprint BINARY"
    return with_text_metrics(docs, schema, compute_sketches)


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row with the id and row key of its cluster's representative."""
    keyed_texts = docs.select("doc_id", row_key(), text_bytes())
    sketches = sketch_texts(keyed_texts, similarity).drop("text")
    rows = pin(sketches.withColumn("node", F.monotonically_increasing_id()))

    # Collapse all rows with the same shingle set into a single node.
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_null"), "doc_id", "row_key", "node"
    )
    nodes = (
        rows.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min(sort_key).alias("first"))
    )
    nodes = pin(nodes.withColumn("node", F.col("first.node")))
    candidates = pin(
        _semi_join_nodes(
            rows, pin(_find_candidates(_semi_join_nodes(rows, nodes), similarity))
        ).drop("fingerprint")
    )

    clusters = _with_roots(nodes, _find_components(candidates, keyed_texts, similarity))
    representatives = prepare_skew_join_lookup(
        clusters.groupBy("root").agg(F.min("first").alias("first")), "root"
    )
    by_fingerprint = clusters.select("fingerprint", "root").join(
        representatives, "root"
    )
    return rows.join(by_fingerprint, "fingerprint", "left").select(
        "doc_id",
        "row_key",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.col("first.row_key").alias("first_key"),
    )


def _find_components(
    candidates: DataFrame, keyed_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``root`` for every node connected to a smaller node."""
    candidate_keys = candidates.select("row_key", "node")
    texts = join_decisions(keyed_texts, candidate_keys, F.col("row_key"), "inner")
    texts = pin(texts.select("node", "text").dropDuplicates(["node"]))

    def prune_postings(
        postings: DataFrame, pivots: DataFrame, roots: DataFrame
    ) -> DataFrame:
        remaining = postings.join(pivots, ["value", "node"], "left_anti").drop("root")
        return pin(
            _filter_unresolved_postings(_with_roots(remaining, roots), similarity)
        )

    postings = pin(_build_sketch_postings(candidates, similarity))
    pivots = pin(_select_pivots(postings, 1))
    likely_pairs = _filter_by_sketch_similarity(
        _generate_candidate_pairs(pivots, postings, similarity), candidates, similarity
    )
    roots = connected_components(pin(_verify(likely_pairs, texts, similarity)))
    postings = prune_postings(postings, pivots, roots)
    if postings.isEmpty():
        return roots

    # Only nodes in unresolved lists are compared again, so avoid shuffling the other texts.
    texts = pin(_semi_join_nodes(texts, pin(postings.select("node").distinct())))
    hash_sets = pin(_compute_hash_sets(texts, similarity))
    n_pivots = FEW_PIVOTS
    postings = pin(
        _filter_unresolved_postings(
            pin(_with_roots(_build_exact_postings(hash_sets, similarity), roots)),
            similarity,
        )
    )
    while not postings.isEmpty():
        pivots = pin(_select_pivots(postings, n_pivots))
        pairs = pin(
            _assign_tiles(
                _generate_candidate_pairs(pivots, postings, similarity),
                postings,
                n_pivots,
            )
        )
        # Materialize so that one task cannot both compare and verify, holding two Python workers.
        likely_pairs = pin(_verify_pairs_by_tile(pairs, hash_sets, similarity))
        if not likely_pairs.isEmpty():
            roots = connected_components(
                pin(_verify(likely_pairs, texts, similarity)).union(roots)
            )
        postings, n_pivots = prune_postings(postings, pivots, roots), MANY_PIVOTS
    return roots


def _find_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes that share enough sketch values with other nodes to possibly match."""
    postings = nodes.select("node", F.explode("sketch").alias("value"))
    value_counts = postings.groupBy("value").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    singleton_counts = value_counts.filter("n = 1").groupBy("node").count()
    sample_size = F.least("n_shingles", F.lit(similarity.sketch_size))
    is_candidate = similarity.may_reach(
        sample_size - F.zeroifnull("count"), sample_size
    )
    return (
        nodes.join(singleton_counts, "node", "left").filter(is_candidate).select("node")
    )


def _build_sketch_postings(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index only each sketch's rarest values, so that boilerplate alone creates no candidates.

    This is prefix filtering: if two sketches share enough values, the rarest shared value has
    enough more frequent values in both. ``reach`` is an upper bound on the shingles a node can
    share with a candidate found through this posting list.
    """
    sample_size = F.least("n_shingles", F.lit(similarity.sketch_size))
    rare_postings = _build_postings(candidates, "sketch").filter(
        similarity.may_reach(F.col("rarity"), sample_size)
    )
    return rare_postings.withColumns(
        {"reach": F.col("n_shingles"), "root": F.col("node")}
    ).drop("rarity")


def _compute_hash_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batch(batch: list[bytes]) -> Columns:
        hash_sets = [
            sorted_unique(hashes)
            for hashes in _hash_shingles(batch, similarity.shingle_words)
        ]
        return {
            "n_shingles": [len(hashes) for hashes in hash_sets],
            "hashes": hash_sets,
        }

    return with_text_metrics(
        texts, "n_shingles BIGINT, hashes ARRAY<BIGINT>", hash_batch
    ).drop("text")


def _build_exact_postings(
    hash_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build postings from full hash sets, where a value's rarity rank is an exact ``reach`` bound.

    Sketches cannot distinguish near duplicates from documents just below the threshold, such as
    those sharing one long passage. These would need an all-pairs comparison, but the exact bound
    prunes them from the long posting lists.
    """
    postings = _build_postings(hash_sets, "hashes").withColumnRenamed("rarity", "reach")
    return postings.filter(similarity.reaches(F.col("reach"), F.col("n_shingles")))


def _build_postings(nodes: DataFrame, values_col: str) -> DataFrame:
    """Return postings for values that occur in more than one node. ``rarity`` ranks a node's values
    by descending frequency, and ``centrality`` is higher for nodes with widely shared values.
    """
    postings = nodes.select("node", "n_shingles", F.explode(values_col).alias("value"))
    value_counts = prepare_skew_join_lookup(
        postings.groupBy("value").count().filter("count > 1"), "value"
    )
    node_window = Window.partitionBy("node")
    return postings.join(value_counts, "value").select(
        *postings.columns,
        F.row_number()
        .over(node_window.orderBy(F.desc("count"), "value"))
        .alias("rarity"),
        F.sum(F.floor(F.log2("count"))).over(node_window).alias("centrality"),
    )


def _select_pivots(postings: DataFrame, n_pivots: int) -> DataFrame:
    """Select the most central node in each of a posting list's ``n_pivots`` hash buckets.

    If ``n_pivots > 1`` and at most that many nodes lie outside the list's largest cluster, select
    all of those instead, since that resolves the list.
    """
    bucket = F.pmod(F.xxhash64("node"), F.lit(n_pivots))
    members = postings.withColumn("part", bucket)
    if n_pivots > 1:
        agg_exprs = F.max(F.struct("count", "root")).alias("largest"), F.sum(
            "count"
        ).alias("n")
        list_stats = (
            postings.groupBy("value", "root").count().groupBy("value").agg(*agg_exprs)
        )
        nearly_resolved = list_stats.filter(
            F.col("n") - F.col("largest.count") <= n_pivots
        )
        members = postings.join(
            prepare_skew_join_lookup(nearly_resolved, "value"), "value", "left"
        )
        bucket = (
            F.when(F.isnull("largest"), bucket).otherwise(F.col("node")).alias("part")
        )
        members = members.filter(~F.col("root").eqNullSafe(F.col("largest.root")))
        members = members.select(*postings.columns, bucket)
    return max_row_per_key(members, ["value", "part"], ["centrality", -F.col("node")])


def _generate_candidate_pairs(
    pivots: DataFrame, postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each pivot ``a`` and member ``b`` that may merge clusters, with one shared value."""
    max_overlap = F.least("pivot.reach", "member.reach")
    min_union = F.col("pivot.n_shingles") + F.col("member.n_shingles") - max_overlap
    is_candidate = (F.col("pivot.root") != F.col("member.root")) & similarity.reaches(
        max_overlap, min_union
    )
    joined = (
        pivots.alias("pivot")
        .join(postings.alias("member"), "value")
        .filter(is_candidate)
    )
    return (
        joined.groupBy("pivot.node", "member.node")
        .agg(F.min("value"))
        .toDF("a", "b", "value")
    )


def _filter_by_sketch_similarity(
    candidate_pairs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = (
        candidate_pairs.select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF("a", "b")
        .distinct()
    )
    union_sketch = F.slice(
        F.sort_array(F.array_union("of_a", "of_b")), 1, similarity.sketch_size
    )
    shared_values = F.array_intersect(union_sketch, F.array_intersect("of_a", "of_b"))
    may_match = similarity.may_reach(F.size(shared_values), F.size(union_sketch))
    return (
        _join_pair_attributes(pairs, sketches.select("node", "sketch"))
        .filter(may_match)
        .select("a", "b")
    )


def _assign_tiles(
    candidate_pairs: DataFrame, postings: DataFrame, n_pivots: int
) -> DataFrame:
    """Assign each pair to a ``tile``: one bucket of a list's pivots and one bucket of its members.

    Pivots are bucketed by their own total size, so a member's tile count does not grow with the
    list length. Members are also bucketed by pair count, since short texts would otherwise put too
    many pairs in one tile.
    """
    n_members = F.count("*")
    n_values = F.sum("n_shingles")
    n_list_pivots = F.least(n_members, F.lit(n_pivots))
    a_parts = F.ceil(n_list_pivots * F.avg("n_shingles") / TILE_VALUES)
    parts_for_pairs = n_members * n_list_pivots / a_parts / TILE_PAIRS
    b_parts = F.ceil(F.greatest(n_values / TILE_VALUES, parts_for_pairs))
    bucket_counts = postings.groupBy("value").agg(
        a_parts.alias("a_parts"), b_parts.alias("b_parts")
    )
    tile = F.xxhash64(
        "value", *(F.pmod(F.xxhash64(side), f"{side}_parts") for side in ("a", "b"))
    )
    return candidate_pairs.join(
        prepare_skew_join_lookup(bucket_counts, "value"), "value"
    ).select("a", "b", tile.alias("tile"))


def _verify_pairs_by_tile(
    pairs: DataFrame, hash_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a spanning subset of the pairs whose hash sets meet the threshold.

    Each set is sent once per task, and small tiles share a task.
    """

    def find_spanning_edges(pairs: pa.Table, node_sets: pa.Table) -> pa.Table:
        node_sets = node_sets.sort_by("node")
        nodes = node_sets["node"].to_numpy()
        hashes = node_sets["hashes"].combine_chunks()
        codes = hashes.flatten().dictionary_encode()
        encoded_sets = RaggedArray.from_lengths(
            codes.indices.to_numpy(), hashes.value_lengths().to_numpy()
        )
        pairs = pairs.group_by("a", use_threads=False).aggregate([("b", "list")])
        roots = np.arange(len(nodes))
        in_pivot = np.zeros(len(codes.dictionary), bool)
        edges = [np.zeros((2, 0), np.int64)]
        for pivot, members in zip(np.searchsorted(nodes, pairs["a"]), pairs["b_list"]):
            members = np.searchsorted(nodes, members.values)
            members = members[roots[members] != roots[pivot]]
            pivot_set = encoded_sets.take(np.array([pivot])).values
            member_sets = encoded_sets.take(members)
            in_pivot[pivot_set] = True
            shared = member_sets.sums(in_pivot[member_sets.values])
            in_pivot[pivot_set] = False
            matches = members[
                similarity.reaches(
                    shared, len(pivot_set) + member_sets.lengths - shared
                )
            ]
            matches = matches[np.unique(roots[matches], return_index=True)[1]]
            edges.append(np.array([np.full(len(matches), pivot), matches]))
            union_components(roots, *edges[-1])
        return pa.table(list(nodes[np.hstack(edges)]), ["a", "b"])

    tile_nodes = pairs.select(
        "tile", F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    (n_values,) = (
        tile_nodes.join(hash_sets, "node")
        .agg(F.zeroifnull(F.sum("n_shingles")))
        .first()
    )
    task = F.pmod("tile", F.lit(max(n_values // TILE_VALUES, task_count(pairs)))).alias(
        "task"
    )
    sets_by_task = (
        pin(tile_nodes.select(task, "node").distinct())
        .join(hash_sets, "node")
        .groupBy("task")
    )
    pairs_by_task = pairs.select(task, "a", "b").groupBy("task")
    return pairs_by_task.cogroup(sets_by_task).applyInArrow(
        find_spanning_edges, "a BIGINT, b BIGINT"
    )


def _verify(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify pairs on their exact word shingles, so hash collisions cannot cause false matches."""

    @F.arrow_udf("shared BIGINT, either BIGINT")
    def count_overlap(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pair_bytes = pc.add(
            pc.binary_length(left_texts), pc.binary_length(right_texts)
        ).to_numpy()
        counts = []
        for batch_slice in slice_by_budget(pair_bytes, SLICE_BYTES):
            words = split_lowercase_words(
                as_list(left_texts[batch_slice]) + as_list(right_texts[batch_slice])
            )
            columns, offsets = _shingle_columns(words, similarity.shingle_words)
            shingle_sets = [
                sorted_unique(keys)
                for keys in RaggedArray(encode_composite_keys(*columns), offsets)
            ]
            for left, right in zip(
                shingle_sets, shingle_sets[len(shingle_sets) // 2 :]
            ):
                shared = len(np.intersect1d(left, right, assume_unique=True))
                counts.append((shared, len(left) + len(right) - shared))
        return pa.array(counts, pa.struct({"shared": pa.int64(), "either": pa.int64()}))

    sizes = count_overlap.asNondeterministic()("of_a", "of_b").alias("sizes")
    is_match = similarity.reaches(F.col("sizes.shared"), F.col("sizes.either"))
    return (
        _join_pair_attributes(pairs, texts)
        .select("a", "b", sizes)
        .filter(is_match)
        .select("a", "b")
    )


def _filter_unresolved_postings(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep multi-cluster posting lists, dropping nodes that cannot match even the smallest set."""
    list_stats = postings.groupBy("value").agg(
        (F.min("root") < F.max("root")).alias("is_open"),
        F.min("n_shingles").alias("smallest"),
    )
    members = postings.join(
        prepare_skew_join_lookup(list_stats.filter("is_open"), "value"), "value"
    )
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - F.col("reach"), F.lit(0)
    )
    return members.filter(similarity.reaches(F.col("reach"), min_union)).select(
        postings.columns
    )


def _semi_join_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    return join_decisions(rows, nodes.select("node"), F.col("node"), "left_semi")


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _join_pair_attributes(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``of_a`` and ``of_b`` by joining a two-column lookup of node and attribute."""
    return pairs.join(lookup.toDF("a", "of_a"), "a").join(lookup.toDF("b", "of_b"), "b")


def _shingle_columns(
    words: TokenizedBatch, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return all shingles as ``width`` columns of 1-based word ids, plus each text's offset.

    A text shorter than ``width`` yields one zero-padded shingle.
    """
    ids = words.ids
    starts = ranges(
        ids.offsets[:-1], np.maximum(ids.lengths - width + 1, ids.lengths > 0)
    )
    ends = ids.offsets[1:][starts.rows]
    padded_ids = np.append(ids.values + 1, np.zeros(width, int))
    columns = [
        padded_ids[starts.values + i] * (starts.values + i < ends) for i in range(width)
    ]
    return columns, starts.offsets


def _hash_shingles(texts: list[bytes], width: int) -> RaggedArray:
    words = split_lowercase_words(texts)
    word_hashes = np.array(
        [0, *map(xxhash.xxh3_64_intdigest, words.distinct())], np.uint64
    )
    columns, offsets = _shingle_columns(words, width)
    hashes = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        hashes = (hashes ^ word_hashes[column]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return RaggedArray(hashes.view(np.int64), offsets)
