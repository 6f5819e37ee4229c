import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomcast.execution import BROADCAST_BYTES_CONF
from roomcast.llm.gnat import MAX_SCORE, Gnat, RangeQueries
from roomcast.llm.hard_negatives import (
    VectorIndex,
    mine_from_index,
    mine_hard_negatives,
    quantize,
)
from tests.llm.corpus import to_multiset


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id BIGINT, label INT, embedding ARRAY<DOUBLE>"
    )
    conflicting_columns = (
        "vector",
        "score",
        "rank",
        "row",
        "low",
        "high",
        "shard",
        "positive_id",
    )
    return df.withColumns(dict.fromkeys(conflicting_columns, F.lit("theirs")))


def reference_triples(rows, anchor_stride):
    valid_rows = sorted(
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    )
    by_id = {row[0]: row for row in valid_rows}
    triples = Counter()
    for anchor, anchor_label, anchor_vector in (
        row for row in by_id.values() if row[0] % anchor_stride == 0
    ):
        dot_products = (
            (sum(map(math.prod, zip(anchor_vector, row[2]))), *row[:2])
            for row in by_id.values()
        )
        candidates = sorted(
            (-max(-MAX_SCORE, min(score, MAX_SCORE)), vec_id, label == anchor_label)
            for score, vec_id, label in dot_products
            if vec_id != anchor
        )
        for positive_score, positive, _ in [
            candidate for candidate in candidates if candidate[2]
        ][:5]:
            negatives = [
                row
                for row in candidates
                if not row[2]
                and 100 * positive_score <= 100 * row[0] <= 80 * positive_score
            ]
            for rank, (score, negative, _) in enumerate(negatives[:5], 1):
                triples[anchor, positive, rank, negative, -positive_score, -score] += 1
    return triples


def make_clustered_vectors(n_rows, dimension, seed=1):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, dimension))
    return centroids[rng.integers(0, 12, n_rows)] + 0.2 * rng.normal(
        size=(n_rows, dimension)
    )


def test_triples_match_brute_force_across_shards_blocks_and_duplicates(spark, setting):
    setting(BROADCAST_BYTES_CONF, "15000")
    vectors = make_clustered_vectors(3000, 6)
    vectors[::3] = vectors[0]
    rows = [(i - 500, i % 4, vector.tolist()) for i, vector in enumerate(vectors)]
    triples_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), F.col("vec_id") % 100 == 0
    )
    assert (
        to_multiset(triples_df, "*") == reference_triples(rows, 100)
        and triples_df.count() == 30 * 25
    )


def test_skips_invalid_rows_and_handles_edge_case_vectors(spark):
    rows = [
        *[(0, 1, [1.0, 1.0])] * 2,
        (1, 1, [5 / 256, 0.0]),
        (2, 2, [4 / 256, 0.0]),
        (3, 2, [5 / 256]),
        (4, 2, [6 / 256, -1e-9, 0.0]),
        (4, 0, [9.0, 9.0]),
        (5, 1, [-1.0, 0.0]),
        (6, 1, []),
        (7, 3, [0.0, 0.0]),
        (8, 1, [1e30, 1.0]),
        (9, 2, [2.0**45 + 1 / 256, 1 / 256]),
        (10, 2, [3e38, 0.0]),
        (11, None, [1.0, 1.0]),
        (12, 2, None),
        (None, 2, [1.0, 1.0]),
        *(
            (13 + i, 2, [0.0, x])
            for i, x in enumerate([None, math.nan, math.inf, -math.inf])
        ),
    ]
    triples = to_multiset(
        mine_hard_negatives(make_embeddings_df(spark, rows), F.lit(True)), "*"
    )
    assert triples == reference_triples(rows, 1)
    assert [row[3] for row in sorted(triples) if row[:2] == (0, 1)] == [3, 4, 2]
    assert (0, 8, 1, 10, MAX_SCORE, MAX_SCORE) in triples


def test_saved_index_supports_unindexed_anchor_of_higher_dimension(spark, tmp_path):
    rows = [
        (i, i % 3, vector.tolist())
        for i, vector in enumerate(make_clustered_vectors(300, 4), 1)
    ]
    anchor = (0, 1, [*rows[0][2], 9.0])
    VectorIndex.build(quantize(make_embeddings_df(spark, rows))).save(str(tmp_path))
    index = VectorIndex.load(spark, str(tmp_path))
    triples = to_multiset(
        mine_from_index(index, quantize(make_embeddings_df(spark, [anchor]))), "*"
    )
    assert triples and triples == reference_triples([anchor, *rows], 1000)


def test_empty_input_returns_no_triples(spark):
    assert (
        mine_hard_negatives(make_embeddings_df(spark, []), F.lit(True)).collect() == []
    )


@pytest.mark.parametrize("side", ["near", "far"])
def test_range_queries_prune_most_leaves_without_false_negatives(side):
    vectors = np.floor(256 * make_clustered_vectors(4000, 4))
    ids = np.arange(len(vectors))
    tree = Gnat.from_bytes(Gnat.build(ids, ids, vectors, leaf_rows=16).to_bytes())
    scores = (vectors[:50] @ tree.vectors.T).astype(np.int64)
    percentiles = [97, 99] if side == "near" else [1, 3]
    low, high = np.percentile(scores, percentiles, axis=1, method="nearest")
    queries = RangeQueries(
        ids[:50], ids[:50], np.zeros(50, bool), low, high, vectors[:50]
    )
    is_scanned = np.zeros(scores.shape, bool)
    for query_indices, rows in tree.leaves(queries):
        is_scanned[query_indices, rows] = True
    assert is_scanned[(scores >= low[:, None]) & (scores <= high[:, None])].all()
    assert is_scanned.mean() < 1 / 3
