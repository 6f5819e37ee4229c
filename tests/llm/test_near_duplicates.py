import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from roomcast.llm import near_duplicates
from roomcast.llm.components import connected_components
from roomcast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    to_multiset,
    documents,
    lower,
    prose,
    words,
)


def brute_force(rows, width=5, threshold=Fraction(3, 4)):
    token_lists = [words(lower(text)) for _, text in rows]
    starts = [
        range(max(len(tokens) - width + 1, bool(tokens))) for tokens in token_lists
    ]
    shingle_sets = [
        {tuple(tokens[i : i + width]) for i in offsets}
        for tokens, offsets in zip(token_lists, starts)
    ]
    clusters = [{idx} for idx in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and n_shared >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if idx in merged else cluster
                for idx, cluster in enumerate(clusters)
            ]
    member_ids = [{rows[idx][0] for idx in cluster} - {None} for cluster in clusters]
    min_ids = [min(ids, default=None) for ids in member_ids]
    sizes = map(len, shingle_sets)
    return Counter(
        (i, n, min_id, i == min_id) for (i, _), n, min_id in zip(rows, sizes, min_ids)
    )


def apply_random_edits(text, seed, n_edits):
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(["x", "y"])
    return " ".join(tokens)


def make_near_threshold_rows():
    """Build rows near the similarity threshold: edited copies, shared quotes and a long chain."""
    base = prose("base", 110)
    passage = prose("passage", 90)
    chain = prose("chain", 400).split()
    texts = [apply_random_edits(base, i, 1 + i % 5) for i in range(90)]
    texts += [f"{passage} {prose(i, 5 + i)}" for i in range(50)]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 300, 12)]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f",
        "Two  WORDS",
        "two\nwords",
        "two",
    ]
    return list(zip(random.Random(0).sample(range(800), len(texts)), texts))


def test_clusters_match_brute_force_on_near_threshold_and_edge_case_rows(spark):
    rows = (
        make_near_threshold_rows()
        + make_edge_case_rows()
        + [(None, prose("base", 110))]
    )
    clusters_df = cluster_near_duplicates(documents(spark, rows, clashing=True))
    assert to_multiset(clusters_df, *clusters_df.columns) == brute_force(rows)


def test_rounds_continue_until_all_posting_lists_are_resolved(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FEW_PIVOTS", 2)
    rng = random.Random(1)
    rows = [(i, " ".join(rng.sample("abcdefghijklmn", 7))) for i in range(60)]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(1, Fraction(7, 10))
    )
    assert to_multiset(clusters_df, *clusters_df.columns) == brute_force(
        rows, 1, Fraction(7, 10)
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs verified against their texts in each round."""
    original_verify = near_duplicates._verify
    counts = []

    def spy_verify(pairs, *args):
        counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verify", spy_verify)
    return counts


def test_templated_texts_below_threshold_need_few_comparisons(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_VALUES", 20_000)
    rng = random.Random(3)
    boilerplate = [prose(f"stock {i}", 25) for i in range(16)]
    rows = [(i, " ".join(rng.sample(boilerplate, 10))) for i in range(400)]
    clusters_df = cluster_near_duplicates(documents(spark, rows))
    expected = brute_force(rows)
    assert to_multiset(clusters_df, *clusters_df.columns) == expected and not all(
        row[3] for row in expected
    )
    # The first round uses one pivot per posting list; later rounds verify only true matches.
    assert compared[0] < 8 * len(rows) and 0 < sum(compared[1:]) < len(rows)


def test_long_posting_list_of_short_texts_splits_into_small_tiles_without_replication(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_VALUES", 2000)
    monkeypatch.setattr(near_duplicates, "TILE_PAIRS", 1000)
    postings_df = spark.range(3000).selectExpr(
        "id AS node", "7L AS value", "2L AS n_shingles"
    )
    overlaps_df = postings_df.selectExpr(
        "explode(sequence(0L, 9L)) AS a", "node AS b", "value"
    )
    tiled = near_duplicates._assign_tiles(overlaps_df, postings_df, 10).toPandas()
    assert len(tiled) == 30_000 and tiled.tile.value_counts().max() < 1500
    assert tiled.groupby("b").tile.nunique().max() == 1


def test_large_cluster_needs_about_one_comparison_per_member(spark, compared):
    rows = [(i, f"{prose('group', 120)} {i}") for i in range(1500)]
    rows += [(i, f"{prose('passage', 90)} {prose(i, 40)}") for i in range(1500, 3000)]
    clusters_df = cluster_near_duplicates(documents(spark, rows))
    assert to_multiset(clusters_df, "kept") == {(True,): 1501, (False,): 1499}
    assert sum(compared) < 3 * len(rows)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose("kept", 200)
    rows = make_edge_case_rows() + [
        (None, text),
        (5, apply_random_edits(text, 0, 1)),
        (6, text),
        (6, text),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows, clashing=True))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(
        {*make_edge_case_rows(), rows[-3]}
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=Fraction(1, 10), sketch_size=16)


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (2000, 2000),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a LONG, b LONG")).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 900), 999], 500
    )
