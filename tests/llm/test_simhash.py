from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash

from roomcast.execution import BROADCAST_BYTES_CONF
from roomcast.llm import queries
from roomcast.llm.bk_tree import BkForest, hamming_distance
from roomcast.llm.components import connected_components
from roomcast.llm.simhash import (
    SimHashConfig,
    drop_simhash_duplicates,
    cluster_fingerprints,
    fingerprint_texts,
    build_sharded_trees,
    cluster_by_simhash,
    find_spanning_edges,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    documents,
    lower,
    prose,
    words,
)


def reference_fingerprint(text):
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    bits = "".join(
        "01"[2 * bit_column.count("1") > len(hashes)] for bit_column in zip(*hashes)
    )
    return int.from_bytes(int(bits or "0", 2).to_bytes(8), signed=True)


def reference_component_roots(fingerprints, radius=3):
    """Map each fingerprint to the minimum of its connected component by comparing all pairs."""
    values, roots = np.unique(fingerprints), {}
    for start in values.tolist():
        stack = [] if start in roots else [start]
        while stack:
            neighbors = values[
                hamming_distance(values, np.int64(stack.pop())) <= radius
            ].tolist()
            stack += (unvisited := [value for value in neighbors if value not in roots])
            roots |= dict.fromkeys(unvisited, start)
    return roots


def reference_clusters(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_component_roots([value for _, value in fingerprints])
    rows_with_id = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_root = {roots[value]: doc_id for doc_id, value in rows_with_id}
    return [
        (doc_id, value, min_id_by_root.get(roots[value]))
        for doc_id, value in fingerprints
    ]


def make_fingerprint_chains(n_walks, n_steps):
    """Generate random walks that flip 1-5 bits per step, both within and beyond the radius."""
    rng, values = np.random.default_rng(1), []
    for value in rng.integers(0, 2**64, n_walks, np.uint64).tolist():
        for _ in range(n_steps):
            value ^= sum(
                1 << bit for bit in rng.permutation(64)[: rng.integers(1, 6)].tolist()
            )
            values.append(value)
    return np.unique(np.array(values, np.uint64).view(np.int64))


def test_clusters_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rows = [
        (i, f"{prose(i % 5, 400)} edit{i}") for i in range(40)
    ] + make_edge_case_rows()
    rows += [(41, prose(0, 400).upper()), (42, "a b c d"), (43, "two words")]
    clusters_df = cluster_by_simhash(documents(spark, rows, clashing=True))
    expected = reference_clusters(rows)
    assert to_multiset(clusters_df, *clusters_df.columns) == Counter(expected)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert {(901, 0, 901), (902, 0, 901), (903, 0, 901), (None, 0, 901)} <= set(
        expected
    )


def test_keeps_lowest_doc_id_per_cluster_and_preserves_columns(spark):
    rows = [
        (i, f"{prose(i % 3, 400)} edit{i}") for i in range(12)
    ] + make_edge_case_rows()
    docs = documents(spark, rows, clashing=True)
    deduped_df = drop_simhash_duplicates(docs)
    expected_rows = [
        row
        for row, (doc_id, _, component_id) in zip(rows, reference_clusters(rows))
        if doc_id == component_id
    ]
    assert deduped_df.columns == docs.columns and to_multiset(
        deduped_df, "doc_id", "text"
    ) == Counter(expected_rows)


def test_new_fingerprint_merges_two_existing_clusters(spark):
    rows = [(1, 0, 1), (2, 0b111111, 2), (3, -1, 3), (4, 0b111, None), (0, None, None)]
    stored_df = spark.createDataFrame(
        rows, "doc_id BIGINT, fingerprint BIGINT, component_id BIGINT"
    )
    clusters_df = cluster_fingerprints(stored_df).select("doc_id", "component_id")
    assert dict(clusters_df.collect()) == {1: 1, 2: 1, 3: 3, 4: 1}


def test_query_matches_brute_force_on_full_table(spark, data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    reference = reference_clusters(list(zip(docs.doc_id, docs.text)))
    expected = Counter(
        (doc_id, f"{value % 2**64:016x}", component_id)
        for doc_id, value, component_id in reference
    )
    assert to_multiset(queries.simhash_components(spark, data_dir), "*") == expected


def test_tied_bits_are_zero_and_shingles_are_weighted_by_frequency(spark):
    texts = ["a b c", "b c d", "a b c d", "x x x", "x x x x x y"]
    fingerprints_df = fingerprint_texts(
        documents(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    first, second, combined, single, repeated = (
        row.fingerprint for row in fingerprints_df.collect()
    )
    assert combined == first & second and single == repeated


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_bk_tree_finds_all_neighbors_without_full_scan(radius):
    values = make_fingerprint_chains(30, 40)
    cells = np.zeros(len(values), np.int64)
    forest = BkForest.build(cells, values)
    parents, edge_distances = np.divmod(forest.edges, 65)
    assert (
        hamming_distance(values[parents], values[forest.children]) == edge_distances
    ).all()
    probes, nodes, distances = map(
        np.concatenate, zip(*forest.visits(cells, values, radius))
    )
    matches = sorted(zip(probes[distances <= radius], nodes[distances <= radius]))
    assert matches == list(
        zip(*np.nonzero(hamming_distance(values[:, None], values) <= radius))
    )
    assert len(nodes) < len(values) ** 2 * (radius + 1) / 10


@pytest.mark.parametrize("limit", ["0", "10000000"], ids=["shuffled", "broadcast"])
def test_skewed_cell_is_split_into_trees_without_losing_connectivity(
    spark, setting, limit, capsys
):
    setting(BROADCAST_BYTES_CONF, limit)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    two_block_mask = sum(1 << bit for bit in range(63) if bit % 5 < 2)
    values = np.unique(
        np.append(
            make_fingerprint_chains(10, 30),
            make_fingerprint_chains(20, 20) & two_block_mask,
        )
    )
    nodes_df = spark.createDataFrame(pd.DataFrame({"fingerprint": values}))
    small_tree_config = SimHashConfig(tree_size=50)
    trees = build_sharded_trees(nodes_df, small_tree_config).collect()
    assert max(max(Counter(tree.cells).values()) for tree in trees) < 80

    edges_df = find_spanning_edges(nodes_df, small_tree_config)
    edges_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (limit != "0")
    expected = {
        node: root
        for node, root in reference_component_roots(values).items()
        if node != root
    }
    assert dict(connected_components(edges_df).collect()) == expected


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []
