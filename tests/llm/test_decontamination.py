import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roomcast.llm import phrase_index
from roomcast.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    build_temporary_index,
)
from roomcast.llm.phrase_index import PhraseIndex
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    to_multiset,
    documents,
    lower,
    prose,
)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_match_end(tokens, start, phrase, slop):
    """Return the exclusive end of the shortest match from ``start``, or ``start`` if none."""
    remaining = list(phrase)
    for position, word in enumerate(tokens[start : start + len(phrase) + slop], start):
        if word == remaining[0] and remaining.pop(0) and not remaining:
            return position + 1
    return start


def brute_force(rows, items, window, slop):
    phrases = {}
    for item_id, text in items:
        tokens = terms(text)
        for i in range(max(len(tokens) - window + 1, bool(tokens))):
            phrases.setdefault(tokens[i], []).append((item_id, tokens[i : i + window]))
    results = Counter()
    for doc_id, text in rows:
        tokens = terms(text)
        hit_positions = set()
        matched_ids = set()
        for start, word in enumerate(tokens):
            for item_id, phrase in phrases.get(word, ()):
                if span := range(start, find_match_end(tokens, start, phrase, slop)):
                    hit_positions.update(span)
                    matched_ids.add(item_id)
        results[
            doc_id, len(tokens), len(hit_positions), str(sorted(matched_ids - {None}))
        ] += 1
    return results


def make_random_text(seed, n_words):
    rng = random.Random(seed)
    return "".join(
        rng.choice("abCé") + rng.choice([" ", ", ", "_"]) for _ in range(n_words)
    )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING")


ROWS = [(i, make_random_text(i, i % 40)) for i in range(120)] + make_edge_case_rows()
ITEMS = [(i, make_random_text(f"item {i}", 3 + i)) for i in range(12)] + [
    *[(20, None), (21, "?!"), (22, "ONE"), (22, "ONE"), (None, "a a a a")],
    (23, prose("long", 60_000)[-200:]),
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    index_path = str(tmp_path_factory.mktemp("phrases") / "index")
    PhraseIndex.build(
        documents(spark, ROWS, clashing=True), index_path, segment_bytes=5000
    )
    return PhraseIndex.load(spark, index_path)


@pytest.mark.parametrize(
    "window, slop, block", [(5, 0, 10**6), (10, 0, 500), (6, 2, 10**6)]
)
def test_hits_match_brute_force(spark, monkeypatch, index, window, slop, block):
    monkeypatch.setattr(phrase_index, "QUERY_BLOCK_BYTES", block)
    contamination_df = measure_contamination(
        index, make_benchmark_df(spark, ITEMS), window, slop
    )
    columns = "doc_id", "n_words", "n_hit", F.col("item_ids").cast("string")
    assert to_multiset(contamination_df, *columns) == brute_force(
        ROWS, ITEMS, window, slop
    )


def test_search_returns_spans_that_never_cross_document_boundaries(spark):
    rows = [(1, "x red green"), (2, "blue red, green; BLUE y red z green blue")]
    index = build_temporary_index(
        documents(spark, rows, partitions=1).orderBy("doc_id")
    )
    items = spark.createDataFrame(
        [("colours", "red green blue")], "item_id STRING, text STRING"
    )
    span_columns = "doc_id", "item_id", "start", "end"
    assert to_multiset(index.search(items, 3), *span_columns).keys() == {
        (2, "colours", 1, 4)
    }
    slop_matches = to_multiset(index.search(items, 3, slop=1), *span_columns)
    assert slop_matches.keys() == {(2, "colours", 1, 4), (2, "colours", 5, 9)}


def test_drops_only_documents_matching_a_full_window(spark):
    item_words = prose("item", 30).split()
    partial_match = (1, " ".join(item_words[5:14]))
    full_match = (2, "Quote: " + "-".join(item_words[5:15]).upper())
    docs = documents(
        spark,
        [partial_match, full_match, full_match, *make_edge_case_rows()],
        clashing=True,
    )
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, " ".join(item_words))])
    )
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert to_multiset(clean_df, "doc_id", "text") == Counter(
        [partial_match, *make_edge_case_rows()]
    )


def test_empty_inputs_return_no_hits(spark, index):
    assert to_multiset(
        measure_contamination(index, make_benchmark_df(spark, [])), "n_hit"
    ) == {(0,): len(ROWS)}
    empty_index = build_temporary_index(documents(spark, []))
    assert (
        measure_contamination(empty_index, make_benchmark_df(spark, ITEMS)).collect()
        == []
    )
