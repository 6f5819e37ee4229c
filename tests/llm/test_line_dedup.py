import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from roomcast.execution import BROADCAST_BYTES_CONF
from roomcast.llm.cuckoo import CuckooFilter, FilterFullError
from roomcast.llm.line_dedup import LineIndex, dedupe_lines
from tests.llm.corpus import make_edge_case_rows, to_multiset, documents, lower, prose

RESULT_COLUMNS = "doc_id", "text", "n_lines", "n_dropped"


def brute_force(rows):
    def normalize(line):
        return lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 20 or len(ids) < 3 or doc_id == max(ids - {None})

    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        results[
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return results


def make_rows_with_shared_lines(ids, n_shared=25, per_text=6):
    shared_lines = [prose(f"shared {i}", 7) for i in range(n_shared)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ]
    formatters = [str, lambda line: line.encode().upper().decode(), " \t{}\r".format]

    def make_text(rng):
        lines = [
            rng.choice(formatters)(line)
            for line in rng.choices(shared_lines, k=per_text)
        ]
        return "\n".join(lines + [prose(rng.random(), 7)] * rng.randrange(3))

    return [(i, make_text(random.Random(str(i)))) for i in ids]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_lines_match_brute_force_with_and_without_filter_broadcast(
    spark, setting, broadcast_bytes
):
    setting(BROADCAST_BYTES_CONF, str(broadcast_bytes))
    rows = (
        make_rows_with_shared_lines([*range(30), 3, 3, None])
        + make_edge_case_rows()
        + make_edge_case_rows()[:1]
    )
    assert to_multiset(
        dedupe_lines(documents(spark, rows, clashing=True)), *RESULT_COLUMNS
    ) == brute_force(rows)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    initial_rows = make_rows_with_shared_lines(range(10))
    new_rows = make_rows_with_shared_lines(range(10, 70), n_shared=150, per_text=20)
    # Use a single small shard so that the insert overflows its cuckoo filter.
    index = LineIndex.build(documents(spark, initial_rows), n_shards=1)
    index.insert(documents(spark, new_rows)).save(str(tmp_path))

    updated_index = LineIndex.load(spark, str(tmp_path))
    assert to_multiset(
        updated_index.dedupe(documents(spark, initial_rows + new_rows)), *RESULT_COLUMNS
    ) == brute_force(initial_rows + new_rows)

    reverted_index = updated_index.delete(
        documents(spark, [*new_rows, (999, "never inserted")]).select("doc_id")
    )
    assert to_multiset(
        reverted_index.dedupe(documents(spark, initial_rows)), *RESULT_COLUMNS
    ) == brute_force(initial_rows)
    assert to_multiset(reverted_index.repeated, "*") == to_multiset(index.repeated, "*")
    (filter_row,) = reverted_index.filters.collect()
    assert (
        np.count_nonzero(np.frombuffer(filter_row.buckets, "<u2"))
        == index.repeated.count()
    )


def test_deleting_owner_reassigns_line_to_next_document(spark):
    rows = [(i, "a line that all four documents hold") for i in range(4)]
    index = LineIndex.build(documents(spark, [])).insert(documents(spark, rows))
    deduped_df = index.delete(documents(spark, rows[3:])).dedupe(
        documents(spark, rows[:3])
    )
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(
        [(0, ""), (1, ""), rows[2]]
    )


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(documents(spark, [])).collect() == []


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 200_000)
    initial_keys, added_keys, absent_keys = np.split(keys, [9000, 15_000])
    cuckoo = CuckooFilter.from_bytes(
        CuckooFilter.holding(initial_keys).to_bytes()
    ).insert(added_keys)
    assert (
        cuckoo.contains(keys[:15_000]).all()
        and cuckoo.contains(absent_keys).mean() < 3e-4
    )
    assert (
        cuckoo.delete(initial_keys).contains(added_keys).all()
        and cuckoo.contains(initial_keys).mean() < 1e-3
    )
    with pytest.raises(FilterFullError):
        cuckoo.insert(absent_keys)
