"""Test the named queries on full tables against SQL, tokenizer libraries and held-out labels."""

import base64
import hashlib
import zlib

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roomcast.llm import plain_sql, queries
from roomcast.llm.frames import read_vocabulary
from tests.comparing import assert_same_rows


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_components, plain_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.deduplicated_lines, plain_sql.DEDUPLICATED_LINES),
        (queries.benchmark_contamination, plain_sql.BENCHMARK_CONTAMINATION),
        (queries.hard_negative_triples, plain_sql.HARD_NEGATIVE_TRIPLES),
        (queries.phrase_collocations, plain_sql.PHRASE_COLLOCATIONS),
    ],
    ids=["near duplicates", "lines", "contamination", "hard negatives", "collocations"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(query(spark, data_dir), pa.table(connection.sql(statement)))


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.toxicity_scores, "toxic", 2, 4),
        (queries.quality_scores, "quality", 1, 3),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, query, label, fold, folds
):
    true_labels = table(data_dir, "labels")
    is_held_out = [
        zlib.crc32(str(i).encode()) % folds == fold for i in true_labels.doc_id
    ]
    # Invert the held-out labels so that any leakage into training lowers accuracy.
    true_labels.assign(
        **{label: true_labels[label] ^ pd.Series(is_held_out).astype(int)}
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scored = (
        query(spark, str(tmp_path))
        .toPandas()
        .merge(true_labels[is_held_out], on="doc_id")
    )
    assert scored.held_out.all() and (scored.predicted == scored[label]).mean() > 0.94


def test_bands_reject_most_junk_missed_by_base_rules_and_keep_clean_text(
    spark, data_dir
):
    results = (
        queries.fertility_verdicts(spark, data_dir)
        .toPandas()
        .merge(table(data_dir, "labels"))
    )
    keep_rate = results[~results.base_failed].groupby("quality").kept.mean()
    assert keep_rate[0] < 0.3 and keep_rate[1] > 0.995


def test_suffix_tree_outperforms_root_baseline_on_held_out_documents(spark, data_dir):
    scored = queries.suffix_tree_scores(spark, data_dir).toPandas()
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    assert (scored.score > scored.base_score)[scored.held_out].mean() > 0.85


def test_token_counts_match_tokenizer_and_piece_encodings_round_trip(
    spark, tiny_data_dir
):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(queries.COUNTING_VOCABULARY))
    token_counts = queries.document_token_counts(spark, tiny_data_dir).toPandas()
    token_counts = token_counts.merge(table(tiny_data_dir, "documents"))
    assert token_counts.n_tokens.tolist() == [
        len(tokenizer.encode(text)) for text in token_counts.text
    ]
    assert queries.piece_encodings(spark, tiny_data_dir).where(
        "round_trip"
    ).count() == len(token_counts)


def test_warc_round_trip_preserves_every_page(spark, data_dir):
    pages = table(data_dir, "pages")
    records = pages.merge(
        queries.warc_round_trip(spark, data_dir).toPandas(), on="page_id"
    )
    digests = (hashlib.sha1(html.encode()).digest() for html in pages.html)
    assert records.payload_digest.tolist() == [
        base64.b32encode(digest).decode() for digest in digests
    ]
