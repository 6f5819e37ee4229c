from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roomcast.execution import BROADCAST_BYTES_CONF, pin
from tests.llm.corpus import make_edge_case_rows, to_multiset, documents, prose

FOOTER = "all of these documents end in the same words"
BENCHMARK_ITEM = prose("item", 20, per_line=20)


def with_metadata(docs):
    metadata_columns = {
        "lang": F.when(F.col("doc_id") < 905, "en"),
        "source": F.lit(None).cast("string"),
    }
    return docs.withColumns(
        metadata_columns | {"n_chars": F.length("text").cast("bigint")}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    items = spark.createDataFrame(
        [(1, BENCHMARK_ITEM), (2, None)], "item_id BIGINT, text STRING"
    )
    items.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, folder, new_scratch):
    rows = [
        (1, "too short"),
        (2, "again and " * 100),
        *((i, f"{prose(i, 80)}\n{FOOTER}") for i in (3, 4, 5)),
        (6, f"too short to own\n{FOOTER}"),
        (7, prose("copied", 200)),
        (8, prose("copied", 200) + " and more"),
        (9, f"{prose(9, 80)} {BENCHMARK_ITEM.upper()}"),
        (10, None),
    ]
    with_metadata(documents(spark, rows)).write.parquet(f"{folder}/documents.parquet")
    expected_rows = [(3, prose(3, 80)), (4, prose(4, 80)), rows[4], rows[6]]
    result = to_multiset(
        corpus_pipeline.run(spark, folder), "doc_id", "text", "n_chars", "round_trip"
    )
    assert result == Counter((i, text, len(text), True) for i, text in expected_rows)
    assert len(new_scratch()) == 1
    assert spark.read.parquet(f"{folder}/documents.parquet").count() == len(rows)


def test_line_dedup_keeps_one_near_duplicate_intact_and_drops_leftover_fragments(
    spark, folder
):
    rows = [(i, f"{prose('copied', 200)}\nsigned by writer {i}") for i in range(3)]
    deduped_df = corpus_pipeline.line_dedup(spark, documents(spark, rows), folder)
    assert to_multiset(deduped_df, "doc_id", "text") == {rows[-1]: 1}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, folder, name, stage, rows
):
    docs = with_metadata(documents(spark, rows, clashing=True))
    result = stage(spark, docs, folder)
    expected = {
        "quality_rules": [row for row in rows if len((row[1] or "").split()) >= 50],
        "near_dedup": set(rows),
    }
    assert to_multiset(result, "doc_id", "text") == Counter(expected.get(name, rows))
    assert result.dtypes[: -3 if name == "piece_encoding" else None] == docs.dtypes


def test_stages_filter_correctly_with_broadcast_disabled(spark, folder, setting):
    setting(BROADCAST_BYTES_CONF, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    text = prose("copied", 200)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, "short"),
        (4, f"{prose(4, 80)} {BENCHMARK_ITEM}"),
    ]
    docs = with_metadata(documents(spark, rows))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = pin(stage(spark, docs, folder))
    assert to_multiset(docs, "doc_id", "text") == {rows[0]: 1}
