"""Benchmark decontamination: detect and measure overlap between training documents and test items."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.execution import pin
from roomcast.llm.decisions import drop_rows_by_key
from roomcast.llm.frames import row_key
from roomcast.llm.phrase_index import PhraseIndex
from roomcast.session import create_scratch_folder

WINDOW_WORDS = 10
_ROW_KEY_COLUMNS = ["segment", "first_word"]


def measure_contamination(
    index: PhraseIndex,
    benchmark_items: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and sorted ``item_ids`` for each indexed row.

    ``n_hit`` counts the words covered by a match of any benchmark item's word window. Null and
    empty texts have no words, duplicate rows each get a result, and duplicate items count once.
    An item with a null ID contributes to ``n_hit`` but is omitted from ``item_ids``. An empty index
    produces no rows.
    """
    preceding_spans = (
        Window.partitionBy(_ROW_KEY_COLUMNS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered_words = F.col("end") - F.greatest(
        "start", F.max("end").over(preceding_spans)
    )
    spans = index.search(benchmark_items, window, slop).withColumn(
        "new", F.greatest(newly_covered_words, F.lit(0))
    )
    hits = spans.groupBy(_ROW_KEY_COLUMNS).agg(
        F.sum("new").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return index.documents.join(hits, _ROW_KEY_COLUMNS, "left").select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_items: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that match a word window of any benchmark item, preserving all columns.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Empty input
    produces no rows.
    """
    matches = build_temporary_index(docs).search(benchmark_items, window, slop)
    return drop_rows_by_key(docs, pin(matches.select("row_key").distinct()), row_key())


def build_temporary_index(docs: DataFrame) -> PhraseIndex:
    """Build an index in the session's shared scratch space, kept until the application ends."""
    return PhraseIndex.build(
        docs, f"{create_scratch_folder(docs.sparkSession, 'phrases')}/index"
    )
