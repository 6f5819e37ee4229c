"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and encode documents.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Null and empty texts are dropped by the first stage and passed through unchanged by the others.
Duplicate rows are reduced to one from the third stage on. A null id, language or source never
causes a row to be dropped. Every stage processes texts without truncation and returns no rows for
empty input. Extra columns pass through under any name, unless the last stage adds a column with
the same name.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.execution import pin, repartition_if_small
from roomcast.llm.decisions import drop_rows_by_key
from roomcast.llm.decontamination import drop_contaminated
from roomcast.llm.fertility import check_base_rules, evaluate_quality
from roomcast.llm.frames import row_key
from roomcast.llm.line_dedup import dedupe_lines
from roomcast.llm.near_duplicates import drop_near_duplicates
from roomcast.llm.pieces import encode_pieces
from roomcast.llm.queries import PIECE_MODEL, read_table
from roomcast.session import scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outside their language's fertility bands."""
    quality_df = evaluate_quality(
        docs.select(row_key("lang"), "lang", "text"), PIECE_MODEL
    )
    return drop_rows_by_key(
        docs, quality_df.filter(~F.col("kept")).select("row_key"), row_key("lang")
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by at least three documents, keeping them only in the last one.

    This can remove most of the text from the other copies of a document, so a modified document is
    dropped if its remaining text fails the base rules.
    """
    deduped_df = dedupe_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    row = F.col("row").withField("text", F.col("text"))
    is_changed = F.col("n_dropped") > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(row["n_chars"])
        row = row.withField("n_chars", n_chars)
    remaining_text = F.when(is_changed, F.col("text")).alias("text")
    checked_df = check_base_rules(
        deduped_df.select(row.alias("row"), "n_dropped", remaining_text)
    )
    return checked_df.filter(~is_changed | ~F.col("base_failed")).select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece ids and a flag for whether they round-trip to its text."""
    return encode_pieces(docs, PIECE_MODEL)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a folder's ``documents`` table, materializing each output as Parquet.

    Once a stage's output is written, its intermediate tables and the previous output are deleted.
    Scratch storage therefore holds at most two copies of the corpus, for any number of stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_cleanup = ExitStack()
    for _, stage in STAGES:
        with output_cleanup.pop_all(), scratch_scope():
            stage_df = stage(spark, repartition_if_small(docs), sf_dir)
            with scratch_scope(keeper=output_cleanup):
                docs = pin(stage_df)
    return docs
