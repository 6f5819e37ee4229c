"""Named queries that run each operator with production parameters on a data directory's tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.execution import repartition_if_small
from roomcast.llm import warc
from roomcast.llm.collocations import mine_collocations
from roomcast.llm.decontamination import measure_contamination, build_temporary_index
from roomcast.llm.fertility import TOLERANCES, evaluate_quality
from roomcast.llm.frames import configure_session, text_bytes
from roomcast.llm.hard_negatives import mine_hard_negatives
from roomcast.llm.line_dedup import dedupe_lines
from roomcast.llm.near_duplicates import cluster_near_duplicates
from roomcast.llm.pieces import encode_pieces
from roomcast.llm.rule_ensemble import fit_quality_model, score_quality
from roomcast.llm.simhash import cluster_by_simhash
from roomcast.llm.suffix_tree import fit_suffix_tree, score_texts
from roomcast.llm.token_counts import count_tokens
from roomcast.llm.toxicity import fit_toxicity, score_toxicity
from roomcast.session import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
# The pages have no capture timestamp, so use a fixed one to keep the archives reproducible.
CAPTURED_AT = datetime(1970, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, training on 3/4 of the labels."""
    docs = _texts(spark, data_dir)
    held_out = _is_held_out(2, of=4)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out,
        "score",
        _predicted_label(0.3),
        "n_windows",
        "n_toxic_windows",
    )


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base quality rules and its language's fertility ranges."""
    evaluated = evaluate_quality(_texts(spark, data_dir, "lang"), PIECE_MODEL)
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    out_of_range = F.array_join("outside", ",").alias("outside")
    return evaluated.select(
        "doc_id", *base_cols, "kept", "script", *TOLERANCES, out_of_range
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicates as revisits, and summarize the records read back."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), archive_dir, CAPTURED_AT)
    return warc.summarize_records(warc.read_warc_chunks(spark, archive_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return cluster_near_duplicates(_texts(spark, data_dir))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_pieces(_texts(spark, data_dir), PIECE_MODEL).drop("text")


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 6/7 of the corpus."""
    docs = _texts(spark, data_dir)
    held_out = _is_held_out(2, of=7)
    tree = fit_suffix_tree(docs.filter(~held_out))
    train_tokens = F.lit(tree.n_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, tree).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, training on 2/3 of the labels."""
    docs = _texts(spark, data_dir)
    held_out = _is_held_out(1, of=3)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out, "score", _predicted_label(0.5)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    token_counts = count_tokens(_texts(spark, data_dir), COUNTING_VOCABULARY).drop(
        "text"
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of later documents, and hash the rest."""
    kept_sha256 = F.sha2(text_bytes(), 256).alias("kept_sha256")
    deduped = dedupe_lines(_texts(spark, data_dir))
    return deduped.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by benchmark 10-grams, and the items they match."""
    index = build_temporary_index(_texts(spark, data_dir))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the five hardest negatives for each of the top five positives of every 100th embedding.

    Every seventh row is reassigned to the next label (modulo 10) so that the classes overlap.
    """
    vec_id = F.col("vec_id")
    label = F.col("label").cast("bigint")
    noisy_label = F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label)
    embeddings = read_table(spark, data_dir, "embeddings").withColumn(
        "label", noisy_label
    )
    return mine_hard_negatives(embeddings, is_anchor=vec_id % 100 == 0)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring bigram and trigram collocations per language."""
    return mine_collocations(_texts(spark, data_dir, "lang"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its cluster, using a Hamming distance threshold of 3."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return cluster_by_simhash(_texts(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def _texts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )


def _is_held_out(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the held-out fold. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
