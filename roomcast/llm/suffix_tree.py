"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Tokens are words with A-Z lowercased, plus one end-of-text token per text. The root is a unigram
model with add-one smoothing over the full vocabulary. A context is a candidate if it occurs at
least ``MIN_CONTEXT_COUNT`` times, and is retained if the divergence of its next-token distribution
from its suffix's exceeds a complexity penalty. Each token is scored using the longest retained
suffix of the preceding tokens.

A context stores a smoothed estimate for each successor that follows it at least
``MIN_SUCCESSOR_COUNT`` times. Other successors back off to the suffix's distribution, scaled to the
remaining probability mass, so every distribution sums to one. The tree is stored in Spark tables
that grow with the corpus. For scoring, the most frequent n-grams are broadcast and the rest use a
distributed lookup; this split does not affect the scores.

The vocabulary is counted by exact word. After that, an n-gram is identified only by its 64-bit hash
key, as in other n-gram models (Heafield, 2011). With a trillion n-grams, one in millions collides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.execution import pin, create_literal_df
from roomcast.llm.counting import (
    BloomFilter,
    aggregate_text_counts,
    count_tuples,
    extended,
)
from roomcast.llm.frames import (
    Columns,
    as_list,
    broadcast_bytes,
    freeing_shuffles,
    with_text_metrics,
    make_temp_column_name,
)
from roomcast.llm.lookups import (
    LOOKUP_REQUESTS_TYPE,
    LookupTable,
    get_bucket_count,
    questions,
    sum_lookups_by_row,
)
from roomcast.llm.sequences import NgramBatch, compute_word_keys
from roomcast.llm.words import split_lowercase_words
from roomcast.session import scratch_scope

MIN_CONTEXT_COUNT = 10
MIN_SUCCESSOR_COUNT = 3
DISCOUNT = 1.0
PRIOR_WEIGHT = 5.0
# Values that each n-gram occurrence contributes to its text's totals.
_SCORE_TERM_COLUMNS = "n_known", "log_count", "lift"
# n_known can be derived from log_count, so the broadcast only needs key, log_count and lift.
_TERM_BYTES = 24


@dataclass(frozen=True)
class ContextTables:
    """Retained contexts and their stored successors: ``key``, ``n``, ``lift``, ``is_retained``.

    A lift is the log10 of a multiplier on a token's probability. A context row holds the backoff
    lift for successors that are not stored, and a successor row holds its own lift minus that
    backoff. Summing the lifts of all n-grams in a text therefore gives the log-probability gain of
    the longest retained suffixes over the root.
    """

    table: DataFrame

    def retained(self) -> DataFrame:
        """Return the ``compute_sequence_key`` hash of each retained context as ``key``."""
        return self.table.filter("is_retained").select("key")


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree. Unless saved, its tables last only until the Spark application ends."""

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    contexts: ContextTables
    max_depth: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SuffixTree:
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        contexts = ContextTables(spark.read.parquet(f"{folder}/contexts"))
        max_depth = spark.read.parquet(f"{folder}/settings").first().max_depth
        return cls(vocabulary, *_get_vocabulary_totals(vocabulary), contexts, max_depth)

    def save(self, folder: str) -> None:
        """Write the tree's tables to a new folder as Parquet."""
        spark = self.vocabulary.sparkSession
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        self.contexts.table.write.parquet(f"{folder}/contexts")
        create_literal_df(spark, [(self.max_depth,)], "max_depth INT").write.parquet(
            f"{folder}/settings"
        )


def fit_suffix_tree(docs: DataFrame, max_depth: int = 3) -> SuffixTree:
    """Fit a suffix tree on the full texts, with one pass for the vocabulary and one per depth.

    Null texts are treated as empty and contribute only an end-of-text token. Duplicate rows are all
    counted, and other columns are ignored. Empty input gives a root-only tree with no vocabulary.
    """
    with freeing_shuffles(docs.sparkSession), ExitStack() as cleanup_stack:
        vocabulary = pin(
            _add_word_keys(aggregate_text_counts(docs, [], "word BINARY", _count_words))
        )
        n_tokens, n_types = _get_vocabulary_totals(vocabulary)
        root = vocabulary.filter(F.col("n") >= MIN_SUCCESSOR_COUNT).select(
            "key",
            *(F.lit(0).cast("bigint").alias(name) for name in ("context", "suffix")),
            "n",
            ((F.col("n") + 1) / (n_tokens + n_types + 1)).alias("chance"),
        )
        with scratch_scope(keeper=cleanup_stack):
            levels = [root]
            for depth in range(1, max_depth + 1):
                levels.append(pin(_build_next_level(docs, levels[-1], depth, n_tokens)))
            lifts = _prune_contexts(
                reduce(DataFrame.unionByName, levels[1:]), max_depth
            )
        return SuffixTree(
            vocabulary, n_tokens, n_types, ContextTables(pin(lifts)), max_depth
        )


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the full text: ``base_score`` under the unigram root and
    ``score`` under the whole tree. A null or empty text is a single end-of-text token. Every row is
    scored, including duplicates and regardless of its other columns. Existing columns with the
    output names are overwritten. Empty input returns no rows.
    """
    placeholder_col = make_temp_column_name(docs)
    passthrough = F.struct("*", F.lit(0).alias(placeholder_col)).dropFields(
        "text", "n_tokens", "n_known", "base_score", "score"
    )
    with freeing_shuffles(docs.sparkSession):
        rows, rare_sums = _sum_score_terms(
            docs.select(passthrough.alias("carried"), "text"), tree
        )
    rare_sums = rare_sums.toDF("row", *(f"rare_{name}" for name in _SCORE_TERM_COLUMNS))
    n_known, log_counts, lift = (
        F.col(name) + F.zeroifnull(f"rare_{name}") for name in _SCORE_TERM_COLUMNS
    )
    base_score = log_counts - F.col("n_tokens") * math.log10(
        tree.n_tokens + tree.n_types + 1
    )
    scored = rows.join(rare_sums, "row", "left").select(
        "carried.*",
        "n_tokens",
        n_known.cast("bigint").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + lift).alias("score"),
    )
    return scored.drop(placeholder_col)


def _sum_score_terms(docs: DataFrame, tree: SuffixTree) -> tuple[DataFrame, DataFrame]:
    """Return the rows with IDs and frequent-term sums, and the rare-term sums by row ID."""
    terms = _build_score_terms(tree)
    max_order = tree.max_depth + 1
    is_frequent = F.col("n") >= _find_min_count_for_budget(terms, broadcast_bytes(docs))
    frequent_terms = LookupTable(
        terms.filter(is_frequent).select("key", "log_count", "lift").toArrow()
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (frequent_terms, BloomFilter.of(terms))
    )
    rare_terms = terms.filter(~is_frequent).select("key", *_SCORE_TERM_COLUMNS)
    n_buckets = get_bucket_count(rare_terms)

    def score_batch(texts: list[bytes]) -> Columns:
        (lookup, bloom_filter), ngrams = broadcast.value, NgramBatch(texts)
        ends = ngrams.tokens()
        sums = np.zeros((3, len(texts)))
        rare_keys = []
        rare_rows = []
        # A term's suffix is also a term, so only check positions that passed the previous order.
        for order in range(1, max_order + 1):
            ends = ngrams.fitting(ends, order)
            keys = ngrams.keys(ends, order)
            may_exist = bloom_filter.passes(keys)
            ends, (codes, keys) = ends[may_exist], pd.factorize(
                keys[may_exist].view(np.int64)
            )
            rows, (is_found, (log_counts, lifts)) = ngrams.rows[ends], lookup.look_up(
                keys
            )
            for total, values in zip(sums, (log_counts > 0, log_counts, lifts)):
                total += np.bincount(rows, values[codes], len(texts))
            is_rare = ~is_found[codes]
            rare_keys.append(keys[codes[is_rare]])
            rare_rows.append(rows[is_rare])
        requests = questions(
            np.hstack(rare_keys), np.hstack(rare_rows), len(texts), n_buckets
        )
        return dict(zip(_SCORE_TERM_COLUMNS, sums)) | {
            "n_tokens": ngrams.n_tokens,
            "questions": requests,
        }

    term_fields = ", ".join(f"{name} DOUBLE" for name in _SCORE_TERM_COLUMNS)
    schema = f"n_tokens BIGINT, {term_fields}, questions {LOOKUP_REQUESTS_TYPE}"
    metrics_df = with_text_metrics(docs, schema, score_batch).drop("text")
    rows = pin(metrics_df.withColumn("row", F.monotonically_increasing_id()))
    return rows, sum_lookups_by_row(rows, rare_terms, n_buckets)


def _add_word_keys(vocabulary: DataFrame) -> DataFrame:
    @F.arrow_udf("bigint")
    def hash_words(words: pa.Array) -> pa.Array:
        return pa.array(compute_word_keys(as_list(words)).view(np.int64))

    return vocabulary.withColumn("key", hash_words("word"))


def _get_vocabulary_totals(vocabulary: DataFrame) -> tuple[int, int]:
    return tuple(vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first())


def _build_next_level(
    docs: DataFrame, prev_level: DataFrame, depth: int, n_tokens: int
) -> DataFrame:
    """Count and smooth the successors of all candidate contexts of ``depth`` words.

    Each n-gram is shuffled as its key plus a tag, the low bits of its context's key. Tag collisions
    are dropped by the suffix join, because the wrong context does not overlap the n-gram's suffix.
    """
    candidates = prev_level.filter(F.col("n") >= MIN_CONTEXT_COUNT)
    tag_mask = _tag_mask(candidates.count())
    bloom_filters = BloomFilter.of(candidates), BloomFilter.of(prev_level)
    broadcast = docs.sparkSession.sparkContext.broadcast(bloom_filters)

    def extract_ngrams(
        texts: list[bytes], _: pa.RecordBatch
    ) -> Iterator[list[np.ndarray]]:
        """Yield the context tags and keys of candidate n-grams.

        An n-gram is never more frequent than its suffix, so the suffix must be in ``prev_level``.
        """
        (context_filter, suffix_filter), ngrams = broadcast.value, NgramBatch(texts)
        ends = ngrams.fitting(ngrams.tokens(), depth + 1)
        ends = ends[context_filter.passes(ngrams.keys(ends - 1, depth))]
        ends = ends[suffix_filter.passes(ngrams.keys(ends, depth))]
        yield [ngrams.keys(ends - 1, depth) & tag_mask, ngrams.keys(ends, depth + 1)]

    ngram_counts = pin(
        count_tuples(
            docs, [], ("tag", "key"), extract_ngrams, MIN_SUCCESSOR_COUNT, n_tokens
        )
    )
    contexts = candidates.select("key", "n", "suffix").toDF(
        "context", "context_n", "parent"
    )
    suffixes = prev_level.select(F.xxhash64("context", "key"), "chance").toDF(
        "overlap", "inherited"
    )
    # `extended` is its own inverse, so the context key and n-gram key recover the last word's key.
    last_word_key = extended(F.col("context"), F.col("key"))
    pseudo_count = F.col("n") - DISCOUNT + PRIOR_WEIGHT * F.col("inherited")
    return (
        ngram_counts.join(
            contexts.withColumn("tag", F.col("context").bitwiseAND(tag_mask)), "tag"
        )
        .withColumn("suffix", extended(F.col("parent"), last_word_key))
        .join(suffixes, F.xxhash64("parent", "suffix") == F.col("overlap"))
        .withColumn("chance", pseudo_count / (F.col("context_n") + PRIOR_WEIGHT))
        .drop("tag", "overlap")
    )


def _tag_mask(n_contexts: int) -> int:
    """Return a bitmask wide enough to keep the tag collision rate at or below one in eight."""
    return 8 * 2 ** n_contexts.bit_length() - 1


def _prune_contexts(successors: DataFrame, max_depth: int) -> DataFrame:
    """Test each context against its suffix (``parent``) and return the lifts of those retained."""
    successor_lift = F.log10(F.col("chance") / F.col("inherited"))
    backoff_lift = F.log10((1 - F.sum("chance")) / (1 - F.sum("inherited")))
    # Compare count-weighted KL divergence with the Bayesian information criterion (BIC) penalty.
    gain = (
        F.sum(F.col("n") * successor_lift)
        + (F.col("context_n") - F.sum("n")) * backoff_lift
    )
    diverges = gain > F.count("*") * F.log10(F.col("context_n") + 1) / 2
    agg_exprs = backoff_lift.alias("other_lift"), diverges.alias("diverges")
    context_stats = pin(
        successors.groupBy("context", "context_n", "parent").agg(*agg_exprs)
    )

    # Keep every suffix of a retained context, even those that fail the divergence test.
    retained = diverging = context_stats.filter("diverges")
    for _ in range(max_depth - 1):
        parents = retained.select(F.col("parent").alias("context")).distinct()
        retained = diverging.union(
            pin(context_stats.filter("NOT diverges").join(parents, "context"))
        )

    context_lifts = retained.select("context", "context_n", "other_lift", F.lit(True))
    ngram_lifts = successors.select(
        "context", "key", "n", successor_lift.alias("own_lift")
    )
    ngram_lifts = ngram_lifts.join(retained.select("context", "other_lift"), "context")
    ngram_lifts = ngram_lifts.select(
        "key", "n", F.col("own_lift") - F.col("other_lift"), F.lit(False)
    )
    return context_lifts.union(ngram_lifts).toDF("key", "n", "lift", "is_retained")


def _build_score_terms(tree: SuffixTree) -> DataFrame:
    """Return ``key``, ``n`` and ``_SCORE_TERM_COLUMNS`` for each n-gram that affects a score."""
    word_terms = F.lit(1.0), F.log10(F.col("n") + 1), F.lit(0.0)
    words = tree.vocabulary.select("key", "n", *word_terms).toDF(
        "key", "n", *_SCORE_TERM_COLUMNS
    )
    terms = words.union(
        tree.contexts.table.select("key", "n", F.lit(0.0), F.lit(0.0), "lift")
    )
    # Only n-grams frequent enough to be contexts can have duplicate keys.
    may_repeat = F.col("n") >= MIN_CONTEXT_COUNT
    merged = (
        terms.filter(may_repeat)
        .groupBy("key")
        .agg(F.max("n"), *map(F.sum, _SCORE_TERM_COLUMNS))
    )
    return terms.filter(~may_repeat).union(pin(merged.toDF(*terms.columns)))


def _find_min_count_for_budget(terms: DataFrame, max_bytes: int) -> float:
    """Return the lowest cutoff on ``n``, in steps of about 10%, whose terms fit ``max_bytes``."""
    histogram = (
        terms.groupBy(F.floor(10 * F.log("n"))).agg(F.min("n"), F.count("*")).collect()
    )
    min_count = math.inf
    for _, n, n_terms in sorted(histogram, reverse=True):
        max_bytes -= n_terms * _TERM_BYTES
        min_count = n if max_bytes >= 0 else min_count
    return min_count


def _count_words(texts: list[bytes], _: pa.RecordBatch) -> Iterator[pa.Table]:
    words = split_lowercase_words(texts)
    counts = np.append(np.bincount(words.ids.values), len(texts))
    yield pa.table(
        {"word": pa.concat_arrays([words.spellings, pa.array([b""])]), "n": counts}
    )
