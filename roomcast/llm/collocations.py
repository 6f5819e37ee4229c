"""Top-k collocation mining per language, using best-first branch and bound.

A phrase with count ``a``, split into parts with counts ``l`` and ``r``, scores
``SCORE_SCALE * a**2 / (l * r)`` at its lowest-scoring split. A phrase is never more frequent than
its parts, so ``SCORE_SCALE * f(prefix) / f(first word)`` is an upper bound on the score of a prefix
and all its extensions.

The bound is highest for single words, so all frequent words are first extended to bigrams. Bigrams
are then expanded in batches, highest bound first, until no bound on the frontier reaches its
language's k-th best score. This finds the top k, including ties, without expanding most bigrams.
Counts are exact and cover all texts; Bloom filters only prune candidates before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.execution import broadcast_if_small, prepare_skew_join_lookup, pin
from roomcast.llm.counting import (
    SPARK_HASH_SEED,
    BloomFilter,
    aggregate_text_counts,
    count_tuples,
    extended,
    hash_words,
)
from roomcast.llm.frames import as_list
from roomcast.llm.words import split_words
from roomcast.operators.ordered import top_n_per_key

SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"
# Number of bigrams expanded in the first iteration per requested phrase.
INITIAL_CANDIDATE_FACTOR = 4

# Phrases never span these delimiters. Each is normalised to "." and treated as a separate token.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    ascii_uppercase.encode() + _PHRASE_DELIMITERS,
    ascii_lowercase.encode() + b"." * len(_PHRASE_DELIMITERS),
)
_BIGRAM_KEY = ["first", "second"]
_PHRASE_COLUMNS = ["lang", "phrase", "a", "l", "r", "score"]


def mine_collocations(
    docs: DataFrame, top: int = 2000, min_count: int = 10, absorption_percent: int = 50
) -> DataFrame:
    """Return the ``top`` phrases per language as ``lang, rank, phrase, a, l, r, n, score``.

    Phrases are bigrams or trigrams, with A-Z lower-cased, that occur at least ``min_count`` times.
    If two splits have the same integer score, the earlier one is used. A bigram is dropped if a
    trigram containing it accounts for at least ``absorption_percent`` of its occurrences. Ties are
    broken by descending frequency, then by byte order. ``n`` is the language's total word count.

    Null text is treated as empty and a null ``lang`` as ``und``. Rows are not deduplicated, texts
    are not truncated, and other columns are ignored. Empty input, or a language with no phrases,
    produces no rows.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    counter = PhraseCounter.of(docs.select(lang, "text"), min_count)
    top_phrases = _find_top_phrases(counter, top, absorption_percent)
    ranked = top_n_per_key(
        top_phrases, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], top
    )
    rank = F.col("row_no").cast("bigint").alias("rank")
    return ranked.join(counter.totals, "lang").select(
        "lang", rank, *_PHRASE_COLUMNS[1:-1], "n", "score"
    )


def _find_top_phrases(
    counter: PhraseCounter, top: int, absorption_percent: int
) -> DataFrame:
    """Return unabsorbed phrases that reach their language's ``top``-th score, plus a few below it."""
    bigrams = pin(
        counter.pairs().withColumn("bound", _scaled_ratio("a", "a", "l", "a"))
    )
    bigram_filter = BloomFilter.of(bigrams)
    frontier = bigrams
    trigrams = None
    prefixes = suffixes = pin(
        _filter_by_threshold(
            bigrams,
            "bound",
            _compute_top_k_thresholds(bigrams, "bound", INITIAL_CANDIDATE_FACTOR * top),
        )
    )
    while True:
        new_trigrams = counter.triples(bigrams, bigram_filter, prefixes, suffixes)
        trigrams = pin(
            new_trigrams
            if trigrams is None
            else new_trigrams.union(trigrams).distinct()
        )
        frontier = pin(frontier.join(prefixes, _BIGRAM_KEY, "left_anti"))
        unabsorbed = _drop_absorbed_bigrams(
            bigrams.join(frontier, _BIGRAM_KEY, "left_anti"),
            trigrams,
            absorption_percent,
        )
        candidates = pin(
            unabsorbed.select(_PHRASE_COLUMNS).union(trigrams.select(_PHRASE_COLUMNS))
        )

        thresholds = _compute_top_k_thresholds(candidates, "score", top)
        prefixes = pin(_filter_by_threshold(frontier, "bound", thresholds))
        if prefixes.isEmpty():
            return _filter_by_threshold(candidates, "score", thresholds)
        # Thresholds never decrease, so bigrams that score below them need no absorption check.
        suffixes = _filter_by_threshold(prefixes, "score", thresholds)


@dataclass(frozen=True)
class PhraseCounter:
    """Counts the phrases of a corpus as tuples of word hash keys, given its frequent ``words``."""

    docs: DataFrame
    min_count: int
    words: DataFrame
    totals: DataFrame
    n_words: int
    salt: str

    @classmethod
    def of(cls, docs: DataFrame, min_count: int) -> PhraseCounter:
        """Count words and choose a salt under which no frequent word has a hash collision."""
        word_counts = pin(
            aggregate_text_counts(
                docs, ["lang"], "lang STRING, word BINARY", _count_words
            )
        )
        totals = pin(word_counts.groupBy("lang").agg(F.sum("n").alias("n")))
        (n_words,) = totals.agg(F.zeroifnull(F.sum("n"))).first()
        for salt in map(str, count()):
            keyed = word_counts.withColumn(
                "key", F.xxhash64(F.concat("lang", F.lit(salt)), "word")
            )
            has_collision = (F.count("*") > 1) & (F.max("n") >= min_count)
            if (
                keyed.groupBy("key")
                .agg(has_collision.alias("clash"))
                .filter("clash")
                .count()
                == 0
            ):
                frequent_words = pin(keyed.filter(F.col("n") >= min_count))
                return cls(
                    docs,
                    min_count,
                    frequent_words,
                    broadcast_if_small(totals),
                    n_words,
                    salt,
                )

    def pairs(self) -> DataFrame:
        """Return all frequent bigrams with their scores."""
        broadcast_filter = self._shipped(BloomFilter.of(self.words))
        salt = self.salt

        def extract_bigrams(
            texts: list[bytes], rows: pa.RecordBatch
        ) -> Iterator[list[np.ndarray]]:
            for keys, is_word in _hash_words_by_language(texts, rows, salt):
                is_candidate = is_word & broadcast_filter.value.passes(keys)
                starts = np.flatnonzero(is_candidate[:-1] & is_candidate[1:])
                yield [keys[starts], keys[starts + 1]]

        left = self.words.select("key", "n", "word", "lang").toDF(
            "first", "l", "opening", "lang"
        )
        right = self.words.select("key", "n", "word").toDF("second", "r", "closing")
        bigram_counts = (
            self._counted(_BIGRAM_KEY, extract_bigrams)
            .join(left, "first")
            .join(right, "second")
        )
        return bigram_counts.select(
            *_BIGRAM_KEY,
            extended(F.col("first"), F.col("second")).alias("key"),
            "lang",
            F.concat_ws(" ", "opening", "closing").alias("phrase"),
            "a",
            "l",
            "r",
            _scaled_ratio("a", "a", "l", "r").alias("score"),
        )

    def triples(
        self,
        bigrams: DataFrame,
        bigram_filter: BloomFilter,
        prefixes: DataFrame,
        suffixes: DataFrame,
    ) -> DataFrame:
        """Score frequent trigrams with a given prefix or suffix, plus Bloom filter false positives."""
        bloom_filters = (
            bigram_filter,
            BloomFilter.of(prefixes),
            BloomFilter.of(suffixes),
        )
        broadcast_filters = self._shipped(bloom_filters)
        salt = self.salt

        def extract_trigrams(
            texts: list[bytes], rows: pa.RecordBatch
        ) -> Iterator[list[np.ndarray]]:
            frequent_filter, prefix_filter, suffix_filter = broadcast_filters.value
            for keys, is_word in _hash_words_by_language(texts, rows, salt):
                bigram_keys = extended(keys[:-1], keys[1:])
                is_candidate = (
                    is_word[:-1] & is_word[1:] & frequent_filter.passes(bigram_keys)
                )
                starts = np.flatnonzero(is_candidate[:-1] & is_candidate[1:])
                starts = starts[
                    prefix_filter.passes(bigram_keys[starts])
                    | suffix_filter.passes(bigram_keys[starts + 1])
                ]
                yield [keys[starts], keys[starts + 1], keys[starts + 2]]

        def score_split(position: int, left_col: str, right_col: str) -> Column:
            fields = (
                F.lit(position),
                F.col(left_col).alias("l"),
                F.col(right_col).alias("r"),
            )
            return F.struct(
                _scaled_ratio("a", "a", left_col, right_col).alias("score"), *fields
            )

        bigram_lookup = bigrams.select(*_BIGRAM_KEY, F.struct(*_PHRASE_COLUMNS[:-1]))
        trigram_counts = (
            self._counted([*_BIGRAM_KEY, "third"], extract_trigrams)
            .join(bigram_lookup.toDF("first", "second", "head"), ["first", "second"])
            .join(bigram_lookup.toDF("second", "third", "tail"), ["second", "third"])
            .withColumn(
                "cut",
                F.least(
                    score_split(1, "head.l", "tail.a"),
                    score_split(2, "head.a", "tail.r"),
                ),
            )
        )
        phrase = F.concat_ws(
            " ", "head.phrase", F.substring_index("tail.phrase", " ", -1)
        )
        return trigram_counts.select(
            *_BIGRAM_KEY, "third", "head.lang", phrase.alias("phrase"), "a", "cut.*"
        )

    def _shipped(self, value: object) -> Broadcast:
        return self.docs.sparkSession.sparkContext.broadcast(value)

    def _counted(self, key_cols: list[str], extract_fn: Callable) -> DataFrame:
        counts = count_tuples(
            self.docs, ["lang"], key_cols, extract_fn, self.min_count, self.n_words
        )
        return counts.withColumnRenamed("n", "a")


def _drop_absorbed_bigrams(
    bigrams: DataFrame, trigrams: DataFrame, absorption_percent: int
) -> DataFrame:
    nested_bigrams = trigrams.select("first", "second", "a").union(
        trigrams.select("second", "third", "a")
    )
    max_trigram_counts = prepare_skew_join_lookup(
        nested_bigrams.groupBy(*_BIGRAM_KEY).agg(F.max("a").alias("longer")),
        *_BIGRAM_KEY,
    )
    is_absorbed = 100 * F.col("longer") >= absorption_percent * F.col("a")
    return bigrams.join(max_trigram_counts, _BIGRAM_KEY, "left").filter(
        ~is_absorbed.eqNullSafe(True)
    )


def _compute_top_k_thresholds(phrases: DataFrame, column: str, k: int) -> DataFrame:
    """Return a tight lower bound on the ``k``-th highest value per language with at least ``k`` rows.

    Values are truncated to their six most significant bits, which limits each language's histogram
    to about 500 rows.
    """
    bin_width = F.pow(2, F.greatest(F.length(F.bin(column)) - 6, F.lit(0))).cast(
        "bigint"
    )
    bin_start = (F.col(column) - F.col(column) % bin_width).alias("floor")
    histogram = phrases.groupBy("lang", bin_start).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("floor"))
    )
    eligible_bins = histogram.withColumn("so_far", cumulative_count).filter(
        F.col("so_far") >= k
    )
    return broadcast_if_small(
        pin(eligible_bins.groupBy("lang").agg(F.max("floor").alias("floor")))
    )


def _filter_by_threshold(
    phrases: DataFrame, column: str, thresholds: DataFrame
) -> DataFrame:
    joined = phrases.join(thresholds, "lang", "left")
    return joined.filter(F.col(column) >= F.zeroifnull("floor")).drop("floor")


def _scaled_ratio(a: str, b: str, c: str, d: str) -> Column:
    """Compute ``floor(SCORE_SCALE * a * b / (c * d))`` in exact decimals to avoid long overflow."""
    first, second, third, fourth = (
        F.col(name).cast("decimal(16, 0)") for name in (a, b, c, d)
    )
    return F.call_function("div", first * second * SCORE_SCALE, third * fourth)


def _tokenize_by_language(
    texts: list[bytes], rows: pa.RecordBatch
) -> Iterator[tuple[str, np.ndarray, pa.BinaryArray, np.ndarray]]:
    """Yield each language with its concatenated token IDs, vocabulary and non-delimiter mask."""
    texts_by_lang = defaultdict(list)
    for lang, text in zip(as_list(rows["lang"]), texts):
        texts_by_lang[lang].append(text)
    for lang, lang_texts in texts_by_lang.items():
        token_ids, vocabulary = split_words(
            [
                b".".join(lang_texts)
                .translate(_NORMALIZATION_TABLE)
                .replace(b".", b" . ")
            ]
        )
        is_word = pc.not_equal(vocabulary, b".").to_numpy(zero_copy_only=False)
        yield lang, token_ids.values, vocabulary, is_word


def _count_words(texts: list[bytes], rows: pa.RecordBatch) -> Iterator[pa.Table]:
    for lang, token_ids, vocabulary, is_word in _tokenize_by_language(texts, rows):
        columns = {"lang": pa.repeat(lang, len(vocabulary)), "word": vocabulary}
        yield pa.table(columns | {"n": np.bincount(token_ids)}).filter(is_word)


def _hash_words_by_language(
    texts: list[bytes], rows: pa.RecordBatch, salt: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for lang, token_ids, vocabulary, is_word in _tokenize_by_language(texts, rows):
        seed = xxhash.xxh64_intdigest(f"{lang}{salt}".encode(), SPARK_HASH_SEED)
        yield hash_words(vocabulary, seed)[token_ids], is_word[token_ids]
