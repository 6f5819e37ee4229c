"""Toxicity classification by compression distance.

Two Zstandard dictionaries are trained, one on toxic and one on ordinary text. Each short window of
a text is compressed with both, and its margin is the number of bytes the toxic dictionary saves.
Margins above a calibrated threshold form the features of a logistic regression, which outputs a
probability.

Labels are document-level, and most of a toxic document is ordinary text. Zstandard's built-in
trainer selects by frequency and would fill both dictionaries with the same common words, so entries
are selected contrastively instead. The toxic dictionary holds words whose stems are far more
frequent in toxic text, and the ordinary dictionary holds fragments of ordinary text that resemble
those words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.execution import pin, create_literal_df
from roomcast.llm.arrays import RaggedArray, running_total, slice_by_budget
from roomcast.llm.frames import (
    Columns,
    as_list,
    sample_labelled_docs,
    with_text_metrics,
)
from roomcast.llm.logistic import fit_logistic, log_loss, sigmoid
from roomcast.llm.words import ALPHANUMERIC, UTF8_START_BYTE

# Zstandard skips entropy coding below 64 literal bytes, so only matches affect compressed size.
WINDOW_BYTES = 56
MIN_MATCH = 6
MAX_STEM_LENGTH = 12
MAX_WORD_LENGTH = 40
# Features are rolling sums over this many windows, so a long text does not dilute a toxic passage.
PASSAGE_WINDOWS = 64
THRESHOLDS = (0, 1, 2, 3, 4)
# Minimum toxic-to-ordinary frequency ratio for a toxic stem. It must also pass a significance test.
MIN_CONTRAST = 20

_NON_ALNUM_TO_SPACE = bytes(
    value if ALPHANUMERIC[value] else 0x20 for value in range(256)
)
_WINDOW_PATTERN = re.compile(
    rb"\S.{0,%d}(?!\S)|\S{%d}" % (WINDOW_BYTES - 1, WINDOW_BYTES)
)
# Zstandard stores a window uncompressed if it saves too little. This padding always saves enough.
_DICTIONARY_PADDING = b" " + bytes(24)
_SEPARATOR = b"\x01"
# Short words are padded so that every word, with its two surrounding spaces, reaches MIN_MATCH.
_MIN_WORD_LENGTH = MIN_MATCH - 2
_PAD_BYTE = b"\x02"
_WINDOW_BATCH_SIZE = 50_000
_MODEL_SCHEMA = """
    toxic_dictionary BINARY, ordinary_dictionary BINARY, threshold INT, intercept DOUBLE,
    weights ARRAY<DOUBLE>"""


@dataclass(frozen=True)
class ToxicityModel:
    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    threshold: int
    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        toxic_dict, ordinary_dict, threshold, intercept, weights = spark.read.parquet(
            folder
        ).first()
        return cls(
            bytes(toxic_dict),
            bytes(ordinary_dict),
            threshold,
            intercept,
            tuple(weights),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder as a single-row Parquet table."""
        *scalar_fields, weights = astuple(self)
        create_literal_df(
            spark, [(*scalar_fields, list(weights))], _MODEL_SCHEMA
        ).write.parquet(folder)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000
) -> ToxicityModel:
    """Train both dictionaries and calibrate on a sample of at most ``max_rows`` labelled texts.

    Rows with a null ID or label are ignored, and conflicting labels resolve to the maximum. Every
    sampled text is used, but each group of near-duplicates has the total weight of one text. With
    only one class, every text scores close to that class; with no labels, every text scores 0.5.
    """
    sample = _add_sample_weights(sample_labelled_docs(docs, labels, label, max_rows))
    word_freqs = pin(_aggregate_word_frequencies(sample))
    # A long token, as found in scripts written without spaces, counts as several words.
    n_words = F.ceil(F.length("word") / MAX_STEM_LENGTH)
    totals = word_freqs.agg(
        *(F.sum(n_words * F.col(name)) for name in ("toxic", "ordinary"))
    ).first()
    toxic_total, ordinary_total = (total or 0 for total in totals)
    prior = (toxic_total + 1) / (toxic_total + ordinary_total + 2)
    toxic_words = _select_toxic_words(word_freqs, prior, toxic_total)
    ordinary_fragments = _select_ordinary_fragments(word_freqs, toxic_words, prior)
    return _calibrate(
        sample, _build_dictionary(toxic_words), _build_dictionary(ordinary_fragments)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_windows`` and ``n_toxic_windows`` for each full ``text``.

    Every row, including duplicates, is scored independently on its text. Null and empty texts have
    no windows and score the same as a text with no toxic windows. Existing columns with the output
    names are overwritten. Empty input returns no rows.
    """

    def score_batch(texts: list[bytes]) -> Columns:
        margins = compute_window_margins(
            texts, model.toxic_dictionary, model.ordinary_dictionary
        )
        features = _extract_features(margins, model.threshold)
        return {
            "score": sigmoid(model.intercept + features @ model.weights),
            "n_windows": margins.lengths,
            "n_toxic_windows": margins.sums(margins.values > model.threshold),
        }

    return with_text_metrics(
        docs, "score DOUBLE, n_windows BIGINT, n_toxic_windows BIGINT", score_batch
    )


def compute_window_margins(
    texts: list[bytes], toxic_dict: bytes, ordinary_dict: bytes
) -> RaggedArray:
    """Return the ordinary minus the toxic compressed size for each window of each text."""
    windows_by_text = [_WINDOW_PATTERN.findall(_normalize_text(text)) for text in texts]
    windows = [
        b" " + window + _DICTIONARY_PADDING
        for text_windows in windows_by_text
        for window in text_windows
    ]
    margins = np.zeros(len(windows), np.int64)
    for sign, compressor in (
        (1, _build_compressor(ordinary_dict)),
        (-1, _build_compressor(toxic_dict)),
    ):
        for batch_slice in slice_by_budget(
            np.ones(len(windows), np.int64), _WINDOW_BATCH_SIZE
        ):
            frames = compressor.multi_compress_to_buffer(windows[batch_slice])
            margins[batch_slice] += sign * np.fromiter(
                map(len, frames), np.int64, len(frames)
            )
    return RaggedArray.from_lengths(
        margins, [len(text_windows) for text_windows in windows_by_text]
    )


def _normalize_text(text: bytes) -> bytes:
    """Lowercase (Unicode-aware), split on non-alphanumeric ASCII, pad short words and rejoin."""
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_NON_ALNUM_TO_SPACE)
        .split()
    )
    return b" ".join(
        map(bytes.ljust, words, repeat(_MIN_WORD_LENGTH), repeat(_PAD_BYTE))
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    # Hash and chain tables smaller than the dictionary would evict its earliest entries.
    table_log = max(15, len(content).bit_length())
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=MIN_MATCH,
        search_log=6,
        window_log=14,
        hash_log=table_log,
        chain_log=table_log,
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _build_dictionary(entries: list[bytes]) -> bytes:
    """Join the entries with the most frequent last, where back-references are cheapest.

    Trailing separators are appended because the end of a dictionary is never matched.
    """
    return _SEPARATOR.join(reversed(entries)) + _SEPARATOR * 8


def _extract_features(margins: RaggedArray, threshold: int) -> np.ndarray:
    """Return three log-scaled features per text.

    These are the maximum number of windows above ``threshold`` in any passage, the maximum total
    excess margin in any passage, and the text length in windows, capped at one passage.
    """
    excess = np.maximum(margins.values - threshold, 0)
    ends = np.arange(1, len(excess) + 1)
    starts = np.maximum(ends - PASSAGE_WINDOWS, margins.offsets[margins.rows])
    peaks = np.zeros((2, len(margins)), np.int64)
    for peak, prefix_sums in zip(peaks, map(running_total, (excess > 0, excess))):
        np.maximum.at(peak, margins.rows, prefix_sums[ends] - prefix_sums[starts])
    # Length only discounts toxic windows, so a text with none scores the same at any length.
    capped_length = np.minimum(margins.lengths, PASSAGE_WINDOWS) * (peaks[0] > 0)
    return np.log1p(np.column_stack([*peaks, capped_length]))


def _add_sample_weights(sample: DataFrame) -> DataFrame:
    """Add a ``weight`` of 1 / group size, grouping by minimum shingle hash and label.

    Otherwise near-duplicates would inflate the frequency of every word they contain.
    """

    def compute_min_hashes(texts: list[bytes]) -> Columns:
        return {"shingle": [_min_shingle_hash(text.split()) for text in texts]}

    hashed = pin(with_text_metrics(sample, "shingle BINARY", compute_min_hashes))
    weights = hashed.groupBy("shingle", "label").agg((1 / F.count("*")).alias("weight"))
    return hashed.join(F.broadcast(weights), ["shingle", "label"])


def _min_shingle_hash(words: list[bytes], width: int = 5) -> bytes:
    starts = range(max(len(words) - width, 0) + 1)
    return min(xxhash.xxh3_64_digest(b" ".join(words[i : i + width])) for i in starts)


def _split_subwords(word: bytes) -> list[bytes]:
    """Return the whole word plus the stem-length substrings starting at its character boundaries.

    This lets a term be learned at any offset. The whole word is omitted if it is too long or has
    characters of three or more bytes, which covers all scripts written without spaces.
    """
    is_whole_word = len(word) <= MAX_WORD_LENGTH and max(word) < 0xE0
    starts = (
        i
        for i in range(is_whole_word, len(word) - MIN_MATCH + 1)
        if UTF8_START_BYTE[word[i]]
    )
    return [word] * is_whole_word + list(
        {word[i : i + MAX_STEM_LENGTH] for i in starts}
    )


def _aggregate_word_frequencies(sample: DataFrame) -> DataFrame:
    """Return the weighted document frequency per class of each word, wrapped in spaces."""

    def extract_distinct_words(texts: list[bytes]) -> Columns:
        return {
            "words": [
                [b" %s " % word for word in {*_normalize_text(text).split()}]
                for text in texts
            ]
        }

    occurrences = with_text_metrics(
        sample, "words ARRAY<BINARY>", extract_distinct_words
    ).select(
        F.explode("words").alias("word"),
        (F.col("weight") * F.col("label")).alias("toxic"),
        (F.col("weight") * (1 - F.col("label"))).alias("ordinary"),
    )
    return occurrences.groupBy("word").agg(*_class_weight_sums())


def _aggregate_subword_frequencies(word_freqs: DataFrame) -> DataFrame:
    @F.arrow_udf("ARRAY<BINARY>")
    def to_subwords(words: pa.Array) -> pa.Array:
        return pa.array(map(_split_subwords, as_list(words)), pa.list_(pa.binary()))

    return pin(
        word_freqs.withColumn("word", F.explode(to_subwords("word")))
        .groupBy("word")
        .agg(*_class_weight_sums())
    )


def _class_weight_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("toxic", "ordinary")]


def _has_min_contrast(prior: float) -> Column:
    return F.col("toxic") / prior >= MIN_CONTRAST * F.col("ordinary") / (1 - prior)


def _select_toxic_words(
    word_freqs: DataFrame, prior: float, n_trials: int
) -> list[bytes]:
    """Return the words in toxic text that start with a toxic stem, most frequent first.

    Any word occurrence can flag a stem by chance, so the significance threshold grows with
    ``n_trials`` to correct for multiple comparisons. A subword contributes only its longest toxic
    stem, since the rest may belong to another word, and only if no longer entry contains that stem.
    """
    max_stem_length = F.least(F.length("word"), F.lit(MAX_STEM_LENGTH))
    stems = (
        _aggregate_subword_frequencies(word_freqs)
        .filter(max_stem_length >= MIN_MATCH)
        .withColumn(
            "size", F.explode(F.sequence(F.lit(MIN_MATCH - 1), max_stem_length))
        )
        .withColumn("stem", F.substring("word", 1, F.col("size")))
    )
    total_freq = F.col("toxic") + F.col("ordinary")
    log_likelihood_ratio = sum(
        F.when(
            F.col(name) > 0, F.col(name) * F.log(F.col(name) / total_freq / expected)
        ).otherwise(0)
        for name, expected in (("toxic", prior), ("ordinary", 1 - prior))
    )
    toxic_stems = stems.groupBy("stem").agg(*_class_weight_sums())
    toxic_stems = toxic_stems.filter(
        _has_min_contrast(prior) & (log_likelihood_ratio >= math.log1p(n_trials))
    )
    mostly_toxic = stems.filter(F.col("toxic") > F.col("ordinary"))
    matched = mostly_toxic.join(toxic_stems, "stem", "left_semi")
    longest_stems = matched.groupBy("word", "toxic").agg(F.max("stem").alias("stem"))
    is_whole_word = F.startswith("word", F.lit(b" ")) & F.endswith("word", F.lit(b" "))
    entries = longest_stems.withColumn(
        "word", F.when(is_whole_word, F.col("word")).otherwise(F.col("stem"))
    )
    matchable = entries.filter(F.length("word") >= MIN_MATCH)
    words = _sort_by_frequency_desc(matchable.groupBy("word").agg(F.sum("toxic")))
    lengths = range(MIN_MATCH, MAX_STEM_LENGTH + 1)
    spans = (
        (word, i, n)
        for word in words
        for n in lengths
        for i in range(len(word) - n + 1)
    )
    substrings = {word[i : i + n] for word, i, n in spans if n < len(word)}
    return [word for word in words if word not in substrings]


def _sort_by_frequency_desc(frequencies: DataFrame) -> list[bytes]:
    """Collect entries by descending weight, rounded so summation order cannot affect the result."""
    rows = (
        frequencies.toDF("entry", "weight")
        .orderBy(F.round("weight", 6).desc(), "entry")
        .collect()
    )
    return [bytes(row.entry) for row in rows]


def _select_ordinary_fragments(
    word_freqs: DataFrame, toxic_words: list[bytes], prior: float
) -> list[bytes]:
    """Return the longest ordinary fragments matching the toxic dictionary, most frequent first."""
    if not toxic_words:
        return []

    def match_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        whole_words = set(toxic_words)
        for word in toxic_words:
            for end in range(MIN_MATCH, len(word) + 1):
                for start in range(end - MIN_MATCH + 1):
                    automaton.add_word(
                        word[start:end].decode("latin-1"), word[start:end]
                    )
        automaton.make_automaton()
        for batch in batches:
            words = (word.decode("latin-1") for word in as_list(batch["word"]))
            matches_by_word = (automaton.iter(word) for word in words)
            fragments_by_word = [
                [match for _, match in matches if match not in whole_words]
                for matches in matches_by_word
            ]
            yield batch.set_column(
                0, "fragments", pa.array(fragments_by_word, pa.list_(pa.binary()))
            )

    matches_df = word_freqs.mapInArrow(
        match_fragments, "fragments ARRAY<BINARY>, toxic DOUBLE, ordinary DOUBLE"
    )
    fragment_freqs = (
        matches_df.withColumn("part", F.explode("fragments"))
        .groupBy("part")
        .agg(*_class_weight_sums())
    )
    low_contrast = fragment_freqs.filter(~_has_min_contrast(prior))
    fragments = _sort_by_frequency_desc(low_contrast.select("part", "ordinary"))
    substrings = {
        substring
        for fragment in fragments
        for substring in (fragment[1:], fragment[:-1])
    }
    return [fragment for fragment in fragments if fragment not in substrings]


def _calibrate(
    sample: DataFrame, toxic_dict: bytes, ordinary_dict: bytes
) -> ToxicityModel:
    """Fit a logistic regression per margin threshold and return the model with lowest log loss."""

    def compute_features(texts: list[bytes]) -> Columns:
        margins = compute_window_margins(texts, toxic_dict, ordinary_dict)
        return {
            "evidence": np.hstack(
                [_extract_features(margins, threshold) for threshold in THRESHOLDS]
            ).tolist()
        }

    features_df = with_text_metrics(sample, "evidence ARRAY<DOUBLE>", compute_features)
    rows = sorted(features_df.select("evidence", "label", "weight").collect())
    labels, sample_weights = (
        np.array([row[name] for row in rows]) for name in ("label", "weight")
    )
    all_features = np.array([row.evidence for row in rows]).reshape(
        len(rows), len(THRESHOLDS), 3
    )
    fits = []
    for threshold, features in zip(THRESHOLDS, all_features.swapaxes(0, 1)):
        intercept, weights = fit_logistic(
            features, labels, ridge=0.1, shares=sample_weights
        )
        loss = log_loss(intercept + features @ weights, labels, sample_weights)
        fits.append((loss, threshold, intercept, tuple(weights.tolist())))
    return ToxicityModel(toxic_dict, ordinary_dict, *min(fits)[1:])
