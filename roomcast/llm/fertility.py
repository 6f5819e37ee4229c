"""Document quality filtering based on tokeniser fertility.

Public vocabularies are trained on natural text, so low-quality text tokenises differently: noise
produces very short tokens, menus and runs of symbols produce tokens without letters, mojibake falls
back to raw bytes, and keyword stuffing repeats a few tokens. Normal values vary by language and
script, so each has its own band (accepted range) per metric. Bands can be supplied or fitted on the
full corpus.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.execution import is_broadcastable, pin
from roomcast.llm.arrays import RaggedArray, safe_ratio
from roomcast.llm.frames import (
    Columns,
    with_text_metrics,
    read_vocabulary,
    make_temp_column_name,
)
from roomcast.llm.pieces import load_codec
from roomcast.llm.statistics import (
    LETTER_OR_DIGIT,
    SYMBOL,
    WORD_CHARACTER,
    TextStatistics,
)


class BandTolerance(NamedTuple):
    """Minimum distance from the median to a band's bounds, even for a low-variance corpus."""

    relative: float
    absolute: float
    has_floor: bool
    has_ceiling: bool


TOLERANCES = {
    "chars_per_token": BandTolerance(0.25, 0.0, has_floor=True, has_ceiling=True),
    "letters_per_token": BandTolerance(0.15, 0.0, has_floor=True, has_ceiling=False),
    "byte_fallback_share": BandTolerance(0.0, 0.1, has_floor=False, has_ceiling=True),
    "token_entropy": BandTolerance(0.15, 0.0, has_floor=True, has_ceiling=False),
}

# Prior bands, used before any fitting. They are wide enough to accept any natural text.
DEFAULT_BANDS = {
    "chars_per_token": (0.3, 8.0),
    "letters_per_token": (0.25, float("inf")),
    "byte_fallback_share": (0.0, 0.95),
    "token_entropy": (0.4, float("inf")),
}

IQR_MULTIPLIER = 3.0
PRIOR_DOCS = 10
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Entropy is normalised by the maximum possible for min(n_tokens, ENTROPY_TOKENS) distinct tokens.
# Natural text plateaus near this value, so the ratio is nearly independent of text length.
ENTROPY_TOKENS = 512

FERTILITY_METRICS_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    script STRING, n_tokens BIGINT, chars_per_token DOUBLE, letters_per_token DOUBLE,
    byte_fallback_share DOUBLE, token_entropy DOUBLE, smallest_shingle BIGINT"""


def measure_fertility(
    docs: DataFrame,
    model_file: str,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add the ``FERTILITY_METRICS_SCHEMA`` columns and ``base_failed`` using a SentencePiece model.

    Each text is tokenised in full after collapsing whitespace, so formatting is not penalised. A
    text fails the base rules if it is too short or too many of its words are in repeated trigrams.
    Null and empty texts get zero for every metric and fail. Duplicate rows are retained, and
    existing columns with the same names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(model_file)
    )

    def compute_metrics(texts: list[bytes]) -> Columns:
        codec = load_codec(broadcast_model.value)
        stats = TextStatistics(texts)
        tokens = codec.encode([b" ".join(text.split()) for text in texts])
        word_chars = stats.count(WORD_CHARACTER)
        return {
            "n_words": stats.n_words,
            "word_chars": word_chars,
            "n_symbols": stats.count(SYMBOL),
            "n_dup_lines": stats.n_dup_lines,
            "n_repeat_words": stats.n_repeat_words(),
            "script": stats.script,
            "n_tokens": tokens.lengths,
            "chars_per_token": safe_ratio(word_chars + stats.n_words, tokens.lengths),
            "letters_per_token": safe_ratio(
                stats.count(LETTER_OR_DIGIT), tokens.lengths
            ),
            "byte_fallback_share": safe_ratio(
                tokens.sums(codec.is_byte[tokens.values]), tokens.lengths
            ),
            "token_entropy": _relative_entropy(tokens),
            "smallest_shingle": stats.smallest_shingle(),
        }

    base_failed = _fails_base_rules(min_words, max_repeat_percent)
    return with_text_metrics(
        docs, FERTILITY_METRICS_SCHEMA, compute_metrics
    ).withColumn("base_failed", base_failed)


def check_base_rules(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add only ``n_words``, ``n_repeat_words`` and ``base_failed``, which need no tokeniser."""

    def compute_metrics(texts: list[bytes]) -> Columns:
        stats = TextStatistics(texts)
        return {"n_words": stats.n_words, "n_repeat_words": stats.n_repeat_words()}

    metrics = with_text_metrics(
        docs, "n_words BIGINT, n_repeat_words BIGINT", compute_metrics
    )
    return metrics.withColumn(
        "base_failed", _fails_base_rules(min_words, max_repeat_percent)
    )


def fit_bands(
    metrics: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    prior_docs: int = PRIOR_DOCS,
) -> DataFrame:
    """Fit bands per script and per (script, language) on all rows that pass the base rules.

    A band extends ``iqr_multiplier`` interquartile ranges beyond the quartiles, or to the minimum
    in ``TOLERANCES`` if that is wider. The result has ``script``, ``lang`` (null for script-level
    bands) and a ``low`` and ``high`` per metric. Quartiles are exact to three decimals, so a group
    of any size reduces to a small histogram.

    Small samples give unreliable estimates, so bands are shrunk towards ``DEFAULT_BANDS``. The
    weight of the prior decreases smoothly with the document count and is 0.5 at ``prior_docs``.

    Rows with the same language and ``smallest_shingle``, which covers exact duplicates and most
    near-duplicates, count as one document with their median metrics. Otherwise a heavily duplicated
    text could determine a quartile and widen the band to admit itself and other low-quality text.
    """
    valid_docs = metrics.filter(~F.col("base_failed"))
    rounded = valid_docs.withColumns(
        {metric: F.round(metric, 3) for metric in TOLERANCES}
    )
    medians = [F.round(F.median(metric), 3).alias(metric) for metric in TOLERANCES]
    deduplicated = rounded.groupBy("script", "lang", "smallest_shingle").agg(*medians)
    quartiles = [
        F.percentile(metric, [0.25, 0.5, 0.75]).alias(metric) for metric in TOLERANCES
    ]
    group_stats = deduplicated.groupingSets(
        [("script", "lang"), ("script",)], "script", "lang"
    ).agg(
        F.count("*").alias("n_docs"), F.grouping("lang").alias("any_lang"), *quartiles
    )
    has_lang_or_is_rollup = F.col("lang").isNotNull() | (F.col("any_lang") == 1)
    prior_weight = prior_docs**2 / (F.pow("n_docs", 2) + prior_docs**2)
    bands = [
        _compute_band(metric, tolerance, iqr_multiplier, prior_weight)
        for metric, tolerance in TOLERANCES.items()
    ]
    return group_stats.filter(has_lang_or_is_rollup).select("script", "lang", *bands)


def apply_bands(
    metrics: DataFrame,
    bands: DataFrame,
    defaults: Mapping[str, tuple[float, float]] = DEFAULT_BANDS,
) -> DataFrame:
    """Add ``outside``, the list of out-of-range metrics, and the pass/fail flag ``kept``.

    Each row is checked against the bands for its script and language. If ``lang`` is null or has no
    bands, it falls back to the script-level bands and then to ``defaults``. Bounds are inclusive.
    """
    bands = pin(bands)
    prefix = make_temp_column_name(metrics)
    lang_bands_col = f"{prefix}lang"
    script_bands_col = f"{prefix}script"
    lang_bands = bands.filter(F.col("lang").isNotNull()).select(
        F.struct("*").alias(lang_bands_col)
    )
    script_bands = bands.filter(F.col("lang").isNull()).select(
        F.struct("*").alias(script_bands_col)
    )
    if is_broadcastable(
        bands.select("script", "lang", *(f"{metric}.*" for metric in TOLERANCES))
    ):
        lang_bands = F.broadcast(lang_bands)
        script_bands = F.broadcast(script_bands)

    def build_join_condition(struct_col: str, *keys: str) -> list[Column]:
        return [F.col(key) == F.col(struct_col)[key] for key in keys]

    def name_if_out_of_range(metric: str) -> Column:
        low, high = (
            F.coalesce(
                F.col(lang_bands_col)[metric][bound],
                F.col(script_bands_col)[metric][bound],
                F.lit(default),
            )
            for bound, default in zip(("low", "high"), defaults[metric])
        )
        return F.when(~F.col(metric).between(low, high), metric)

    return (
        metrics.join(
            lang_bands, build_join_condition(lang_bands_col, "script", "lang"), "left"
        )
        .join(script_bands, build_join_condition(script_bands_col, "script"), "left")
        .withColumn(
            "outside", F.array_compact(F.array(*map(name_if_out_of_range, TOLERANCES)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outside") == 0))
        .drop(lang_bands_col, script_bands_col)
    )


def evaluate_quality(
    docs: DataFrame,
    model_file: str,
    iqr_multiplier: float = IQR_MULTIPLIER,
    prior_docs: int = PRIOR_DOCS,
) -> DataFrame:
    """Compute metrics once, then fit and apply bands. All columns except ``text`` are preserved.

    Every row is evaluated, including duplicates, and null and empty texts are rejected. Rows
    without a ``lang`` use the script-level bands. Existing columns with the same names as the
    output columns are replaced. Empty input produces no rows.
    """
    if "lang" not in docs.columns:
        docs = docs.withColumn("lang", F.lit(None).cast("string"))
    metrics = pin(measure_fertility(docs, model_file).drop("text"))
    return apply_bands(metrics, fit_bands(metrics, iqr_multiplier, prior_docs))


def _fails_base_rules(min_words: int, max_repeat_percent: int) -> Column:
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (F.col("n_words") < min_words) | too_repetitive


def _compute_band(
    metric: str, tolerance: BandTolerance, iqr_multiplier: float, prior_weight: Column
) -> Column:
    q1, median, q3 = (F.col(metric)[i] for i in range(3))
    iqr_margin = iqr_multiplier * (q3 - q1)
    min_margin = tolerance.relative * median + tolerance.absolute
    low, high = F.least(q1 - iqr_margin, median - min_margin), F.greatest(
        q3 + iqr_margin, median + min_margin
    )
    low, high = (
        fitted + prior_weight * (prior - fitted)
        for fitted, prior in zip((low, high), DEFAULT_BANDS[metric])
    )
    low = low if tolerance.has_floor else F.lit(0.0)
    high = high if tolerance.has_ceiling else F.lit(np.inf)
    return F.struct(low.alias("low"), high.alias("high")).alias(metric)


def _relative_entropy(tokens: RaggedArray) -> np.ndarray:
    keys, counts = np.unique(tokens.rows << 32 | tokens.values, return_counts=True)
    probabilities = counts / tokens.lengths[keys >> 32]
    entropy = np.bincount(
        keys >> 32, -probabilities * np.log2(probabilities), len(tokens)
    )
    return entropy / np.log2(np.clip(tokens.lengths, 2, ENTROPY_TOKENS))
