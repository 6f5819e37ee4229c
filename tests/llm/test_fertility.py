import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roomcast.llm import fertility
from roomcast.llm.fertility import (
    ENTROPY_TOKENS,
    fit_bands,
    evaluate_quality,
    measure_fertility,
)
from roomcast.llm.frames import read_vocabulary
from tests.llm.corpus import (
    PIECE_MODEL,
    make_edge_case_rows,
    to_multiset,
    documents,
    prose,
    words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def test_base_counts_match_reference_on_edge_cases(spark):
    half_repeated = " ".join([*"abc" * 10, *map(str, range(30))])
    texts = [
        "a a a a",
        "x y\n\nx y\n \n \nx y\r\n<b>#</b>",
        half_repeated,
        "a b",
        "c a b c",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts))
    quality_df = evaluate_quality(documents(spark, rows, clashing=True), PIECE_MODEL)
    assert to_multiset(quality_df, "doc_id", *BASE_COLUMNS) == Counter(
        (i, *reference_base_counts(text)) for i, text in rows
    )
    # Of the texts that pass the base rules, only half_repeated falls outside a band.
    assert to_multiset(quality_df.filter("base_failed = kept"), "doc_id", "kept") == {
        (2, False): 1
    }


def test_fertility_matches_sentencepiece(spark):
    tokenizer = SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))
    texts = {"latin": prose(1, 900), "cyrillic": "Привет,\n  мир ᚠᚢ", "none": "12 34 🜁"}
    metrics_df = measure_fertility(
        documents(spark, list(enumerate(texts.values()))), PIECE_MODEL
    )
    for row in metrics_df.collect():
        normalized = " ".join(words(texts[row.script]))
        ids = tokenizer.encode(normalized)
        entropy = -sum(
            n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
        )
        assert row.text == texts[row.script]
        assert row.chars_per_token == pytest.approx((len(normalized) + 1) / len(ids))
        assert row.byte_fallback_share == pytest.approx(
            sum(map(tokenizer.is_byte, ids)) / len(ids)
        )
        assert row.token_entropy == pytest.approx(
            entropy / math.log2(min(len(ids), ENTROPY_TOKENS))
        )


def test_bands_apply_per_language_with_script_fallback(spark):
    def make_accented_text(seed):
        return prose(seed, 150).translate(str.maketrans("aeiou", "ąęîőů"))

    # Synthetic texts, deliberately corrupted for this test.
    anomalies = {
        200: make_accented_text("mislabelled"),
        201: " | ".join(prose("menu", 150).split()),
        202: " ".join(f"{word} 🜁" for word in prose("runes", 150).split()),
        203: " ".join(f"the the {word}" for word in prose("stuffed", 150).split()),
        400: prose("unnamed language", 150),
        401: prose("rare script", 150).translate(
            {c: c + 0x3CF for c in range(0x61, 0x7B)}
        ),
    }
    rows = [(i, prose(i, 150)) for i in range(150)] + [
        (300 + i, make_accented_text(i)) for i in range(35)
    ]
    lang = F.when(F.col("doc_id") < 300, "plain").when(
        F.col("doc_id") < 400, "accented"
    )
    docs = documents(spark, rows + list(anomalies.items())).withColumn("lang", lang)
    rejected_df = evaluate_quality(docs, PIECE_MODEL).filter(~F.col("kept"))
    reasons = dict(rejected_df.select("doc_id", "outside").collect())
    assert reasons.keys() == {200, 201, 202, 203}
    assert "chars_per_token" in reasons[200] and "letters_per_token" in reasons[201]
    assert "byte_fallback_share" in reasons[202] and "token_entropy" in reasons[203]


@pytest.mark.parametrize("ending", ["", " page{}"], ids=["exact", "near"])
def test_rejects_all_junk_when_a_third_of_rows_are_duplicated_junk(spark, ending):
    # Synthetic texts, deliberately corrupted for this test.
    def make_menu_text(seed):
        return " | ".join(prose(seed, 150).split())

    clean_rows = [(i, prose(i, 150)) for i in range(150)]
    junk_rows = [(i, make_menu_text(i)) for i in range(200, 210)]
    junk_rows += [
        (i, make_menu_text("copied") + ending.format(i)) for i in range(300, 380)
    ]
    docs = documents(spark, clean_rows + junk_rows).withColumn("lang", F.lit("plain"))
    kept_by_id = dict(
        evaluate_quality(docs, PIECE_MODEL).select("doc_id", "kept").collect()
    )
    assert kept_by_id == {i: i < 200 for i, _ in clean_rows + junk_rows}


def test_duplicates_of_clean_text_do_not_change_bands(spark):
    def collect_bands(rows):
        docs = documents(spark, rows).withColumn("lang", F.lit("plain"))
        return set(fit_bands(measure_fertility(docs, PIECE_MODEL)).collect())

    rows = [(i, prose(i, 60 + i)) for i in range(60)]
    expected = collect_bands(rows)
    assert len(expected) == 2 and collect_bands(rows + rows[:1] * 90) == expected


def test_bands_and_kept_flags_match_reference_across_language_sample_sizes(spark):
    accents = str.maketrans("aeiou", "ąęîőů")
    rows = [("plain", prose(i, 150)) for i in range(200)]
    rows += [
        (f"of {n}", prose(i, 150).translate(accents))
        for n in (1, 4, 29)
        for i in range(n)
    ]
    # Synthetic text, deliberately corrupted for this test.
    rows.append(("plain", " | ".join(prose("menu", 150).split())))
    quality_df = evaluate_quality(
        spark.createDataFrame(rows, ["lang", "text"]), PIECE_MODEL
    )
    bands_by_lang = {row.lang: row for row in fit_bands(quality_df).collect()}

    for lang, group in quality_df.toPandas().groupby("lang"):
        expected_kept = ~group.base_failed
        weight = len(group) ** 2 / (len(group) ** 2 + 100)
        for name, tolerance in fertility.TOLERANCES.items():
            q1, median, q3 = np.percentile(group[name].round(3), [25, 50, 75])
            iqr_margin = 3 * (q3 - q1)
            min_margin = tolerance.relative * median + tolerance.absolute
            band = min(q1 - iqr_margin, median - min_margin), max(
                q3 + iqr_margin, median + min_margin
            )
            band = weight * np.array(band) + (1 - weight) * np.array(
                fertility.DEFAULT_BANDS[name]
            )
            band = np.where(
                [tolerance.has_floor, tolerance.has_ceiling], band, [0, np.inf]
            )
            assert tuple(bands_by_lang[lang][name]) == pytest.approx(band, abs=0.005)
            expected_kept &= group[name].between(*band)
        assert (group.kept == expected_kept).all() and (~group.kept).sum() == (
            lang == "plain"
        )


def test_band_bounds_are_inclusive_and_script_ties_resolve_to_first(spark):
    metrics_df = measure_fertility(
        documents(spark, [(1, "ab жз")]), PIECE_MODEL, min_words=1
    )
    metrics_df = metrics_df.withColumn("lang", F.lit("mixed"))
    (row,), empty_bands = metrics_df.collect(), fit_bands(metrics_df.limit(0))
    zero_width_bands = {name: (row[name], row[name]) for name in fertility.TOLERANCES}
    assert (
        row.script == "latin"
        and fertility.apply_bands(metrics_df, empty_bands, zero_width_bands)
        .first()
        .kept
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, []), PIECE_MODEL).collect() == []
