import re

import numpy as np
import pandas as pd
import pytest

from roomcast.llm import rule_ensemble
from roomcast.llm.logistic import sigmoid
from roomcast.llm.rule_ensemble import (
    FEATURE_COLUMNS,
    RuleEnsemble,
    fit_quality_model,
    fit_rules,
    score_quality,
    compute_text_statistics,
)
from tests.llm.corpus import make_edge_case_rows, documents, labels, prose, words
from tests.llm.test_fertility import reference_base_counts


def make_rule_labeled_data(seed):
    features = dict(zip("abcd", np.random.default_rng(seed).random((4, 1500))))
    return features, (
        (features["a"] > 0.3) & (features["b"] <= 0.6) | (features["c"] > 0.9)
    ).astype(int)


def test_compiled_rules_learn_conjunctions_and_run_without_python_udfs(spark, capsys):
    model, (features, y_true) = fit_rules(
        *make_rule_labeled_data(0)
    ), make_rule_labeled_data(1)
    scored_df = spark.createDataFrame(pd.DataFrame(features)).select(
        model.score().alias("score")
    )
    scores = scored_df.toPandas()["score"].to_numpy()
    margins = model.intercept + sum(
        weight
        * np.all(
            [condition.holds(features[condition.statistic]) for condition in rule],
            axis=0,
        )
        for rule, weight in model.rules
    )
    np.testing.assert_allclose(scores, sigmoid(margins), atol=1e-12)
    assert np.mean((scores >= 0.5) == y_true) > 0.98
    assert len(model.rules) < 40 and " and " in str(model)
    scored_df.explain(extended=True)
    assert "Python" not in capsys.readouterr().out


def test_text_statistics_match_reference(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "Buy NOW! Buy NOW! Buy NOW?\n#1, 50% off; é\n#1, 50% off; é\n\n"),
    ]
    for row in compute_text_statistics(documents(spark, rows)).collect():
        text = row.text or ""
        n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words, _ = (
            reference_base_counts(text)
        )
        n_lines = sum(bool(words(line)) for line in text.split("\n"))
        char_classes = "[A-Z]", "[0-9]", "[.,;:]", "[!?]", "[^\x00-\x7f]"
        ratios = [
            (n_words, 1),
            (n_chars, n_words),
            (n_words, n_lines),
            (len(set(words(text))), n_words),
            (n_repeat_words, n_words),
            (n_dup_lines, n_lines),
            (n_symbols, n_chars),
            *((len(re.findall(pattern, text)), n_chars) for pattern in char_classes),
        ]
        assert [row[name] for name in FEATURE_COLUMNS] == [
            numerator / (denominator or 1) for numerator, denominator in ratios
        ]


def test_best_split_maximizes_gain_with_at_least_two_rows_per_side():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 12, 40).astype(float)
    residuals = rng.normal(size=40)

    def gain(threshold):
        sides = residuals[values <= threshold], residuals[values > threshold]
        sse_reduction = residuals.var() * 40 - sum(
            side.var() * len(side) for side in sides
        )
        return sse_reduction if min(map(len, sides)) >= 2 else 0

    distinct = np.unique(values)
    best_threshold = max((distinct[1:] + distinct[:-1]) / 2, key=gain)
    assert rule_ensemble._find_best_split(values, residuals) == pytest.approx(
        (gain(best_threshold), best_threshold)
    )


def test_save_and_load_round_trip_fitted_and_empty_ensembles(spark, tmp_path):
    for name, model in {
        "fitted": fit_rules(*make_rule_labeled_data(0)),
        "bare": RuleEnsemble(0.0, ()),
    }.items():
        model.save(spark, f"{tmp_path}/{name}")
        assert RuleEnsemble.load(spark, f"{tmp_path}/{name}") == model


def test_learns_to_detect_junk_from_bounded_sample_and_scores_edge_cases(spark):
    def make_text(i):
        # Synthetic texts, deliberately corrupted for this test.
        clean_text = prose(i, 40 + i)
        return [
            clean_text.replace(" ", "### "),
            "spam " * (40 + i),
            clean_text,
            clean_text,
        ][i % 4]

    rows = [(i, make_text(i)) for i in range(400)] + make_edge_case_rows()
    label_rows = [(i, int(i % 4 > 1)) for i in range(300)] + [
        (None, 0),
        (900, None),
        (901, 1),
        (2, 1),
    ]
    docs = documents(spark, rows, clashing=True)
    model = fit_quality_model(docs, labels(spark, "quality", label_rows), max_rows=200)
    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    held_out_rows = [row for row in scored if row.doc_id in range(300, 400)]
    assert all((row.score >= 0.5) == (row.doc_id % 4 > 1) for row in held_out_rows)
    blank_rows = [row for row in scored if row.doc_id in (901, 902, 903)]
    assert {row[name] for row in blank_rows for name in FEATURE_COLUMNS} == {0.0}


@pytest.mark.parametrize(
    "known, expected", [([], 0.5), ([(1, 1), (2, 0), (2, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, known, expected):
    docs = documents(spark, [(1, "a b"), (2, "c")])
    model = fit_quality_model(docs, labels(spark, "quality", known))
    scores = [row.score for row in score_quality(docs, model).collect()]
    assert scores == pytest.approx([expected] * 2, abs=0.05)
    assert score_quality(documents(spark, []), model).collect() == []
