import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from roomcast.llm.arrays import encode_composite_keys, slice_by_budget
from roomcast.llm.logistic import fit_logistic, sigmoid
from roomcast.llm.words import GenerationalCache, split_words


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab é\n\t\x1c", max_size=12).map(str.encode), max_size=6))
def test_split_words_matches_bytes_split_per_text(texts):
    words = split_words(texts)
    decoded_words = [[words.distinct()[i] for i in ids] for ids in words.ids]
    assert decoded_words == [text.split() for text in texts]


def test_composite_keys_stay_unique_when_packing_would_overflow():
    rows = np.random.default_rng(0).choice([0, 1, 2**40], (500, 4))
    pairs = {
        (tuple(row), code) for row, code in zip(rows, encode_composite_keys(*rows.T))
    }
    assert (
        len(pairs) == len({row for row, _ in pairs}) == len({code for _, code in pairs})
    )


def test_slice_by_budget_isolates_oversized_row():
    assert list(slice_by_budget(np.array([2, 2, 9, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


def test_generational_cache_returns_correct_results_across_evictions():
    length_cache = GenerationalCache(
        lambda words: [len(word) for word in words], capacity=3
    )
    for min_size in (0, 2, 60, 1, 62, 0):
        sizes = list(range(min_size, min_size + 6))
        assert length_cache([b"x" * size for size in sizes]) == sizes


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(2000, 8))
    labels = rng.random(2000) < sigmoid(1 + 2 * features[:, 0] - features[:, 1])
    intercept, weights = fit_logistic(features, labels, lasso=60)
    gradient = features.T @ (sigmoid(intercept + features @ weights) - labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    np.testing.assert_allclose(gradient[:2], [-60, 60], rtol=0.01)
    assert abs(gradient[2:]).max() <= 60
