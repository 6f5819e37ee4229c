import math
import random
import re
import textwrap
from string import ascii_lowercase

import pytest

from roomcast.llm import toxicity
from roomcast.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
    compute_window_margins,
)
from tests.llm.corpus import make_edge_case_rows, documents, labels, prose

# Synthetic test data: nonsense words used as placeholders for insults.
INSULTS = ["zorkish", "zorkling", "glümph", "snarvel", "quibbox"]


def insulting(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, (prose if i % 5 else insulting)(i, 20 + i)) for i in range(300)]
    duplicates = [(1000 + i, insulting("copied", 200)) for i in range(40)]
    label_rows = [(i, int(i % 5 == 0 or i >= 1000)) for i, _ in rows + duplicates]
    label_rows += [(None, 1), (900, None), (901, 0), (1, 0)]
    docs = documents(spark, rows + duplicates + make_edge_case_rows(), clashing=True)
    return fit_toxicity(docs, labels(spark, "toxic", label_rows))


def score_texts(spark, model, texts):
    scored = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return [row.score for row in scored.orderBy("doc_id").collect()]


def test_classifies_unseen_texts(spark, model):
    assert (
        min(
            score_texts(spark, model, [insulting(f"new {i}", 9 * i) for i in range(30)])
        )
        > 0.5
    )
    assert (
        max(score_texts(spark, model, [prose(f"new {i}", 9 * i) for i in range(30)]))
        < 0.1
    )


def test_duplicated_toxic_text_adds_no_ordinary_words_to_toxic_dictionary(model):
    assert set(model.toxic_dictionary.replace(b"\x01", b"").decode().split()) == set(
        INSULTS
    )


def test_detects_uppercase_toxic_passage_at_end_of_long_text(spark, model):
    long_text = prose("long", 30_000)
    clean_score, toxic_score = score_texts(
        spark, model, [long_text, f"{long_text} GLÜMPH, GLÜMPH! (GLÜMPH)"]
    )
    assert clean_score < 0.1 < 0.5 < toxic_score


def test_only_window_with_insult_has_positive_margin(model):
    text = f"{prose(1, 40)} quibbox {prose(2, 40)}".encode()
    margins = compute_window_margins(
        [text], model.toxic_dictionary, model.ordinary_dictionary
    )
    assert len(margins.values) > 5 and (margins.values > 0).sum() == 1


def test_scores_match_per_window_reference_implementation(spark, model):
    dictionaries = model.ordinary_dictionary, model.toxic_dictionary

    def compute_margin(window):
        padded = b" %s %s" % (window.encode("latin-1"), bytes(24))
        ordinary_size, toxic_size = (
            len(toxicity._build_compressor(dictionary).compress(padded))
            for dictionary in dictionaries
        )
        return ordinary_size - toxic_size

    def compute_reference_score(text):
        words = re.findall(
            "[0-9a-z\x80-\xff]+", text.lower().encode().decode("latin-1")
        )
        windows = textwrap.wrap(" ".join(word.ljust(4, "\x02") for word in words), 56)
        excess = [
            max(compute_margin(window) - model.threshold, 0) for window in windows
        ]
        passages = [excess[start : start + 64] for start in range(len(excess) + 1)]
        max_flagged = max(sum(map(bool, passage)) for passage in passages)
        features = (
            max_flagged,
            max(map(sum, passages)),
            min(len(windows), 64) * bool(max_flagged),
        )
        terms = (
            weight * math.log1p(value) for weight, value in zip(model.weights, features)
        )
        return 1 / (1 + math.exp(-model.intercept - sum(terms)))

    texts = ["", "Zorkish!", prose(1, 50), *(insulting(i, 300 * i) for i in range(6))]
    assert score_texts(spark, model, texts) == pytest.approx(
        [*map(compute_reference_score, texts)]
    )


def test_learns_words_of_one_to_three_letters(spark):
    def make_text(seed, is_toxic):
        text = insulting(seed, 60) if is_toxic else f"{prose(seed, 60)} qzxa aqz"
        return (
            re.sub(r"zork\w+", "qzx", text)
            .replace("glümph", "qz")
            .replace("snarvel", "q")
        )

    label_rows = [(i, int(i % 5 == 0)) for i in range(300)]
    docs = documents(spark, [(i, make_text(i, is_toxic)) for i, is_toxic in label_rows])
    fitted_model = fit_toxicity(docs, labels(spark, "toxic", label_rows))
    toxic_texts = [
        f" {word} ".join(prose(i, 15) for i in range(4)) for word in ("qzx", "qz", "q")
    ]
    clean_score, *toxic_scores = score_texts(
        spark, fitted_model, [make_text("new", False), *toxic_texts]
    )
    assert clean_score < 0.1 < 0.5 < min(toxic_scores)


@pytest.mark.parametrize("clause", [8, 200])
def test_learns_term_embedded_in_unsegmented_text(spark, clause):
    # Synthetic test data: random characters, with a three-character placeholder for an insult.
    def make_unsegmented_text(seed, is_toxic):
        rng = random.Random(seed)
        characters = [chr(0x4E00 + rng.randrange(300)) for _ in range(120)]
        for _ in range(3 * is_toxic):
            characters.insert(rng.randrange(30, 120), "龘靐齉")
        return " ".join(
            "".join(characters[i : i + clause]) for i in range(0, 123, clause)
        )

    label_rows = [(i, int(i % 5 == 0)) for i in range(200)]
    docs = documents(
        spark, [(i, make_unsegmented_text(i, is_toxic)) for i, is_toxic in label_rows]
    )
    fitted_model = fit_toxicity(docs, labels(spark, "toxic", label_rows))
    scores = score_texts(
        spark,
        fitted_model,
        [make_unsegmented_text(f"new {i}", i < 10) for i in range(20)],
    )
    assert max(scores[10:]) < 0.1 < 0.5 < min(scores[:10])


def test_learns_and_matches_every_word_in_large_toxic_vocabulary(spark):
    # Synthetic test data: nonsense words with a shared stem, used as placeholders for insults.
    rng = random.Random(0)
    insults = [
        "zork" + "".join(rng.choices(ascii_lowercase, k=20)) for _ in range(6000)
    ]
    rows = [
        (i, " ".join(insults[i::60]) if i < 60 else prose(i, 100)) for i in range(200)
    ]
    labels_df = labels(spark, "toxic", [(i, int(i < 60)) for i, _ in rows])
    fitted_model = fit_toxicity(documents(spark, rows), labels_df)
    toxic = fitted_model.toxic_dictionary
    ordinary = fitted_model.ordinary_dictionary
    assert not set(insults) - set(toxic.replace(b"\x01", b"").decode().split())
    assert (
        compute_window_margins(
            [word[4:].encode() for word in insults], toxic, ordinary
        ).values.min()
        > 4
    )


def test_edge_case_rows_get_low_scores(spark, model):
    rows = score_toxicity(
        documents(spark, make_edge_case_rows(), clashing=True), model
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(0 < row.score < 0.1 and row.label == "theirs" for row in rows)
    assert {row.n_windows for row in rows if row.doc_id in (901, 902, 903)} == {0}


def test_model_save_and_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    assert ToxicityModel.load(spark, f"{tmp_path}/model") == model


def test_conflicting_labels_resolve_to_max_and_single_class_model_predicts_that_class(
    spark,
):
    docs = documents(spark, [(i, prose(i, 30)) for i in range(9)])
    conflicting_labels = [(i, label) for i in range(9) for label in (0, 1)]
    single_class_model = fit_toxicity(docs, labels(spark, "toxic", conflicting_labels))
    assert min(score_texts(spark, single_class_model, ["any text", None])) > 0.95


def test_empty_training_data_produces_neutral_scores(spark):
    empty_model = fit_toxicity(documents(spark, []), labels(spark, "toxic", []))
    assert score_texts(spark, empty_model, ["any text", None]) == [0.5, 0.5]
    assert score_texts(spark, empty_model, []) == []
