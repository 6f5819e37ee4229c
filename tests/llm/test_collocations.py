import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roomcast.execution import BROADCAST_BYTES_CONF
from roomcast.llm import collocations
from roomcast.llm.collocations import PhraseCounter, mine_collocations
from tests.llm.corpus import make_edge_case_rows, to_multiset, lower


def make_corpus_df(spark, rows):
    docs = spark.createDataFrame(rows, "lang STRING, text STRING").repartition(3)
    return docs.withColumns(
        dict.fromkeys(["a", "n", "key", "score", "first"], F.lit("theirs"))
    )


def reference_phrases(rows, top, min_count):
    counts, result = defaultdict(Counter), Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            tokens = re.findall(r"[^\x20\x09]+", segment)
            for width in (1, 2, 3):
                counts[lang or "und"].update(zip(*(tokens[i:] for i in range(width))))
    for lang, freq in counts.items():
        candidates = [
            phrase for phrase in freq if len(phrase) > 1 and freq[phrase] >= min_count
        ]
        nested = (
            (trigram[i : i + 2], trigram)
            for trigram in candidates
            if len(trigram) > 2
            for i in (0, 1)
        )
        subsumed = {
            bigram for bigram, trigram in nested if 2 * freq[trigram] >= freq[bigram]
        }
        scored = []
        for phrase in set(candidates) - subsumed:
            splits = (
                (k, freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            )
            score, _, *split_counts = min(
                (10**6 * freq[phrase] ** 2 // (x * y), k, x, y) for k, x, y in splits
            )
            scored.append(
                (-score, -freq[phrase], " ".join(phrase).encode(), split_counts)
            )
        n_tokens = sum(freq[phrase] for phrase in freq if len(phrase) == 1)
        for rank, (score, neg_count, phrase, split_counts) in enumerate(
            sorted(scored)[:top], 1
        ):
            result[
                lang, rank, phrase.decode(), -neg_count, *split_counts, n_tokens, -score
            ] += 1
    return result


def make_collocation_text(seed):
    """Generate synthetic text with fixed collocations and many words that always precede "the"."""
    rng = random.Random(seed)
    fixed_phrases = [
        "New York",
        "ad hoc",
        "Ñandú é",
        "z ω",
        "one two three",
        "ha ha ha ha",
        "york",
    ]
    choices = [
        *fixed_phrases,
        *(f"w{i} the" for i in range(30)),
        *(f"x{i}" for i in range(12)),
    ]
    separators = [" "] * 12 + ["\t", "  ", ".", ", ", "\n", "\x0b", "?", "\xa0"]
    return "".join(rng.choice(choices) + rng.choice(separators) for _ in range(300))


ROWS = [(["en", "es", None, "und"][i % 4], make_collocation_text(i)) for i in range(24)]
ROWS += [("odd", text) for _, text in make_edge_case_rows()] + [
    ("mute", None),
    ("brief", "a b"),
]


@pytest.mark.parametrize("top, limit", [(2, "0"), (12, "1000000"), (2000, "1000000")])
def test_phrases_match_brute_force_with_ties_and_edge_cases(spark, setting, top, limit):
    setting(BROADCAST_BYTES_CONF, limit)
    assert to_multiset(
        mine_collocations(make_corpus_df(spark, ROWS), top, 3), "*"
    ) == reference_phrases(ROWS, top, 3)


def test_trigram_expansion_prunes_only_prefixes_bounded_below_score_cutoff(
    spark, monkeypatch
):
    high_bound_phrases = [f"w{i} the" for i in range(20)] * 4
    tied_top_phrases = ["b c d", "p q"] * 4 + ["b", "p"]
    low_bound_phrases = [f"the x{i}" for i in range(30)] * 4
    rows = [
        ("en", text)
        for text in high_bound_phrases + tied_top_phrases + low_bound_phrases
    ]
    prefixes_per_round = []
    original_triples = PhraseCounter.triples

    def spy_triples(self, pairs, known, prefixes, suffixes):
        prefixes_per_round.append({row.phrase for row in prefixes.collect()})
        return original_triples(self, pairs, known, prefixes, suffixes)

    monkeypatch.setattr(PhraseCounter, "triples", spy_triples)
    (top_row,) = mine_collocations(
        make_corpus_df(spark, rows), top=1, min_count=4
    ).collect()
    assert (top_row.phrase, top_row.l, top_row.r, top_row.score) == (
        "b c d",
        5,
        4,
        800_000,
    )
    assert prefixes_per_round == [{*high_bound_phrases, "c d"}, {"b c", "p q"}]


def test_scores_are_exact_when_products_overflow_int64(spark):
    count = 10**14 + 1
    counts_df = spark.createDataFrame(
        [(count, count + 1, count)], "a BIGINT, l BIGINT, r BIGINT"
    )
    assert (
        counts_df.select(collocations._scaled_ratio("a", "a", "l", "r")).first()[0]
        == 999_999
    )


def test_empty_input_returns_no_phrases(spark):
    assert mine_collocations(make_corpus_df(spark, [])).collect() == []
