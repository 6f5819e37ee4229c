import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roomcast.execution import BROADCAST_BYTES_CONF
from roomcast.llm import lookups, suffix_tree
from roomcast.llm.sequences import NgramBatch, compute_sequence_key, compute_word_keys
from roomcast.llm.suffix_tree import SuffixTree, fit_suffix_tree, score_texts
from tests.llm.corpus import make_edge_case_rows, to_multiset, documents, lower, words

DEPTH = 3


class ReferenceSuffixTree:
    """Dict-based reference model. The empty token marks both the start and the end of a text."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][token] += 1
        self.total = self.after[()].total() + len(self.after[()]) + 1
        self.listed, self.chance = cache(self._listed), cache(self._chance)
        diverging = filter(self._diverges, list(self.after))
        self.retained = {
            context[i:] for context in diverging for i in range(len(context))
        }

    @staticmethod
    def steps(text):
        tokens = ["", *words(lower(text)), ""]
        return [
            (tuple(tokens[max(i - DEPTH, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def state(self, history):
        return (
            history
            if not history or history in self.retained
            else self.state(history[1:])
        )

    def _listed(self, context):
        counts = self.after[context]
        prior = suffix_tree.PRIOR_WEIGHT
        return {
            token: (n - suffix_tree.DISCOUNT + prior * self.chance(context[1:], token))
            / (counts.total() + prior)
            for token, n in counts.items()
            if n >= suffix_tree.MIN_SUCCESSOR_COUNT
        }

    def _chance(self, context, token):
        if not context:
            return (self.after[()][token] + 1) / self.total
        successor_probs = self.listed(context)
        parent_mass = sum(
            self.chance(context[1:], successor) for successor in successor_probs
        )
        backoff_weight = (1 - sum(successor_probs.values())) / (1 - parent_mass)
        return successor_probs.get(
            token, backoff_weight * self.chance(context[1:], token)
        )

    def _diverges(self, context):
        counts = self.after[context]
        if not context or counts.total() < suffix_tree.MIN_CONTEXT_COUNT:
            return False
        gain = sum(
            n
            * math.log10(self.chance(context, token) / self.chance(context[1:], token))
            for token, n in counts.items()
        )
        return gain > len(self.listed(context)) * math.log10(counts.total() + 1) / 2


def make_context_dependent_text(seed):
    """Generate text where the word after "of" depends on the one before; digits are independent."""
    rng = random.Random(seed)
    choices = ["Cup of tea", "piece of cake", "end of story", *"0123456789"]
    return " ".join([*rng.choices(choices, k=40), f"rare{rng.randrange(200)}"])


@pytest.fixture(scope="module")
def models(spark):
    rows = [(i, make_context_dependent_text(i)) for i in range(150)] + [
        row for row in make_edge_case_rows() if row[0] != 906
    ]
    tree = fit_suffix_tree(documents(spark, rows, clashing=True), DEPTH)
    return tree, ReferenceSuffixTree(text for _, text in rows)


def test_prunes_uninformative_contexts(models):
    tree, reference = models
    contexts_by_key = {
        compute_sequence_key(context): context for context in reference.after if context
    }
    retained = {contexts_by_key[row.key] for row in tree.contexts.retained().collect()}
    assert (
        retained == reference.retained
        and len(contexts_by_key) == len(reference.after) - 1
    )
    assert {("of",), ("cup", "of")} <= retained
    assert not {("3", "cup", "of"), ("1", "2"), ("of", "tea")} & retained


def test_scores_match_reference_on_unseen_and_edge_case_rows(spark, models):
    tree, reference = models
    rows = [
        (i, make_context_dependent_text(f"new {i}")) for i in range(20)
    ] + make_edge_case_rows()
    docs = documents(spark, rows, clashing=True).withColumn("original", F.col("text"))
    scored = score_texts(docs, tree).collect()
    assert Counter((row.doc_id, row.original) for row in scored) == Counter(rows)
    for row in scored:
        steps = reference.steps(row.original)
        base_score = sum(math.log10(reference.chance((), token)) for _, token in steps)
        score = sum(
            math.log10(reference.chance(reference.state(history), token))
            for history, token in steps
        )
        assert row.n_tokens == len(steps) and row.lift == "theirs"
        assert row.n_known == sum(reference.after[()][token] > 0 for _, token in steps)
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-9
        )
        assert row.score > row.base_score or row.doc_id not in range(20)


def test_learns_rare_context_and_successor_in_large_corpus(spark):
    texts = ["cup of tea"] * 9 + ["cup of cocoa"] * 3
    padding_df = spark.range(320).select(F.repeat(F.lit("x "), 10_000).alias("text"))
    rare_df = documents(spark, list(enumerate(texts))).select("text")
    tree = fit_suffix_tree(rare_df.union(padding_df), max_depth=1)
    retained = {row.key for row in tree.contexts.retained().collect()}
    assert {compute_sequence_key(["cup"]), compute_sequence_key(["of"])} <= retained
    (row,) = score_texts(documents(spark, [(1, "of cocoa")]), tree).collect()
    assert row.score > row.base_score + 2


@pytest.mark.parametrize("limit", [0, 2000])
def test_scores_match_reference_when_tree_exceeds_broadcast_limit(
    spark, setting, monkeypatch, limit
):
    """Also cover buckets shared across tasks and tag collisions (half the contexts share a tag)."""
    monkeypatch.setattr(lookups, "KEYS_PER_TASK", 500)
    monkeypatch.setattr(suffix_tree, "_tag_mask", lambda _: 1)
    setting(BROADCAST_BYTES_CONF, str(limit))
    texts = [make_context_dependent_text(i) for i in range(60)] + ["", None]
    tree = fit_suffix_tree(documents(spark, list(enumerate(texts[10:]))), DEPTH)
    reference = ReferenceSuffixTree(texts[10:])
    scored = score_texts(documents(spark, list(enumerate(texts))), tree).orderBy(
        "doc_id"
    )
    expected = [
        sum(
            math.log10(reference.chance(reference.state(history), token))
            for history, token in reference.steps(text)
        )
        for text in texts
    ]
    assert [row.score for row in scored.collect()] == pytest.approx(expected, rel=1e-9)


def test_save_and_load_preserve_contexts_and_scores(spark, models, tmp_path):
    tree, _ = models
    tree.save(f"{tmp_path}/tree")
    loaded = SuffixTree.load(spark, f"{tmp_path}/tree")
    assert to_multiset(loaded.contexts.retained(), "key") == to_multiset(
        tree.contexts.retained(), "key"
    )
    docs = documents(spark, [(1, make_context_dependent_text("new"))])
    assert score_texts(docs, loaded).collect() == score_texts(docs, tree).collect()


def test_probabilities_sum_to_one(models):
    _, reference = models
    for context in [(), ("of",), ("cup", "of"), ("7",)]:
        tokens = [*reference.after[()], "any unknown word"]
        assert sum(
            reference.chance(context, token) for token in tokens
        ) == pytest.approx(1)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB é\0\n\x1c", max_size=60), min_size=1))
def test_word_key_is_independent_of_batch_position(texts):
    batch = NgramBatch([text.encode() for text in texts])
    tokens = [
        token for text in texts for token in (*text.encode().lower().split(), b"")
    ]
    assert list(batch.keys(batch.tokens(), 1)) == [
        compute_word_keys([token])[0] for token in tokens
    ]


def test_words_differing_in_any_byte_or_length_have_distinct_keys():
    distinct_words = [
        bytes(word) for size in range(18) for word in product(b"\0\x80", repeat=size)
    ]
    assert len(set(compute_word_keys(distinct_words).tolist())) == len(distinct_words)


def test_empty_input_produces_root_only_tree(spark):
    tree = fit_suffix_tree(documents(spark, []))
    (row,) = score_texts(
        documents(spark, [(1, "two words")]).drop("doc_id"), tree
    ).collect()
    assert tuple(row) == (3, 0, 0.0, 0.0)
    assert score_texts(documents(spark, []), tree).collect() == []
