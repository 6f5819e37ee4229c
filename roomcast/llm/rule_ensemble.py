"""An interpretable quality classifier based on RuleFit (Friedman and Popescu, 2008).

Shallow boosted trees are trained on text statistics from a labelled sample. The path to each node
is a candidate rule, and L1-regularized logistic regression selects a small subset. The selected
rules are compiled into a single column expression, which Spark evaluates using code generation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.arrays import safe_ratio
from roomcast.llm.frames import Columns, sample_labelled_docs, with_text_metrics
from roomcast.llm.logistic import fit_logistic, sigmoid
from roomcast.llm.statistics import SYMBOL, WORD_CHARACTER, TextStatistics
from roomcast.llm.words import build_byte_class

# Each class is measured as a fraction of the non-whitespace characters.
CHARACTER_SHARE_CLASSES = {
    "symbol_share": SYMBOL,
    "upper_share": build_byte_class(rb"[A-Z]"),
    "digit_share": build_byte_class(rb"[0-9]"),
    "stop_share": build_byte_class(rb"[.,;:]"),
    "exclaim_share": build_byte_class(rb"[!?]"),
    "non_ascii_share": build_byte_class(rb"[\xC0-\xFF]"),
}
FEATURE_COLUMNS = (
    "n_words",
    "chars_per_word",
    "words_per_line",
    "distinct_word_share",
    "repeat_word_share",
    "dup_line_share",
    *CHARACTER_SHARE_CLASSES,
)
LEARNING_RATE = 0.5
MIN_LEAF_ROWS = 2
_MODEL_SCHEMA = """
    place INT, conditions ARRAY<STRUCT<statistic STRING, is_above BOOLEAN, threshold DOUBLE>>,
    weight DOUBLE"""


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleEnsemble:
        intercept_row, *rows = sorted(spark.read.parquet(path).collect())
        rules = (
            (tuple(map(Condition._make, row.conditions)), row.weight) for row in rows
        )
        return cls(intercept_row.weight, tuple(rules))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per rule to a new directory, storing the intercept as an empty rule."""
        indexed_rules = enumerate([((), self.intercept), *self.rules])
        rows = [(index, list(rule), weight) for index, (rule, weight) in indexed_rules]
        spark.createDataFrame(rows, _MODEL_SCHEMA).coalesce(1).write.parquet(path)

    def score(self) -> Column:
        """Return the probability of label 1 as an expression over the rules' feature columns."""
        terms = (
            F.when(
                reduce(and_, (cond.holds(F.col(cond.statistic)) for cond in rule)),
                weight,
            )
            for rule, weight in self.rules
        )
        margin = sum((term.otherwise(0.0) for term in terms), F.lit(self.intercept))
        return 1 / (1 + F.exp(-margin))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``FEATURE_COLUMNS``, computed over each full text. Null and empty texts yield zeros."""

    def compute_features(texts: list[bytes]) -> Columns:
        stats = TextStatistics(texts)
        n_words = stats.n_words
        n_chars = stats.count(WORD_CHARACTER)
        return {
            "n_words": n_words.astype(float),
            "chars_per_word": safe_ratio(n_chars, n_words),
            "words_per_line": safe_ratio(n_words, stats.n_lines),
            "distinct_word_share": safe_ratio(stats.n_distinct_words, n_words),
            "repeat_word_share": safe_ratio(stats.n_repeat_words(), n_words),
            "dup_line_share": safe_ratio(stats.n_dup_lines, stats.n_lines),
        } | {
            name: safe_ratio(stats.count(mask), n_chars)
            for name, mask in CHARACTER_SHARE_CLASSES.items()
        }

    return with_text_metrics(
        docs, ", ".join(f"{name} DOUBLE" for name in FEATURE_COLUMNS), compute_features
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
) -> RuleEnsemble:
    """Fit a rule ensemble on the text statistics of up to ``max_rows`` sampled labelled documents.

    Rows with a null id or label are ignored, and duplicate rows count once. If only one class is
    present, the model has no rules and every text scores close to that class. With no labels,
    every text scores 0.5.
    """
    sample = compute_text_statistics(
        sample_labelled_docs(docs, labels, label_col, max_rows)
    )
    table = (
        sample.select("doc_id", "label", *FEATURE_COLUMNS).toArrow().sort_by("doc_id")
    )
    return fit_rules(
        {name: table[name].to_numpy() for name in FEATURE_COLUMNS},
        table["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add the feature columns and ``score`` (0 to 1), replacing columns with the same names.

    Every row, including duplicates, is scored on its text alone. Null text is treated as empty.
    Empty input returns no rows.
    """
    return compute_text_statistics(docs).withColumn("score", model.score())


def fit_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 3,
    l1_penalty: float = 0.5,
    seed: int = 0,
) -> RuleEnsemble:
    """Extract rules from boosted trees and fit their weights with lasso logistic regression."""
    candidates: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_boosted_rules(features, labels, n_trees, max_depth, seed), key=len
    ):
        # Deduplicate rules that match identical or complementary rows, keeping the shortest.
        matches = _evaluate_rule(rule, features)
        candidates.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)

    rules = list(candidates.values())
    design = np.array([_evaluate_rule(rule, features) for rule in rules], np.float32)
    intercept, weights = fit_logistic(
        design.reshape(len(rules), len(labels)).T, labels, l1_penalty
    )
    selected = [
        (rule, weight) for rule, weight in zip(rules, weights.tolist()) if weight
    ]
    return RuleEnsemble(
        intercept, tuple(sorted(selected, key=lambda entry: -abs(entry[1])))
    )


def _generate_boosted_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Yield rules from boosted trees, subsampling rows and features per tree for diversity."""
    rng = np.random.default_rng(seed)
    margins = np.full(
        len(labels), np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    )
    for _ in range(n_trees):
        probs = sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        feature_names = rng.choice(
            list(features), (len(features) + 1) // 2, replace=False
        ).tolist()
        rows = np.flatnonzero(rng.random(len(labels)) < 0.7)
        for rule, is_leaf in _grow_tree(
            features, feature_names, residuals, rows, (), max_depth
        ):
            if rule and is_leaf:
                in_leaf = _evaluate_rule(rule, features)
                margins[in_leaf] += (
                    LEARNING_RATE
                    * residuals[in_leaf].sum()
                    / (hessians[in_leaf].sum() + 1)
                )
            if rule:
                yield rule


def _grow_tree(
    features: dict[str, np.ndarray],
    feature_names: Sequence[str],
    residuals: np.ndarray,
    rows: np.ndarray,
    path: Rule,
    max_depth: int,
) -> Iterator[tuple[Rule, bool]]:
    """Grow a regression tree, yielding ``(path, is_leaf)`` for each node."""
    splits = [
        (*_find_best_split(features[name][rows], residuals[rows]), name)
        for name in feature_names
        if max_depth
    ]
    gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
    yield path, gain < 1e-9
    if gain >= 1e-9:
        for condition in Condition(name, False, threshold), Condition(
            name, True, threshold
        ):
            child_rows = rows[condition.holds(features[name][rows])]
            inherited = (cond for cond in path if cond[:2] != condition[:2])
            yield from _grow_tree(
                features,
                feature_names,
                residuals,
                child_rows,
                (*inherited, condition),
                max_depth - 1,
            )


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the best split's squared-error reduction and threshold (midpoint of adjacent values)."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    prefix_sums = np.cumsum(residuals[order])
    left_sizes = np.flatnonzero(np.diff(values) > 0) + 1
    left_sizes = left_sizes[
        (left_sizes >= MIN_LEAF_ROWS) & (len(values) - left_sizes >= MIN_LEAF_ROWS)
    ]
    if not len(left_sizes):
        return 0.0, 0.0
    left_sums = prefix_sums[left_sizes - 1]
    total = prefix_sums[-1]
    gains = (
        left_sums**2 / left_sizes
        + (total - left_sums) ** 2 / (len(values) - left_sizes)
        - total**2 / len(values)
    )
    split_index = left_sizes[gains.argmax()]
    return float(gains.max()), float(values[split_index - 1] + values[split_index]) / 2


def _evaluate_rule(rule: Rule, features: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(and_, (cond.holds(features[cond.statistic]) for cond in rule))
