"""Token counting for byte-level BPE vocabularies, using vectorized rank-synchronous merging.

The distinct pre-tokens of a batch are concatenated into one ragged array of symbols. In each step,
all sequences merge their lowest-ranked pair at once, and sequences with nothing left to merge are
dropped from the working set. The symbols left in a finished sequence are its tokens.

A sequence is split wherever no merge can ever join two adjacent symbols, and the segments are
processed in parallel. This does not change the tokens, and saves a very long word from needing one
step for each rank it uses.

The normalizer and pre-tokenizer are loaded with the ``tokenizers`` library, so Unicode character
classes match it exactly. The library's BPE model is never run.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from roomcast.llm.arrays import RaggedArray
from roomcast.llm.frames import Columns, with_text_metrics, read_vocabulary
from roomcast.llm.words import (
    NOT_SPACE,
    GenerationalCache,
    pack_byte_pairs,
    split_at_boundaries,
    in_byte_class,
)

# Lookup table of byte pairs that can end a non-ASCII whitespace character in UTF-8.
_IS_MULTIBYTE_SPACE_SUFFIX = np.zeros(2**16, bool)
_IS_MULTIBYTE_SPACE_SUFFIX[
    [
        int.from_bytes(chr(code).encode()[-2:])
        for code in range(0x80, 0x3001)
        if chr(code).isspace()
    ]
] = True


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, using a ``tokenizers`` JSON file.

    No BOS or EOS token is added, and a special token appearing in a text counts as one token. Null
    and empty texts have zero counts. Every row is counted, including duplicates. Existing columns
    with the output names are overwritten. Empty input returns no rows.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_file)
    )

    def count_batch(texts: list[bytes]) -> Columns:
        counter = _load_counter(vocabulary.value)
        return {
            "n_bytes": [len(text) for text in texts],
            "n_tokens": counter.count(texts),
        }

    return with_text_metrics(docs, "n_bytes BIGINT, n_tokens BIGINT", count_batch)


class MergeTable:
    """BPE merge rules in rank order, each given as (left, right, merged) symbol IDs."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.asarray(merges, np.int64).reshape(-1, 3).T
        ranked_pairs = left << 32 | right
        # A pair's index is its rank. Pairs that can only be joined after other merges come last.
        self._pairs = pd.Index(
            np.append(
                ranked_pairs, np.setdiff1d(_find_mergeable_pairs(merges), ranked_pairs)
            )
        )
        self._no_rank = len(ranked_pairs)

    def surviving(self, sequences: RaggedArray) -> np.ndarray:
        """Return the number of symbols left in each non-empty sequence after all merges."""
        counts = sequences.lengths.copy()
        for sequence_ids in self.steps(sequences):
            np.subtract.at(counts, sequence_ids, 1)
        return counts

    def steps(self, sequences: RaggedArray) -> Iterator[np.ndarray]:
        """Yield one array per step, holding the sequence index of each merge in that step."""
        symbols = sequences.values.astype(np.int64)
        sequence_ids = sequences.rows
        is_last = np.zeros(len(symbols), bool)
        is_last[sequences.offsets[1:] - 1] = True
        # ranks[i] is the rank of the pair starting at symbol i.
        ranks = np.full(len(symbols), self._no_rank)
        is_stale = ~is_last
        while len(symbols):
            positions = np.flatnonzero(is_stale)
            pair_indices = self._pairs.get_indexer(
                symbols[positions] << 32 | symbols[positions + 1]
            )
            ranks[positions] = np.where(pair_indices < 0, self._no_rank, pair_indices)
            is_last[positions[pair_indices < 0]] = True

            segments = RaggedArray(symbols, np.append(0, np.flatnonzero(is_last) + 1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, segments.offsets[:-1]), segments.lengths
            )
            is_active = min_ranks < self._no_rank
            left = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            yield sequence_ids[left]

            symbols[left] = self._merged[ranks[left]]
            ranks[left], is_last[left], is_active[left + 1] = (
                self._no_rank,
                is_last[left + 1],
                False,
            )
            is_merged = np.zeros(len(symbols), bool)
            is_merged[left] = True

            symbols = symbols[is_active]
            sequence_ids = sequence_ids[is_active]
            ranks = ranks[is_active]
            is_last = is_last[is_active]
            is_merged = is_merged[is_active]
            is_stale = (is_merged | np.roll(is_merged, -1)) & ~is_last


class TokenCounter:
    """Count tokens in batches of texts, running the BPE merges only once per distinct word.

    Texts are split where whitespace begins, so the pre-tokenizer must not produce pre-tokens in
    which a non-whitespace character is followed by whitespace.
    """

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        _validate_bpe_spec(spec)
        model = spec["model"]
        token_ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(token_ids[a], token_ids[b], token_ids[a + b]) for a, b in pairs]
        )

        alphabet = ByteLevel.alphabet()
        self._inner, self._final = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
        for char in alphabet:
            self._inner[ord(char)], self._final[ord(char)] = (
                token_ids[char],
                token_ids[char + suffix],
            )

        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        tokenizer = Tokenizer.from_buffer(vocabulary)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._count_units = GenerationalCache(self._count_new_units)

    def count(self, texts: list[bytes]) -> np.ndarray:
        units = split_at_boundaries(texts, _find_whitespace_starts)
        counts = np.array(self._count_units(units.distinct()), np.int64)
        return units.ids.sums(counts[units.ids.values])

    def _count_new_units(self, units: list[bytes]) -> list[int]:
        pre_tokens, offsets, n_special = [], [0], []
        for unit in units:
            parts = self._special.split(unit.decode(errors="replace"))
            for part in parts:
                pre_tokens += [
                    token for token, _ in self._pre_tokenize(self._normalize(part))
                ]
            offsets.append(len(pre_tokens))
            n_special.append(len(parts) - 1)

        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        sequences = RaggedArray.from_lengths(
            self._inner[code_points], [len(token) for token in pre_tokens]
        )
        last_indices = sequences.offsets[1:] - 1
        sequences.values[last_indices] = self._final[code_points[last_indices]]
        counts = self._merges.surviving(sequences)
        return (
            RaggedArray(counts, np.array(offsets)).sums(counts)
            + np.array(n_special, int)
        ).tolist()


@lru_cache(maxsize=1)
def _load_counter(vocabulary: bytes) -> TokenCounter:
    return TokenCounter(vocabulary)


def _find_mergeable_pairs(merges: Sequence[tuple[int, int, int]]) -> np.ndarray:
    """Return all symbol pairs that can end up in one token, directly or after other merges."""
    children = defaultdict(list)
    for left, right, merged in merges:
        children[merged].append((left, right))

    @cache
    def get_edge_symbols(symbol: int, side: int) -> tuple[int, ...]:
        """Return a symbol and its merge-tree descendants along the left (0) or right (1) edge."""
        return tuple(
            {symbol}.union(
                *(
                    get_edge_symbols(pair[side], side)
                    for pair in children.get(symbol, ())
                )
            )
        )

    pairs = (
        pair
        for left, right, _ in merges
        for pair in product(get_edge_symbols(left, 1), get_edge_symbols(right, 0))
    )
    return np.fromiter((left << 32 | right for left, right in pairs), np.int64)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of consecutive positions (e.g. ``aaaa``), from the first."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_starts) % 2 == 0]


def _find_whitespace_starts(data: np.ndarray) -> np.ndarray:
    is_non_space = in_byte_class(data, NOT_SPACE)
    is_boundary = is_non_space[:-1] & ~is_non_space[1:]
    is_boundary[1:] &= ~_IS_MULTIBYTE_SPACE_SUFFIX[pack_byte_pairs(data[:-1])]
    return is_boundary


def _validate_bpe_spec(spec: dict) -> None:
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip", "normalized"
    pre_tokenizers = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
    if (
        spec["model"]["type"] != "BPE"
        or pre_tokenizers[-1]["type"] != "ByteLevel"
        or pre_tokenizers[-1]["add_prefix_space"]
        or any(spec["model"].get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
