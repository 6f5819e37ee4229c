"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the pieces scans a text in one pass. At each position, its output
links list every piece that ends there, and each match updates that position's best Viterbi score.

For a unigram model, a path's score is the sum of its piece scores. BPE scores are merge priorities,
so their sum is meaningless. However, a sequence is a text's BPE encoding if and only if every pair
of adjacent pieces, re-encoded in isolation, yields the same two pieces (Berglund and van der Merwe,
2023). Scoring those transitions zero and forbidding all others lets the same pass reproduce the
SentencePiece library's encoding.
"""

from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roomcast.llm.arrays import RaggedArray
from roomcast.llm.frames import (
    Columns,
    as_list,
    with_text_metrics,
    configure_session,
    read_vocabulary,
)
from roomcast.llm.words import (
    UTF8_START_BYTE,
    GenerationalCache,
    pack_byte_pairs,
    split_at_boundaries,
)

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE = 3
_NORMAL = 1
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6
_MODEL_TYPE = 3
_UNIGRAM = 1
_BPE = 2
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_WIRE_TYPE_SIZES = {1: 8, 5: 4}

_UNKNOWN_PENALTY = 10


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize each full ``text`` and add ``piece_ids``, ``n_pieces`` and ``round_trip``.

    Null and empty texts have no pieces, and every row is encoded, including duplicates.
    ``round_trip`` is true when decoding reproduces the text. It is false if the model's normalizer
    changes the text, or if the text has a literal U+2581, which SentencePiece treats as a space.
    Existing columns with these names are overwritten, and empty input returns no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    def encode_batch(texts: list[bytes]) -> Columns:
        codec = load_codec(model.value)
        ids = codec.encode(texts)
        return {
            "piece_ids": ids.to_lists(),
            "n_pieces": ids.lengths,
            "round_trip": [
                original == decoded
                for original, decoded in zip(texts, codec.decode(ids))
            ],
        }

    return with_text_metrics(
        docs, "piece_ids ARRAY<INT>, n_pieces BIGINT, round_trip BOOLEAN", encode_batch
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``piece_ids`` into the ``text`` column.

    A null list decodes to an empty string, and control pieces produce no output. Null and
    out-of-vocabulary ids are treated as the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    model = configure_session(df.sparkSession).sparkContext.broadcast(
        read_vocabulary(model_file)
    )

    @F.arrow_udf("STRING")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = RaggedArray.from_lengths(
            id_lists.flatten().fill_null(-1).to_numpy(), lengths
        )
        texts = load_codec(model.value).decode(ids)
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return df.withColumn("text", decode_batch("piece_ids"))


class AhoCorasickAutomaton:
    """Character-level Aho-Corasick automaton. State 0 is the root and terminates output chains."""

    def __init__(self, pieces: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.piece: list[str] = [""]
        for piece in pieces:
            state = 0
            for character in piece:
                state = self.children[state].setdefault(character, len(self.piece))
                if state == len(self.piece):
                    self.children.append({})
                    self.piece.append("")
            self.piece[state] = piece

        self.failure = [0] * len(self.piece)
        self.output = [0] * len(self.piece)
        queue = deque(self.children[0].values())
        while queue:
            parent = queue.popleft()
            for character, state in self.children[parent].items():
                suffix = self.failure[state] = self.step(
                    self.failure[parent], character
                )
                self.output[state] = (
                    suffix if self.piece[suffix] else self.output[suffix]
                )
                queue.append(state)

    def step(self, state: int, character: str) -> int:
        while state and character not in self.children[state]:
            state = self.failure[state]
        return self.children[state].get(character, 0)


class PieceCodec:
    """Encodes and decodes batches of texts with a unigram or BPE model."""

    def __init__(self, model: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=model)
        piece_types, trainer_spec, normalizer_spec = _parse_model(model)
        self._is_bpe = trainer_spec.get(_MODEL_TYPE) == _BPE
        self._prefix = b" " if normalizer_spec.get(_DUMMY_PREFIX, 1) else b""
        self._squeezes = normalizer_spec.get(_SQUEEZE_SPACES, 1)
        self._rewrites = self._squeezes or normalizer_spec.get(_CHARACTER_MAP)

        pieces = [
            processor.id_to_piece(i).replace(SPACE_MARK, " ")
            for i in range(len(piece_types))
        ]
        self._names = pieces
        self._ids = {
            piece: i for i, piece in enumerate(pieces) if piece_types[i] == _NORMAL
        }
        self._priorities = {
            piece: processor.get_score(i) for piece, i in self._ids.items()
        }
        self._scores = (
            dict.fromkeys(self._ids, 0.0) if self._is_bpe else self._priorities
        )
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._automaton = AhoCorasickAutomaton(self._ids)

        self.is_byte = np.array(piece_types) == _BYTE
        self._byte_ids = {
            int(pieces[i][1:-1], 16): i for i in np.flatnonzero(self.is_byte).tolist()
        }
        piece_bytes = {i: piece.encode() for piece, i in self._ids.items()}
        self._is_boundary = _piece_boundaries(piece_bytes.values())
        piece_bytes |= {i: bytes([value]) for value, i in self._byte_ids.items()}
        piece_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self._spellings = RaggedArray.from_bytes(
            [piece_bytes.get(i, b"") for i in range(len(piece_types))]
        )

        self._stay_apart = lru_cache(2**18)(self._survive_merging)
        self._encode_units = GenerationalCache(
            lambda chunks: list(map(self._encode_unit, chunks))
        )

    def encode(self, texts: list[bytes]) -> RaggedArray:
        """Split texts at boundaries no piece can span, and encode each distinct chunk once."""
        normalized = [self._normalize(text) for text in texts]
        chunks = split_at_boundaries(
            normalized, lambda data: self._is_boundary[pack_byte_pairs(data)]
        )
        ids = RaggedArray.from_bytes(
            self._encode_units(chunks.distinct()), np.int32
        ).spell(chunks.ids)
        return ids if self._byte_ids else self._fuse_unknowns(ids)

    def decode(self, ids: RaggedArray) -> list[bytes]:
        unk_id = self._library.unk_id()
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < len(self.is_byte)), ids.values, unk_id
        )
        sequences = RaggedArray(valid_ids, ids.offsets)
        texts = as_list(self._spellings.spell(sequences).to_binary())
        return list(map(self._without_prefix, texts, sequences))

    def viterbi(self, chunk: str) -> list[str]:
        """Return the highest-scoring segmentation, emitting unknown characters individually."""
        automaton = self._automaton
        scores = self._scores
        is_bpe = self._is_bpe
        pieces = automaton.piece
        output = automaton.output
        is_valid_pair = self._stay_apart
        path_scores, last_pieces, state = [0.0], [""], 0
        for character in chunk:
            state = automaton.step(state, character)
            best_score = (
                -inf if character in scores else path_scores[-1] + self._unknown_score
            )
            best_piece = character
            match = state if pieces[state] else output[state]
            while match:
                piece = pieces[match]
                score = path_scores[-len(piece)] + scores[piece]
                if score > best_score and (
                    not is_bpe or is_valid_pair(last_pieces[-len(piece)], piece)
                ):
                    best_score, best_piece = score, piece
                match = output[match]
            path_scores.append(best_score)
            last_pieces.append(best_piece)

        path, end = [], len(chunk)
        while end:
            path.append(last_pieces[end])
            end -= len(last_pieces[end])
        return path[::-1]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as exactly these two pieces.

        ``left`` is empty at the start of a chunk.
        """
        symbols = [*left, *right]
        get_priority = self._priorities.get
        priorities = [get_priority(a + b, -inf) for a, b in zip(symbols, symbols[1:])]
        while priorities and (max_priority := max(priorities)) > -inf:
            idx = priorities.index(max_priority)
            merged = symbols[idx] = symbols[idx] + symbols.pop(idx + 1)
            del priorities[idx]
            if idx:
                priorities[idx - 1] = get_priority(symbols[idx - 1] + merged, -inf)
            if idx < len(priorities):
                priorities[idx] = get_priority(merged + symbols[idx + 1], -inf)
        return symbols == ([left, right] if left else [right])

    def _normalize(self, text: bytes) -> bytes:
        if self._rewrites:
            text = self._library.normalize(text.decode(errors="replace")).encode()
        elif text:
            text = self._prefix + text
        return text.replace(SPACE_MARK.encode(), b" ")

    def _without_prefix(self, text: bytes, ids: np.ndarray) -> bytes:
        """Strip the dummy prefix space added during encoding.

        Models that remove extra whitespace also drop leading space-only pieces.
        """
        for piece_id in ids if self._prefix or self._squeezes else ():
            piece = self._names[piece_id]
            text = text[1:] if piece.startswith(" ") else text
            if self._spellings.lengths[piece_id] and not (
                self._squeezes and piece == " "
            ):
                break
        return text

    def _encode_unit(self, chunk: bytes) -> bytes:
        ids = array("i")
        for piece in self.viterbi(chunk.decode(errors="replace")):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[value] for value in piece.encode())
            else:
                ids.append(self._library.unk_id())
        return ids.tobytes()

    def _fuse_unknowns(self, ids: RaggedArray) -> RaggedArray:
        """Collapse consecutive unknown pieces into one, for models without byte fallback."""
        is_unknown = ids.values == self._library.unk_id()
        keep_mask = np.ones(len(is_unknown), bool)
        keep_mask[1:] = ~(is_unknown[1:] & is_unknown[:-1] & (np.diff(ids.rows) == 0))
        return RaggedArray.from_lengths(ids.values[keep_mask], ids.sums(keep_mask))


@lru_cache(maxsize=1)
def load_codec(model: bytes) -> PieceCodec:
    """Return the model's codec, cached so each worker reuses the automaton across tasks."""
    return PieceCodec(model)


def _piece_boundaries(pieces: Iterable[bytes]) -> np.ndarray:
    """Return a byte-pair lookup table marking character boundaries that no piece spans."""
    is_boundary = np.tile(UTF8_START_BYTE, 256)
    is_boundary[[a << 8 | b for piece in pieces for a, b in zip(piece, piece[1:])]] = (
        False
    )
    return is_boundary


def _parse_model(model: bytes) -> tuple[list[int], dict, dict]:
    """Parse the piece types, trainer spec and normalizer spec from a serialized model."""
    piece_types = []
    specs = {_TRAINER: {}, _NORMALIZER: {}}
    for field_number, value in _fields(model):
        if field_number == _PIECE:
            piece_types.append(dict(_fields(value)).get(_PIECE_TYPE, _NORMAL))
        elif field_number in specs:
            specs[field_number].update(_fields(value))
    trainer_spec = specs[_TRAINER]
    if trainer_spec.get(_MODEL_TYPE, _UNIGRAM) not in (
        _UNIGRAM,
        _BPE,
    ) or trainer_spec.get(_SPACE_AS_SUFFIX):
        raise ValueError(
            "only unigram and BPE models that mark the start of a word are supported"
        )
    if {_USER_DEFINED, _UNUSED} & set(piece_types):
        raise ValueError("user-defined and unused pieces are not supported")
    return piece_types, trainer_spec, specs[_NORMALIZER]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) from a protobuf message: varints as ints, the rest as bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size = _WIRE_TYPE_SIZES.get(tag & 7)
            if size is None:
                size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
