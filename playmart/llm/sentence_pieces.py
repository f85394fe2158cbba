"""Encode texts to SentencePiece token ids and decode them back. Neither direction requires a shuffle.

Each task normalises a batch of texts, splits them into words with boundary markers, and segments the distinct words
in sorted order, so that common prefixes are scored once. The ids match those from the SentencePiece library.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from playmart.llm.documents import prepare_texts
from playmart.llm.piece_lattice import Lattice
from playmart.llm.tasks import Batches, map_batches, lengths_to_offsets, split_batches
from playmart.llm.word_cache import WordEncoder, byte_pairs

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE = 3
_MODEL_TYPE = 3
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: integers for varints, raw bytes otherwise."""
    fields = defaultdict(list)
    byte_iter = iter(message)

    def read_varint() -> int:
        byte = next(byte_iter)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    try:
        while True:
            field_number, wire_type = divmod(read_varint(), 8)
            size_or_value = (
                read_varint() if wire_type in (0, 2) else {1: 8, 5: 4}[wire_type]
            )
            fields[field_number].append(
                bytes([next(byte_iter) for _ in range(size_or_value)])
                if wire_type
                else size_or_value
            )
    except StopIteration:
        return fields


def _get_setting(message: bytes, field_number: int) -> int:
    """Return a field's last value, or 1 if it is absent. Every setting read in this module defaults to 1."""
    return _parse_protobuf_fields(message).get(field_number, [1])[-1]


class PieceModel(WordEncoder):
    """A unigram or BPE model without user-defined or unused pieces. Its tables are built where they are needed."""

    def __init__(self, serialized: bytes):
        super().__init__()
        self._serialized = serialized
        fields = _parse_protobuf_fields(serialized)
        self._types = [_get_setting(piece, _PIECE_TYPE) for piece in fields[_PIECES]]
        self._model_type = _get_setting(b"".join(fields[_TRAINER]), _MODEL_TYPE)
        normalizer = b"".join(fields[_NORMALIZER])
        self._drops_first_mark = _get_setting(
            normalizer, _ADD_DUMMY_PREFIX
        ) or _get_setting(normalizer, _REMOVE_EXTRA_SPACES)
        if self._model_type not in (_UNIGRAM, _BPE) or not set(self._types) <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported"
            )

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        return cls(Path(path).read_bytes())

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        """The SentencePiece processor that provides the vocabulary and normalisation rules."""
        return sentencepiece.SentencePieceProcessor(model_proto=self._serialized)

    def _pieces(self, piece_type: int) -> dict[str, int]:
        piece_ids = [
            piece_id for piece_id, kind in enumerate(self._types) if kind == piece_type
        ]
        return {self._library.id_to_piece(piece_id): piece_id for piece_id in piece_ids}

    @cached_property
    def _lattice(self) -> Lattice:
        pieces = {
            piece: (piece_id, self._library.get_score(piece_id))
            for piece, piece_id in self._pieces(_NORMAL).items()
        }
        byte_ids = [piece_id for _, piece_id in sorted(self._pieces(_BYTE).items())]
        return Lattice(
            pieces, self._model_type == _BPE, self._library.unk_id(), byte_ids
        )

    @cached_property
    def _word_borders(self) -> np.ndarray:
        """A lookup table of the byte pairs that form a word boundary.

        A pair qualifies if its second byte can start a boundary marker or is non-alphanumeric ASCII, and no piece
        contains the pair.
        """
        is_boundary = np.zeros((256, 256), bool)
        is_boundary[
            :,
            [
                WORD_BOUNDARY_MARKER.encode()[0],
                *(byte for byte in range(128) if not chr(byte).isalnum()),
            ],
        ] = True
        for piece in map(str.encode, self._pieces(_NORMAL)):
            for pair in zip(piece, piece[1:]):
                is_boundary[pair] = False
        return is_boundary.ravel()

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        return self._word_borders[byte_pairs(data)]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words).to_numpy()
        ids, offsets = self._lattice.segment(
            words.take(order).to_numpy(zero_copy_only=False)
        )
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids)).take(
            np.argsort(order)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._library.normalize(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        ids = self._encode_by_word(pa.array(normalized, pa.large_binary()))
        return ids if _BYTE in self._types else _merge_runs(ids, self._library.unk_id())

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes for each id: all mid-text surface forms, followed by all start-of-text forms."""
        inner_forms = [b""] * len(self._types)
        inner_forms[self._library.unk_id()] = self._library.decode(
            [self._library.unk_id()]
        ).encode()
        for piece, piece_id in self._pieces(_BYTE).items():
            inner_forms[piece_id] = bytes.fromhex(piece[3:5])
        initial_forms = inner_forms.copy()
        for piece, piece_id in self._pieces(_NORMAL).items():
            inner_forms[piece_id] = piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            initial_forms[piece_id] = inner_forms[piece_id].removeprefix(
                b" " if self._drops_first_mark else b""
            )
        return pa.array(inner_forms + initial_forms, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        vocab_size = len(self._types)
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, self._library.unk_id()
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        control_indices = np.flatnonzero(np.equal(self._types, _CONTROL)[flat_ids])
        flat_ids = np.delete(flat_ids, control_indices)
        offsets = offsets - np.searchsorted(control_indices, offsets)
        flat_ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(flat_ids)), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )


def _merge_runs(ids: pa.ListArray, token_id: int) -> pa.ListArray:
    """Collapse consecutive occurrences of `token_id` within each list into one."""
    flat_ids = ids.values.to_numpy()
    offsets = ids.offsets.to_numpy()
    repeats = np.setdiff1d(
        np.flatnonzero((flat_ids[1:] == token_id) & (flat_ids[:-1] == token_id)) + 1,
        offsets,
    )
    return pa.ListArray.from_arrays(
        offsets - np.searchsorted(repeats, offsets), np.delete(flat_ids, repeats)
    )


def encode_documents(docs_df: DataFrame, model_file: str) -> DataFrame:
    """Tokenize each row and return (doc_id, ids, n_tokens, round_trip). A null or empty text yields no ids.

    `round_trip` is true if the ids decode to the original text. It is false if normalisation changes the text, the
    text contains the word boundary marker itself, or a model without byte fallback sees an unknown character.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        PieceModel.load(model_file)
    )

    def encode_batches(batches: Batches) -> Iterator[dict]:
        for batch in split_batches(batches, PieceModel.BATCH_BYTES):
            ids = broadcast_model.value.encode(batch["text"])
            round_trip = pc.equal(broadcast_model.value.decode(ids), batch["text"])
            yield {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_tokens": ids.value_lengths(),
                "round_trip": round_trip,
            }

    schema = "doc_id bigint, ids array<int>, n_tokens bigint, round_trip boolean"
    return map_batches(
        prepare_texts(docs_df).select("doc_id", "text"), encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each (doc_id, ids) row to (doc_id, text).

    A null list decodes to an empty string, and control ids are skipped. Null and out-of-range ids decode as the
    unknown piece. Invalid UTF-8 bytes become replacement characters.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(
        PieceModel.load(model_file)
    )

    def decode_batches(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "text": broadcast_model.value.decode(batch["ids"]),
            }

    typed_df = encoded_df.selectExpr(
        "CAST(doc_id AS bigint)", "CAST(ids AS array<int>)"
    )
    return map_batches(typed_df, decode_batches, "doc_id bigint, text string")
