"""Tests that the shared-prefix Viterbi encoder and the decoder match the SentencePiece library."""

import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.piece_lattice import Lattice
from playmart.llm.sentence_pieces import PieceModel, decode_documents, encode_documents
from playmart.llm.word_cache import tokenizer_file
from playmart.sources.scratch import create_local_df
from tests.building import collect_sorted
from tests.llm.building import EDGE_CASE_ROWS, make_docs_df, sort_rows


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel.load(model_file)


def make_unigram_model(scores: dict[str, float], kind: int = 1) -> bytes:
    """Serialize a model protobuf containing `<unk>` and the given pieces, with default settings."""

    def serialize_piece(text: str, score: float, kind: int) -> bytes:
        body = (
            bytes([0x0A, len(text.encode())])
            + text.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        )
        return bytes([0x0A, len(body)]) + body

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, score, kind) for text, score in scores.items()
    )


def test_query_matches_sentencepiece_and_round_trips(
    spark, recorded_dir, texts, library
):
    expected = [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in zip(texts, library.encode(list(texts.values())))
    ]
    assert collect_sorted(queries.sentence_piece_ids(spark, recorded_dir)) == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.text("  ▁aaethinrs.-=é\n", max_size=80), min_size=1, max_size=8
    )
)
def test_matches_sentencepiece_on_arbitrary_text(model, library, batch):
    ids = model.encode(pa.array(batch))
    assert ids.to_pylist() == [library.encode(text) for text in batch]
    assert model.decode(ids).to_pylist() == [
        library.decode(row) or "" for row in ids.to_pylist()
    ]


def test_unigram_model_matches_sentencepiece():
    rng = random.Random(0)
    pieces = {
        *"▁abc",
        *(
            rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
            for _ in range(60)
        ),
    }
    serialized = make_unigram_model(
        {piece: -rng.randrange(512, 8192) / 1024 for piece in sorted(pieces)}
    )
    batch = [
        "".join(rng.choices("aaabbbcc  z.", k=rng.randrange(40))) for _ in range(500)
    ]
    reference = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    assert PieceModel(serialized).encode(
        pa.array(batch)
    ).to_pylist() == reference.encode(batch)


def test_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(make_unigram_model({"<mask>": 0}, kind=4))


def test_scores_each_trie_node_once():
    class CountingLattice(Lattice):
        steps = 0

        def _likeliest_step(self, path, candidates):
            self.steps += 1
            return super()._likeliest_step(path, candidates)

    words = ["▁car", "▁card", "▁cards", "▁care", "▁do"]
    lattice = CountingLattice({"▁car": (1, -1.0), "d": (2, -2.0)}, False, 0, [])
    ids, offsets = lattice.segment(words)
    assert list(ids[: offsets[3]]) == [1, 1, 2, 1, 2, 0]
    assert lattice.steps == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_encodes_and_decodes_edge_case_rows(spark, model_file, library):
    encoded_df = encode_documents(make_docs_df(spark, EDGE_CASE_ROWS), model_file)
    expected = sort_rows(
        (doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_sorted(encoded_df.select("doc_id", "ids")) == expected
    assert collect_sorted(decode_documents(encoded_df, model_file)) == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_literal_word_boundary_marker_does_not_round_trip(spark, model_file):
    assert (
        not encode_documents(make_docs_df(spark, [(1, "a▁b")]), model_file)
        .first()
        .round_trip
    )


def test_decodes_null_special_and_invalid_ids(spark, model_file, library):
    hello_ids = library.encode("Hello")
    rows = [
        (1, None),
        (2, [1, *hello_ids, 2]),
        (3, [*hello_ids, None, 10**6]),
        (4, [library.piece_to_id("<0xFF>")]),
    ]
    decoded_df = decode_documents(
        create_local_df(spark, rows, "doc_id bigint, ids array<int>"), model_file
    )
    assert collect_sorted(decoded_df) == [
        (1, ""),
        (2, "Hello"),
        (3, library.decode([*hello_ids, 0, 0])),
        (4, "\ufffd"),
    ]


def test_handles_empty_table(spark, model_file):
    assert encode_documents(make_docs_df(spark, []), model_file).isEmpty()
