"""Tests that the token store writes the reference token IDs in order and its perfect hash finds exactly the stored documents."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import perfect_hash, queries
from playmart.llm.text_encoder import TextEncoder
from playmart.llm.token_store import TokenStore, write_token_store
from playmart.llm.word_cache import tokenizer_file
from tests.building import collect_sorted
from tests.llm.building import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
)

FRAGMENTS = [*"    \n\t\r\x1c\x85\u00a0\u2003\u3000aast'.,1é漢", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(vocabulary)


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, batch):
    assert encoder.encode(pa.array(batch)).to_pylist() == list(map(plain_ids, batch))


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = tokenizer_file("word_bpe_49k.json")
    text = "Mixed CASE,  and   spaces"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert TextEncoder(path).encode(pa.array([text, ""])).to_pylist() == [expected, []]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 50_000])
def test_perfect_hash_is_minimal(size):
    fingerprints = perfect_hash.splitmix64(np.arange(size) * 3 - 10)
    pilots = perfect_hash.find_pilots(fingerprints)
    slots = perfect_hash.slot_indices(
        fingerprints, pilots[perfect_hash.bucket_indices(fingerprints, size)], size
    )
    assert sorted(slots) == list(range(size))


def test_query_matches_reference_tokenizer(spark, recorded_dir, texts, plain_ids):
    encoded = [np.array([*plain_ids(text), 2], "<u4") for text in texts.values()]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for doc_id, offset, ids in zip(texts, offsets, encoded)
    ]
    assert collect_sorted(queries.token_shards(spark, recorded_dir)) == expected


def test_shards_store_raw_ids_and_support_lookup_without_spark(
    spark, tmp_path, vocabulary, plain_ids
):
    texts = {
        i * 7 - 50: text
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, 5) for seed in range(40))]
        )
    }
    write_token_store(
        make_docs_df(spark, reversed(texts.items())),
        str(tmp_path),
        vocabulary,
        2,
        shards=5,
        keys_per_part=1,
    )

    token_stream = np.concatenate(
        [np.fromfile(shard, "<u2") for shard in sorted(tmp_path.glob("shard-*.bin"))]
    )
    assert token_stream.tolist() == [
        token for text in texts.values() for token in [*plain_ids(text), 2]
    ]
    store = TokenStore.open(str(tmp_path))
    actual = {
        doc_id: ids.tolist()
        for doc_id in range(-60, 400)
        if (ids := store.get(doc_id)) is not None
    }
    assert actual == {doc_id: [*plain_ids(text), 2] for doc_id, text in texts.items()}
    assert [
        row[0]
        for row in collect_sorted(store.fetch(spark.range(-60, 400).toDF("doc_id")))
    ] == list(texts)


def test_writes_all_edge_case_rows_and_uses_four_bytes_for_large_ids(
    spark, tmp_path, vocabulary, plain_ids
):
    docs_df = make_docs_df(spark, EDGE_CASE_ROWS)
    store = write_token_store(docs_df, str(tmp_path), vocabulary, end_id=70_000)
    assert sum(store.shard_tokens) == sum(
        len(plain_ids(text)) + 1 for _, text in EDGE_CASE_ROWS
    )
    assert store.get(0).tolist() == [70_000]

    fetched = collect_sorted(store.fetch(docs_df).select("doc_id", "start"))
    assert [doc_id for doc_id, _ in fetched] == sorted(
        doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None
    )
    assert len(set(fetched)) == len(dict(fetched))
    assert fetched[0][1] == sum(
        len(plain_ids(text)) + 1 for doc_id, text in EDGE_CASE_ROWS if doc_id is None
    )


def test_handles_empty_table_and_rejects_overwrite(spark, tmp_path, vocabulary):
    store = write_token_store(make_docs_df(spark, []), str(tmp_path), vocabulary, 2)
    assert store.get(1) is None and store.fetch(spark.range(3).toDF("doc_id")).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(make_docs_df(spark, []), str(tmp_path), vocabulary, 2)
