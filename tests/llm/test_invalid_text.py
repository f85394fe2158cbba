"""Parquet does not validate strings, so invalid UTF-8 bytes must decode to the replacement character."""

import pytest

from playmart.llm import (
    decontamination,
    html_text,
    language,
    quality,
    sentence_pieces,
    simhash,
    token_store,
    warc,
)
from playmart.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from playmart.llm.word_cache import tokenizer_file
from playmart.sources.scratch import new_scratch_path, create_local_df
from tests.building import collect_sorted
from tests.llm.building import generate_text


def make_df_with_marker(spark, marker: bytes):
    """Build synthetic rows usable as documents, pages, ratings or benchmark items, with `marker` in every text column."""
    df = create_local_df(
        spark,
        [(i, generate_text(i, 30).encode() + marker) for i in range(4)],
        "id bigint, raw binary",
    )
    numeric_exprs = (
        f"id AS {name}" for name in ("doc_id", "page_id", "item_id", "grade")
    )
    return df.selectExpr(
        *numeric_exprs,
        *(
            f"string(raw) AS {name}"
            for name in ("text", "lang", "answer", "url", "html")
        ),
    )


def stored_tokens(rows):
    store_dir = new_scratch_path(rows.sparkSession, "tokens")
    return token_store.write_token_store(
        rows, store_dir, tokenizer_file(BYTE_TOKENIZER), 2, shards=1
    ).fetch(rows)


OPERATORS = {
    "leaks": lambda rows: decontamination.find_leaks(rows, rows).select(
        "doc_id", "item_id"
    ),
    "html": html_text.extract_main_text,
    "language": lambda rows: language.identify_languages(
        rows, language.fit_languages(rows)
    ).drop("score"),
    "quality": lambda rows: quality.grade_documents(
        rows, quality.fit_quality(rows, rows), 2
    ),
    "pieces": lambda rows: sentence_pieces.encode_documents(
        rows, tokenizer_file(PIECE_MODEL)
    ),
    "tokens": stored_tokens,
    "archive": lambda rows: warc.write_archive(
        rows, new_scratch_path(rows.sparkSession, "archive")
    ).select("page_id", "url"),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_invalid_utf8_decodes_to_replacement_character(spark, operator):
    actual = collect_sorted(operator(make_df_with_marker(spark, b"\xff")))
    assert len(actual) == 4 and actual == collect_sorted(
        operator(make_df_with_marker(spark, "�".encode()))
    )


def test_filters_preserve_original_bytes(spark):
    df = make_df_with_marker(spark, b"\xff")
    deduplicated_df = simhash.drop_near_duplicates(df.union(df))
    assert collect_sorted(deduplicated_df.selectExpr("hex(text)")) == collect_sorted(
        df.selectExpr("hex(text)")
    )
