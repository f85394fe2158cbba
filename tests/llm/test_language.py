"""Tests for language identification on held-out texts and rejection of unknown languages."""

import zlib

import pytest

from playmart.llm import queries
from playmart.llm.language import (
    drop_unknown_languages,
    fit_languages,
    identify_languages,
)
from tests.building import collect_sorted
from tests.llm.building import EDGE_CASE_ROWS, SYLLABLES, make_docs_df, generate_text


def make_labelled_rows(doc_ids: range) -> list[tuple]:
    languages = list(SYLLABLES)
    return [
        (i, generate_text(i, 5 + i % 97, languages[i % 4]), languages[i % 4].split()[0])
        for i in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    mislabelled_rows = [(i, generate_text(i, 60, "sch"), "oux") for i in range(-20, 0)]
    rows = [
        *make_labelled_rows(range(800)),
        *mislabelled_rows,
        (None, None, "none"),
        (1, "42", "digits"),
        *EDGE_CASE_ROWS,
    ]
    return fit_languages(make_docs_df(spark, rows), examples_per_language=150)


def test_identifies_language_of_held_out_texts_across_scripts(spark, model):
    rows = make_labelled_rows(range(1000, 1400))
    actual = collect_sorted(
        identify_languages(make_docs_df(spark, [row[:2] for row in rows]), model)
    )
    assert [row[:2] for row in actual] == [(doc_id, lang) for doc_id, _, lang in rows]
    assert all(0 < score <= 1 and is_kept for _, _, score, is_kept, _ in actual)
    assert (
        set(model.languages) == {"ka", "sch", "oux"}
        and list(model.languages).count("ka") > 1
    )


def test_unknown_languages_are_rejected_but_still_get_a_prediction(spark, model):
    docs_df = make_docs_df(
        spark,
        [
            (1, "γλώσσα που κανείς δεν έμαθε " * 9),
            (2, "xhq wvj bdf hxd plw yps " * 9),
            (3, generate_text(0)),
        ],
    )
    assert all(
        row[1] in model.languages
        for row in collect_sorted(identify_languages(docs_df, model))
    )
    assert collect_sorted(drop_unknown_languages(docs_df, model)) == collect_sorted(
        docs_df.filter("doc_id = 3")
    )


def test_prediction_uses_full_text(spark, model):
    text = generate_text(1, 300, "sch") + generate_text(2, 30_000, "oux")
    assert (
        identify_languages(make_docs_df(spark, [(1, text)]), model).first().lang_pred
        == "oux"
    )


def test_handles_edge_case_rows(spark, model):
    actual = collect_sorted(
        identify_languages(make_docs_df(spark, EDGE_CASE_ROWS), model)
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert [row[:4] for row in actual if row[1] == "und"] == [
        (doc_id, "und", 0, False) for doc_id in (None, 0, 1, 2, 5)
    ]


def test_breaks_ties_alphabetically(spark):
    docs_df = make_docs_df(spark, [(1, "same", "b"), (2, "same", "a")])
    assert [
        row[1]
        for row in collect_sorted(identify_languages(docs_df, fit_languages(docs_df)))
    ] == ["a", "a"]


def test_without_labels_predicts_undetermined_and_keeps_texts_with_letters(
    spark, model
):
    result_df = identify_languages(
        make_docs_df(spark, [(1, "text"), (2, "")]),
        fit_languages(make_docs_df(spark, [])),
    )
    assert [row[:4] for row in collect_sorted(result_df)] == [
        (1, "und", 0, True),
        (2, "und", 0, False),
    ]
    assert identify_languages(make_docs_df(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, recorded_dir, corpus):
    languages = dict(corpus.sql("SELECT doc_id, lang FROM documents").fetchall())
    actual = queries.document_languages(spark, recorded_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    correct = [
        row.kept and row.lang_pred == languages[row.doc_id]
        for row in actual
        if row.held_out
    ]
    assert len(actual) == len(languages) and sum(correct) > 0.98 * len(correct)
