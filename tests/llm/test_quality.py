"""Tests that ordinal regression recovers known parameters and grades held-out documents."""

import random

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.ordinal import SparseRows, fit_cumulative_link
from playmart.llm.quality import fit_quality, grade_documents
from playmart.sources.scratch import create_local_df
from tests.building import collect_sorted
from tests.llm.building import EDGE_CASE_ROWS, make_docs_df, generate_text

FLAWS = ["typo", "spam", "rant", "scam"]


def make_graded_text(seed: int) -> tuple[str, int]:
    """Return a synthetic text and its grade (5 minus the number of flaws)."""
    flaws = random.Random(seed).sample(FLAWS, seed % 5)
    return " ".join([generate_text(seed), *flaws]), 5 - len(flaws)


def make_ratings_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def essays(spark):
    return make_docs_df(spark, [(i, make_graded_text(i)[0]) for i in range(900)])


@pytest.fixture(scope="module")
def ratings(spark):
    return make_ratings_df(
        spark,
        [
            *((i, make_graded_text(i)[1]) for i in [*range(600), 1, 1]),
            (None, 1),
            (2, None),
            (5000, 9),
        ],
    )


@pytest.fixture(scope="module")
def model(essays, ratings):
    return fit_quality(essays, ratings)


def test_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2, -1, 0]
    thresholds = [-2, 0.5, 1]
    values = rng.standard_normal((20_000, 3))
    ranks = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = SparseRows(
        len(values), *np.indices(values.shape).reshape(2, -1), values.ravel()
    )
    fitted_params = fit_cumulative_link(features, ranks, np.full(3, 5.0), 100)
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.07
    )


def test_predicts_grades_of_held_out_texts(essays, model):
    assert (
        list(model.grades) == [1, 2, 3, 4, 5] and (np.diff(model.thresholds) > 0).all()
    )
    for doc_id, expected_grade, tail_prob, is_kept, _ in collect_sorted(
        grade_documents(essays.filter("doc_id >= 600"), model, min_grade=4)
    ):
        assert round(expected_grade) == make_graded_text(doc_id)[1]
        assert is_kept == (tail_prob >= 0.5) == (make_graded_text(doc_id)[1] >= 4)


@pytest.mark.parametrize("bound", [{"max_ratings": 1}, {"max_entries": 300}])
def test_limits_training_sample_size(essays, ratings, bound):
    model = fit_quality(essays, ratings, **bound)
    predictions_df = grade_documents(essays, model, 0).drop("doc_id", "text_hash")
    assert collect_sorted(predictions_df.distinct()) == [(*model.grades, 1, True)]


def test_handles_edge_case_rows(spark, model):
    actual = collect_sorted(
        grade_documents(make_docs_df(spark, EDGE_CASE_ROWS), model, min_grade=3)
    )
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        1 <= row[1] <= 5 and 0 <= row[2] <= 1 for row in actual
    )
    null_result, empty_result = (row[1:] for row in actual if row[0] in (0, 1))
    assert null_result == empty_result
    assert grade_documents(make_docs_df(spark, []), model, 3).isEmpty()


def test_without_ratings_keeps_all_rows(spark):
    docs_df = make_docs_df(spark, [(1, "text")])
    assert grade_documents(
        docs_df, fit_quality(docs_df, make_ratings_df(spark, [])), 1
    ).first()[:4] == (1, None, None, True)


def test_query_meets_per_class_recall_on_held_out_documents(
    spark, recorded_dir, corpus
):
    is_clean_by_id = dict(
        corpus.sql("SELECT doc_id, quality = 1 AND toxic = 0 FROM labels").fetchall()
    )
    held_out = [
        row
        for row in queries.quality_grades(spark, recorded_dir).collect()
        if row.held_out
    ]
    for is_clean, min_recall in ((True, 0.97), (False, 0.8)):
        correct = [
            row.kept == is_clean
            for row in held_out
            if is_clean_by_id.get(row.doc_id) == is_clean
        ]
        assert sum(correct) >= min_recall * len(correct) > 0
