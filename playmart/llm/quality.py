"""A quality classifier trained on graded ratings using ordinal regression on hashed text features.

All grades share one weight vector and differ only in their thresholds, so their cumulative probabilities never
cross. A corpus can be ranked by expected grade, or filtered on the probability of reaching a minimum grade.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size

from playmart.llm.documents import deterministic_random, prepare_texts
from playmart.llm.ordinal import SparseRows, fit_cumulative_link, tail_probabilities
from playmart.llm.tasks import Batches, batch_to_columns, map_batches, split_batches
from playmart.llm.terms import LETTERS, SIGNS, CodePoints, hash_to_bucket
from playmart.sources.scratch import materialize

FEATURE_BITS = 20
# Prefix length for stemming, which lets the model generalise across forms of a word.
STEM_LETTERS = 4
FITTING_STEPS = 100
# Features whose correlation with the grade is within this many standard errors of zero get no weight.
MIN_FEATURE_SCORE = 4.0


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _extract_features(texts: pa.Array) -> SparseRows:
    """Extract hashed binary features: words, stems, symbol runs and thermometer-encoded text statistics."""
    code_points = CodePoints(texts)
    words = code_points.runs()
    stems = code_points.runs(stem=STEM_LETTERS)
    symbols = code_points.runs(SIGNS)
    feature_keys = [
        _distinct(
            terms.owners << FEATURE_BITS
            | hash_to_bucket(terms.hashes + np.uint64(namespace << 32), FEATURE_BITS)
        )
        for namespace, terms in enumerate((words, stems, symbols), 1)
    ]
    letters = code_points.folded(LETTERS)
    uppercase_counts = np.add.reduceat(
        (letters > 0) & (letters != code_points.values),
        code_points.offsets[:-1],
        dtype=np.int32,
    )
    lines_by_text = [text.split("\n") for text in texts.to_pylist()]
    duplicate_line_ratios = np.array(
        [1 - len(set(lines)) / len(lines) for lines in lines_by_text]
    )
    smoothed_word_counts = words.counts + 1
    text_stats = (
        np.log2(smoothed_word_counts) * 2,
        np.bincount(feature_keys[0] >> FEATURE_BITS, minlength=len(texts))
        / smoothed_word_counts
        * 16,
        np.log2(1 + 4 * symbols.counts / smoothed_word_counts) * 4,
        np.log2(1 + 4 * uppercase_counts / smoothed_word_counts) * 4,
        np.log2(1 + np.diff(code_points.offsets) / smoothed_word_counts) * 4,
        np.log2(1 + smoothed_word_counts / list(map(len, lines_by_text))) * 2,
        duplicate_line_ratios * 16,
    )
    for stat_index, stat in enumerate(text_stats):
        rows, bins = np.nonzero(stat[:, None] >= np.arange(1, 33))
        feature_keys.append(
            rows << FEATURE_BITS
            | hash_to_bucket(
                (1 + bins + 32 * stat_index).astype(np.uint64), FEATURE_BITS
            )
        )
    entries = _distinct(np.concatenate(feature_keys))
    return SparseRows(
        len(texts), entries >> FEATURE_BITS, entries % 2**FEATURE_BITS, np.ones(1)
    )


@dataclass(frozen=True)
class QualityModel:
    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _extract_feature_batches(batches: Batches) -> Iterator[dict]:
    for batch in split_batches(batches):
        features = _extract_features(batch["text"])
        offsets = np.searchsorted(features.rows, np.arange(features.count + 1))
        yield batch_to_columns(batch) | {
            "features": pa.ListArray.from_arrays(
                offsets, features.columns.astype(np.int32)
            )
        }


def _training_sample(
    docs_df: DataFrame, ratings_df: DataFrame, max_ratings: int, max_entries: int
) -> pa.Table:
    valid_df = ratings_df.select(
        col("doc_id").cast("bigint"), col("grade").cast("double")
    ).dropna()
    sample_df = (
        valid_df.withColumn("ticket", deterministic_random("doc_id", "grade"))
        .orderBy("ticket")
        .limit(max_ratings)
    )
    examples_df = (
        prepare_texts(docs_df).drop("text_hash").join(broadcast(sample_df), "doc_id")
    )
    examples_df = materialize(
        map_batches(
            examples_df,
            _extract_feature_batches,
            "ticket double, grade double, features array<int>",
        )
    )
    sizes = (
        examples_df.groupBy("ticket")
        .agg(F.sum(size("features") + 1).alias("entries"))
        .toArrow()
        .sort_by("ticket")
    )
    sample_keys = sizes["ticket"].to_numpy()[
        np.cumsum(sizes["entries"].to_numpy()) <= max_entries
    ]
    return (
        examples_df.filter(col("ticket") <= float(sample_keys.max(initial=-1)))
        .toArrow()
        .sort_by("ticket")
    )


def _score_features(features: SparseRows, ranks: np.ndarray) -> np.ndarray:
    """Return the square root of each feature's likelihood-ratio (G-test) statistic for independence from the grade."""
    doc_freqs = features.column_sums(np.ones(features.count), 2**FEATURE_BITS)
    statistic = np.zeros(2**FEATURE_BITS)
    for rank, class_size in enumerate(np.bincount(ranks)):
        class_freqs = features.column_sums(ranks == rank, 2**FEATURE_BITS)
        for observed, marginal in (
            (class_freqs, doc_freqs),
            (class_size - class_freqs, features.count - doc_freqs),
        ):
            statistic += (
                2
                * observed
                * np.log(
                    np.maximum(observed, 1)
                    * features.count
                    / np.maximum(marginal * class_size, 1)
                )
            )
    return np.sqrt(statistic.clip(0))


def fit_quality(
    docs_df: DataFrame,
    ratings_df: DataFrame,
    max_ratings: int = 20_000,
    max_entries: int = 5_000_000,
) -> QualityModel:
    """Train on (doc_id, grade) ratings, where higher grades are better and a document may have multiple ratings.

    Training uses a hash-based sample of at most `max_ratings` ratings, capped at `max_entries` feature entries in
    total. Ratings with a null or no matching document are ignored. Features more strongly associated with the grade
    are regularised less, so a few informative words outweigh hundreds of neutral ones.
    """
    sample = _training_sample(docs_df, ratings_df, max_ratings, max_entries)
    grades, ranks = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    if len(grades) < 2:
        return QualityModel(grades, weights, np.zeros(0))
    feature_lists = sample["features"].combine_chunks()
    rows = pc.list_parent_indices(feature_lists).to_numpy()
    columns = feature_lists.flatten().to_numpy()
    excess_scores = (
        _score_features(SparseRows(len(ranks), rows, columns, np.ones(1)), ranks)
        - MIN_FEATURE_SCORE
    )
    selected = np.flatnonzero(excess_scores > 0)
    entry_mask = (excess_scores > 0)[columns]
    features = SparseRows(
        len(ranks),
        rows[entry_mask],
        np.searchsorted(selected, columns[entry_mask]),
        np.ones(1),
    )
    weights[selected], thresholds = fit_cumulative_link(
        features, ranks, np.sqrt(excess_scores[selected]), FITTING_STEPS
    )
    return QualityModel(grades, weights, thresholds)


def grade_documents(
    docs_df: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each row's full text and return (doc_id, expected_grade, tail_probability, kept, text_hash).

    `tail_probability` is P(grade >= `min_grade`), and `kept` is true if it is at least `min_probability`.
    A null text is scored as an empty one. A model trained on a single grade always predicts it; a model trained on
    no ratings returns null scores and keeps every row.
    """
    texts_df = prepare_texts(docs_df)
    if not len(model.grades):
        null_columns = (
            f"CAST(NULL AS double) AS {name}"
            for name in ("expected_grade", "tail_probability")
        )
        return texts_df.selectExpr("doc_id", *null_columns, "true AS kept", "text_hash")
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def grade_batches(batches: Batches) -> Iterator[dict]:
        grades = broadcast_model.value.grades
        weights = broadcast_model.value.weights
        thresholds = broadcast_model.value.thresholds
        for batch in split_batches(batches):
            tail_probs = tail_probabilities(
                _extract_features(batch["text"]).times(weights), thresholds
            )
            min_grade_prob = tail_probs[:, np.searchsorted(grades, min_grade)]
            predictions = {
                "tail_probability": min_grade_prob,
                "kept": min_grade_prob >= min_probability,
            }
            yield batch_to_columns(batch) | {
                "expected_grade": -np.diff(tail_probs) @ grades
            } | predictions

    schema = "doc_id bigint, expected_grade double, tail_probability double, kept boolean, text_hash bigint"
    return map_batches(texts_df, grade_batches, schema)
