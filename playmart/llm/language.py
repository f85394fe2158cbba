"""Nearest-centroid language identification, with several centroids per language.

Each text is represented by the L2-normalised TF-IDF vector of its hashed letter n-grams. Spherical k-means fits each
language's centroids, so that different scripts and registers get their own. A text is assigned the language of the
centroid with the highest cosine similarity, and is rejected if it is much farther from that centroid than the
language's training texts of similar length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from playmart.llm.documents import (
    filter_by_decisions,
    deterministic_random,
    prepare_texts,
    sanitize_utf8,
)
from playmart.llm.tasks import (
    Batches,
    batch_to_columns,
    map_batches,
    split_batches,
    sum_partitions,
)
from playmart.llm.terms import LETTERS, CodePoints
from playmart.operators.ordering import top_per_group
from playmart.sources.scratch import materialize, create_local_df

UNDETERMINED = "und"
FEATURE_BITS = 13
FEATURES = 2**FEATURE_BITS
MAX_LANGUAGES = 1000
CLUSTERING_STEPS = 10
# Texts are bucketed by log2 of their letter count and compared within the same band.
LENGTH_BANDS = 32
MIN_TEXTS_PER_BAND = 5
# Reject a text if its cosine is both below this fraction of its band's mean and this many standard deviations below it.
REJECT_SHARE, REJECT_DEVIATIONS = 0.5, 4.0

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _ngram_counts(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield small batches with each text's hashed letter bigram and trigram counts and its length band.

    Each run of non-letters is collapsed to one space. Texts with no letters are assigned band 0.
    """
    for batch in split_batches(batches, row_bytes=FEATURES // 4):
        code_points = CodePoints(batch["text"])
        folded = code_points.folded(LETTERS)
        keep_mask = folded > 0
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[code_points.offsets[:-1]] = True
        lengths = np.add.reduceat(keep_mask, code_points.offsets[:-1], dtype=np.int32)
        folded = folded[keep_mask] + np.uint32(1)
        bigrams = (folded[:-1] * _HASH_MULTIPLIER + folded[1:]) * _HASH_MULTIPLIER
        trigrams = ((bigrams ^ bigrams >> 15)[:-1] + folded[2:]) * _HASH_MULTIPLIER
        counts = np.zeros((batch.num_rows, FEATURES), np.float32)
        for n, feature_ids in (
            (2, bigrams >> 32 - FEATURE_BITS),
            (3, trigrams >> 32 - FEATURE_BITS),
        ):
            for row, length, end in zip(
                counts, lengths.tolist(), np.cumsum(lengths).tolist()
            ):
                if length >= n:
                    row += np.bincount(
                        feature_ids[end - length : end - n + 1], minlength=FEATURES
                    )
        has_letter = [any(map(str.isalpha, text)) for text in batch["text"].to_pylist()]
        yield batch, counts, np.log2(lengths).astype(np.int64) * has_letter


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1e-30))[:, None]
    )


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * idf)


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    # Rejection threshold per centroid and length band: a text with a cosine at or below it is rejected.
    floors: np.ndarray

    def cosines(self, counts: np.ndarray) -> np.ndarray:
        return (
            (_tf_idf(counts, self.idf) @ self.centroids.T).clip(0, 1).astype(np.float64)
        )


def _accumulate_document_frequencies(totals: np.ndarray, batches: Batches) -> None:
    for batch, counts, _ in _ngram_counts(batches):
        totals += np.append(np.count_nonzero(counts, axis=0), batch.num_rows)


def _vectorise(idf: np.ndarray, batches: Batches) -> Iterator[dict]:
    for batch, counts, _ in _ngram_counts(batches):
        yield batch_to_columns(batch) | {
            "vector": [vector.tobytes() for vector in _tf_idf(counts, idf)]
        }


def _cluster(examples: pa.Table, num_clusters: int) -> pa.Table:
    """Return each cluster's vector sum from spherical k-means, initialised along the first principal component."""
    vectors = np.array(
        [
            np.frombuffer(row.as_buffer(), np.float32)
            for row in examples.sort_by("ticket")["vector"]
        ]
    )
    direction = vectors[0] - (mean := vectors.mean(axis=0))
    for _ in range(CLUSTERING_STEPS):
        projections = vectors @ direction - mean @ direction
        direction = _l2_normalize((projections @ vectors)[None])[0]
    assignments = projections.argsort().argsort() * num_clusters // len(vectors)
    for _ in range(CLUSTERING_STEPS):
        cluster_sums = (assignments == np.unique(assignments)[:, None]).astype(
            np.float32
        ) @ vectors
        assignments = (vectors @ _l2_normalize(cluster_sums).T).argmax(axis=1)
    return pa.table(
        {
            "lang": examples["lang"][: len(cluster_sums)],
            "total": [row.tobytes() for row in cluster_sums],
        }
    )


def _accumulate_cosine_stats(
    shared: Broadcast, totals: np.ndarray, batches: Batches
) -> None:
    """Accumulate cosine statistics by nearest centroid and length band.

    These are the total text count, then the count, sum and sum of squares of the correctly classified texts' cosines.
    A text that was used to fit a centroid is scored against the leave-one-out version of that centroid.
    """
    model, sum_norms = shared.value
    for batch, counts, bands in _ngram_counts(batches):
        cosines = model.cosines(counts)
        matches_label = (
            model.languages == batch["lang"].to_numpy(zero_copy_only=False)[:, None]
        )
        sampled = np.flatnonzero(batch["drawn"].to_numpy(zero_copy_only=False))
        assignments = np.where(matches_label, cosines, -1)[sampled].argmax(axis=1)
        dot_products = cosines[sampled, assignments] * sum_norms[assignments]
        cosines[sampled, assignments] = (dot_products - 1) / np.sqrt(
            np.maximum(sum_norms[assignments] ** 2 - 2 * dot_products + 1, 1)
        )
        nearest = cosines.argmax(axis=1)
        scores = cosines.max(axis=1)
        is_correct = matches_label[np.arange(len(nearest)), nearest]
        np.add.at(
            totals,
            (nearest, bands),
            np.stack(
                [bands > 0, is_correct, is_correct * scores, is_correct * scores**2],
                axis=1,
            ),
        )


def _rejection_thresholds(band_stats: np.ndarray) -> np.ndarray:
    """Return one language's threshold per band. A band with few texts inherits the next shorter band's looser one."""
    thresholds = np.zeros(LENGTH_BANDS)
    for band, (_, count, total, sum_squares) in enumerate(band_stats):
        if band and count >= MIN_TEXTS_PER_BAND:
            mean = total / count
            stddev = max(sum_squares / count - mean**2, 0) ** 0.5
            thresholds[band:] = max(
                min(REJECT_SHARE * mean, mean - REJECT_DEVIATIONS * stddev), 0
            )
    return thresholds


def _sampling_cutoffs(texts: DataFrame, sample_size: int) -> list[tuple[str, float]]:
    """Return each language's `ticket` cutoff that samples `sample_size` distinct texts, or all if it has fewer."""
    sample_keys = materialize(texts.select("lang", "ticket").distinct())
    language_counts = sample_keys.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    # Sampling keys are uniformly distributed, so only about twice the sample size needs to be ranked.
    with_counts = sample_keys.join(
        broadcast(
            create_local_df(
                texts.sparkSession, language_counts, "lang string, size bigint"
            )
        ),
        "lang",
    )
    candidates = with_counts.filter(col("ticket") * col("size") < 2 * sample_size + 50)
    return (
        top_per_group(candidates, ["lang"], ["ticket"], sample_size, "rank")
        .groupBy("lang")
        .agg(F.max("ticket"))
        .collect()
    )


def fit_languages(
    labelled: DataFrame, num_clusters: int = 4, examples_per_language: int = 500
) -> LanguageModel:
    """Fit a language identifier on the rows with a non-null `lang`, ignoring texts with no letters.

    Document frequencies and rejection thresholds are computed from all rows. Centroids are fitted on a hash-based
    sample of at most `examples_per_language` distinct texts per language. A centroid that mostly matches texts of
    other languages, which label noise can cause, is dropped unless it has the highest purity in its language.
    """
    spark = labelled.sparkSession
    texts = prepare_texts(labelled, sanitize_utf8("lang")).select(
        "lang", "text", deterministic_random("text").alias("ticket")
    )
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    cutoffs = _sampling_cutoffs(texts, examples_per_language)
    if not cutoffs:
        zeros = np.zeros((1, FEATURES), np.float32)
        return LanguageModel(
            zeros[0],
            zeros,
            np.array([UNDETERMINED], object),
            np.full((1, LENGTH_BANDS), -1),
        )
    texts = texts.join(
        broadcast(create_local_df(spark, cutoffs, "lang string, last double")), "lang"
    )
    texts = texts.withColumn("drawn", col("ticket") <= col("last"))

    frequencies = sum_partitions(
        texts, _accumulate_document_frequencies, (FEATURES + 1,)
    )
    idf = (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )

    examples = texts.filter("drawn").select("lang", "ticket", "text").distinct()
    examples = map_batches(
        examples, partial(_vectorise, idf), "lang string, ticket double, vector binary"
    )
    clusters = examples.groupBy("lang").applyInArrow(
        lambda group: _cluster(group, num_clusters), "lang string, total binary"
    )
    languages, cluster_sums = zip(*sorted(clusters.collect()))
    cluster_sums = np.array(
        [np.frombuffer(total, np.float32) for total in cluster_sums]
    )
    model = LanguageModel(
        idf,
        _l2_normalize(cluster_sums),
        np.array(languages, object),
        np.zeros((len(languages), LENGTH_BANDS)),
    )

    accumulate_stats = partial(
        _accumulate_cosine_stats,
        spark.sparkContext.broadcast((model, np.linalg.norm(cluster_sums, axis=1))),
    )
    stats = sum_partitions(texts, accumulate_stats, (len(languages), LENGTH_BANDS, 4))
    purity = stats[:, :, 1].sum(axis=1) / np.maximum(stats[:, :, 0].sum(axis=1), 1)
    same_language = model.languages == model.languages[:, None]
    keep_mask = purity >= np.minimum((same_language * purity).max(axis=1), 0.5)
    thresholds = np.array(
        [_rejection_thresholds(stats[mask].sum(axis=0)) for mask in same_language]
    )
    return replace(
        model,
        centroids=model.centroids[keep_mask],
        languages=model.languages[keep_mask],
        floors=thresholds[keep_mask],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score, kept, text_hash) for each row, based only on its full text.

    `score` is the cosine similarity to the nearest centroid, and ties go to the language that sorts first. A rejected
    text has `kept` set to false but still reports its nearest language. A text that is null or has no letters is
    labelled `und`, scores 0 and is rejected. A model fitted on no data labels every text `und`, and rejects only
    those that are null or have no letters.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Batches) -> Iterator[dict]:
        for batch, counts, bands in _ngram_counts(batches):
            cosines = broadcast_model.value.cosines(counts)
            nearest = cosines.argmax(axis=1)
            scores = cosines.max(axis=1)
            yield batch_to_columns(batch) | {
                "lang_pred": np.where(
                    bands > 0, broadcast_model.value.languages[nearest], UNDETERMINED
                ),
                "score": scores * (bands > 0),
                "kept": (bands > 0)
                & (scores > broadcast_model.value.floors[nearest, bands]),
            }

    schema = (
        "doc_id bigint, lang_pred string, score double, kept boolean, text_hash bigint"
    )
    return map_batches(prepare_texts(docs), predict, schema)


def drop_unknown_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, preserving all columns."""
    return filter_by_decisions(docs, identify_languages(docs, model).filter("NOT kept"))
