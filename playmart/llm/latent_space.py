"""Latent semantic analysis by distributed randomised SVD, for comparing corpus passages with benchmark items.

The matrix has an L2-normalised TF-IDF row for every corpus passage and every item, and a column for every word in the
items. Out-of-vocabulary and repeated words cannot make a passage more similar to an item; they only contribute to its
norm. The items are given the same total weight as the corpus, since the top components would otherwise only capture
variation between ordinary passages.

The matrix is never materialized. Each partition multiplies a thin test matrix by its rows and then by their transpose,
and only the sum of these small products is decomposed (Halko, Martinsson and Tropp, SIAM Review 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from playmart.llm.tasks import (
    Batches,
    lengths_to_offsets,
    split_batches,
    sum_partitions,
)
from playmart.llm.terms import CodePoints, Terms, hash_to_bucket

TERM_BITS = 20
PASSAGE_WORDS = 16
OVERSAMPLING = 8
# Term id used to pad the last passage of a document.
PADDING_TERM = 2**TERM_BITS
_ROWS_PER_STEP = 64


@dataclass(frozen=True)
class Passages:
    """A batch of whole documents split into passages. Document n's passages start at row `offsets[n]` of `terms`."""

    batch: pa.RecordBatch
    words: Terms
    terms: np.ndarray
    offsets: np.ndarray

    @property
    def distinct_terms(self) -> np.ndarray:
        """`terms` with each row sorted and its duplicates replaced by `PADDING_TERM`."""
        terms = np.sort(self.terms, axis=1)
        is_duplicate = np.zeros(terms.shape, bool)
        is_duplicate.ravel()[1:] = terms.ravel()[1:] == terms.ravel()[:-1]
        is_duplicate[:, 0] = False
        return np.where(is_duplicate, PADDING_TERM, terms)


def _to_padded_rows(
    values: np.ndarray, counts: np.ndarray, width: int, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack consecutive groups of values into padded rows of `width`, starting a new row for each group."""
    offsets = lengths_to_offsets(-(-counts // width))
    rows = np.full((offsets[-1], width), pad_value)
    rows.ravel()[
        np.arange(len(values))
        + np.repeat((offsets * width - lengths_to_offsets(counts))[:-1], counts)
    ] = values
    return rows, offsets


def split_into_passages(batches: Batches) -> Iterator[Passages]:
    for batch in split_batches(batches):
        words = CodePoints(batch["text"]).runs()
        yield Passages(
            batch,
            words,
            *_to_padded_rows(
                hash_to_bucket(words.hashes, TERM_BITS),
                words.counts,
                PASSAGE_WORDS,
                PADDING_TERM,
            )
        )


def sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of `matrix` selected by each row of `indices`, which is a sparse-dense matrix product."""
    sums = np.empty((len(indices), matrix.shape[1]), matrix.dtype)
    ones = np.ones(indices.shape[1], matrix.dtype)
    for start in range(0, len(indices), _ROWS_PER_STEP):
        gathered = matrix.take(indices[start : start + _ROWS_PER_STEP].T, axis=0)
        np.dot(
            ones,
            gathered.reshape(len(ones), -1),
            out=sums[start : start + _ROWS_PER_STEP].ravel(),
        )
    return sums


def _accumulate_passage_frequencies(totals: np.ndarray, batches: Batches) -> None:
    counts = np.zeros(len(totals), np.int32)
    num_passages = 0
    for passages in split_into_passages(batches):
        np.add.at(counts, passages.distinct_terms.ravel(), np.int32(1))
        num_passages += len(passages.terms)
    totals += np.append(counts[:PADDING_TERM], num_passages)


def passage_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the passages containing each term. Index `PADDING_TERM` holds the total number of passages."""
    return sum_partitions(
        texts.select("text"), _accumulate_passage_frequencies, (PADDING_TERM + 1,)
    )


@dataclass(frozen=True)
class TermWeights:
    """Each term's inverse passage frequency and column index. Terms that appear in no item map to column 0."""

    idf: np.ndarray
    columns: np.ndarray
    column_idf: np.ndarray

    def squared_lengths(self, terms: np.ndarray) -> np.ndarray:
        """Return squared norms. Each word occurrence counts separately, making them additive over adjacent passages."""
        weights = self.idf.take(terms)
        return np.einsum("...i,...i->...", weights, weights)

    def term_vectors(self, basis: np.ndarray) -> np.ndarray:
        return (self.column_idf[:, None] * basis).astype(np.float32, order="C")


def _accumulate_gram_product(
    shared: Broadcast, totals: np.ndarray, batches: Batches
) -> None:
    """Add A.T @ (A @ test_matrix) for the partition's passages A. The caller applies A.T's IDF weights to the sum."""
    term_weights, term_vectors = shared.value
    for passages in split_into_passages(batches):
        columns = term_weights.columns.take(passages.distinct_terms)
        projections = (
            sum_rows(term_vectors, columns)
            / term_weights.squared_lengths(passages.terms)[:, None]
        )
        entries = np.flatnonzero(columns)
        entries = entries[np.argsort(columns.ravel()[entries], kind="stable")]
        counts = np.bincount(columns.ravel()[entries])
        active_columns = np.flatnonzero(counts)
        row_indices = entries // PASSAGE_WORDS
        counts = counts[active_columns]
        while len(active_columns):
            row_indices, offsets = _to_padded_rows(
                row_indices, counts, 8, len(projections)
            )
            projections = sum_rows(np.pad(projections, ((0, 1), (0, 0))), row_indices)
            counts = np.diff(offsets)
            totals[active_columns[counts == 1]] += projections[
                offsets[:-1][counts == 1]
            ]
            row_indices = np.flatnonzero(np.repeat(counts > 1, counts))
            active_columns = active_columns[counts > 1]
            counts = counts[counts > 1]


@dataclass(frozen=True)
class LatentSpace:
    weighting: TermWeights
    # Contribution of one occurrence of each column's word to a passage's embedding.
    term_vectors: np.ndarray
    # Embeddings of the items' L2-normalised TF-IDF vectors.
    item_vectors: np.ndarray
    singular_values: np.ndarray


def fit_latent_space(
    texts: DataFrame,
    frequencies: np.ndarray,
    items: Terms,
    rank: int,
    passes: int = 1,
    seed: int = 0,
) -> LatentSpace:
    """Fit the top `rank` components in `passes` full passes over `texts`, given their `passage_frequencies`.

    Every item must contain at least one word. The Gaussian test matrix is refined by two power iterations on the items
    alone, which need no pass over the corpus. Each additional pass is a power iteration on the whole matrix.
    """
    idf = np.append(
        1 + np.log((1 + frequencies[PADDING_TERM]) / (1 + frequencies[:PADDING_TERM])),
        0,
    ).astype(np.float32)
    item_rows, terms = np.divmod(
        np.unique(
            items.owners * PADDING_TERM + hash_to_bucket(items.hashes, TERM_BITS)
        ),
        PADDING_TERM,
    )
    vocabulary = np.append(PADDING_TERM, np.unique(terms))
    columns = np.zeros(PADDING_TERM + 1, np.min_scalar_type(len(vocabulary)))
    columns[vocabulary] = np.arange(len(vocabulary))
    term_weights = TermWeights(idf, columns, idf[vocabulary])
    item_columns = columns[terms]
    item_values = (
        idf[terms] / np.sqrt(np.bincount(item_rows, idf[terms] ** 2))[item_rows]
    )

    def project_items(matrix: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(item_rows, item_values * column[item_columns])
                for column in matrix.T
            ],
            axis=1,
        )

    def apply_item_gram(matrix: np.ndarray) -> np.ndarray:
        projections = project_items(matrix).T / len(items.counts)
        return np.stack(
            [
                np.bincount(item_columns, item_values * projection[item_rows])
                for projection in projections
            ],
            axis=1,
        )

    shape = (len(vocabulary), min(rank + OVERSAMPLING, len(vocabulary)))
    gram_product = apply_item_gram(
        apply_item_gram(np.random.default_rng(seed).standard_normal(shape))
    )
    for _ in range(max(passes, 1)):
        test_matrix = np.linalg.qr(gram_product).Q
        broadcast_weights = texts.sparkSession.sparkContext.broadcast(
            (term_weights, term_weights.term_vectors(test_matrix))
        )
        corpus_product = sum_partitions(
            texts.select("text"),
            partial(_accumulate_gram_product, broadcast_weights),
            shape,
        )
        gram_product = apply_item_gram(test_matrix) + term_weights.column_idf[
            :, None
        ] * corpus_product / max(frequencies[PADDING_TERM], 1)
        broadcast_weights.unpersist()

    # The Nystrom approximation recovers the factors of A.T @ A from this single product.
    eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ gram_product)
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    basis, singular_values, _ = np.linalg.svd(
        gram_product
        @ eigenvectors[:, is_significant]
        / np.sqrt(eigenvalues[is_significant]),
        full_matrices=False,
    )
    basis = basis[:, :rank]
    return LatentSpace(
        term_weights,
        term_weights.term_vectors(basis),
        project_items(basis),
        singular_values[:rank],
    )
