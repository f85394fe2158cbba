"""Detect documents containing verbatim or paraphrased benchmark items using latent semantic retrieval.

A sliding window advances through each document one passage at a time and is compared with item excerpts by cosine
similarity in a latent space. The few resulting candidates are verified against the full item by longest common
subsequence (LCS), answer matching and exact n-gram matching. The corpus is only scanned, never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, zeroifnull

from playmart.llm.documents import filter_by_decisions, prepare_texts, sanitize_utf8
from playmart.llm.latent_space import (
    PASSAGE_WORDS,
    TERM_BITS,
    LatentSpace,
    Passages,
    fit_latent_space,
    passage_frequencies,
    split_into_passages,
    sum_rows,
)
from playmart.llm.subsequences import lcs_length, lcs_positions
from playmart.llm.tasks import Batches, map_batches, split_batches
from playmart.llm.terms import CodePoints, Terms, hash_to_bucket
from playmart.sources.scratch import materialize, create_local_df

# Maximum words per excerpt. Items are retrieved by excerpt so that partial quotations of long items are detected.
EXCERPT_WORDS = 32
# Size limits for each broadcast. Larger benchmarks are processed in chunks.
MAX_PART_BYTES, MAX_PART_EXCERPTS = 2**18, 1536
# More excerpts per latent dimension are harder to distinguish, which produces more false positives to verify.
EXCERPTS_PER_DIMENSION = 4
# Number of trailing words used as the answer when an item has none.
CLOSING_WORDS = 5
# Shorter common subsequences are treated as coincidental unless they cover the whole item.
MIN_COMMON_WORDS = 8
# An n-gram is template text if the fraction and number of distinct items containing it both exceed these thresholds.
TEMPLATE_SHARE, TEMPLATE_ITEMS = 0.5, 10
LEAK_SCHEMA = (
    "doc_id bigint, item_id bigint, cosine double, overlap double, has_answer boolean, is_quoted boolean, "
    "text_hash bigint"
)
_EXCERPTS_PER_BLOCK = 256


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for candidate retrieval (cosine similarity) and leak verification (overlap or quotation length)."""

    min_cosine: float = 0.3
    min_overlap: float = 0.5
    min_overlap_with_answer: float = 0.3
    min_quoted_words: int = 13


def _word_ngrams(
    words: list[int] | tuple[int, ...], size: int
) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(size)))


@dataclass(frozen=True)
class _LeakSearch:
    space: LatentSpace
    item_ids: list[int | None]
    items: Terms
    excerpts: Terms
    answers: Terms
    strictness: LeakThresholds
    declared_runs: set[tuple[int, ...]]
    widespread_runs: set[tuple[int, ...]]

    @cached_property
    def _blocks(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Excerpts grouped into blocks of (required window size in passages, excerpt indices, probe vectors).

        Both excerpts and windows are folded in using the inverse singular values, so common terms do not dominate.
        Each probe is also scaled to compensate for its excerpt's projection loss and for the other words in the
        window, so a cosine of about 1 indicates a full excerpt match regardless of excerpt length.
        """
        vectors = self.space.item_vectors
        sizes = self.excerpts.counts
        spans = (sizes + 2 * PASSAGE_WORDS - 2) // PASSAGE_WORDS
        # Components weaker than a single excerpt are mostly noise, so clamp the divisor to avoid amplifying them.
        weighted = vectors / np.maximum(self.space.singular_values**2, 1 / len(vectors))
        scales = np.sqrt(spans * PASSAGE_WORDS / sizes) / np.maximum(
            (weighted * vectors).sum(axis=1), 1e-12
        )
        probes = (weighted * scales[:, None]).astype(np.float32)
        return [
            (span, block, np.ascontiguousarray(probes[block].T))
            for span in np.unique(spans)
            for block in np.array_split(
                np.flatnonzero(spans == span),
                -(-(spans == span).sum() // _EXCERPTS_PER_BLOCK),
            )
        ]

    @cached_property
    def _surroundings(self) -> list[list[int]]:
        """Each excerpt's position within its item, as (item index, words before, words after)."""
        starts = self.excerpts.offsets[:-1]
        ends = self.excerpts.offsets[1:]
        items = self.items.owners[starts]
        return np.stack(
            [
                items,
                starts - self.items.offsets[items],
                self.items.offsets[items + 1] - ends,
            ],
            1,
        ).tolist()

    @cached_property
    def _template_runs(self) -> list[set[tuple[int, ...]]]:
        """The template n-grams excluded from quotation matching, per item.

        Frequent n-grams that cover more words than an excerpt and most of an item are treated as content rather
        than instructions, e.g. when all questions refer to the same passage.
        """
        size = self.strictness.min_quoted_words
        excluded = []
        undeclared = self.widespread_runs - self.declared_runs
        for item_idx, length in enumerate(self.items.counts):
            ngrams = list(_word_ngrams(self.items.of(item_idx).tolist(), size))
            covered = {
                start + i
                for start, ngram in enumerate(ngrams)
                if ngram in undeclared
                for i in range(size)
            }
            inferred = (
                set()
                if len(covered) > max(EXCERPT_WORDS, length / 2)
                else undeclared.intersection(ngrams)
            )
            excluded.append(inferred | self.declared_runs.intersection(ngrams))
        return excluded

    def _candidates(
        self, passages: Passages
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (document, excerpt, first passage, end passage, cosine) per run of consecutive matching windows."""
        weighting = self.space.weighting
        passage_counts = np.diff(passages.offsets)
        vectors = sum_rows(
            self.space.term_vectors, weighting.columns.take(passages.distinct_terms)
        )
        sq_norms = weighting.squared_lengths(passages.terms)
        doc_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
        window_vectors = vectors.copy()
        window_sq_norms = sq_norms.copy()
        prev_span = 1
        for span, block, probes in self._blocks:
            for step in range(prev_span, min(span, passage_counts.max())):
                boundary_indices = np.flatnonzero(
                    doc_indices[step:] != doc_indices[:-step]
                )
                for sums, values in (
                    (window_vectors, vectors),
                    (window_sq_norms, sq_norms),
                ):
                    boundary_sums = sums[boundary_indices]
                    sums[:-step] += values[step:]
                    sums[boundary_indices] = boundary_sums
            prev_span = span
            norms = np.sqrt(window_sq_norms)
            dot_products = window_vectors @ probes
            matches = np.flatnonzero(
                dot_products >= self.strictness.min_cosine * norms[:, None]
            )
            starts, probe_indices = np.divmod(
                matches[np.argsort(matches % len(block), kind="stable")], len(block)
            )
            is_new_run = (
                (np.diff(probe_indices) != 0)
                | (np.diff(doc_indices[starts]) != 0)
                | (np.diff(starts) > 1)
            )
            for run in (
                np.split(np.arange(len(starts)), np.flatnonzero(is_new_run) + 1)
                if len(starts)
                else ()
            ):
                first = starts[run[0]]
                last = starts[run[-1]]
                probe_idx = probe_indices[run[0]]
                cosine = (
                    dot_products[first : last + 1, probe_idx] / norms[first : last + 1]
                ).max()
                offset = passages.offsets[doc_indices[first]]
                yield doc_indices[first], block[
                    probe_idx
                ], first - offset, last - offset + span, min(float(cosine), 1.0)

    def _stretches(self, passages: Passages) -> list[list]:
        """Expand candidates to fit their full item and merge overlapping intervals.

        Returns (document, item, first word, end word, cosine) for each merged interval.
        """
        expanded, merged = [], []
        for doc_idx, excerpt_idx, first, end, cosine in self._candidates(passages):
            item_idx, words_before, words_after = self._surroundings[excerpt_idx]
            start = max(first * PASSAGE_WORDS - words_before, 0)
            expanded.append(
                [doc_idx, item_idx, start, end * PASSAGE_WORDS + words_after, cosine]
            )
        for interval in sorted(expanded):
            if (
                merged
                and merged[-1][:2] == interval[:2]
                and interval[2] < merged[-1][3]
            ):
                merged[-1][3:] = map(max, merged[-1][3:], interval[3:])
            else:
                merged.append(interval)
        return merged

    def _is_quoted(
        self, item_idx: int, item_words: list[int], doc_words: list[int]
    ) -> bool:
        """Check for a shared non-template n-gram of `min_quoted_words` words, most of them distinct."""
        size = self.strictness.min_quoted_words
        shared_ngrams = set(_word_ngrams(item_words, size)).intersection(
            _word_ngrams(doc_words, size)
        )
        return any(
            2 * len(set(ngram)) > size and ngram not in self._template_runs[item_idx]
            for ngram in shared_ngrams
        )

    def _confirm(
        self, item_idx: int, doc_words: np.ndarray, start: int, end: int
    ) -> dict | None:
        item_words = self.items.of(item_idx)
        answer = self.answers.of(item_idx)
        sequences = item_words.tolist(), doc_words[start:end].tolist()
        if lcs_length(*sequences) < min(len(item_words), MIN_COMMON_WORDS):
            return None
        weights = (
            self.space.weighting.idf[hash_to_bucket(item_words, TERM_BITS)].astype(
                np.float64
            )
            ** 2
        )
        overlap = float(weights[lcs_positions(*sequences)].sum() / weights.sum())
        answer = answer if len(answer) else item_words[-CLOSING_WORDS:]
        context = doc_words[start : end + len(answer) + PASSAGE_WORDS]
        has_answer = (
            len(context) >= len(answer)
            and (sliding_window_view(context, len(answer)) == answer).all(1).any()
        )
        threshold = (
            self.strictness.min_overlap_with_answer
            if has_answer
            else self.strictness.min_overlap
        )
        leak = {
            "overlap": overlap,
            "has_answer": bool(has_answer),
            "is_quoted": self._is_quoted(item_idx, *sequences),
        }
        return leak if overlap >= threshold or leak["is_quoted"] else None

    def run(self, batches: Batches) -> Iterator[list[dict]]:
        for passages in split_into_passages(batches):
            leaks = {}
            for doc_idx, item_idx, start, end, cosine in self._stretches(passages):
                leak = self._confirm(item_idx, passages.words.of(doc_idx), start, end)
                if (
                    leak
                    and leak["overlap"]
                    > leaks.get((doc_idx, item_idx), {"overlap": 0})["overlap"]
                ):
                    row = {
                        name: passages.batch[name][doc_idx].as_py()
                        for name in ("doc_id", "text_hash")
                    }
                    leaks[doc_idx, item_idx] = (
                        row
                        | leak
                        | {"item_id": self.item_ids[item_idx], "cosine": cosine}
                    )
            yield list(leaks.values())


def _iter_benchmark_chunks(benchmark_df: DataFrame, part_bytes: int) -> Iterator[list]:
    """Yield distinct items with at least one word in chunks of about `part_bytes`, fetching one partition at a time."""
    answer = (
        sanitize_utf8("answer")
        if "answer" in benchmark_df.columns
        else lit("").alias("answer")
    )
    df = benchmark_df.select(
        col("item_id").cast("bigint"), sanitize_utf8("text"), answer
    ).fillna({"answer": ""})
    chunk, chunk_bytes, excerpt_count = [], 0, 0
    for item in (
        df.filter("text IS NOT NULL").distinct().orderBy(*df.columns).toLocalIterator()
    ):
        if any(map(str.isalnum, item.text)):
            chunk.append(item)
            chunk_bytes += len(item.text.encode()) + len(item.answer.encode())
            excerpt_count += len(
                CodePoints([item.text]).runs().cut(EXCERPT_WORDS).counts
            )
            if chunk_bytes >= part_bytes or excerpt_count >= MAX_PART_EXCERPTS:
                yield chunk
                chunk, chunk_bytes, excerpt_count = [], 0, 0
    if chunk:
        yield chunk


def _item_ngrams(size: int, batches: Batches) -> Iterator[list[dict]]:
    """Yield each item's distinct word n-grams, plus an empty sentinel n-gram used to count all items."""
    for batch in split_batches(batches):
        items, rows = CodePoints(batch["text"]).runs(), []
        for item_idx in np.flatnonzero(items.counts):
            words = items.of(item_idx)
            ngrams = {
                words[start : start + size].tobytes()
                for start in range(len(words) - size + 1)
            }
            item_digest = xxhash.xxh3_128_digest(words.tobytes())
            rows += ({"wording": item_digest, "run": ngram} for ngram in (b"", *ngrams))
        yield rows


def _find_common_ngrams(benchmark_df: DataFrame, size: int) -> set[tuple[int, ...]]:
    """Return the n-grams that occur in most items of the full benchmark.

    The result is safe to collect: it holds at most twice as many n-grams as an average item.
    """
    texts_df = benchmark_df.select(sanitize_utf8("text")).filter("text IS NOT NULL")
    ngrams_df = map_batches(
        texts_df, partial(_item_ngrams, size), "wording binary, run binary"
    )
    counts_df = ngrams_df.groupBy("run").agg(count_distinct("wording").alias("items"))
    frequent_df = materialize(counts_df.filter(col("items") > TEMPLATE_ITEMS))
    [total_items] = frequent_df.agg(zeroifnull(F.max("items"))).first()
    common_rows = frequent_df.filter(
        col("items") > TEMPLATE_SHARE * total_items
    ).collect()
    return {
        tuple(np.frombuffer(ngram, np.uint64).tolist())
        for ngram, _ in common_rows
        if ngram
    }


def _run_distributed_search(search: _LeakSearch, texts_df: DataFrame) -> DataFrame:
    broadcast_search = texts_df.sparkSession.sparkContext.broadcast(search)
    leaks_df = materialize(
        map_batches(
            texts_df, lambda batches: broadcast_search.value.run(batches), LEAK_SCHEMA
        )
    )
    broadcast_search.unpersist()
    return leaks_df


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_rank: int = 128,
    strictness: LeakThresholds = LeakThresholds(),
    part_bytes: int = MAX_PART_BYTES,
    templates: Sequence[str] = (),
) -> DataFrame:
    """Return a `LEAK_SCHEMA` row for each document and each benchmark item it contains or quotes.

    `benchmark_df` has columns (item_id, text) and optionally `answer`. Case and punctuation are ignored. `overlap` is
    the fraction of the item's words found in order within one span of the document, with rare words weighted higher.
    A quotation is detected once it covers about `min_cosine` of an excerpt's weight. Items and documents with null
    text or no words never match. Duplicate items count once; duplicate documents are each reported.

    Quotation matching excludes text from `templates` and instructions shared by most items of the full benchmark.
    All other text is eligible, however many items share it. Template text still counts towards `overlap`.
    """
    size = strictness.min_quoted_words
    template_ngrams = {
        ngram
        for text in templates
        for ngram in _word_ngrams(CodePoints([text]).runs().hashes.tolist(), size)
    }
    common_ngrams = _find_common_ngrams(benchmark_df, size)
    texts_df = prepare_texts(docs_df)
    frequencies = passage_frequencies(texts_df)
    leaks_df = create_local_df(docs_df.sparkSession, [], LEAK_SCHEMA)
    for chunk in _iter_benchmark_chunks(benchmark_df, part_bytes):
        item_ids, questions, answers = map(list, zip(*chunk))
        items = CodePoints(questions).runs()
        answers = CodePoints(answers).runs()
        excerpts = items.cut(EXCERPT_WORDS)
        rank = max(
            min_rank,
            min(len(excerpts.counts), MAX_PART_EXCERPTS) // EXCERPTS_PER_DIMENSION,
        )
        space = fit_latent_space(texts_df, frequencies, excerpts, rank)
        search = _LeakSearch(
            space,
            item_ids,
            items,
            excerpts,
            answers,
            strictness,
            template_ngrams,
            common_ngrams,
        )
        leaks_df = leaks_df.union(_run_distributed_search(search, texts_df))
    return leaks_df


def drop_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    strictness: LeakThresholds = LeakThresholds(),
    templates: Sequence[str] = (),
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all input columns."""
    leaks_df = find_leaks(
        docs_df, benchmark_df, strictness=strictness, templates=templates
    )
    return filter_by_decisions(docs_df, leaks_df.withColumn("kept", lit(False)))
