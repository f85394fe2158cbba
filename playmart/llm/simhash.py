"""Near-duplicate detection using SimHash (Charikar, STOC 2002), with bit-sliced fingerprint comparison.

Only distinct fingerprints are compared. They are bucketed so that any pair within the Hamming radius shares a bucket.
Each bucket is compared in bit-sliced form, and the resulting edges are merged into connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from playmart.llm.bit_slices import find_pairs_within_radius
from playmart.llm.documents import filter_by_decisions, prepare_texts
from playmart.llm.tasks import Batches, batch_to_columns, map_batches, split_batches
from playmart.operators.graphs import connected_components
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import materialize

HASH_SEED = 42
MAX_BUCKET_SIZE = 2**13
_SHINGLES_PER_CHUNK = 2**15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a UTF-8 text: the bits set in more than half of its shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _fingerprint_texts(shingle_words: int, batches: Batches) -> Iterator[dict]:
    for batch in split_batches(batches, 2**22):
        texts = batch["text"].cast("binary").to_pylist()
        yield batch_to_columns(batch) | {
            "bits": [fingerprint(text, shingle_words) for text in texts]
        }


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend `mask` into `radius` + 1 wider masks.

    Fingerprints within the radius that match under `mask` also match under at least one of the new masks.
    """
    free_bits = [
        -(2**63) if bit == 63 else 1 << bit for bit in range(64) if not mask >> bit & 1
    ]
    return [mask | sum(free_bits[band :: radius + 1]) for band in range(radius + 1)]


def _assign_buckets(nodes: DataFrame, radius: int, max_bucket_size: int) -> DataFrame:
    """Replicate (bits, node) rows into (mask, key) buckets of at most `max_bucket_size` rows.

    Oversized buckets are split again on their unmasked bits. By the pigeonhole principle, no matching pair is lost.
    The loop terminates because the number of unmasked bits bounds the distinct fingerprints in a bucket.
    """
    bucket_cols = ["mask", "key"]
    pending, masks, assigned = (
        nodes.withColumn("mask", lit(0).cast("bigint")),
        [0],
        None,
    )
    while masks:
        refinements = ((lit(mask), lit(_refine_mask(mask, radius))) for mask in masks)
        mask_map = create_map(*chain.from_iterable(refinements)).cast(
            "map<bigint, array<bigint>>"
        )
        bucketed = pending.withColumn(
            "mask", explode(mask_map[col("mask")])
        ).withColumn("key", expr("bits & mask"))
        oversized = materialize(
            bucketed.groupBy(*bucket_cols)
            .count()
            .filter(col("count") > max_bucket_size)
            .select(*bucket_cols)
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            pending = lookup_join(
                bucketed, oversized, bucket_cols, "left_semi", spread_by=["bits"]
            )
            pending = materialize(pending.drop("key").distinct())
            bucketed = lookup_join(
                bucketed, oversized, bucket_cols, "left_anti", spread_by=["bits"]
            )
        assigned = bucketed if assigned is None else assigned.unionByName(bucketed)
    return assigned


def _rebatch_by_bucket(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted (mask, key, bits, node) rows on bucket boundaries, yielding (rows, bucket sizes)."""
    buffered = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        bucket_ends = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        if len(bucket_ends):
            yield rows[:, : bucket_ends[-1]], np.diff(bucket_ends, prepend=0)
        buffered = rows[:, bucket_ends[-1] :] if len(bucket_ends) else rows
    if buffered.size:
        yield buffered, np.array([buffered.shape[1]])


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Apply (src, dst) edges to the union-find array `roots` in place, with full path compression."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _link_buckets(radius: int, batches: Batches) -> Iterator[dict]:
    """Yield a spanning forest of each bucket's matching pairs, so even dense buckets emit at most one edge per row."""
    for (_, _, bits, nodes), sizes in _rebatch_by_bucket(batches):
        roots = np.arange(len(nodes))
        for src, dst in find_pairs_within_radius(
            bits.astype(np.uint64), np.repeat(np.cumsum(sizes), sizes), radius
        ):
            _union_components(roots, src, dst)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield {"one": nodes[non_roots], "two": nodes[roots[non_roots]]}


def link_fingerprints(
    nodes: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return (one, two) edges between distinct (bits, node) rows.

    The edges form the same connected components as the full set of pairs within `radius`.
    """
    if radius < 0 or 2**radius > max_bucket_size:
        raise ValueError(
            f"Buckets of {max_bucket_size} fingerprints cannot serve a radius of {radius}"
        )
    buckets = _assign_buckets(
        nodes.select("bits", "node"), radius, max_bucket_size
    ).select("mask", "key", "bits", "node")
    buckets = buckets.repartition("mask", "key").sortWithinPartitions(
        "mask", "key", "bits"
    )
    return map_batches(
        buckets, partial(_link_buckets, radius), "one bigint, two bigint"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, fingerprint, component_id, kept, text_hash) for each row.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`. Texts with no words
    have fingerprint 0 and are matched like any other. `component_id` is the minimum doc_id in the component, and is
    null only if all its ids are null. Exactly one row per component is kept, with that id, even if rows are duplicated.
    """
    ddl = "doc_id bigint, text_hash bigint, bits bigint"
    fingerprints = map_batches(
        prepare_texts(docs), partial(_fingerprint_texts, shingle_words), ddl
    )
    fingerprints = materialize(
        fingerprints.withColumn("row_no", monotonically_increasing_id())
    )
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "row_no"
    )
    nodes = materialize(
        fingerprints.groupBy("bits").agg(F.min(sort_key).alias("first"))
    )
    nodes = nodes.withColumn("node", col("first.row_no"))

    components = connected_components(link_fingerprints(nodes, max_distance))
    members = nodes.join(components, "node", "left").selectExpr(
        "bits", "first", "coalesce(component, node) AS component"
    )
    members = materialize(members)
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = lookup_join(
        members.drop("first"), representatives, ["component"], spread_by=["bits"]
    )
    return lookup_join(
        fingerprints, assignments, ["bits"], spread_by=["row_no"]
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(bits), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
        "row_no = leader.row_no AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate `docs` to the one row per component chosen by `find_near_duplicates`, preserving all columns."""
    return filter_by_decisions(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
