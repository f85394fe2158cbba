"""Tests that SimHash fingerprints, bit-sliced comparison and connected components match reference implementations."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from playmart.llm import queries, simhash
from playmart.llm.bit_slices import find_pairs_within_radius
from playmart.sources.scratch import create_local_df
from tests.building import collect_sorted
from tests.llm.building import EDGE_CASE_ROWS, make_docs_df, sort_rows, generate_text


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def reference_close_pairs(fingerprints: dict, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        candidate = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 30]))
        )
        fingerprints += [candidate] * (candidate not in fingerprints)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 20])
def test_bit_sliced_comparison_finds_pairs_within_radius_per_bucket(radius):
    fingerprints = generate_clustered_fingerprints(300) + [0, 0]
    bucket_sizes = [1, 63, 1, 130, 107]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    actual = [
        pair
        for left, right in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(left, right)
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in reference_close_pairs(dict(enumerate(fingerprints)), radius)
        if b < bucket_ends[a]
    ]


@pytest.mark.parametrize(("radius", "max_bucket_size"), [(2, 1000), (2, 8), (3, 32)])
def test_splitting_oversized_buckets_preserves_components(
    spark, radius, max_bucket_size
):
    fingerprints = dict(enumerate(generate_clustered_fingerprints(600)))
    signed_fingerprints = (
        np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    )
    nodes_df = create_local_df(
        spark, enumerate(signed_fingerprints), "node bigint, bits bigint"
    )
    edges = collect_sorted(simhash.link_fingerprints(nodes_df, radius, max_bucket_size))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, reference_close_pairs(fingerprints, radius)
    )


def test_query_matches_brute_force(spark, recorded_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    component_ids = reference_connected_components(
        fingerprints, reference_close_pairs(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id], doc_id == component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert collect_sorted(queries.simhash_components(spark, recorded_dir)) == expected


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_edge_case_rows(spark):
    actual = collect_sorted(
        simhash.find_near_duplicates(make_docs_df(spark, EDGE_CASE_ROWS))
    )
    expected = [(doc_id, reference_simhash(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert [row[:3] for row in actual] == sort_rows(
        (doc_id, f"{bits:016x}", doc_id if bits else 0) for doc_id, bits in expected
    )
    assert sorted(row[1] for row in actual if row[3]) == sorted(
        {row[1] for row in actual}
    )


def test_keeps_one_document_per_near_duplicate_group(spark):
    text = generate_text("original", 5000)
    docs_df = make_docs_df(
        spark,
        [
            (3, text),
            (3, text),
            (1, f"{text} PS"),
            (2, text.upper()),
            (4, generate_text("other")),
        ],
    )
    assert collect_sorted(simhash.drop_near_duplicates(docs_df)) == collect_sorted(
        docs_df.filter("doc_id IN (1, 4)")
    )


def test_handles_empty_table(spark):
    assert simhash.find_near_duplicates(make_docs_df(spark, [])).isEmpty()
