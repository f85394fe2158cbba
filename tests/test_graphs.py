"""Test connected components, PageRank and community detection against their definitions."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from playmart.discovery.queries import artist_communities
from playmart.operators.graphs import (
    connected_components,
    modularity_communities,
    page_rank,
)
from playmart.sources.scratch import create_local_df
from tests.building import collect_sorted
from tests.comparing import run_sql

ARTIST_EDGES_SQL = """
    WITH heard AS (SELECT DISTINCT user_id, session_id, artist FROM log_events WHERE page = 'NextSong')
    SELECT a.artist AS one, b.artist AS two, count(*) AS weight
    FROM heard a JOIN heard b USING (user_id, session_id)
    WHERE a.artist <> b.artist GROUP BY ALL HAVING weight >= 2
"""


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        (500, 500),
        (None, 1),
    ]
    components_df = connected_components(create_local_df(spark, edges, "a int, b int"))
    assert collect_sorted(components_df) == [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in range(301, 400)
    ]


def test_page_rank_matches_power_iteration_with_dangling_nodes(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 1), (2, 3, 5), (5, 0, 1)]
    adjacency = np.zeros((6, 6))
    for src, dst, weight in edges:
        adjacency[src, dst] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.15 / 6 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    ranks_df = page_rank(
        spark.range(6),
        create_local_df(spark, edges, "a bigint, b bigint, weight int"),
        iterations=7,
    )
    assert [score for _, score in collect_sorted(ranks_df)] == pytest.approx(
        scores, abs=1e-12
    )


def test_two_cliques_with_a_bridge_are_two_communities(spark):
    edges = [
        (a + offset, b + offset, 3)
        for offset in (0, 5)
        for a in range(5)
        for b in range(a)
    ] + [(4, 5, 1)]
    labels = [
        row[2]
        for row in collect_sorted(
            modularity_communities(
                create_local_df(spark, edges, "a int, b int, weight int")
            )
        )
    ]
    assert labels == [labels[0]] * 5 + [labels[9]] * 5
    assert labels[0] != labels[9]


def test_artist_communities_are_connected_and_have_high_modularity(spark, recorded_dir):
    adjacency = defaultdict(dict)
    for edge in run_sql(ARTIST_EDGES_SQL, recorded_dir).to_pylist():
        adjacency[edge["one"]][edge["two"]] = edge["weight"]
    rows = artist_communities(spark, recorded_dir).collect()
    assert {row.artist: row.link_weight for row in rows} == {
        src: sum(neighbors.values()) for src, neighbors in adjacency.items()
    }

    total_weight = sum(row.link_weight for row in rows)
    modularity = 0
    for (community, size), count in Counter(
        (row.community, row.community_size) for row in rows
    ).items():
        members, visited = {row.artist for row in rows if row.community == community}, {
            community
        }
        while (
            frontier := {
                dst for src in visited for dst in adjacency[src] if dst in members
            }
            - visited
        ):
            visited |= frontier
        assert (visited, community, size) == (members, min(members), count)
        internal_weight = sum(
            weight
            for src in members
            for dst, weight in adjacency[src].items()
            if dst in members
        )
        modularity += (
            internal_weight / total_weight
            - (sum(sum(adjacency[src].values()) for src in members) / total_weight) ** 2
        )
    assert modularity > 0.35
