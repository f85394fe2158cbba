"""Co-occurrence and transition analysis of listening sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from playmart.events import SESSION_KEY, is_play, all_not_null
from playmart.functions.columns import floor_div
from playmart.functions.timestamps import HOUR_MS
from playmart.operators.baskets import (
    find_frequent_itemsets,
    find_equivalence_class_pairs,
)
from playmart.operators.graphs import modularity_communities, page_rank
from playmart.operators.joins import splittable_join
from playmart.operators.ordering import top_per_group, with_previous
from playmart.sources.scratch import materialize

# Round similarities to this precision when ranking, so floating-point noise cannot break ties.
SIMILARITY_DECIMALS = 9


def find_similar_songs(
    facts: DataFrame, k: int = 10, min_sessions: int = 2
) -> DataFrame:
    """Return each song's top `k` neighbours by the cosine similarity of their session sets.

    Songs with identical session sets form an equivalence class and share one list of k + 1 candidates, where the
    extra entry allows for dropping the self-match. Ties are broken by lowest id, so only the k + 1 lowest song ids
    in each of the top k + 1 classes need to be considered.
    """
    session_songs = materialize(
        facts.filter(all_not_null(*SESSION_KEY, "song_id"))
        .selectExpr(*SESSION_KEY, "song_id AS item")
        .distinct()
    )
    songs, pairs = find_equivalence_class_pairs(
        session_songs, SESSION_KEY, min_sessions
    )
    representatives = songs.filter("item = leader")
    for side in ("item", "other"):
        pairs = splittable_join(
            pairs,
            representatives.select("item", "size").toDF(side, f"{side}_sessions"),
            [side],
        )
    class_similarities = pairs.selectExpr(
        "stack(2, item, other, other, item) AS (leader, other_leader)",
        "shared AS shared_sessions",
        "shared / sqrt(CAST(item_sessions AS double) * other_sessions) AS similarity",
    ).union(
        representatives.filter("twins > 1").selectExpr("leader", "leader", "size", "1D")
    )

    def get_top_neighbours(
        df: DataFrame, group_col: str, neighbour_col: str, limit: int
    ) -> DataFrame:
        order_by = [F.round("similarity", SIMILARITY_DECIMALS).desc(), neighbour_col]
        return top_per_group(
            df.drop("neighbour_rank"), [group_col], order_by, limit, "neighbour_rank"
        )

    top_members = top_per_group(songs, ["leader"], ["item"], k + 1, "place").select(
        "leader", "item"
    )
    candidates = get_top_neighbours(class_similarities, "leader", "other_leader", k + 1)
    candidates = splittable_join(
        candidates, top_members.toDF("other_leader", "other_song_id"), ["other_leader"]
    )
    candidates = get_top_neighbours(candidates, "leader", "other_song_id", k + 1)
    neighbours = splittable_join(
        songs.selectExpr("item AS song_id", "leader"), candidates, ["leader"]
    )
    return get_top_neighbours(
        neighbours.filter("song_id <> other_song_id"), "song_id", "other_song_id", k
    ).select(
        "song_id", "neighbour_rank", "other_song_id", "shared_sessions", "similarity"
    )


def _session_artists(log: DataFrame) -> DataFrame:
    plays = log.filter(is_play() & all_not_null(*SESSION_KEY, "artist"))
    return materialize(plays.selectExpr(*SESSION_KEY, "artist AS item").distinct())


def mine_artist_itemsets(
    log: DataFrame, min_sessions: int = 10, max_size: int = 4
) -> DataFrame:
    """Return frequent artist itemsets with their support (session count) and lift."""
    return find_frequent_itemsets(
        _session_artists(log), SESSION_KEY, min_sessions, max_size
    ).selectExpr(
        "items AS artists", "size(items) AS set_size", "shared AS sessions", "lift"
    )


def detect_artist_communities(log: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Detect artist communities by session co-occurrence, labelling each with the member that sorts first.

    Artists with identical session sets are collapsed into a single node with their combined edge weights.
    """
    artists, edges = find_equivalence_class_pairs(
        _session_artists(log), SESSION_KEY, min_sessions
    )
    representatives = artists.filter("item = leader")
    for side in ("item", "other"):
        edges = splittable_join(
            edges,
            representatives.select("item", "twins").toDF(side, f"{side}_twins"),
            [side],
        )
    edges = edges.selectExpr("item", "other", "shared * item_twins * other_twins")
    self_loops = representatives.filter("twins > 1").selectExpr(
        "item", "item", "size * (twins * (twins - 1) div 2)"
    )
    nodes = modularity_communities(edges.union(self_loops)).withColumnRenamed(
        "node", "leader"
    )
    members = materialize(splittable_join(artists, nodes, ["leader"]))
    communities = members.groupBy("community").agg(
        F.min("item").alias("name"), count("*").alias("community_size")
    )
    return splittable_join(members, communities, ["community"]).selectExpr(
        "item AS artist",
        "degree div twins AS link_weight",
        "name AS community",
        "community_size",
    )


def compute_artist_pagerank(log: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each artist's PageRank on the graph of transitions between consecutive plays in a session."""
    order_by = ["ts", "item_in_session", "artist"]
    play_records = log.filter(is_play() & all_not_null(*SESSION_KEY, "ts", "artist"))
    plays = play_records.select(*SESSION_KEY, *order_by).distinct()
    transitions = materialize(
        with_previous(
            plays,
            SESSION_KEY,
            order_by,
            floor_div("ts", HOUR_MS),
            profile=play_records,
            earlier="artist",
        )
        .groupBy("earlier", "artist")
        .agg(count_if(col("earlier") != col("artist")).alias("weight"))
    )
    artists = materialize(
        transitions.groupBy("artist").agg(F.sum("weight").alias("inflow"))
    )
    scores = page_rank(
        artists.select("artist"), transitions.filter("weight > 0"), iterations
    )
    return artists.join(scores.toDF("artist", "score"), "artist")
