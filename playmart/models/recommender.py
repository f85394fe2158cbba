"""Song recommendations based on the artists a user plays, related artists and global popularity.

Songs are ranked by listener count within song groups (the `shelf` column): one per artist, one per artist cluster
(`scene`), and a global group with a null key. A song's score is the user's affinity for the group times the song's
share of the group's listeners. Scores decrease with rank, so the top of each group yields the exact best unplayed
songs without cross joining users with the catalog.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, every, explode, expr, greatest, least

from playmart.events import SESSION_KEY, all_not_null
from playmart.functions.columns import floor_div
from playmart.functions.timestamps import HOUR_MS
from playmart.operators.graphs import modularity_communities
from playmart.operators.joins import lookup_join, splittable_join
from playmart.operators.ordering import (
    number_rows,
    number_within,
    top_per_group,
    with_next,
)
from playmart.operators.sizing import TASK_BYTES, bounded_tasks
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.warehouse import TableSpec, Warehouse

RECOMMENDATIONS = TableSpec(
    "recommendations",
    {"user_id": "bigint", "song_rank": "int", "song_id": "string", "score": "double"},
)

# An edge with at least this share of an artist's transitions maps to the other artist, a weaker one to its cluster.
DIRECT_SHARE = 0.04
# Artist communities are assigned round-robin to this many clusters.
NUM_ARTIST_CLUSTERS = 64
# Weights of related artists and global popularity, relative to 1 for artists the user has played.
RELATED_WEIGHT = 2.0
POPULARITY_WEIGHT = 1.0

_RANKS_PER_ROW = 10_000
# Each played song fans out to about ten candidates, so tasks get less input than usual.
PLAY_BYTES_PER_TASK = TASK_BYTES // 2


def _count_artist_transitions(plays: DataFrame) -> DataFrame:
    """Return (one, two, count): how often each unordered pair of artists is played consecutively in a session."""
    valid_plays = plays.filter(all_not_null("session_id", "artist_id"))
    order_by = ["ts", "song_id", "artist_id"]
    return (
        with_next(
            valid_plays,
            SESSION_KEY,
            order_by,
            floor_div("ts", HOUR_MS),
            profile=valid_plays,
            following="artist_id",
        )
        .filter("artist_id <> following")
        .groupBy(
            least("artist_id", "following").alias("one"),
            greatest("artist_id", "following").alias("two"),
        )
        .count()
    )


def _cluster_artists(edges: DataFrame) -> DataFrame:
    """Return (artist_id, scene) for the artists in `edges`. The largest communities each get a different cluster."""
    members = modularity_communities(edges)
    community_sizes = members.groupBy("community").agg(F.sum("degree").alias("size"))
    ranked = splittable_join(
        members,
        number_rows(community_sizes, [desc("size"), "community"], "rank"),
        ["community"],
    )
    return ranked.selectExpr(
        "node AS artist_id", f"concat('scene:', rank % {NUM_ARTIST_CLUSTERS}) AS scene"
    )


def _get_related_song_groups(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return (shelf, related, share): the transition probabilities from each artist's song group, which sum to 1.

    No edges are dropped. Aggregating the weak ones by cluster bounds the number of rows per artist.
    """
    transitions = edges.selectExpr(
        "stack(2, one, two, two, one) AS (source, artist_id)", "count"
    )
    totals = transitions.groupBy("source").agg(F.sum("count").alias("total"))
    shares = splittable_join(
        splittable_join(transitions, totals, ["source"]), clusters, ["artist_id"]
    ).selectExpr(
        "concat('artist:', source) AS shelf",
        f"if(count / total >= {DIRECT_SHARE}, concat('artist:', artist_id), scene) AS related",
        "count / total AS share",
    )
    return shares.groupBy("shelf", "related").agg(F.sum("share").alias("share"))


def _compute_user_affinities(
    user_group_songs: DataFrame, related_groups: DataFrame
) -> DataFrame:
    """Return each user's affinity per song group, in units of played songs, and the number of its songs played."""
    played_counts = user_group_songs.groupBy("user_id", "shelf").agg(
        F.count("*").alias("heard")
    )
    direct = played_counts.selectExpr(
        "*", f"heard * if(shelf IS NULL, {POPULARITY_WEIGHT}D, 1) AS interest"
    )
    indirect = played_counts.join(related_groups, "shelf").selectExpr(
        "user_id", "related", "0", f"heard * share * {RELATED_WEIGHT}"
    )
    totals = (F.sum(name).alias(name) for name in ("heard", "interest"))
    return direct.union(indirect).groupBy("user_id", "shelf").agg(*totals)


def _generate_candidates(
    affinities: DataFrame, ranked_songs: DataFrame, count: int
) -> DataFrame:
    """Return scored (user_id, song_id) candidates that include each user's top `count` unplayed songs.

    In a group with n played songs, these are among the top n + `count`. Of the groups with no played songs, only
    the `count` with the highest-scoring top song can contribute.
    """
    group_stats = ranked_songs.groupBy("shelf").agg(
        F.count("*").alias("songs"),
        F.sum("listeners").alias("total"),
        F.max("listeners").alias("best"),
    )
    user_groups = splittable_join(affinities, group_stats, ["shelf"]).withColumn(
        "rate", col("interest") / col("total")
    )
    top_score_order = [expr("rate * best").desc(), "shelf"]
    unplayed_groups = top_per_group(
        user_groups.filter("heard = 0"), ["user_id"], top_score_order, count, "rank"
    ).drop("rank")
    candidate_ranks = (
        user_groups.filter("heard > 0")
        .unionByName(unplayed_groups)
        .withColumn("last", least(col("heard") + count, "songs") - 1)
        .withColumn("first", expr(f"explode(sequence(0, last, {_RANKS_PER_ROW}))"))
        .withColumn(
            "place",
            expr(
                f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, last)))"
            ),
        )
    )
    candidates = lookup_join(
        candidate_ranks,
        ranked_songs,
        ["shelf", "place"],
        "inner",
        spread_by=["user_id"],
    )
    return candidates.selectExpr("user_id", "song_id", "rate * listeners AS score")


def recommend(warehouse: Warehouse, plays: DataFrame, count: int = 10) -> None:
    """Store `count` unheard songs for each user of `plays`, which has user_id, session_id, ts, song_id, artist_id."""
    with scratch_scope(warehouse.spark), bounded_tasks(
        plays, task_bytes=PLAY_BYTES_PER_TASK
    ):
        plays = materialize(
            plays.filter(all_not_null("user_id", "ts", "song_id"))
            .select(*SESSION_KEY, "ts", "song_id", "artist_id")
            .distinct()
        )
        edges = materialize(_count_artist_transitions(plays))
        clusters = materialize(_cluster_artists(edges))
        song_artists = plays.groupBy("song_id").agg(
            F.min("artist_id").alias("artist_id")
        )
        song_artists = splittable_join(song_artists, clusters, ["artist_id"], "left")
        played_songs = materialize(
            splittable_join(
                plays.select("user_id", "song_id").distinct(), song_artists, ["song_id"]
            )
        )
        song_groups_expr = (
            "array_distinct(array(concat('artist:', artist_id), scene, NULL))"
        )
        user_group_songs = played_songs.withColumn(
            "shelf", explode(expr(song_groups_expr))
        )
        listener_counts = user_group_songs.groupBy("shelf", "song_id").agg(
            F.count("*").alias("listeners")
        )
        ranked_songs = materialize(
            number_within(
                listener_counts, ["shelf"], [desc("listeners"), "song_id"], "place"
            )
        )

        scores = (
            _generate_candidates(
                materialize(
                    _compute_user_affinities(
                        user_group_songs, _get_related_song_groups(edges, clusters)
                    )
                ),
                ranked_songs,
                count,
            )
            .union(played_songs.selectExpr("user_id", "song_id", "NULL AS score"))
            .groupBy("user_id", "song_id")
            .agg(
                F.max("score").alias("score"),
                every(all_not_null("score")).alias("is_unheard"),
            )
            .filter("is_unheard")
        )
        recommendations = top_per_group(
            scores, ["user_id"], [desc("score"), "song_id"], count, "song_rank"
        )
        warehouse.table(RECOMMENDATIONS).replace_all(recommendations)
