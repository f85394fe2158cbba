"""Discovery queries that run on a set of recorded feeds."""

from pyspark.sql import DataFrame, SparkSession

from playmart.discovery import neighbours, sessions
from playmart.plans import star
from playmart.sources.feeds import Feeds


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's ten most similar songs by session co-occurrence, normalized for popularity."""
    feeds = Feeds(spark, data_dir)
    return sessions.find_similar_songs(star.songplay_rows(feeds.log, feeds.catalog))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four artists that co-occur in at least ten sessions, for use as playlist seeds."""
    return sessions.mine_artist_itemsets(Feeds(spark, data_dir).log)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-occurring artists as a proxy for genre, which the catalogue does not provide."""
    return sessions.detect_artist_communities(Feeds(spark, data_dir).log)


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over artist-to-artist play transitions."""
    return sessions.compute_artist_pagerank(Feeds(spark, data_dir).log)


def nearby_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest artists within 50 kilometres of each artist with valid coordinates."""
    return neighbours.find_nearest_artists(Feeds(spark, data_dir).catalog)


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listener pairs with similar sets of played artists. The search itself has no false negatives."""
    return neighbours.find_similar_listeners(Feeds(spark, data_dir).log)
