"""Entry points that run the matching jobs on a recorded set of feeds."""

from pyspark.sql import DataFrame, SparkSession

from playmart.matching import coverage, identity, loose
from playmart.sources.feeds import Feeds


def song_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily catalog match rates, with a breakdown of the plays that fail to match or fan out."""
    feeds = Feeds(spark, data_dir)
    return coverage.daily_match_rates(feeds.log, feeds.catalog)


def ambiguous_catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (title, length) keys shared by multiple songs, which fan one play out into multiple fact rows."""
    feeds = Feeds(spark, data_dir)
    return coverage.ambiguous_keys(feeds.log, feeds.catalog)


def missing_catalog_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the played songs that are missing from the catalog, with play and listener counts."""
    feeds = Feeds(spark, data_dir)
    return coverage.unmatched_demand(feeds.log, feeds.catalog)


def match_songs_relaxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each played song to one catalog song, ignoring case, whitespace, Unicode form and small duration gaps."""
    feeds = Feeds(spark, data_dir)
    return loose.relaxed_matches(feeds.log, feeds.catalog)


def match_titles_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest catalog title for each misspelled song name."""
    feeds = Feeds(spark, data_dir)
    return loose.title_suggestions(feeds.log, feeds.catalog)


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of artist ids that refer to the same artist."""
    return identity.group_artist_ids(Feeds(spark, data_dir).catalog)
