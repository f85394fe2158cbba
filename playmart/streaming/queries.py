"""Replay recorded feeds through the streaming jobs in several batches, stopping and restarting after each."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.sizing import estimate_shard_count
from playmart.plans.layout import facts_with_fan_out
from playmart.plans.star import SONGPLAYS, song_index
from playmart.schemas import EVENT_SCHEMA, SONG_SCHEMA
from playmart.sources.archive import original_key, unpack_files
from playmart.sources.feeds import Feeds
from playmart.sources.raw_files import stream_raw_lines
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.warehouse import Warehouse
from playmart.streaming import activity, ingest, matches, trends, users, visits
from playmart.streaming.replay import replay, replay_files


def _replay_into_temp_warehouse(
    feeds: Feeds, job: Callable, columns: list[str]
) -> Warehouse:
    """Replay the given `columns` of the whole log through `job` and return the resulting temporary warehouse."""
    warehouse = Warehouse.temporary(feeds.spark, shards=estimate_shard_count(feeds.log))
    replay(warehouse, job, {EVENT_SCHEMA: feeds.log.select(*columns, "delivered_at")})
    return warehouse


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw logs and report the accepted and quarantined records per file."""
    lines_df = Feeds(spark, data_dir).raw_log
    warehouse = Warehouse.temporary(spark)
    replay_files(
        warehouse,
        lambda target, input_dir: ingest.ingest_logs(
            target, stream_raw_lines(spark, input_dir)
        ),
        lines_df,
    )
    return ingest.build_ingest_report(
        warehouse, by=original_key("file_key").alias("file_key")
    )


def stream_raw_logs_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw logs into the star schema and return each fact with its week and dimension row counts."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with scratch_scope(spark):
        job = partial(
            ingest.follow_files, song_location=unpack_files(feeds.raw_catalog)
        )
        replay_files(warehouse, job, feeds.raw_log)
    return facts_with_fan_out(warehouse)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the event stream to a static song catalog and return the fact table."""
    feeds = Feeds(spark, data_dir)
    # Materialize lazily on the first start, so the index is cleaned up with the replay's other scratch data.
    get_song_index = cache(lambda: materialize(song_index(feeds.catalog)))

    def start_query(warehouse: Warehouse, log: DataFrame) -> StreamingQuery:
        return ingest.feed_star(
            warehouse, log, feeds.catalog, song_index=get_song_index()
        )

    warehouse = _replay_into_temp_warehouse(
        feeds, start_query, ingest.STAR_INPUT_COLUMNS
    )
    return warehouse.table(SONGPLAYS).read()


def stream_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the event and catalog streams, and count each song's matched events and those that arrived before it."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark, shards=estimate_shard_count(feeds.log))
    replay(
        warehouse,
        matches.match_streams,
        {EVENT_SCHEMA: feeds.log, SONG_SCHEMA: feeds.catalog},
    )
    return matches.build_match_report(warehouse)


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return each user's current level, last activity and last song."""
    columns = ["user_id", "ts", "item_in_session", "level", "page", "song"]
    return users.read_live_users(
        _replay_into_temp_warehouse(Feeds(spark, data_dir), users.track_users, columns)
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return hourly counts of events, plays, errors and users per subscription level."""
    warehouse = _replay_into_temp_warehouse(
        Feeds(spark, data_dir), activity.count_hourly, EVENT_SCHEMA.names
    )
    return warehouse.table(activity.HOURLY_ACTIVITY).read()


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the top ten songs by distinct listeners, in 24-hour windows sliding every 6 hours."""
    warehouse = _replay_into_temp_warehouse(
        Feeds(spark, data_dir),
        trends.chart_trends,
        ["user_id", "ts", "page", "artist", "song"],
    )
    return warehouse.table(trends.TRENDING_SONGS).read()


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return user visits, merging any that are connected by late-arriving events."""
    warehouse = _replay_into_temp_warehouse(
        Feeds(spark, data_dir), visits.track_visits, EVENT_SCHEMA.names
    )
    return warehouse.table(visits.VISITS).read()


def stream_advert_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return each confirmed upgrade with the adverts from the preceding 30 minutes."""
    warehouse = _replay_into_temp_warehouse(
        Feeds(spark, data_dir), users.attribute_upgrades, ["user_id", "ts", "page"]
    )
    return warehouse.table(users.UPGRADE_ADVERTS).read()
