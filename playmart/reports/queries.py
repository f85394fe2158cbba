"""Named queries that run the reports against the feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import star
from playmart.reports import audience, charts, listening, service, sessions, sketches
from playmart.sources.feeds import Feeds
from playmart.sources.warehouse import Warehouse


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 100 songs with their previous week's rank."""
    feeds = Feeds(spark, data_dir)
    facts = star.derive_facts(
        feeds.log, feeds.catalog, "start_time", "user_id", "song_id"
    )
    return charts.weekly_chart(facts, star.song_rows(feeds.catalog))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists per listener location, with lift over their overall play share."""
    feeds = Feeds(spark, data_dir)
    facts = star.derive_facts(feeds.log, feeds.catalog, "location", "artist_id")
    return charts.local_favourites(facts, star.artist_rows(feeds.catalog))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by weekday, hour and subscription level, with all subtotals."""
    feeds = Feeds(spark, data_dir)
    facts = star.derive_facts(
        feeds.log, feeds.catalog, "start_time", "level", "user_id", "song_id"
    )
    return charts.activity_subtotals(facts)


def catalog_reach_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog coverage and play concentration per release decade."""
    feeds = Feeds(spark, data_dir)
    return charts.reach_by_decade(
        star.derive_facts(feeds.log, feeds.catalog, "song_id"),
        star.song_rows(feeds.catalog),
    )


def artist_listening_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly share of listening time, pooled and per listener, as a basis for payouts."""
    feeds = Feeds(spark, data_dir)
    return listening.artist_shares(feeds.log, feeds.catalog)


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listener's play totals, distinct songs, longest streak and top artist."""
    return listening.listener_profiles(Feeds(spark, data_dir).log)


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which each song is skipped before its midpoint."""
    return listening.skip_rates(Feeds(spark, data_dir).log)


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for each date."""
    return audience.rolling_active_users(Feeds(spark, data_dir).log)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention by registration cohort."""
    return audience.weekly_retention(Feeds(spark, data_dir).log)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who view the offer and then confirm an upgrade within a week of their first ad."""
    return audience.advert_funnel(Feeds(spark, data_dir).log)


def paid_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count end-of-day paid and free users, with daily upgrades and downgrades."""
    return audience.daily_subscribers(Feeds(spark, data_dir).log)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's start and end times, plays, and entry and exit pages."""
    return sessions.summarize_sessions(Feeds(spark, data_dir).log)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize page-to-page transitions and session exits."""
    return sessions.page_flow(Feeds(spark, data_dir).log)


def attribute_guest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute guest events to the signed-in user nearest in time within the same session."""
    return sessions.attribute_guests(Feeds(spark, data_dir).log)


def shared_account_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with concurrent sessions, which suggest account sharing, especially across locations."""
    return sessions.overlapping_accounts(Feeds(spark, data_dir).log)


def platform_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage and errors by client app and operating system."""
    return service.client_usage(Feeds(spark, data_dir).log)


def error_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error rates and flag spikes relative to the preceding seven days."""
    return service.error_spikes(Feeds(spark, data_dir).log)


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent plays per hour for capacity planning."""
    return service.hourly_peaks(Feeds(spark, data_dir).log)


def approx_distinct_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly and all-time distinct listeners from stored sketches."""
    warehouse = Warehouse.temporary(spark)
    sketches.update_audience_sketches(warehouse, Feeds(spark, data_dir).log)
    return sketches.audience_estimates(warehouse)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 session lengths, per week and overall."""
    return sketches.session_length_quantiles(Feeds(spark, data_dir).log)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter songs, artists, users and locations that would cause skew as join keys."""
    return sketches.find_heavy_hitters(
        Feeds(spark, data_dir).log, ["song", "artist", "user_id", "location"]
    )
