"""Entry points that train models on a recorded set of feeds. Predictive models only train on data before a cutoff."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.functions.timestamps import epoch_ms
from playmart.models import churn, forecast, recommender, release_year, segments
from playmart.plans import star
from playmart.sources.feeds import DEFAULT_CUTOFF, Feeds
from playmart.sources.warehouse import Warehouse


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Write and return ten recommendations per user, excluding songs the user played before `cutoff`."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    history = feeds.log.filter(col("ts") < epoch_ms(cutoff))
    recommender.recommend(
        warehouse, star.with_song_ids(history, feeds.catalog, "inner")
    )
    return warehouse.table(recommender.RECOMMENDATIONS).read()


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each recently active user's churn risk alongside the actual outcome."""
    return churn.churn_risk(Feeds(spark, data_dir).log, cutoff)


def segment_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into five segments by the time of day they listen."""
    return segments.daypart_segments(Feeds(spark, data_dir).log)


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast plays per hour and subscription level for the two weeks from `cutoff`."""
    return forecast.hourly_forecast(Feeds(spark, data_dir).log, cutoff)


def estimate_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's estimated release year alongside its known year, if any."""
    return release_year.estimate_years(Feeds(spark, data_dir).catalog)
