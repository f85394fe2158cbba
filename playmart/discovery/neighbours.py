"""Neighbour searches for geographically close artists and listeners with similar play histories."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from playmart.events import is_play, all_not_null
from playmart.functions.geo import is_valid_coordinate
from playmart.operators.ordering import top_per_group
from playmart.operators.set_similarity import similar_sets
from playmart.operators.spatial import nearest_points


def find_nearest_artists(
    catalog: DataFrame, k: int = 5, max_distance_m: int = 50_000
) -> DataFrame:
    """Return each artist's `k` nearest neighbours, using the most recently delivered valid coordinates."""
    coord_cols = ["artist_latitude", "artist_longitude"]
    geolocated = catalog.filter(
        all_not_null("artist_id") & is_valid_coordinate(*coord_cols)
    )
    latest_locations = top_per_group(
        geolocated, ["artist_id"], [desc("delivered_at"), *coord_cols], 1, "rank"
    )
    neighbours = nearest_points(
        latest_locations.select("artist_id", *coord_cols), k, max_distance_m
    )
    return neighbours.toDF(
        "artist_id", "neighbour_rank", "other_artist_id", "distance_m"
    )


def find_similar_listeners(
    log: DataFrame, threshold: Fraction = Fraction(1, 2), min_artists: int = 10
) -> DataFrame:
    """Return user pairs whose sets of played artists have a Jaccard similarity of at least `threshold`."""
    user_artists = (
        log.filter(is_play() & all_not_null("user_id", "artist"))
        .select("user_id", "artist")
        .distinct()
    )
    return similar_sets(user_artists, threshold, min_artists).toDF(
        "user_id", "other_user_id", "shared_artists", "similarity"
    )
