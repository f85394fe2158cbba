"""Entity resolution for artist ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from playmart.events import all_not_null
from playmart.functions.text import primary_artist
from playmart.operators.graphs import connected_components
from playmart.operators.joins import lookup_join, splittable_join


def group_artist_ids(catalog: DataFrame) -> DataFrame:
    """Group artist ids that are transitively connected by shared names, using the minimum id as the group id."""
    records = catalog.filter(all_not_null("artist_id"))
    names = (
        records.select("artist_id", primary_artist("artist_name").alias("name"))
        .filter(all_not_null("name"))
        .distinct()
    )
    # Linking each id to the minimum id for its name connects all of that name's ids with only one edge per id.
    min_ids = names.groupBy("name").agg(F.min("artist_id").alias("anchor"))
    components = connected_components(
        splittable_join(names, min_ids, ["name"]).select("artist_id", "anchor")
    )

    grouped = lookup_join(
        records, components.toDF("artist_id", "group_id"), ["artist_id"]
    ).selectExpr("artist_id", "coalesce(group_id, artist_id) AS group_id", "song_id")
    group_sizes = grouped.groupBy("group_id").agg(
        count_distinct("artist_id").alias("group_size"),
        count_distinct("song_id").alias("group_songs"),
    )
    return splittable_join(
        grouped.select("artist_id", "group_id").distinct(), group_sizes, ["group_id"]
    )
