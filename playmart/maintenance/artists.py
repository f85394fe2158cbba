"""Deduplicate the catalogue's artist variants into one golden record per artist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from playmart.events import all_not_null
from playmart.functions.geo import is_valid_coordinate
from playmart.operators.ordering import top_per_group
from playmart.plans.star import ARTISTS, artist_rows
from playmart.schemas import SONG_SCHEMA
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.warehouse import TableSpec, Warehouse

MERGED_ARTISTS = TableSpec(
    "merged_artists", {**ARTISTS.columns, "variants": "bigint", "songs": "bigint"}
)


def _most_frequent_value(
    variants: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    """Return the mode of `columns` per artist among rows matching `condition`, breaking ties by smallest value."""
    counts = (
        variants.filter(condition)
        .groupBy("artist_id", *columns)
        .agg(F.sum("count").alias("votes"))
    )
    return top_per_group(
        counts, ["artist_id"], [desc("votes"), *columns], 1, "rank"
    ).select("artist_id", *columns)


def merge_artists(warehouse: Warehouse, catalog: DataFrame) -> None:
    """Write one row per artist id, with the most frequent name, location and coordinates in its distinct records."""
    records = catalog.filter(all_not_null("artist_id")).select(*SONG_SCHEMA.names)
    with scratch_scope(warehouse.spark):
        variants = materialize(
            artist_rows(records.distinct()).groupBy(*ARTISTS.names).count()
        )
        merged = records.groupBy("artist_id").agg(
            count_distinct("song_id").alias("songs")
        )
        for attribute in (
            variants.groupBy("artist_id").agg(count("*").alias("variants")),
            _most_frequent_value(variants, col("name") != "", "name"),
            _most_frequent_value(variants, col("location") != "", "location"),
            _most_frequent_value(
                variants,
                is_valid_coordinate("latitude", "longitude"),
                "latitude",
                "longitude",
            ),
        ):
            merged = merged.join(attribute, "artist_id", "left")
        warehouse.table(MERGED_ARTISTS).replace_all(merged)
