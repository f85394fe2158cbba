"""Join the event and song streams, regardless of arrival order or delay.

Spark's stream-stream join would keep all events for a popular song in one state partition. Instead, both sides
are buffered in tables sharded by the join key, and each micro-batch reads only the shards it has new rows for.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from playmart.events import all_not_null
from playmart.operators.joins import lookup_join
from playmart.operators.sets import FINGERPRINT_COLUMNS, fingerprint
from playmart.plans.star import MATCH_KEY, build_match_index, match_length
from playmart.schemas import EVENT_SCHEMA
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Table, TableSpec, Warehouse, partition_by_hash
from playmart.streaming.runner import batch_table_spec, start_job, write_batch

_KEY_COLUMNS = {"song": "string", "match_length": "decimal(8,3)"}
_EVENT_COLUMNS = {
    **dict.fromkeys(FINGERPRINT_COLUMNS, "bigint"),
    "user_id": "bigint",
    "arrived_at": "timestamp_ntz",
}
_SONG_COLUMNS = {"song_id": "string", "listed_at": "timestamp_ntz"}

SEEN_EVENTS = TableSpec(
    "seen_events",
    _KEY_COLUMNS | _EVENT_COLUMNS | {"batch_id": "bigint"},
    partition_by_hash("key_shard", *MATCH_KEY),
)
SEEN_SONGS = TableSpec(
    "seen_songs",
    _KEY_COLUMNS | _SONG_COLUMNS | {"batch_id": "bigint"},
    partition_by_hash("key_shard", *MATCH_KEY),
)
MATCHES = batch_table_spec("catalog_matches", _EVENT_COLUMNS | _SONG_COLUMNS)


def _filter_new_listings(incoming_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return song listings that are new or predate the known ones. Redelivered listings would duplicate matches."""
    key_cols = [*MATCH_KEY, "song_id"]
    listings_df = incoming_df.groupBy(*key_cols).agg(
        F.min("delivered_at").alias("listed_at")
    )
    is_known = [
        *(listings_df[name] == seen_df[name] for name in key_cols),
        listings_df["listed_at"] >= seen_df["listed_at"],
    ]
    return listings_df.join(seen_df, is_known, "left_anti")


def _join_events_to_songs(events_df: DataFrame, songs_df: DataFrame) -> DataFrame:
    return lookup_join(
        events_df, songs_df, MATCH_KEY, "inner", spread_by=FINGERPRINT_COLUMNS
    )


def match_streams(
    warehouse: Warehouse,
    log: DataFrame,
    catalog: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Join events to songs, writing each match in the micro-batch where the later of the two arrives."""
    seen_events, seen_songs, matches = (
        warehouse.table(spec) for spec in (SEEN_EVENTS, SEEN_SONGS, MATCHES)
    )
    events_df = log.filter(all_not_null("song", "length")).select(
        "song",
        match_length("length"),
        *fingerprint(EVENT_SCHEMA.names),
        "user_id",
        "delivered_at"
    )
    songs_df = build_match_index(
        catalog.filter(all_not_null("song_id")), "song_id", "delivered_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def read_prior_batches(table: Table, keys_df: DataFrame) -> DataFrame:
            return (
                table.read_around(keys_df)
                .filter(col("batch_id") < batch_id)
                .drop("batch_id")
            )

        batch_events = batch_df.filter("song_id IS NULL").groupBy(
            *MATCH_KEY, *FINGERPRINT_COLUMNS, "user_id"
        )
        batch_events = materialize(
            batch_events.agg(F.min("delivered_at").alias("arrived_at"))
        )
        batch_songs = batch_df.filter(all_not_null("song_id"))
        new_listings = materialize(
            _filter_new_listings(
                batch_songs, read_prior_batches(seen_songs, batch_songs)
            )
        )

        immediate_matches = _join_events_to_songs(
            batch_events,
            read_prior_batches(seen_songs, batch_events).unionByName(new_listings),
        )
        late_matches = _join_events_to_songs(
            read_prior_batches(seen_events, new_listings), new_listings
        )
        # Deduplicate, because a retried batch appends its rows to the buffer tables twice.
        write_batch(
            matches,
            immediate_matches.unionByName(late_matches)
            .select(*_EVENT_COLUMNS, *_SONG_COLUMNS)
            .distinct(),
            batch_id,
        )
        seen_events.append(batch_events.withColumn("batch_id", lit(batch_id)))
        seen_songs.append(new_listings.withColumn("batch_id", lit(batch_id)))

    combined_df = events_df.unionByName(songs_df, allowMissingColumns=True)
    return start_job(warehouse, "match_streams", combined_df, process_batch, interval)


def build_match_report(warehouse: Warehouse) -> DataFrame:
    """Count each song's matched events, events that arrived before it was listed, and distinct listeners."""
    return (
        warehouse.table(MATCHES)
        .read()
        .groupBy("song_id", "user_id", *FINGERPRINT_COLUMNS)
        .agg((F.min("arrived_at") < F.min("listed_at")).alias("waited"))
        .groupBy("song_id")
        .agg(
            count("*").alias("matched_events"),
            count_if("waited").alias("waited_events"),
            count_distinct("user_id").alias("listeners"),
        )
    )
