"""Jobs that delete rows from the star schema: rematching late-arriving songs and erasing closed accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from playmart.events import CLOSE_ACCOUNT_PAGE, all_not_null
from playmart.functions.timestamps import ms_to_timestamp
from playmart.operators.joins import lookup_join
from playmart.operators.sets import missing_rows, union_all
from playmart.operators.sizing import bounded_tasks
from playmart.plans import star
from playmart.plans.load import RETAINED_PLAYS, append_facts, delete_facts
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.warehouse import TableSpec, Warehouse

LAST_REMATCH = TableSpec("last_rematch", {**star.SONGPLAYS.columns, "action": "string"})

UNMATCHED = "song_id IS NULL AND artist_id IS NULL"


def _fact_changes(
    existing_facts: DataFrame, late_matches: DataFrame, still_unmatched: DataFrame
) -> DataFrame:
    """Return the change set: facts to insert, and existing facts to delete along with their ids."""
    facts_by_role = {
        "stored": existing_facts,
        "matched": late_matches,
        "superseded": star.as_unmatched(late_matches),
        "needed": still_unmatched,
    }
    tagged_facts = union_all(
        df.select(
            *star.FACT_COLUMNS,
            (col("songplay_id") if role == "stored" else lit(None)).alias(
                "songplay_id"
            ),
            lit(role).alias("role"),
        )
        for role, df in facts_by_role.items()
    )
    action = when(expr("matched AND NOT stored"), "insert").when(
        expr("stored AND superseded AND NOT needed"), "delete"
    )
    return (
        tagged_facts.groupBy(*star.FACT_COLUMNS)
        .agg(
            F.max("songplay_id").alias("songplay_id"),
            *(F.max(col("role") == role).alias(role) for role in facts_by_role),
        )
        .select(*star.SONGPLAYS.names, action.alias("action"))
        .filter(all_not_null("action"))
    )


def rematch(
    warehouse: Warehouse,
    events: DataFrame,
    existing_songs: DataFrame,
    late_songs: DataFrame,
) -> DataFrame:
    """Rematch `events` against late-arriving songs, update the fact table and return the changes.

    New matches are inserted with new ids. The corresponding unmatched fact is deleted, unless another
    event still produces it. Inserts run before deletes, so a failure between the two loses no data.
    """
    songplays = warehouse.table(star.SONGPLAYS)
    change_log = warehouse.table(LAST_REMATCH)
    events = events.select(
        *star.FACT_INPUT_COLUMNS, ms_to_timestamp("ts").alias("start_time")
    )
    with scratch_scope(warehouse.spark), bounded_tasks(
        events, existing_songs, late_songs
    ):
        late_matches = materialize(
            star.with_song_ids(events, late_songs, "inner").select(*star.FACT_COLUMNS)
        )
        # Only facts and events that share a timestamp with a new match can be affected, so avoid shuffling the rest.
        timestamps = late_matches.select("start_time").distinct()
        existing_facts = lookup_join(
            songplays.read_around(timestamps), timestamps, ["start_time"], "left_semi"
        )
        candidate_events = materialize(
            lookup_join(events, timestamps, ["start_time"], "left_semi")
        )
        still_unmatched = star.songplay_rows(
            candidate_events, existing_songs.unionByName(late_songs)
        ).filter(UNMATCHED)
        change_log.replace_all(
            _fact_changes(existing_facts, late_matches, still_unmatched)
        )

        changes = change_log.read()
        append_facts(
            warehouse, changes.filter("action = 'insert'").select(*star.FACT_COLUMNS)
        )
        delete_facts(
            warehouse,
            materialize(changes.filter("action = 'delete'").select("songplay_id")),
        )
    return changes.drop("songplay_id")


def get_closed_account_ids(log: DataFrame) -> DataFrame:
    """Return the distinct ids of users who have ever closed their account."""
    return (
        log.filter(all_not_null("user_id") & (col("page") == CLOSE_ACCOUNT_PAGE))
        .select("user_id")
        .distinct()
    )


def erase_users(warehouse: Warehouse, user_ids: DataFrame) -> None:
    """Hard-delete the users' fact and dimension rows from the star schema, then delete orphaned time dimension rows."""
    songplays = warehouse.table(star.SONGPLAYS)
    times = warehouse.table(star.TIMES)
    with scratch_scope(warehouse.spark), bounded_tasks(songplays.read(), times.read()):
        user_ids = materialize(
            user_ids.filter(all_not_null("user_id")).select("user_id")
        )
        delete_facts(warehouse, user_ids)
        warehouse.table(star.USERS).delete(user_ids)
        if warehouse.has(RETAINED_PLAYS):
            warehouse.table(RETAINED_PLAYS).delete(user_ids)
        times.delete(
            materialize(
                missing_rows(times.read().select("start_time"), songplays.read())
            )
        )
