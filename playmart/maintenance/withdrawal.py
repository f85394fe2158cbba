"""Roll back one day's deliveries from the star schema, retaining rows that another delivery also produces."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_date

from playmart.operators.joins import lookup_join
from playmart.operators.sets import missing_rows
from playmart.operators.sizing import bounded_tasks
from playmart.plans import star
from playmart.plans.load import RETAINED_PLAYS, append_facts, delete_facts
from playmart.session import run_concurrently
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.warehouse import Table, Warehouse

# Warehouse property listing the withdrawn delivery dates, whose records no longer count as source data.
WITHDRAWN_DAYS_PROPERTY = "withdrawn_days"


def _delivered_on(days: list[str]) -> Column:
    return to_date("delivered_at").isin([date.fromisoformat(day) for day in days])


def _delete_orphaned_rows(
    table: Table, withdrawn: DataFrame, remaining: DataFrame
) -> None:
    table.delete(materialize(missing_rows(withdrawn, remaining)))


def _repair_facts(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame, is_withdrawn: Column
) -> None:
    """Reconcile fact and time dimension rows at the events' timestamps, as if only the remaining records were loaded."""
    timestamps = materialize(star.start_times(events).distinct())
    existing = warehouse.table(star.SONGPLAYS).read_around(timestamps)
    existing = materialize(
        lookup_join(
            existing, timestamps, ["start_time"], "left_semi", spread_by=["songplay_id"]
        )
    )
    before = materialize(star.songplay_rows(events, catalog))
    after = materialize(
        star.songplay_rows(events.filter(~is_withdrawn), catalog.filter(~is_withdrawn))
    )
    # An event loaded before its song arrived also produced an unmatched fact.
    delete_candidates = before.unionByName(
        star.select_fact_columns(star.as_unmatched(events.filter(is_withdrawn)))
    )
    to_delete = lookup_join(
        existing,
        materialize(missing_rows(delete_candidates, after)),
        star.FACT_COLUMNS,
        "left_semi",
    )

    inserted = append_facts(
        warehouse,
        missing_rows(after, before.unionByName(existing.select(*star.FACT_COLUMNS))),
    )
    delete_facts(warehouse, materialize(to_delete.select("songplay_id")))
    remaining = (
        existing.join(to_delete, "songplay_id", "left_anti")
        .select("start_time")
        .union(inserted.select("start_time"))
    )
    _delete_orphaned_rows(warehouse.table(star.TIMES), timestamps, remaining)


def withdraw(
    warehouse: Warehouse, log: DataFrame, catalog: DataFrame, day: date
) -> None:
    """Roll back the records delivered on `day` from a star schema that was loaded from `log` and `catalog`.

    Retained facts keep their ids. An event that loses its last match gets an unmatched fact with a new id. Only the
    timestamps of withdrawn events and of plays of withdrawn songs are compared. Inserts run before deletes, and if
    the job fails between the two, rerunning it completes the rollback.
    """
    other_withdrawn_days = [
        other
        for other in warehouse.recall(WITHDRAWN_DAYS_PROPERTY, [])
        if other != day.isoformat()
    ]
    warehouse.remember(
        WITHDRAWN_DAYS_PROPERTY, [*other_withdrawn_days, day.isoformat()]
    )
    log, catalog = (
        df.filter(~_delivered_on(other_withdrawn_days)) for df in (log, catalog)
    )
    is_withdrawn = _delivered_on([day.isoformat()])

    def roll_back_table(spec, build_rows, source: DataFrame) -> None:
        if warehouse.has(spec):
            withdrawn = build_rows(source.filter(is_withdrawn))
            remaining = build_rows(source.filter(~is_withdrawn))
            _delete_orphaned_rows(warehouse.table(spec), withdrawn, remaining)

    with scratch_scope(warehouse.spark), bounded_tasks(log, catalog):
        affected_plays = star.join_on_match_key(
            log, materialize(star.song_index(catalog.filter(is_withdrawn))), "left_semi"
        )
        timestamps = materialize(
            log.filter(is_withdrawn)
            .select("ts")
            .union(affected_plays.select("ts"))
            .distinct()
        )
        events = lookup_join(
            log.select(*star.FACT_INPUT_COLUMNS, "delivered_at"),
            timestamps,
            ["ts"],
            "left_semi",
        )
        events = materialize(events.distinct())
        run_concurrently(
            warehouse.spark,
            lambda: _repair_facts(warehouse, events, catalog, is_withdrawn),
            lambda: roll_back_table(star.USERS, star.user_rows, log),
            lambda: roll_back_table(star.SONGS, star.song_rows, catalog),
            lambda: roll_back_table(star.ARTISTS, star.artist_rows, catalog),
            lambda: roll_back_table(
                RETAINED_PLAYS, lambda df: df.select(*star.FACT_INPUT_COLUMNS), events
            ),
        )
