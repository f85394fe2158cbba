"""Test that finding new facts and assigning their IDs keeps the shuffle count and row size low."""

import re
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, octet_length, row_number

from playmart.operators.codes import Codebook
from playmart.plans import layout, load, star
from playmart.session import session_settings
from tests.building import make_catalog_df, collect_sorted

# Frequent strings, plus rare ones that resemble dictionary codes. The invalid UTF-8 bytes are synthetic.
USER_AGENT_SQL = """CASE id WHEN 1 THEN '000' WHEN 2 THEN '=000' WHEN 3 THEN '' WHEN 4 THEN NULL WHEN 5 THEN string(X'80F0')
    ELSE concat(repeat('agent ', 20), id % 7) END"""
CATALOG = [{"title": "1", "duration": 1, "song_id": "S", "artist_id": "A"}]


def make_events_df(spark, num_rows: int, ts_expr: str = "id DIV 4"):
    return spark.range(0, num_rows, 1, 4).selectExpr(
        f"CAST({ts_expr} AS decimal(13,0)) AS ts",
        "string(id % 3) AS song",
        "CAST(1 AS decimal(10,6)) AS length",
        "1L AS user_id",
        "'free' AS level",
        "1L AS session_id",
        "concat('place ', id % 2) AS location",
        f"{USER_AGENT_SQL} AS user_agent",
    )


@pytest.fixture
def always_coded(monkeypatch):
    monkeypatch.setattr(Codebook, "of", partial(Codebook.of, min_bytes=0))


def test_dictionary_encoding_shortens_frequent_strings_and_round_trips(spark):
    df = spark.range(6000).selectExpr("id", f"{USER_AGENT_SQL} AS agent")
    codebook = Codebook.of(df, ["agent"], min_bytes=0)
    encoded_df = codebook.encode(df)
    assert encoded_df.agg(
        F.max(octet_length("agent")), count_distinct("agent")
    ).first() == (5, 11)
    assert collect_sorted(
        codebook.decode(encoded_df).select("id", F.hex("agent"))
    ) == collect_sorted(df.select("id", F.hex("agent")))


def test_new_facts_are_found_and_sorted_in_one_shuffle(spark, warehouse):
    index_df = star.song_index(make_catalog_df(spark, CATALOG))
    new_facts_df = load.unstored_facts(
        warehouse.table(star.SONGPLAYS), make_events_df(spark, 100), index_df
    )
    plan = new_facts_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange (\w+)\(start_time", plan) == ["rangepartitioning"]


@pytest.mark.usefixtures("no_broadcasts", "always_coded")
@pytest.mark.parametrize("ts", ["nullif(id DIV 4, 7)", "if(id % 2 = 0, 0, id DIV 4)"])
def test_each_load_assigns_fact_ids_in_decoded_sort_order(spark, warehouse, ts):
    catalog_df = make_catalog_df(spark, CATALOG)
    expected = []
    stored_df = None
    columns = ["songplay_id", *star.FACT_COLUMNS[:-1], F.hex("user_agent")]
    for events_df in (make_events_df(spark, 3001, ts), make_events_df(spark, 6000, ts)):
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            load.append_songplays(warehouse, events_df, catalog_df)
        facts_df = star.songplay_rows(events_df, catalog_df).distinct()
        songplay_id = (
            row_number().over(Window.orderBy(*star.FACT_COLUMNS)) + len(expected) - 1
        )
        new_facts_df = facts_df if stored_df is None else facts_df.subtract(stored_df)
        expected = expected + collect_sorted(
            new_facts_df.withColumn("songplay_id", songplay_id).select(*columns)
        )
        stored_df = facts_df
    assert (
        collect_sorted(warehouse.table(star.SONGPLAYS).read().select(*columns))
        == expected
    )


@pytest.mark.usefixtures("no_broadcasts", "always_coded")
def test_facts_are_dictionary_encoded_for_large_dimension_joins(spark, warehouse):
    load.append_songplays(
        warehouse, make_events_df(spark, 3000), make_catalog_df(spark, CATALOG)
    )
    wide_df = layout.wide_facts(warehouse)
    columns = [*star.FACT_COLUMNS[:-1], F.hex("user_agent")]
    assert "_code" in wide_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted(wide_df.select(*columns)) == collect_sorted(
        warehouse.table(star.SONGPLAYS).read().select(*columns)
    )


@pytest.mark.usefixtures("always_coded")
def test_reload_is_idempotent_regardless_of_sampled_strings(spark, warehouse):
    events_df = make_events_df(spark, 3000)
    catalog_df = make_catalog_df(spark, CATALOG)
    for batch_df in (events_df, events_df.filter("ts < 2")):
        load.append_songplays(warehouse, batch_df, catalog_df)
        assert warehouse.table(star.SONGPLAYS).read().count() == 3000


@pytest.mark.usefixtures("no_broadcasts")
def test_heavily_duplicated_facts_are_deduplicated_before_sorting(spark, warehouse):
    events_df = make_events_df(spark, 6000, "if(id % 2 = 0, 0, id)")
    index_df = star.song_index(make_catalog_df(spark, CATALOG))
    new_facts_df = load.unstored_facts(
        warehouse.table(star.SONGPLAYS), events_df, index_df
    )
    plan = new_facts_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange (\w+)\(start_time", plan) == [
        "rangepartitioning",
        "hashpartitioning",
    ]
