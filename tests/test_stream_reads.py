"""Tests that streaming ingestion into the star schema reads events and the catalog once. All records are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import udf

from playmart.plans import load, star
from playmart.schemas import EVENT_SCHEMA
from playmart.streaming import queries
from playmart.streaming.ingest import feed_star
from playmart.streaming.runner import read_deliveries
from tests.building import make_catalog_df, make_log_df, collect_sorted, write_feeds

SONG = {"song_id": "S", "artist_id": "A", "title": "T", "duration": 1}
PLAY = {"ts": 1, "user_id": 1, "song": "T", "length": 1}


@pytest.fixture
def deliver(spark, tmp_path):
    return (
        lambda *events: make_log_df(spark, events)
        .coalesce(1)
        .write.mode("append")
        .parquet(str(tmp_path / "inbox"))
    )


@pytest.fixture
def stream(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return read_deliveries(spark, str(tmp_path / "inbox"), EVENT_SCHEMA)


def get_persisted_rdd_ids(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


@pytest.mark.usefixtures("no_broadcasts")
def test_each_event_is_read_from_source_once(spark, warehouse, stream, deliver):
    read_count = spark.sparkContext.accumulator(0)
    initial_rdd_ids = get_persisted_rdd_ids(spark)

    @udf("bigint")
    def track_read(user_id):
        read_count.add(1)
        return user_id

    for ts in (1, 2):
        deliver(PLAY | {"ts": ts}, {})
        feed_star(
            warehouse,
            stream.withColumn("user_id", track_read("user_id")),
            make_catalog_df(spark, []),
        ).awaitTermination()
    assert read_count.value == 4
    assert get_persisted_rdd_ids(spark) <= initial_rdd_ids


def test_failed_micro_batch_is_unpersisted(
    spark, warehouse, stream, deliver, monkeypatch
):
    initial_rdd_ids = get_persisted_rdd_ids(spark)
    deliver(PLAY)
    monkeypatch.setattr(load, "append_users", None)
    with pytest.raises(StreamingQueryException):
        feed_star(warehouse, stream, make_catalog_df(spark, [])).awaitTermination()
    assert get_persisted_rdd_ids(spark) <= initial_rdd_ids


def test_ids_stay_contiguous_across_empty_batches_duplicates_and_nulls(
    spark, warehouse, stream, deliver
):
    query = feed_star(
        warehouse,
        stream,
        make_catalog_df(spark, [SONG, SONG, SONG | {"song_id": "R"}, {}]),
        "100 milliseconds",
    )
    try:
        for events in ([], [PLAY, PLAY, {}], [], [PLAY, {}], [{"ts": 2, "song": ""}]):
            deliver(*events)
            query.processAllAvailable()
    finally:
        query.stop()
    facts_df = warehouse.table(star.SONGPLAYS).read().select("songplay_id", "song_id")
    assert collect_sorted(facts_df) == [(0, None), (1, "R"), (2, "S"), (3, None)]
    assert star.count_star_rows(warehouse) == {
        "songplays": 4,
        "users": 1,
        "times": 3,
        "songs": 0,
        "artists": 0,
    }


def test_catalog_is_indexed_once_across_restarts(spark, tmp_path, monkeypatch):
    input_files = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        input_files.extend(writer._df.inputFiles())
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    facts_df = queries.stream_songplays(
        spark, write_feeds(tmp_path / "feeds", log_events=[PLAY], song_records=[SONG])
    )
    assert collect_sorted(facts_df.select("songplay_id", "song_id")) == [(0, "S")]
    assert sum(path.endswith("song_records.parquet") for path in input_files) == 1
