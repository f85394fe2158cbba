"""Jobs with large sorts or aggregations scale their task count with the input, keeping task size bounded."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from playmart.events import deduplicate_events
from playmart.maintenance import facts, migration, withdrawal
from playmart.models import recommender
from playmart.operators import sizing
from playmart.plans import load, star
from playmart.schemas import EVENT_SCHEMA
from playmart.session import session_settings
from playmart.streaming.ingest import feed_star
from playmart.streaming.runner import read_deliveries
from tests.building import make_catalog_df, collect_sorted, write_json

# The planner estimates a range at 8 bytes per row, so this many rows need over 20 tasks of this size.
ROWS, TINY_TASK_BYTES = 600, 200


@pytest.fixture
def partitions(monkeypatch) -> list[int]:
    """Lower the target task size and record the shuffle partition count at each write."""
    partition_counts = []

    def spy_on(write):
        def write_spy(writer, *args, **kwargs):
            partition_counts.append(sizing.shuffle_partitions(writer._df))
            return write(writer, *args, **kwargs)

        return write_spy

    monkeypatch.setattr(sizing, "TASK_BYTES", TINY_TASK_BYTES)
    for name in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return partition_counts


def test_partitions_scale_with_input_and_lower_size_limit_is_preserved(spark):
    df = spark.range(100 * sizing.TASK_BYTES // 8)
    default_partitions = sizing.shuffle_partitions(spark.range(1))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        with sizing.bounded_tasks(df.crossJoin(df)):
            assert sizing.shuffle_partitions(df) == 201
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
    with sizing.bounded_tasks(
        spark.range(1), spark.createDataFrame([(1, "a")]).select("_1")
    ):
        assert sizing.shuffle_partitions(df) == default_partitions


def test_recommender_scales_partitions(spark, warehouse, partitions, monkeypatch):
    monkeypatch.setattr(recommender, "PLAY_BYTES_PER_TASK", TINY_TASK_BYTES)
    plays = spark.range(ROWS).selectExpr(
        "id DIV 6 AS user_id",
        "1L AS session_id",
        "id AS ts",
        "string(id % 20) AS song_id",
        "'A' AS artist_id",
    )
    recommender.recommend(warehouse, plays)
    assert min(partitions) > 20
    recommendations = warehouse.table(recommender.RECOMMENDATIONS).read()
    assert collect_sorted(recommendations.groupBy("user_id").count()) == [
        (user_id, 10) for user_id in range(ROWS // 6)
    ]


@pytest.fixture
def log(spark):
    """One event per timestamp: even ones for user 0, delivered on January 1, and odd ones for user 1, a day later."""
    column_exprs = {"ts": "id", "user_id": "id % 2"}
    columns = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in EVENT_SCHEMA.types.items()
    )
    return spark.range(ROWS).selectExpr(
        *columns, "make_timestamp_ntz(2021, 1, int(id % 2) + 1, 0, 0, 0) delivered_at"
    )


def test_migration_scales_partitions(spark, warehouse, log, partitions, tmp_path):
    load.append_songplays(warehouse, log, make_catalog_df(spark, []))
    write_json(tmp_path / "logs/a.json", {"ts": 3, "userId": 1, "page": "Home"})
    migration.add_fact_columns(warehouse, {"page": "$.page"}, str(tmp_path / "logs"))
    assert partitions[-1] > 20
    assert collect_sorted(
        warehouse.table(star.SONGPLAYS)
        .read()
        .filter("page = 'Home'")
        .select("songplay_id")
    ) == [(3,)]


def test_rematch_scales_partitions(spark, warehouse, log, partitions):
    plays = log.drop("song", "length").selectExpr(
        "*", "string(ts) AS song", "CAST(1 AS decimal(10,6)) AS length"
    )
    late_songs = make_catalog_df(spark, [{"song_id": "S", "title": "3", "duration": 1}])
    changes = facts.rematch(warehouse, plays, make_catalog_df(spark, []), late_songs)
    assert min(partitions) > 20
    assert collect_sorted(changes.select("song_id", "action")) == [("S", "insert")]


def test_user_erasure_scales_partitions(spark, warehouse, log, partitions):
    load.append_songplays(warehouse, log, make_catalog_df(spark, []))
    partitions.clear()
    facts.erase_users(warehouse, spark.range(1).toDF("user_id"))
    assert min(partitions) > 20
    assert collect_sorted(
        warehouse.table(star.SONGPLAYS).read().groupBy("user_id").count()
    ) == [(1, ROWS // 2)]


def test_deduplication_scales_partitions(log, partitions):
    events = deduplicate_events(log.union(log))
    assert min(partitions) > 20
    assert collect_sorted(events.groupBy("copies").count()) == [(2, ROWS)]


def test_micro_batch_scales_partitions(spark, warehouse, log, partitions, tmp_path):
    log.write.parquet(str(tmp_path / "inbox"))
    stream = read_deliveries(spark, str(tmp_path / "inbox"), EVENT_SCHEMA)
    feed_star(warehouse, stream, make_catalog_df(spark, [])).awaitTermination()
    assert partitions[-1] > 20
    assert warehouse.table(star.SONGPLAYS).read().count() == ROWS


def test_delivery_withdrawal_scales_partitions(spark, warehouse, log, partitions):
    load.append_songplays(warehouse, log, make_catalog_df(spark, []))
    partitions.clear()
    withdrawal.withdraw(warehouse, log, make_catalog_df(spark, []), date(2021, 1, 2))
    assert min(partitions) > 20
    assert collect_sorted(
        warehouse.table(star.SONGPLAYS).read().groupBy("user_id").count()
    ) == [(0, ROWS // 2)]
