"""Tests for warehouse tables and scratch storage."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest

from playmart.sources import scratch
from playmart.sources.warehouse import TableSpec, Warehouse, partition_by_month
from tests.building import collect_sorted

NOTES = TableSpec(
    "notes", {"id": "bigint", "written": "timestamp_ntz"}, partition_by_month("written")
)
ROWS = [
    (1, datetime(2020, 11, 1)),
    (2, datetime(2020, 11, 2)),
    (3, datetime(2020, 12, 1)),
    (4, None),
]


def notes(spark, rows):
    return scratch.create_local_df(spark, rows, "id bigint, written timestamp_ntz")


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(NOTES)
    table.append(
        notes(spark, ROWS).selectExpr("written", "CAST(id AS int)", "'ignored'")
    )
    return table


def test_append_matches_columns_by_name(table):
    assert collect_sorted(table.read()) == ROWS
    assert collect_sorted(table.read([("202012",), (None,)])) == ROWS[2:]


def test_append_missing_treats_nulls_as_equal(spark, table):
    table.append_missing(notes(spark, [*ROWS, (5, None), (5, None)]))
    assert collect_sorted(table.read()) == [*ROWS, (5, None)]


def test_delete_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, table, tmp_path
):
    december_files = list_data_files(tmp_path / "warehouse/notes/year_month=202012")
    table.delete(notes(spark, [ROWS[0], ROWS[3]]).select("written"))

    assert collect_sorted(table.read()) == ROWS[1:3]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "warehouse/notes")).select("id")
    ) == [(2,), (3,)]
    assert december_files <= list_data_files(tmp_path)


def test_failed_rewrite_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="lost halfway"):
        table.replace(
            table.read().selectExpr(
                "if(id = 3, raise_error('lost halfway'), -id) AS id", "written"
            )
        )
    assert collect_sorted(table.read()) == ROWS


def test_unpartitioned_table_rewrite_is_staged(spark, warehouse, tmp_path):
    table = warehouse.table(TableSpec("flat", NOTES.columns))
    table.replace_all(notes(spark, ROWS))
    with pytest.raises(Exception, match="lost halfway"):
        table.replace_all(
            table.read().selectExpr(
                "if(id = 3, raise_error('lost halfway'), -id) AS id", "written"
            )
        )
    assert collect_sorted(table.read()) == ROWS

    table.delete(spark.range(3))
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path / "warehouse/flat"))) == ROWS[2:]
    )
    table.replace_all(notes(spark, []))
    assert table.read().isEmpty() and warehouse.table_names() == ["flat"]


def test_orphaned_task_output_is_not_committed(spark, table, tmp_path):
    table_dir = tmp_path / "warehouse/notes"
    shutil.copytree(
        table_dir / "year_month=202011",
        table_dir / "_temporary/0/task_1_0001_m_000000/year_month=202011",
    )
    table.append(notes(spark, [(5, None)]))
    assert collect_sorted(table.read()) == [*ROWS, (5, None)]


def test_table_is_recovered_after_catalog_entry_is_dropped(spark, warehouse, table):
    spark.sql(f"DROP TABLE {table.name}")
    assert (
        collect_sorted(Warehouse(spark, warehouse.location).table(NOTES).read()) == ROWS
    )


def test_directory_with_unrelated_content_is_rejected(spark, tmp_path):
    (tmp_path / "users").mkdir()
    with pytest.raises(ValueError, match="neither empty nor a warehouse"):
        Warehouse(spark, str(tmp_path))


def test_bucket_count_is_fixed_at_creation(spark, tmp_path):
    Warehouse(spark, str(tmp_path), buckets=4)
    assert Warehouse(spark, str(tmp_path)).buckets == 4
    with pytest.raises(ValueError, match="4 buckets"):
        Warehouse(spark, str(tmp_path), buckets=8)


def test_schema_name_cannot_be_reused_for_another_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse(spark, str(tmp_path / "other"), schema=warehouse.schema)


def test_location_supports_special_characters(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "it's 100% mine")).table(NOTES)
    table.append(notes(spark, ROWS))
    assert collect_sorted(table.read()) == ROWS


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with pytest.raises(KeyError), scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(spark.range(3)).inputFiles()
        raise KeyError
    assert not any(Path(uri.removeprefix("file://")).exists() for uri in scoped_files)
    assert outer_df.count() == 3
