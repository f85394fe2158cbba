"""Test that the digest index deduplicates texts within and across deliveries."""

import pytest

from playmart.llm import queries
from playmart.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.building import collect_sorted
from tests.comparing import assert_same_table
from tests.llm.building import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    make_docs_df,
    get_executed_plan,
    sort_rows,
)


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "it's an index"), buckets=4)


def add_and_collect_results(index, rows):
    return collect_sorted(
        index.add(make_docs_df(index.spark, rows)).select(
            "doc_id", "keep_id", "group_size", "kept"
        )
    )


def test_query_matches_reference_sql(spark, recorded_dir, sql_result):
    result_df = queries.exact_copies(spark, recorded_dir)
    assert_same_table(result_df, sql_result(queries.exact_copies))
    assert "Arrow" not in get_executed_plan(result_df)


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(index):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "ab\n"),
        (None, "a\tb"),
        (4, "a\u00a0b"),
        (5, "Ab"),
        (6, None),
        (7, " "),
    ]
    assert add_and_collect_results(index, rows) == [
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
    ]


def test_add_deduplicates_against_earlier_deliveries_and_is_idempotent(
    spark, index, tmp_path
):
    add_and_collect_results(index, [(5, "old"), (6, "other")])
    spark.sql(f"DROP TABLE {index.table}")
    reopened_index = DigestIndex(spark, str(tmp_path / "it's an index"), buckets=9)
    for _ in range(2):
        assert add_and_collect_results(reopened_index, [(1, "o l d"), (2, "new")]) == [
            (1, 5, 1, False),
            (2, 2, 1, True),
        ]
        assert collect_sorted(reopened_index.read().select("keep_id")) == [
            (2,),
            (5,),
            (6,),
        ]
    assert reopened_index.buckets == 4


def test_compaction_writes_one_file_per_bucket_and_preserves_digests(index, tmp_path):
    for start_id in (0, 100):
        add_and_collect_results(
            index, [(i, str(i)) for i in range(start_id, start_id + 100)]
        )
    compacted_index = index.compact_into(str(tmp_path / "copy"), buckets=6)
    assert (
        len(index.read().inputFiles()),
        len(compacted_index.read().inputFiles()),
    ) == (8, 6)
    assert collect_sorted(compacted_index.read()) == collect_sorted(index.read())
    assert add_and_collect_results(compacted_index, [(900, "150"), (901, "new")]) == [
        (900, 150, 1, False),
        (901, 901, 1, True),
    ]


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, index):
    add_and_collect_results(index, [(i, str(i)) for i in range(20)])
    plan = get_executed_plan(
        index.merge_join(
            spark.range(9).selectExpr("binary(string(id)) AS digest"), "left_anti"
        )
    )
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange ") == 1


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_edge_case_rows_and_skewed_key(spark, index):
    rows = [
        *EDGE_CASE_ROWS,
        (20, VERY_LONG_TEXT + "!"),
        *((i, "hot") for i in range(100, 5000)),
    ]
    docs_df = make_docs_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df, index)
    expected_dropped_rows = {(0, None), (1, ""), (None, None), *rows[-4899:]}
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == sort_rows(
        set(rows) - expected_dropped_rows
    )


def test_empty_table(index):
    assert add_and_collect_results(index, []) == []
