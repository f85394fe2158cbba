"""Unpacking holds only a few files at a time in Python worker memory."""

from unittest.mock import Mock

import pytest

from playmart.session import session_settings
from playmart.sources import archive, raw_files
from playmart.streaming.replay import replay_files


@pytest.fixture
def lines(spark, monkeypatch):
    """Return 30 MB of lines across 100 files, with mapInArrow patched to fail on input batches over 8 MiB."""
    lines_df = spark.range(3000).selectExpr(
        "concat(id % 100, '.json') AS file_key",
        "id + 1 AS line_no",
        "repeat('x', 9999) AS raw_record",
    )
    original_map_in_arrow = type(lines_df).mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 8 * 2**20:
                raise ValueError(f"A batch of {batch.nbytes} bytes")
            yield batch

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(check_batch_sizes(batches)), schema
        )

    monkeypatch.setattr(type(lines_df), "mapInArrow", checked_map_in_arrow)
    return lines_df


def test_log_files_are_unpacked_in_small_arrow_batches(spark, tmp_path, lines):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        archive.unpack_lines(lines, str(tmp_path))
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [300_000] * 100


def test_stream_deliveries_are_written_in_small_arrow_batches(spark, warehouse, lines):
    line_counts = []

    def stub_job(_warehouse, landing_dir):
        line_counts.append(raw_files.read_raw_lines(spark, landing_dir).count())
        return Mock()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        replay_files(
            warehouse,
            stub_job,
            lines.selectExpr("*", "TIMESTAMP_NTZ '2021-01-01' AS last_modified"),
        )
    assert line_counts[-1] == 3000
