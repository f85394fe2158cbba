"""Helpers for writing binary files to shared storage and reading byte ranges from Spark tasks."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from playmart.sources import filesystem

# Reading across a gap of this size costs less than another request to an object store.
MAX_GAP_BYTES = 2**18
MAX_READ_BYTES = 2**23


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. Raise FileExistsError if it is not empty."""
    if filesystem.has_entries(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(spark, folder)
    return filesystem.qualify_path(spark, folder)


def partition_by_file_offset(ranges: DataFrame, file_col: str) -> DataFrame:
    """Repartition by file and `offset` block, sorting within partitions so that nearby ranges can be coalesced."""
    return ranges.repartition(
        file_col, expr(f"`offset` div {MAX_READ_BYTES}")
    ).sortWithinPartitions(file_col, "offset")


def coalesce_ranges(
    ranges: Sequence[tuple[int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Merge sorted (offset, length) ranges into larger reads, yielding (start, end, covered ranges)."""
    start, end, covered_ranges = 0, 0, []
    for offset, length in ranges:
        if covered_ranges and (
            offset - end > max_gap or offset + length - start > max_read
        ):
            yield start, end, covered_ranges
            covered_ranges = []
        if not covered_ranges:
            start = end = offset
        end = max(end, offset + length)
        covered_ranges.append((offset, length))
    if covered_ranges:
        yield start, end, covered_ranges


def read_ranges(
    path: str, ranges: Sequence[tuple[int, int]], max_gap: int = MAX_GAP_BYTES
) -> Iterator[memoryview]:
    """Yield the bytes of each sorted (offset, length) range of a file, coalescing nearby ranges into fewer reads."""
    with filesystem.open_in_task(path) as file:
        for start, end, covered_ranges in coalesce_ranges(ranges, max_gap):
            data = memoryview(file.read_at(end - start, start))
            if len(data) < end - start:
                raise EOFError(f"{path} ends before byte {end}")
            yield from (
                data[offset - start : offset - start + length]
                for offset, length in covered_ranges
            )
