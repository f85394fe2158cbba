"""Compact the small files that frequent loads create in a table's partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playmart.sources.warehouse import Table

SMALL_FILE_BYTES = 8 * 2**20


def get_partition_stats(table: Table) -> DataFrame:
    """Return the row count, file count and size in bytes of each partition, without reading any data columns."""
    return (
        table.spark.table(table.name)
        .groupBy(*table.spec.partitioning, "_metadata.file_path", "_metadata.file_size")
        .count()
        .groupBy(*table.spec.partitioning)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
        )
    )


def compact(table: Table, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
    """Rewrite partitions that have more files than necessary and an average file size below `small_file_bytes`."""
    is_fragmented = (col("files") > (table.buckets or 1)) & (
        col("bytes") < col("files") * small_file_bytes
    )
    fragmented_partitions = (
        get_partition_stats(table)
        .filter(is_fragmented)
        .select(*table.spec.partitioning)
        .collect()
    )
    if fragmented_partitions:
        table.replace(table.read(fragmented_partitions))
