"""Audits of raw file storage. A listing has the columns file_key, size_bytes and last_modified."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    regexp_count,
    row_number,
    sequence,
    when,
)

from playmart.operators.ordering import number_within
from playmart.operators.sets import union_all
from playmart.sources.feeds import LOG_DATASET, SONG_DATASET
from playmart.sources.jsonpaths import is_blank
from playmart.sources.raw_files import folder_of


def _is_dataset_file() -> Column:
    return col("file_key").startswith(LOG_DATASET) | col("file_key").startswith(
        SONG_DATASET
    )


def filter_non_empty_files(listing: DataFrame) -> DataFrame:
    """Filter out zero-byte objects, such as folder markers."""
    return listing.filter(col("size_bytes") > 0)


def input_files(listing: DataFrame) -> DataFrame:
    """Return the non-empty log and song files, labelled with their dataset name."""
    dataset = when(col("file_key").startswith(LOG_DATASET), LOG_DATASET).otherwise(
        SONG_DATASET
    )
    return (
        filter_non_empty_files(listing)
        .filter(_is_dataset_file())
        .select(dataset.alias("dataset"), "*")
    )


def numbered_input_files(listing: DataFrame) -> DataFrame:
    """Return the input files with a zero-based index per dataset, ordered by file key."""
    numbered = number_within(input_files(listing), ["dataset"], ["file_key"], "file_no")
    return numbered.select(
        "dataset", "file_no", "file_key", "size_bytes", "last_modified"
    )


def folder_totals(listing: DataFrame) -> DataFrame:
    """Compute recursive file counts and sizes per folder. The root folder is the empty string.

    Files are pre-aggregated by parent folder, so only the subtotals are exploded to ancestor folders.
    """
    aggregations = [
        F.sum("file_count").alias("file_count"),
        F.sum("total_bytes").alias("total_bytes"),
        F.min("smallest_bytes").alias("smallest_bytes"),
        F.max("largest_bytes").alias("largest_bytes"),
        F.max("newest_modified").alias("newest_modified"),
    ]
    file_stats = filter_non_empty_files(listing).select(
        folder_of("file_key").alias("innermost"),
        lit(1).alias("file_count"),
        *(
            col("size_bytes").alias(name)
            for name in ("total_bytes", "smallest_bytes", "largest_bytes")
        ),
        col("last_modified").alias("newest_modified"),
    )
    ancestor_folder = expr(
        "if(depth = 0, '', concat(substring_index(innermost, '/', depth), '/'))"
    )
    return (
        file_stats.groupBy("innermost")
        .agg(*aggregations)
        .withColumn(
            "depth", explode(sequence(lit(0), regexp_count("innermost", lit("/"))))
        )
        .groupBy(ancestor_folder.alias("folder"), "depth")
        .agg(*aggregations)
    )


def get_first_records(datasets: Mapping[str, DataFrame], limit: int = 3) -> DataFrame:
    """Return the first `limit` non-blank raw records of each dataset, ordered by file key and line number."""
    order_by = ["file_key", "line_no"]
    first_records = union_all(
        records.filter(~is_blank())
        .orderBy(*order_by)
        .limit(limit)
        .withColumn("dataset", lit(name))
        for name, records in datasets.items()
    )
    position = row_number().over(Window.partitionBy("dataset").orderBy(*order_by)) - 1
    return first_records.select(
        "dataset", position.alias("record_no"), *order_by, "raw_record"
    )


def reconcile_file_sizes(
    listing: DataFrame, lines: DataFrame, whole_files: DataFrame
) -> DataFrame:
    """Compare listed and fetched sizes for each dataset file, including files missing from one side."""
    listed_files = listing.filter(_is_dataset_file() & ~col("file_key").endswith("/"))
    sizes = union_all(
        [
            listed_files.selectExpr(
                "file_key", "size_bytes AS listed", "NULL AS fetched"
            ),
            lines.selectExpr(
                "file_key", "NULL AS listed", "octet_length(raw_record) + 1 AS fetched"
            ),
            whole_files.selectExpr(
                "file_key", "NULL AS listed", "octet_length(raw_record) AS fetched"
            ),
        ]
    )
    status = (
        when(col("fetched_bytes").isNull(), "not_fetched")
        .when(col("listed_bytes").isNull(), "not_listed")
        .when(col("listed_bytes") != col("fetched_bytes"), "size_differs")
        .otherwise("ok")
    )
    return (
        sizes.groupBy("file_key")
        .agg(
            F.sum("listed").alias("listed_bytes"),
            F.sum("fetched").alias("fetched_bytes"),
        )
        .withColumn("status", status)
    )
