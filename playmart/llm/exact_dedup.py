"""Exact deduplication against a persistent index of text digests, using only DataFrame operations.

The index holds one row per distinct text, bucketed and sorted by digest. Each incoming batch is reduced to its
distinct digests, and a sort-merge anti-join finds the new ones. Neither the index nor the text is shuffled.
"""

import hashlib
import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
)

from playmart.functions.columns import sql_string
from playmart.llm.documents import ROW_KEY, filter_by_decisions, prepare_texts
from playmart.llm.stores import create_output_folder
from playmart.operators.joins import lookup_join
from playmart.sources import filesystem
from playmart.sources.scratch import materialize, new_scratch_path

WHITE_SPACE = " \t\n\v\f\r"
_LAYOUT_FILE = "_layout.json"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text with all ASCII whitespace removed."""
    stripped = reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)
    return unhex(sha2(stripped, 256))


class DigestIndex:
    """Persistent index mapping each text digest to its canonical document. Concurrent writers are not supported.

    `buckets` applies only when the index is created and defaults to `spark.sql.shuffle.partitions`.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        path = filesystem.qualify_path(spark, path)
        layout_path = f"{path}/{_LAYOUT_FILE}"
        if not filesystem.exists(spark, layout_path):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            filesystem.write_text(spark, layout_path, json.dumps({"buckets": buckets}))
        self.buckets = json.loads(filesystem.read_text(spark, layout_path))["buckets"]
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint, keep_hash bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {sql_string(path)}"
        )

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator["DigestIndex"]:
        """Yield an empty index in scratch storage and drop its table on exit. Results from `add` remain readable."""
        index = cls(spark, new_scratch_path(spark, "digests"))
        try:
            yield index
        finally:
            spark.sql(f"DROP TABLE {index.table}")

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def merge_join(self, df: DataFrame, how: str) -> DataFrame:
        """Join `df` to the index on digest using a bucketed sort-merge join."""
        return df.repartition(self.buckets, "digest").join(
            self.read().hint("merge"), "digest", how
        )

    def compact_into(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a copy with one sorted file per bucket to a new or empty directory, leaving this index unchanged.

        Each batch adds a file to every bucket and buckets keep growing, so long-lived indexes need periodic compaction.
        """
        compacted = DigestIndex(
            self.spark, create_output_folder(self.spark, path), buckets or self.buckets
        )
        self.read().repartition(compacted.buckets, "digest").write.insertInto(
            compacted.table
        )
        return compacted

    def add(self, docs_df: DataFrame) -> DataFrame:
        """Index a batch and return (doc_id, keep_id, group_size, kept, text_sha256, text_hash) for each input row.

        Texts are compared ignoring ASCII whitespace, so null, empty and blank texts form one group. An already
        indexed text keeps its canonical document. For a new text, the row with the most code points is kept, with
        ties broken by lowest ID, nulls last; among identical rows, exactly one is kept. `group_size` counts only
        rows in this batch. The operation is idempotent: re-adding a batch returns the same decisions.
        """
        digests_df = prepare_texts(docs_df).select(
            *ROW_KEY,
            text_digest(col("text")).alias("digest"),
            length("text").alias("length"),
            monotonically_increasing_id().alias("row_no"),
        )
        digests_df = materialize(digests_df)
        sort_key = struct(-col("length"), isnull("doc_id"), *ROW_KEY, "row_no")
        groups_df = digests_df.groupBy("digest").agg(
            F.min(sort_key).alias("best"), count("*").alias("group_size")
        )
        groups_df = materialize(groups_df)

        entries_df = groups_df.selectExpr(
            "digest", "best.doc_id AS keep_id", "best.text_hash AS keep_hash"
        )
        self.merge_join(entries_df, "left_anti").write.insertInto(self.table)

        kept_row_expr = "if(best.doc_id <=> keep_id AND best.text_hash = keep_hash, best.row_no, NULL) AS kept_row"
        resolved_df = materialize(
            self.merge_join(groups_df, "inner").selectExpr(
                "digest", "keep_id", "group_size", kept_row_expr
            )
        )
        return lookup_join(
            digests_df, resolved_df, ["digest"], spread_by=["row_no"]
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "row_no <=> kept_row AS kept",
            "lower(hex(digest)) AS text_sha256",
            "text_hash",
        )


def drop_exact_duplicates(docs_df: DataFrame, index: DigestIndex) -> DataFrame:
    """Index and deduplicate documents with `DigestIndex.add`, preserving all input columns."""
    return filter_by_decisions(docs_df, index.add(docs_df))
