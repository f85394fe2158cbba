"""Helpers for preparing document columns and applying the operators' keep/drop decisions."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from playmart.operators.joins import splittable_join
from playmart.operators.sizing import repartition_if_small
from playmart.sources.scratch import materialize

# Composite key that distinguishes rows even when their IDs are null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]


def sanitize_utf8(col_name: str) -> Column:
    """Cast a column to string, substituting U+FFFD for invalid UTF-8 bytes so Python can decode it."""
    return make_valid_utf8(col(col_name).cast("string")).alias(col_name)


def _text_or_empty() -> Column:
    return coalesce(sanitize_utf8("text"), lit(""))


def prepare_texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select (doc_id, text, text_hash) and `extra_cols`, replacing null text with an empty string.

    Small inputs are repartitioned to use all cores.
    """
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), _text_or_empty().alias("text"), *extra_cols
    )
    return repartition_if_small(texts_df).withColumn("text_hash", xxhash64("text"))


def deterministic_random(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def filter_by_decisions(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Drop the documents rejected by the (doc_id, text_hash, kept) decisions, preserving all input columns.

    Rows without a decision are kept. Duplicate rows with both keep and drop decisions are deduplicated to one row.
    Only rejected keys are joined, so the text is not shuffled as long as there are few of them.
    """
    rejected_df = decisions_df.groupBy(*ROW_KEY).agg(
        F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay")
    )
    join_keys = ["doc_id", f"text_hash_{uuid4().hex}"]
    rejected_df = materialize(rejected_df.filter("NOT all_stay").drop("all_stay")).toDF(
        *join_keys, "one_stays"
    )
    keyed_df = docs_df.withColumn(join_keys[1], xxhash64(_text_or_empty()))
    result_df = splittable_join(
        keyed_df, rejected_df.select(*join_keys), join_keys, "left_anti"
    )
    dup_keys_df = rejected_df.filter("one_stays").select(*join_keys)
    if not dup_keys_df.isEmpty():
        result_df = result_df.union(
            splittable_join(
                keyed_df, dup_keys_df, join_keys, "left_semi"
            ).dropDuplicates(join_keys)
        )
    return result_df.drop(join_keys[1])
