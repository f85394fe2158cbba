"""Audits of unenforced primary and foreign keys, for any star schema whose facts and dimensions share key names."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import TimestampNTZType

from playmart.functions.timestamps import timestamp_to_ms
from playmart.operators.sets import union_all


def _key_as_string(df: DataFrame, key: str) -> Column:
    """Cast a key column to string, converting timestamps to epoch milliseconds."""
    is_timestamp = isinstance(df.schema[key].dataType, TimestampNTZType)
    return (timestamp_to_ms(key) if is_timestamp else col(key)).cast("string")


def find_primary_key_violations(
    dimensions: Mapping[str, DataFrame], keys: Mapping[str, str]
) -> DataFrame:
    """Return null and duplicate primary key values. `keys` maps each dimension to its key column."""
    return union_all(
        df.groupBy(keys[table])
        .count()
        .filter(f"count > 1 OR {keys[table]} IS NULL")
        .select(
            lit(table).alias("table_name"),
            _key_as_string(df, keys[table]).alias("key_value"),
            when(col(keys[table]).isNull(), "null_key")
            .otherwise("repeated_key")
            .alias("problem"),
            col("count").alias("row_count"),
        )
        for table, df in dimensions.items()
    )


def find_orphan_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], keys: Mapping[str, str]
) -> DataFrame:
    """Return non-null foreign keys that have no matching dimension row, with the fact row count for each.

    Fact and dimension keys are unioned and aggregated with one grouping set per key, so the facts are scanned
    once and hot keys are partially aggregated before the shuffle.
    """
    key_cols = [keys[table] for table in dimensions]
    all_keys = facts.select(*key_cols, lit(True).alias("is_fact"))
    for table, df in dimensions.items():
        all_keys = all_keys.unionByName(
            df.select(keys[table], lit(False).alias("is_fact")),
            allowMissingColumns=True,
        )
    return (
        all_keys.groupingSets([[key] for key in key_cols], *key_cols)
        .agg(count("*").alias("fact_rows"), F.min("is_fact").alias("only_in_facts"))
        .filter("only_in_facts")
        .select(
            coalesce(*(when(col(key).isNotNull(), key) for key in key_cols)).alias(
                "column_name"
            ),
            coalesce(*(_key_as_string(facts, key) for key in key_cols)).alias(
                "key_value"
            ),
            "fact_rows",
        )
        .filter("column_name IS NOT NULL")
    )
