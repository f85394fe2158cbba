"""Column profiling for choosing data types and widths and detecting skew before a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from playmart.schemas import StagingSchema
from playmart.sources.scratch import create_local_df

NUMBER_TYPE = "decimal(25,6)"


def profile_columns(df: DataFrame, schema: StagingSchema) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value frequency, range and maximum text width.

    All columns are unpivoted and counted by value in one scan and one large shuffle.
    """
    # Use one value column per data type, because shuffling a type wide enough for all numbers is slow.
    value_cols = {
        dtype: f"slot_{i}"
        for i, dtype in enumerate(dict.fromkeys(["string", *schema.types.values()]))
    }
    text, *numeric_cols = (F.col(name) for name in value_cols.values())
    stack_args = ", ".join(
        ", ".join(
            [
                str(i),
                *(
                    field.name if field.type == dtype else f"CAST(NULL AS {dtype})"
                    for dtype in value_cols
                ),
            ]
        )
        for i, field in enumerate(schema.fields)
    )
    unpivoted = df.selectExpr(
        f"stack({len(schema.fields)}, {stack_args}) AS (column_no, {', '.join(value_cols.values())})"
    )

    count = F.col("count")
    number = coalesce(*(col.cast(NUMBER_TYPE) for col in [*numeric_cols, lit(None)]))
    is_null = text.isNull() & number.isNull()
    column_stats = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(is_null, count)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            F.max(octet_length(text)).alias("max_bytes"),
            F.sum(when(text == "", count)).alias("empty_count"),
            F.max(when(~is_null, count)).alias("top_count"),
        )
    )
    column_metadata = [
        (i, field.name, field.is_text) for i, field in enumerate(schema.fields)
    ]
    return (
        create_local_df(
            df.sparkSession,
            column_metadata,
            "column_no int, column_name string, is_text boolean",
        )
        .join(column_stats, "column_no", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "top_count"])
        .withColumn("empty_count", when(F.col("is_text"), zeroifnull("empty_count")))
        .drop("column_no", "is_text")
    )
