"""Helpers for building column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def sql_string(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Spark's hash functions skip nulls, so null flags are hashed too."""
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
    return expr(f"xxhash64({seed}, {hash_args})")


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for magnitudes below 2**53."""
    return floor(as_column(value).cast("bigint") / divisor)
