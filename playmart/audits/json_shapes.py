"""Schema inference and drift detection for raw JSON, independent of the declared schemas."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    explode,
    get,
    json_object_keys,
    lit,
    nullif,
    regexp_extract,
    schema_of_variant,
    size,
    sort_array,
    try_element_at,
    try_variant_get,
    when,
)

from playmart.operators.joins import splittable_join
from playmart.operators.sets import union_all
from playmart.sources import jsonpaths
from playmart.sources.scratch import materialize

VALUE_KINDS = ("boolean", "integer", "fraction", "string", "array", "object")


def _parse_labelled_objects(
    datasets: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    labelled = union_all(
        df.select(lit(name).alias(label_col), "last_modified", "raw_record")
        for name, df in datasets.items()
    )
    return jsonpaths.parse_objects(labelled)


def _json_value_kind() -> Column:
    """Derive the JSON type of the value at `json_key` from its `variant_type`.

    Integers are parsed as BIGINT when they fit, so any other low-precision number was written as a fraction.
    High-precision numbers can only be classified from their raw literal.
    """
    variant_type = col("variant_type")
    literal = try_element_at(
        try_variant_get(
            jsonpaths.parse_numbers_as_strings(), "$", "map<string,string>"
        ),
        "json_key",
    )
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "BIGINT", "integer")
        .when(variant_type.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(
            variant_type.rlike(r"^DECIMAL\((\d|1[0-8]),") | literal.rlike("[.eE]"),
            "fraction",
        )
        .otherwise("integer")
    )


def infer_key_types(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count values by JSON type and infer a common type for each dataset and top-level key."""
    values = (
        _parse_labelled_objects(datasets, "dataset")
        .select(
            "dataset",
            "raw_record",
            explode(jsonpaths.top_level_values()).alias("json_key", "value"),
        )
        .withColumn("variant_type", schema_of_variant("value"))
    )
    type_counts = values.groupBy(
        "dataset", "json_key", _json_value_kind().alias("kind")
    ).count()
    count_exprs = {
        f"{json_type}_values": F.sum(
            when(col("kind") == json_type, col("count")).otherwise(0)
        )
        for json_type in ("null", *VALUE_KINDS)
    }
    observed_types = sort_array(collect_set(nullif("kind", lit("null"))))
    inferred_type = (
        when(size(observed_types) == 1, get(observed_types, 0))
        .when(observed_types == lit(["fraction", "integer"]), "fraction")
        .otherwise("string")
    )
    return type_counts.groupBy("dataset", "json_key").agg(
        inferred_type.alias("inferred_type"),
        F.sum("count").alias("records"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )


def detect_schema_drift(
    datasets: Mapping[str, DataFrame], path_mappings: DataFrame
) -> DataFrame:
    """Report unmapped keys and missing mapped keys per mapping and delivery date.

    `datasets` holds the raw records, keyed by mapping name.
    """
    group_cols = ["mapping_name", "file_date"]
    # Key lists have low cardinality, so aggregate before exploding. The appended null key counts total records.
    key_counts = materialize(
        _parse_labelled_objects(datasets, "mapping_name")
        .groupBy(
            "mapping_name",
            col("last_modified").cast("date").alias("file_date"),
            json_object_keys("raw_record").alias("keys"),
        )
        .count()
        .withColumn("json_key", explode(array_append("keys", lit(None))))
        .groupBy(*group_cols, "json_key")
        .agg(F.sum("count").alias("present"))
    )
    totals = key_counts.filter("json_key IS NULL").selectExpr(
        *group_cols, "present AS total"
    )
    top_level_pattern = r"\A\$\['((?:(?!'\]\[).)*)'\]\z"
    mapped = (
        path_mappings.filter(col("json_path").rlike(top_level_pattern))
        .select(
            "mapping_name",
            regexp_extract("json_path", top_level_pattern, 1).alias("json_key"),
        )
        .join(totals, "mapping_name")
        .withColumns({"present": lit(0), "is_mapped": lit(True)})
    )
    observed = splittable_join(
        key_counts.filter("json_key IS NOT NULL"), totals, group_cols
    ).withColumn("is_mapped", lit(False))
    return (
        observed.unionByName(mapped)
        .groupBy(*group_cols, "json_key", "total")
        .agg(F.sum("present").alias("present"), F.max("is_mapped").alias("is_mapped"))
        .withColumn("records", F.expr("if(is_mapped, total - present, present)"))
        .filter("records > 0")
        .withColumn("drift", F.expr("if(is_mapped, 'missing', 'unmapped')"))
        .selectExpr(
            *group_cols, "json_key", "drift", "records", "records / total AS share"
        )
    )
