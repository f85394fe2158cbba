"""Validate raw JSON records against a staging schema and split them into accepted and rejected records."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from playmart.schemas import Field, StagingSchema
from playmart.session import session_settings
from playmart.sources import jsonpaths, raw_files
from playmart.sources.scratch import materialize

MALFORMED_JSON = "malformed_json"
INVALID_VALUE = "invalid_value"
TOO_LONG = "too_long"
ACCEPTED = "accepted"
REJECTED = "rejected"
BLANK = "blank"

VALIDATION_ERRORS_TYPE = (
    "array<struct<column_name: string, reason: string, raw_value: string>>"
)


def _is_invalid_sql(field: Field) -> str:
    text_col = jsonpaths.text_column(field)
    if field.is_text:
        return f"octet_length({text_col}) > {field.max_bytes}"
    return f"{field.name} IS NULL AND {text_col} <> ''"


def _field_error_sql(field: Field) -> str:
    reason = TOO_LONG if field.is_text else INVALID_VALUE
    details = f"'column_name', '{field.name}', 'reason', '{reason}', 'raw_value', {jsonpaths.text_column(field)}"
    return f"if({_is_invalid_sql(field)}, array(named_struct({details})), array())"


def validate_records(
    records: DataFrame, schema: StagingSchema, paths: Sequence[str] | None = None
) -> DataFrame:
    """Add the schema's typed columns, a status (`verdict`) and, for rejected records, the errors (`faults`)."""
    paths = schema.default_paths if paths is None else paths
    if invalid_paths := [
        path for path in paths if not jsonpaths.is_valid_json_path(path)
    ]:
        raise ValueError(f"Ill-formed JSON paths for {schema.table}: {invalid_paths}")
    extracted_df = jsonpaths.extract_text(
        jsonpaths.parse_records(records), schema.fields, paths
    )
    typed_df = jsonpaths.convert_text(extracted_df, schema.fields)

    constrained_fields = [
        field for field in schema.fields if field.max_bytes or not field.is_text
    ]
    status = (
        when(jsonpaths.is_blank(), BLANK)
        .when(
            expr(
                " OR ".join(
                    ["NOT is_object", *map(_is_invalid_sql, constrained_fields)]
                )
            ),
            REJECTED,
        )
        .otherwise(ACCEPTED)
    )
    errors_sql = f"""CASE
        WHEN verdict <> '{REJECTED}' THEN NULL
        WHEN NOT is_object THEN CAST(array(struct(NULL, '{MALFORMED_JSON}', NULL)) AS {VALIDATION_ERRORS_TYPE})
        ELSE concat({", ".join([f"CAST(array() AS {VALIDATION_ERRORS_TYPE})", *map(_field_error_sql, constrained_fields)])})
    END AS faults"""
    return typed_df.withColumn("verdict", status).selectExpr(
        *records.columns, *schema.names, "verdict", errors_sql
    )


def drop_rejected_records(
    records: DataFrame, schema: StagingSchema, paths: Sequence[str] | None = None
) -> DataFrame:
    """Return the raw records that would pass a strict load."""
    validated_df = validate_records(records, schema, paths)
    return jsonpaths.filter_parsed(validated_df, col("verdict") != REJECTED).select(
        *records.columns
    )


@dataclass(frozen=True)
class ValidationResult:
    """Records that were parsed and validated once, then materialized in scratch storage."""

    schema: StagingSchema
    checked: DataFrame

    def accepted(self, *extra_columns: str) -> DataFrame:
        """Return the valid records as typed rows."""
        return self.checked.filter(col("verdict") == ACCEPTED).selectExpr(
            *self.schema.names, *extra_columns
        )

    def rejected(self) -> DataFrame:
        """Return one row per rejected record, with its source file, line number and validation errors."""
        rejected_df = self.checked.filter(col("verdict") == REJECTED)
        if "line_no" not in rejected_df.columns:
            rejected_df = raw_files.with_line_numbers(rejected_df, self.checked)
        return rejected_df.select(
            "file_key", "line_no", "last_modified", "raw_record", "faults"
        )

    def count(self, status: str) -> int:
        return self._counts.get(status, 0)

    @cached_property
    def _counts(self) -> dict[str, int]:
        return dict(self.checked.groupBy("verdict").count().collect())


def get_validation_settings(spark: SparkSession) -> dict[str, str]:
    """Return validation settings. Whole-stage codegen is off, as its method would be too large for the JVM to compile."""
    return {
        "spark.sql.codegen.wholeStage": "false",
        **raw_files.small_file_settings(spark),
    }


def screen(
    records: DataFrame, schema: StagingSchema, paths: Sequence[str] | None = None
) -> ValidationResult:
    """Read and validate `records` in a single pass, keeping the raw text only for rejected records."""
    if "line_no" not in records.columns:
        records = raw_files.with_scan_order(records)
    validated_df = validate_records(records, schema, paths)
    pruned_df = validated_df.withColumn(
        "raw_record", when(col("verdict") == REJECTED, col("raw_record"))
    )
    with session_settings(
        records.sparkSession, get_validation_settings(records.sparkSession)
    ):
        return ValidationResult(schema, materialize(pruned_df))
