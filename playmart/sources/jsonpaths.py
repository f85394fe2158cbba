"""Extract columns from raw JSON records using an ordered list of JSON paths.

Spark's JSON reader turns quoted numbers into nulls and accepts duplicate keys and trailing text. Records are
therefore parsed as variants, and values are extracted as strings and then cast. Per-column expressions are
built as SQL strings because a wide schema needs hundreds of them, and each string costs only one JVM call.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
)

from playmart.functions.columns import sql_string
from playmart.operators.sizing import repartition_if_small
from playmart.schemas import Field
from playmart.sources import filesystem

JSON_WHITE_SPACE = " \t\r\n"
# The text reader strips a byte-order mark (BOM) from a file's first line, so strip leading BOMs from every record.
_RECORD_WITHOUT_BOM = "if(startswith(raw_record, '\ufeff'), regexp_replace(raw_record, '^\ufeff+', ''), raw_record)"

_MANTISSA = r"(?:0|[1-9]\d*+)(?:\.\d++)?"
_NUMBER = rf"-?{_MANTISSA}(?:[eE][+-]?\d++)?"
# Casting is slow or fails for exponents of four or more digits. Such numbers overflow or are effectively zero.
_CASTABLE_NUMBER = rf"\A-?{_MANTISSA}(?:[eE][+-]?0*\d{{1,3}})?\z"
_ZERO_OR_UNDERFLOW_NUMBER = (
    rf"\A-?(?:0(?:\.0+)?[eE][+-]?\d+|{_MANTISSA}[eE]-0*[1-9]\d{{3,}})\z"
)
# From the end of the last match, skip strings and punctuation (group 1) up to the next number (group 2).
_NEXT_BARE_NUMBER = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER})'
# A record won't contain its own hash, so these markers distinguish stringified numbers from original strings.
_OPENING_MARK = "concat('(', record_hash, '(')"
_CLOSING_MARK = "concat(')', record_hash, ')')"

_PATH = re.compile(r"\$(?:\.[^.\[\]]+|\['[^']*'\]|\[[0-9]{1,9}\])*")
_TOP_LEVEL_PATH = re.compile(r"\$(?:\.(\w+)|\['(\w+)'\])")


def is_valid_json_path(path: str | None) -> bool:
    """Return whether `path` is `$` followed by zero or more .key, ['key'] or [index] segments."""
    return path is not None and _PATH.fullmatch(path) is not None


def read_path_file(spark: SparkSession, path: str) -> list[str]:
    """Read the paths from a JSONPaths file of the form {"jsonpaths": ["$['artist']", ...]}."""
    return json.loads(filesystem.read_text(spark, path))["jsonpaths"]


def is_blank() -> Column:
    """Return a predicate that is true when `raw_record` is empty or contains only JSON whitespace."""
    return ~expr(_RECORD_WITHOUT_BOM).rlike(f"[^{JSON_WHITE_SPACE}]")


def parse_records(records: DataFrame) -> DataFrame:
    """Add a `parsed` column, which is null unless `raw_record` is exactly one JSON object with no duplicate keys.

    The parser stops after the first value. To detect trailing text, the record is wrapped in the array
    [record, hash of record] and the second element is checked against the hash. The parser also rejects
    numbers longer than 1,000 characters. If a record may contain one, its numbers are parsed as infinity, which
    signals callers to fall back to `parse_numbers_as_strings`.
    """
    has_long_number = (
        "octet_length(raw_record) > 1000 AND raw_record RLIKE '(?<![0-9])[0-9]{300}'"
    )
    numbers_as_infinity = f"regexp_replace({_RECORD_WITHOUT_BOM}, {sql_string(_NEXT_BARE_NUMBER)}, '$1 1e999')"
    json_text = f"if({has_long_number}, {numbers_as_infinity}, {_RECORD_WITHOUT_BOM})"
    wrapped = f"try_parse_json(concat('[', {json_text}, ',', CAST(xxhash64(raw_record) AS string), ']'))"
    is_object = (
        f"{_RECORD_WITHOUT_BOM} RLIKE {sql_string(f'^[{JSON_WHITE_SPACE}]*+[{{]')}"
    )
    is_fully_parsed = "try_variant_get(parsed, '$[1]', 'bigint') = xxhash64(raw_record)"
    validated = expr(f"if({is_fully_parsed} AND {is_object}, parsed, NULL)")
    return (
        repartition_if_small(records)
        .withColumn("parsed", expr(wrapped))
        .withColumn("parsed", validated)
    )


def filter_parsed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed values while blocking predicate pushdown, which would reparse the JSON for every reference."""
    return df.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")


def parse_objects(records: DataFrame) -> DataFrame:
    """Apply `parse_records` and keep only well-formed JSON objects."""
    return filter_parsed(parse_records(records), col("parsed").isNotNull())


def top_level_values() -> Column:
    """Return the parsed record as a map of top-level keys to variants."""
    return try_variant_get("parsed", "$[0]", "map<string,variant>")


def parse_numbers_as_strings(
    opening_marker: str = "''", closing_marker: str = "''"
) -> Column:
    """Parse `raw_record` into a variant, preserving the original text of each number as a string. This is slow.

    `opening_marker` and `closing_marker` are SQL expressions for the markers placed around each number.
    """
    replacement = expr(
        f"""concat('$1"', {opening_marker}, '$2', {closing_marker}, '"')"""
    )
    return try_parse_json(
        regexp_replace(expr(_RECORD_WITHOUT_BOM), lit(_NEXT_BARE_NUMBER), replacement)
    )


def _strip_number_markers(text_expr: str) -> str:
    """Build SQL that strips `parse_numbers_as_strings` markers and unquotes numbers inside arrays and objects."""
    quoted_markers = (
        f"""concat('"', {_OPENING_MARK})""",
        f"""concat({_CLOSING_MARK}, '"')""",
    )
    for marker in (*quoted_markers, _OPENING_MARK, _CLOSING_MARK):
        text_expr = f"replace({text_expr}, {marker})"
    return text_expr


def text_column(field: Field) -> str:
    """Return the name of the `extract_text` column that holds a field's value before casting."""
    return f"{field.name}_text"


def _text_struct_ddl(names: Iterable[str]) -> str:
    return f"struct<{', '.join(f'`{name}`: string' for name in names)}>"


def _extract_text_at_paths(
    variant_col: str, root: str, paths: Mapping[str, str | None]
) -> Column:
    """Extract `paths`, relative to `root` in a variant column, into a struct with one string field per name."""
    keys = [
        match[1] or match[2]
        for path in paths.values()
        if (match := _TOP_LEVEL_PATH.fullmatch(path or ""))
    ]
    if len(set(keys)) == len(paths):
        # For distinct top-level keys, a single cast costs half as much as evaluating each path.
        struct_expr = (
            f"try_variant_get({variant_col}, '{root}', '{_text_struct_ddl(keys)}')"
        )
    else:
        value_exprs = (
            (
                f"try_variant_get({variant_col}, {sql_string(root + path[1:])}, 'string')"
                if is_valid_json_path(path)
                else "NULL"
            )
            for path in paths.values()
        )
        struct_expr = f"struct({', '.join(value_exprs)})"
    return expr(f"CAST({struct_expr} AS {_text_struct_ddl(paths)})")


def _may_be_reformatted(field: Field, text: str) -> str:
    """Build a cheap SQL predicate that flags values where the parser's number formatting could affect the field."""
    if field.is_text:
        condition = f"{text} >= '-' AND {text} < ':' OR startswith({text}, '[') OR startswith({text}, '{{')"
    else:
        # Parsing as a double can lose precision on large values or move a value onto a rounding tie.
        condition = f"contains({text}, 'E') OR endswith({text}, '5') AND substr({text}, -{field.scale + 2}, 1) = '.'"
    return f"({condition} OR endswith({text}, 'Infinity'))"


def extract_text(
    parsed_df: DataFrame, fields: Sequence[Field], paths: Sequence[str | None]
) -> DataFrame:
    """Replace `parsed` with `is_object` and one string column per field. Paths map to fields by position.

    Strings are unescaped, other values are returned as JSON text, and invalid paths yield null. The parser
    normalizes numbers (1.50 becomes 1.5) and reads scientific notation as doubles, so the few records this
    could affect are reparsed with `parse_numbers_as_strings`.
    """
    if len(paths) != len(fields):
        raise ValueError(
            f"Expected {len(fields)} JSON paths, one per column, but got {len(paths)}"
        )
    column_paths = {text_column(field): path for field, path in zip(fields, paths)}
    needs_reparse = {
        name: _may_be_reformatted(field, f"quick.{name}")
        for name, field in zip(column_paths, fields)
    }
    text_exprs = (
        f"if({needs_reparse[name]}, {_strip_number_markers(f'exact.{name}')}, quick.{name}) AS {name}"
        for name in needs_reparse
    )
    passthrough_cols = [name for name in parsed_df.columns if name != "parsed"]
    fast_values = _extract_text_at_paths("parsed", "$[0]", column_paths)
    return (
        parsed_df.select(
            *passthrough_cols,
            col("parsed").isNotNull().alias("is_object"),
            fast_values.alias("quick"),
        )
        .withColumn(
            "record_hash",
            expr(
                f"if({' OR '.join(needs_reparse.values())}, string(xxhash64(raw_record)), NULL)"
            ),
        )
        .withColumn(
            "written",
            when(
                col("record_hash").isNotNull(),
                parse_numbers_as_strings(_OPENING_MARK, _CLOSING_MARK),
            ),
        )
        .withColumn("exact", _extract_text_at_paths("written", "$", column_paths))
        .selectExpr(*passthrough_cols, "is_object", *text_exprs)
    )


def _build_cast_expr(field: Field) -> str:
    text_col = text_column(field)
    if field.is_text:
        return text_col
    # Casting to decimal rounds half away from zero, so cast integers via decimal to get the same rounding.
    number_expr = (
        text_col
        if field.type.startswith("decimal")
        else f"try_cast({text_col} AS decimal(19,0))"
    )
    return f"""coalesce(
        if({text_col} RLIKE {sql_string(_CASTABLE_NUMBER)}, try_cast({number_expr} AS {field.type}), NULL),
        if({text_col} RLIKE {sql_string(_ZERO_OR_UNDERFLOW_NUMBER)}, CAST(0 AS {field.type}), NULL))"""


def convert_text(extracted_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add each field cast to its declared type. Numeric fields are null unless the value is an in-range JSON number."""
    return extracted_df.selectExpr(
        "*", *(f"{_build_cast_expr(field)} AS {field.name}" for field in fields)
    )


def project_fields(
    records: DataFrame, fields: Sequence[Field], paths: Sequence[str | None]
) -> DataFrame:
    """Return the file key, line number and typed fields of every well-formed record, even if it has invalid values."""
    typed_df = convert_text(extract_text(parse_objects(records), fields, paths), fields)
    return typed_df.select("file_key", "line_no", *(field.name for field in fields))
