"""Fuzz record validation against Python's json and decimal modules using randomly corrupted records.

All records are synthetic.
"""

import json
import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal

from playmart.schemas import Field, StagingSchema
from playmart.sources.validation import validate_records
from tests.building import make_raw_records_df

SCHEMA = StagingSchema(
    "fuzzed",
    (Field("a", max_bytes=6), Field("b", "bigint"), Field("c", "decimal(10,6)")),
)
# (rounding unit, minimum, maximum) for each numeric column.
RANGES = {
    "b": (Decimal(1), -(2**63), 2**63 - 1),
    "c": (Decimal("0.000001"), Decimal("-9999.999999"), Decimal("9999.999999")),
}
JSON_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def generate_record(rng: random.Random) -> str:
    def generate_digits() -> str:
        return "".join(rng.choices("0014599", k=rng.choice([1, 1, 2, 4, 7, 19, 45])))

    def generate_value() -> str:
        exponent = rng.choice(["", "", "", "e0", "E+3", "e-7", "e15", "e-400", "e400"])
        number = (
            rng.choice(["", "-"])
            + str(int(generate_digits()))
            + rng.choice(["", f".{generate_digits()}"])
            + exponent
        )
        return rng.choice(
            [
                number,
                number,
                f'"{number}"',
                '""',
                '"\\u00e9\\"1"',
                '"-1,é"',
                "null",
                "false",
            ]
        )

    record = (
        "{"
        + ", ".join(
            f'"{key}":{generate_value()}'
            for key in rng.choices("abcd", k=rng.randrange(4))
        )
        + "}"
    )
    if rng.random() < 0.3:
        offset = rng.randint(0, len(record))
        record = (
            record[:offset]
            + rng.choice(["", *' \t\n,"\\{}]+-.'])
            + record[offset + rng.randrange(2) :]
        )
    return record


def compute_expected_outcome(record: str) -> dict | list:
    """Return the parsed values of a valid record, the failing columns of an invalid one, or [None] if malformed."""
    try:
        pairs = json.loads(
            record, parse_int=str, parse_float=str, object_pairs_hook=tuple
        )
    except ValueError:
        return [None]
    if not isinstance(pairs, tuple) or len(dict(pairs)) < len(pairs):
        return [None]

    raw_values = {
        key: json.dumps(value) if isinstance(value, bool) else value
        for key, value in pairs
    }
    parsed_values = {"a": raw_values.get("a"), "b": None, "c": None}
    invalid_columns = ["a"] if len((parsed_values["a"] or "").encode()) > 6 else []
    for column, (unit, min_value, max_value) in RANGES.items():
        if not raw_values.get(column):
            continue
        if JSON_NUMBER.fullmatch(raw_values[column]):
            parsed_values[column] = Decimal(raw_values[column]).quantize(
                unit, ROUND_HALF_UP, Context(prec=1000)
            )
        if (
            parsed_values[column] is None
            or not min_value <= parsed_values[column] <= max_value
        ):
            invalid_columns.append(column)
    return invalid_columns or parsed_values


def test_validation_matches_python_reference(spark):
    rng = random.Random(0)
    for row in validate_records(
        make_raw_records_df(spark, {generate_record(rng) for _ in range(30_000)}),
        SCHEMA,
    ).collect():
        actual = [error.column_name for error in row.faults or []] or {
            name: row[name] for name in SCHEMA.names
        }
        assert actual == compute_expected_outcome(row.raw_record), row.raw_record
