"""Builders for small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.sources.scratch import create_local_df

# Syllables for three synthetic languages, one of which has two scripts.
SYLLABLES = {
    "ka": "ka ki ku ma mi na no ra ru shi ta to yo".split(),
    "ka in its other script": "ка ки ку ма ми на но ра ру ши та то ё".split(),
    "sch": "sch ein ung ber lich ver ach pf keit ü zw".split(),
    "oux": "eau oux é què ill oi ç an ette gn je".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_hash digest kept bits row_no score spans place payload part grade ticket _salt _right_doc_id".split()


def generate_text(seed: object, num_words: int = 120, language: str = "ka") -> str:
    rng = random.Random(repr(seed))
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


VERY_LONG_TEXT = generate_text("long", 70_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "Two words",
    "12345 ... 678",
    "  Spaced   out\n\n\n lines \n",
    "Ünïcödé ÉÀ, ﬁne\u00a0print\u2003and 漢字かな 🎵🎵 \u0301\x00\x1c end\x85",
    "It's we'll 'll don't, (a)b.c",
    "a" * 3000,
    VERY_LONG_TEXT,
]
# Includes an exact duplicate row, a duplicate ID, null IDs and a negative ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "Two words"),
    (3, generate_text(1)),
    (None, generate_text(2)),
    (None, None),
    (-7, generate_text(3)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang) rows and add `CONFLICTING_COLUMNS`."""
    padded_rows = ((*row, None)[:3] for row in rows)
    return with_conflicting_columns(
        create_local_df(spark, padded_rows, "doc_id bigint, text string, lang string")
    )


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string, html string")
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort Python rows in the same order as `tests.building.collect_sorted`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
