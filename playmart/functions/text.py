"""Text normalization for name matching and user agent parsing."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

from playmart.functions.columns import as_column


def normalize_unicode(text: Column | str) -> Column:
    """Normalize text to Unicode NFC. Spark has no built-in for this, so non-ASCII values use a pandas UDF."""

    @pandas_udf("string")
    def to_nfc(values: pd.Series) -> pd.Series:
        return values.astype(object).str.normalize("NFC")

    text = as_column(text)
    return coalesce(to_nfc(when(octet_length(text) > length(text), text)), text)


def normalize_text(text: Column | str) -> Column:
    """Normalize to NFC, lowercase, trim and collapse repeated spaces. Accents and tabs are preserved."""
    return regexp_replace(trim(lower(normalize_unicode(text))), " {2,}", " ")


def primary_artist(credit: Column | str) -> Column:
    """Extract the lowercased first artist from a credit such as "Ann feat. Bob", or null if empty."""
    return _trimmed_or_null(substring_index(lower(credit), " feat. ", 1))


def client_app(user_agent: Column | str) -> Column:
    """Extract the app name from a user agent, e.g. "App" from "App/9.1 (System OS; phone)"."""
    return _trimmed_or_null(
        regexp_extract(translate(user_agent, '"', ""), "^([^/]*)/", 1)
    )


def client_platform(user_agent: Column | str) -> Column:
    """Extract the platform from a user agent, e.g. "System OS" from "App/9.1 (System OS; phone)"."""
    return _trimmed_or_null(
        regexp_extract(translate(user_agent, '"', ""), r"\(([^;)]*)", 1)
    )


def _trimmed_or_null(text: Column) -> Column:
    return nullif(trim(text), lit(""))
