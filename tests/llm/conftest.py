import duckdb
import pytest

from playmart.expected import expected_sql


@pytest.fixture(scope="session")
def corpus(recorded_dir):
    """Yield a DuckDB connection with views over the recorded corpus tables."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "labels", "benchmark"):
            connection.read_parquet(f"{recorded_dir}/{table}.parquet").create_view(
                table
            )
        yield connection


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str]:
    return dict(
        corpus.sql(
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
        ).fetchall()
    )


@pytest.fixture(scope="session")
def sql_result(corpus):
    return lambda query: corpus.sql(expected_sql(query)).to_arrow_table()
