"""Compare each query that has reference SQL against that SQL, on both recorded and edge-case feeds."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.expected import expected_sql, has_expected_sql
from playmart.registry import named_queries
from tests.comparing import assert_same_table, run_sql

EXACT_QUERIES = {
    name: query for name, query in named_queries().items() if has_expected_sql(query)
}


@pytest.fixture(scope="module")
def outcomes(request, spark, recorded_dir, odd_dir):
    """Map each selected test to a future of (actual, expected). Queries run concurrently, as each leaves most cores idle."""

    def run_query(name: str, feeds: str):
        session = spark.newSession()
        query = EXACT_QUERIES[name]
        if feeds == "odd":
            # Disable automatic broadcast joins to exercise the code paths used for large tables.
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        data_dir = odd_dir if feeds == "odd" else recorded_dir
        return query(session, data_dir).toArrow(), run_sql(
            expected_sql(query), data_dir
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(run_query, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["recorded", "odd"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(request, outcomes, name, feeds):
    actual, expected = outcomes[request.node.name].result()
    assert expected.num_rows > 0, f"The {feeds} feeds give {name} nothing to find"
    assert_same_table(actual, expected)
