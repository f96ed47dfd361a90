"""Test each catalog query against its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tailback.plans.catalog import all_queries, get_reference_sql
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
CASES = [
    (name, tables)
    for tables in ("real", "awkward", "empty")
    for name, query in QUERIES.items()
    if get_reference_sql(query) or tables == "empty"
]


def check(spark, folder, name, tables):
    session, query = spark.newSession(), QUERIES[name]
    # Disable AQE partition coalescing for the edge-case tables to exercise cross-partition logic.
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", tables != "awkward"
    )
    if get_reference_sql(query):
        assert_matches_sql(query(session, folder), folder, get_reference_sql(query))
    else:
        assert query(session, folder).collect() == []


@pytest.fixture(scope="module")
def checks(request, spark, data_dir, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""
    input_dirs = {"real": data_dir, "awkward": awkward_dir, "empty": empty_dir}
    items = [item for item in request.session.items if item.module is request.module]
    selected = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(check, spark, input_dirs[case[1]], *case) for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, tables", CASES)
def test_query_returns_expected_rows(checks, name, tables):
    checks[name, tables].result()
