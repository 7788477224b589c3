"""Tests that each named query with a reference SQL statement returns the same result as that SQL.

Each query runs on the sample tables, and on edge-case data with every hot key split into slices.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lotledger.operators.slicing import HOT_KEY_ROWS_SETTING
from lotledger.plans import (
    audits_sql,
    billing_sql,
    boards_sql,
    feeds_sql,
    reports_sql,
    streams_sql,
)
from lotledger.plans.catalog import discover_queries
from tests.support import assert_same_rows, query_duckdb

STATEMENTS = {
    name.lower(): statement
    for module in (
        feeds_sql,
        billing_sql,
        boards_sql,
        audits_sql,
        reports_sql,
        streams_sql,
    )
    for name, statement in vars(module).items()
    if name.isupper() and not name.startswith("_")
}


@pytest.fixture(scope="module")
def runs(request, spark, small_dir, odd_dir):
    """Submit the selected cases to a thread pool, since one small query leaves most cores idle."""

    def run_case(name, tables):
        session, data_dir = spark.newSession(), small_dir
        if tables == "odd":
            session.conf.set(HOT_KEY_ROWS_SETTING, "1")
            data_dir = odd_dir
        return discover_queries()[name](session, data_dir).toArrow(), query_duckdb(
            data_dir, STATEMENTS[name]
        )

    cases = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_case, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_query_matches_reference_sql(request, runs, name, tables):
    actual, expected = runs.pop(request.node).result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    if tables == "odd":
        assert actual.num_rows > 0
