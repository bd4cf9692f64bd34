"""Tests that queries match their reference SQL, if any, on sample, dirty and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, get_physical_plan, written_plans
from wardhouse.queries.catalogue import QUERIES
from wardhouse.queries.statements import build_sql_statement, get_sql_path

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_path(query).exists()
]
FORBIDDEN_PLAN_NODES = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


@pytest.fixture(scope="module")
def written():
    """Capture the plans of the intermediate and output tables that the queries write."""
    with written_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def results(spark, request, written):
    """Yield a future per selected test case. Small jobs mostly wait, so they run concurrently."""

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_and_avoids_forbidden_plan_nodes(
    name, data, results, request, written
):
    result_df, rows = results.pop((name, data)).result()
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        result_df.dtypes, rows, build_sql_statement(QUERIES[name]), data_dir
    )
    assert not FORBIDDEN_PLAN_NODES.search(get_physical_plan(result_df))
    while written:
        assert not FORBIDDEN_PLAN_NODES.search(written.pop())
