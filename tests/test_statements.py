"""Tests that each catalog query matches its reference SQL and avoids unscalable operators."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from floorstats.plans.catalog import discover_queries
from tests.support.duck import STATEMENTS, assert_matches_sql

QUERIES = discover_queries()
CASES = [
    (name, folder)
    for folder in ("sample_dir", "awkward_dir")
    for name in QUERIES
    if name in STATEMENTS
]
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since query planning dominates on small tables."""

    def run_query(name: str, data_dir: str):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_matches_reference_sql(request, results, name, folder):
    result_df, rows = results[name, folder].result()
    assert_matches_sql(
        result_df.dtypes, rows, request.getfixturevalue(folder), STATEMENTS[name]
    )
    assert not UNSCALABLE_OPERATORS.search(
        result_df._jdf.queryExecution().executedPlan().toString()
    )
