"""Check that every named query with reference SQL matches the DuckDB result."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, connect
from tickerloom.plans.catalog import discover_queries


def _sql_forms() -> dict[str, str]:
    sql_by_name = {}
    for name, query in discover_queries().items():
        if importlib.util.find_spec(f"{query.__module__}_sql"):
            sql_by_name[name] = getattr(
                importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
            )
    return {name: sql for name, sql in sql_by_name.items() if sql}


SQL_FORMS = _sql_forms()

# Queries whose plans depend on the size of the data.
SIZE_DEPENDENT_QUERIES = [
    "risk_summary",
    "drawdown_screen",
    "group_trend_screen",
    "group_capm",
    "markets_rebased_monthly",
    "markets_trend_distance",
    "dollar_trend_deviation",
    "index_composition_resume",
    "index_membership_history",
    "filings_split_by_ticker",
]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for each selected query's rows and plan. On small data, running a few concurrently is fastest."""

    def run_query(name):
        result_df = discover_queries()[name](spark, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    items = [
        item
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in items]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def test_queries_match_sql_with_large_data_plans(spark, data_dir, as_if_large):
    with ThreadPoolExecutor(4) as pool:
        actual_tables = pool.map(
            lambda name: discover_queries()[name](spark, data_dir).toArrow(),
            SIZE_DEPENDENT_QUERIES,
        )
        for name, actual in zip(SIZE_DEPENDENT_QUERIES, actual_tables):
            assert_same_rows(
                actual, connect(data_dir).sql(SQL_FORMS[name]).to_arrow_table()
            )


@pytest.mark.parametrize("name", SQL_FORMS)
def test_query_matches_sql_without_cross_joins_or_python_udfs(results, data_dir, name):
    expected = connect(data_dir).sql(SQL_FORMS[name]).to_arrow_table()
    actual, plan = results[name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    assert (
        "CartesianProduct" not in plan
        and "NestedLoopJoin" not in plan
        and "BatchEvalPython" not in plan
    )
