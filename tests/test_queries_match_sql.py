"""Compare built-in queries with their reference SQL run in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from auditlens.queries import estimates
from auditlens.queries.catalog import QUERIES, discover_queries
from auditlens.scaling.joins import BROADCAST_BYTES_SETTING
from auditlens.scaling.ordered import SLICE_ROWS_SETTING
from tests.comparison import assert_matches_sql, get_physical_plan

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# These queries serialise their own JSON, so formatting differences in these columns are ignored.
JSON_COLUMNS = {"merge_new_events": ["details"], "backfill_log_store": ["line"]}

SLOW_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def pending():
    """Yield a thread pool and a dict of comparison futures keyed by query name and data directory."""
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def check(request, pending):
    """Return a function that compares a query with its reference SQL and returns its DataFrame and row count.

    Small queries mostly wait on Spark's scheduler, so a test's first case submits all its selected cases concurrently.
    """
    pool, futures = pending

    def compare_with_sql(session, name, data_dir):
        result = QUERIES[name](session, data_dir)
        return result, assert_matches_sql(
            result, data_dir, SQL_STATEMENTS[name], JSON_COLUMNS.get(name, ())
        )

    def submit_and_wait(session, name, data_dir):
        if (name, data_dir) not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            for query_name in (case.callspec.params["name"] for case in cases):
                futures[query_name, data_dir] = pool.submit(
                    compare_with_sql, session, query_name, data_dir
                )
        return futures[name, data_dir].result()

    return submit_and_wait


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session that simulates large inputs by slicing even small tables and disabling broadcast joins."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "40")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_only_estimates_sql_script_and_exact_json_comparison_lack_reference_sql():
    assert set(QUERIES) - set(SQL_STATEMENTS) == {
        *discover_queries(estimates),
        "auditor_sql_script",
        "resent_record_conflicts",
    }


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_realistic_data(check, spark, small_dir, name):
    result, row_count = check(spark, name, small_dir)
    assert row_count > 0
    plan = get_physical_plan(result)
    assert not [operator for operator in SLOW_PLAN_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases_with_slicing_and_no_broadcast(
    check, as_if_large, awkward_dir, name
):
    _, row_count = check(as_if_large, name, awkward_dir)
    assert row_count > 0


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_empty_tables(check, spark, empty_dir, name):
    check(spark, name, empty_dir)
