"""Tests for parsing, validating and running auditor-supplied SQL scripts."""

import json

import pytest

from auditlens.plans.workbench import ScriptError, run_script, split_script
from auditlens.queries import sql_terms as sql
from auditlens.queries.reports import auditor_sql_script
from tests.builders import event, events, collect_sorted_rows, collect_sorted_values
from tests.comparison import run_sql

SCRIPT = """
-- A script; with a heading

-- Who's there?
SELECT user_id, 'a;b {audit.events} \\' --' AS `odd;name` FROM audit.events ORDER BY user_id DESC; ;
/* sizes; summed */ WITH big AS (SELECT * FROM audit_facts WHERE is_external)
SELECT sum(rows_exported), 1 AS n, 2 AS N FROM big -- no semicolon at the end
"""


def test_split_script_ignores_semicolons_in_comments_and_quotes():
    assert [
        (statement.number, statement.title) for statement in split_script(SCRIPT)
    ] == [(1, "Who's there?"), (2, "")]
    assert split_script("-- nothing but a comment;\n ;") == []


def test_run_script_writes_each_result_in_order(spark, tmp_path):
    events_df = events(
        spark,
        [
            event(),
            event(user_id="bo", user_ip="203.0.113.5", details={"rows_exported": "12"}),
        ],
    )
    first_df, second_df = run_script(events_df, SCRIPT, str(tmp_path)).values()

    assert first_df.collect() == [
        ("bo", "a;b {audit.events} ' --"),
        ("anna", "a;b {audit.events} ' --"),
    ]
    assert collect_sorted_rows(second_df) == [(12, 1, 2)]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "statement_001",
        "statement_002",
    ]
    assert not spark.catalog.tableExists("audit_events")


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW audit_events",
        "DELETE FROM audit_events",
        "SET spark.sql.ansi.enabled = false",
        "CREATE TABLE copy AS SELECT * FROM audit_events",
        "WITH one AS (SELECT * FROM audit_events) INSERT INTO audit_events SELECT * FROM one",
        "FROM audit_events INSERT OVERWRITE DIRECTORY '{folder}/copy' USING parquet SELECT *",
        "SELECT 1) INSERT INTO audit_events (SELECT * FROM audit_events",
        "SELECT `reflect` /* hidden */ ('java.lang.Math', 'random')",
        "SELECT TRANSFORM(user_id) USING 'cat' FROM audit_events",
        "FROM audit_events MAP user_id USING 'cat'",
        "SELECT no_such_column FROM audit_events",
    ],
)
def test_invalid_or_unsafe_statement_aborts_script_before_writing(
    spark, tmp_path, statement
):
    with pytest.raises(ScriptError, match="Statement 2"):
        run_script(
            events(spark, [event()]),
            f"SELECT 1; {statement.format(folder=tmp_path)}",
            str(tmp_path),
        )
    assert not any(tmp_path.iterdir())


def test_script_without_statements_raises_error(spark, tmp_path):
    with pytest.raises(ScriptError, match="no statement"):
        run_script(events(spark, []), "-- to do", str(tmp_path))


def test_bundled_script_returns_results_for_every_statement(spark, small_dir):
    results_df = auditor_sql_script(spark, small_dir)
    assert set(collect_sorted_values(results_df, "statement")) == {1, 2, 3, 4}

    daily_counts = [
        json.loads(row)
        for row in collect_sorted_values(
            results_df.filter("statement = 1"), "result_row"
        )
    ]
    query = f"SELECT CAST({sql.DAY} AS VARCHAR) AS day, count(*) AS n FROM audit_events WHERE {sql.FAILED_LOGIN}"
    expected = run_sql(small_dir, f"{query} GROUP BY ALL").to_pylist()
    assert {row["day"]: row["failed_logins"] for row in daily_counts} == {
        row["day"]: row["n"] for row in expected
    }
