"""End-to-end CLI tests, from input files to reports. All records are synthetic."""

import json

import pytest

from auditlens.cli import main
from auditlens.sources.folders import ResultTable
from auditlens.streaming.alerts import BURST_ALERTS
from tests.builders import FAILED_LOGIN, record, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(*args, data_dir=tmp_path / "data", exit_code=0):
        assert main([*map(str, args), "--data", str(data_dir)], spark) == exit_code
        captured = capsys.readouterr()
        return captured.err if exit_code else captured.out

    return run_cli


def test_end_to_end_from_ingestion_to_reports(spark, tmp_path, run):
    json_path, jsonl_path, sql_path, out_dir = (
        tmp_path / name for name in ("first.json", "second.jsonl", "mine.sql", "out")
    )
    json_path.write_text(
        "[" + ",\n".join(record(f"F{i}", **FAILED_LOGIN) for i in range(4)) + "]"
    )
    jsonl_path.write_text(
        "\n".join([record("F0"), record("F4", user_id="bo", **FAILED_LOGIN)])
    )
    sql_path.write_text(
        "-- Names tried\nSELECT count(DISTINCT user_id) * 111 FROM audit_facts WHERE is_failed_login"
    )

    assert json.loads(run("load", json_path, "--arrays"))["rows_stored"] == 4
    assert json.loads(run("load", jsonl_path))["status"] == "skipped"
    assert json.loads(run("load", jsonl_path, "--mode", "merge")) == {"rows_added": 1}
    assert json.loads(run("backfill")) == {"entries_pushed": 0}

    search_output = run(
        "search",
        "--label-matches",
        "source_system=portal-.*",
        "--contains",
        "LOGIN",
        "--field",
        "user_id=bo",
    )
    assert '"F4"' in search_output and '"F0"' not in search_output
    assert "222" in run("sql", sql_path, "--output", out_dir / "sql")
    assert (
        len(
            run(
                "dashboard", "--output", out_dir / "dashboard", "--start", "2026-03-12"
            ).splitlines()
        )
        == 10
    )

    run("reports", "--only", "failed_logins_by_user", "--output", out_dir / "reports")
    assert collect_sorted_rows(
        ResultTable(spark, f"{out_dir}/reports/failed_logins_by_user").read()
    ) == [("anna", 4, 1), ("bo", 1, 1)]
    run("query", "failed_login_bursts", "--output", out_dir / "bursts")
    run("watch", "burst-alerts", "--output", out_dir / "live")
    assert (
        ResultTable(spark, f"{out_dir}/bursts").read().count()
        == BURST_ALERTS.read(spark, f"{out_dir}/live").count()
        == 5
    )


def test_findings_are_summarised_by_rule(tmp_path, run, awkward_dir):
    assert "geo_impossible_travel" in run(
        "findings", "--output", tmp_path, data_dir=awkward_dir
    )


def test_query_applies_known_settings_and_rejects_unknown_ones(run, awkward_dir):
    output = run(
        "query", "user_profiles", "--set", 'users=["visitor"]', data_dir=awkward_dir
    )
    assert "visitor" in output and "svc_relay" not in output
    assert "Its settings: start, end." in run(
        "query", "incident_timeline", "--set", "hour=10", exit_code=2
    )


def test_missing_input_prints_error_and_exits_with_code_2(tmp_path, run):
    assert "no files" in run("load", tmp_path / "absent", exit_code=2)
    assert "audit_events" in run("query", "time_span", exit_code=2)
