"""Tests for writing the report pack, dashboard and findings register as tables."""

import pytest
from pyspark.errors import AnalysisException

from auditlens.plans.dashboard import refresh_dashboard
from auditlens.plans.reports import REPORTS, TOPICS, write_report_pack
from auditlens.queries.explore import user_activity_pivot
from auditlens.queries.findings import findings_register
from auditlens.sources.folders import ResultTable
from tests.builders import (
    FAILED_LOGIN,
    to_utc_datetime,
    make_log_entries_df,
    entry,
    event,
    events,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.comparison import assert_matches_sql, get_physical_plan


def test_standard_audit_has_28_reports_and_11_topics():
    assert (len(REPORTS), len(TOPICS)) == (28, 11)


def test_selected_reports_are_written_sorted_and_overwritten_on_rerun(spark, tmp_path):
    report_names = ["events_by_system", "weekend_events"]
    write_report_pack(
        events(spark, [event("2026-03-07")]), None, str(tmp_path), report_names
    )
    events_df = events(spark, [event(source_system=name) for name in "abbbcc"])
    row_counts_df = write_report_pack(events_df, None, str(tmp_path), report_names)

    assert collect_sorted_rows(row_counts_df) == [
        ("events_by_system", 3),
        ("weekend_events", 0),
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == report_names
    assert ResultTable(spark, f"{tmp_path}/events_by_system").read().collect() == [
        ("b", 3),
        ("c", 2),
        ("a", 1),
    ]


@pytest.mark.parametrize(
    "report", ["rapid_ip_switches", "failed_login_bursts", "activity_spikes"]
)
def test_sorting_report_does_not_recompute_window_functions(spark, report):
    plan = get_physical_plan(
        REPORTS[report].run(
            events(spark, [event(second, **FAILED_LOGIN) for second in range(5)]), None
        )
    )
    assert "Sort" in plan and "Window" not in plan


@pytest.mark.parametrize("report", ["no_such_report", "watchlist_hits"])
def test_invalid_report_selection_fails_before_writing(spark, tmp_path, report):
    with pytest.raises(ValueError, match=report):
        write_report_pack(events(spark, []), None, str(tmp_path), ["time_span", report])
    assert not any(tmp_path.iterdir())


def test_report_failure_preserves_output_of_previous_run(spark, tmp_path):
    report_names = ["distinct_users", "time_span"]
    write_report_pack(events(spark, [event()]), None, str(tmp_path), report_names)
    with pytest.raises(AnalysisException, match="timestamp_utc"):
        write_report_pack(
            events(spark, []).drop("timestamp_utc"), None, str(tmp_path), report_names
        )
    assert collect_sorted_rows(
        ResultTable(spark, f"{tmp_path}/distinct_users").read()
    ) == [(1,)]


def test_system_filter_applies_to_all_panels_except_log_tail_and_options(
    spark, tmp_path
):
    rows = [
        event(second, source_system="dc-01", **FAILED_LOGIN)
        for second in (-1, 0, 60, 61)
    ] + [event(30)]
    logs_df = make_log_entries_df(
        spark,
        [entry("in range", 30, source_system="portal-web"), entry("too late", 61)],
    )
    refresh_dashboard(events(spark, rows), logs_df, str(tmp_path))
    panels = refresh_dashboard(
        events(spark, rows),
        logs_df,
        str(tmp_path),
        to_utc_datetime(0),
        to_utc_datetime(60),
        ["dc-01"],
    )

    assert sorted(path.name for path in tmp_path.iterdir()) == sorted(panels)
    assert collect_sorted_rows(ResultTable(spark, f"{tmp_path}/systems").read()) == [
        ("dc-01", 2, 100.0)
    ]
    assert collect_sorted_rows(panels["results"]) == [
        ("ERROR", 0),
        ("FAILURE", 2),
        ("SUCCESS", 0),
    ]
    assert collect_sorted_rows(panels["failed_logins"]) == [
        ("10.0.0.1", 2, 1, to_utc_datetime(0), to_utc_datetime(60))
    ]
    assert collect_sorted_values(panels["log_tail"], "line") == ["in range"]
    assert collect_sorted_values(panels["options"], "source_system") == [
        "dc-01",
        "portal-web",
    ]


def test_rerun_overwrites_findings_register(spark, tmp_path, awkward_dir, empty_dir):
    assert not findings_register(spark, awkward_dir, str(tmp_path)).isEmpty()
    findings_register(spark, empty_dir, str(tmp_path))
    assert ResultTable(spark, str(tmp_path)).read().isEmpty()


def test_user_activity_pivot_also_writes_counts_per_user_and_ip(
    spark, tmp_path, awkward_dir
):
    user_activity_pivot(spark, awkward_dir, str(tmp_path))
    query = "SELECT user_id, user_ip, count(*) AS events FROM audit_events GROUP BY ALL"
    assert_matches_sql(ResultTable(spark, str(tmp_path)).read(), awkward_dir, query)
