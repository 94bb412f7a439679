"""Tests for anomaly counters, custom rules, and the overview and exploration operators."""

from pyspark.sql import functions as F

from auditlens.functions.predicates import is_failure, is_service_account
from auditlens.operators import explore, overview
from auditlens.operators.counters import Alert, AlertPolicy, anomaly_counters
from auditlens.operators.findings import Rule, collect_findings, persons_of_interest
from tests.builders import (
    DATABASE_SELECT,
    SUCCESSFUL_LOGIN,
    to_utc_datetime,
    event,
    events,
    collect_sorted_rows,
)

SECONDS_PER_DAY = 86_400


def test_counters_alert_only_above_threshold(spark):
    rows = [
        event(SECONDS_PER_DAY, result="FAILURE"),
        *[event(1, user_id="a_old")] * 9,
        event(0, user_id="b_ex", result="FAILURE"),
    ]
    rows += [event(0, details={"rows_exported": 1000})]
    assert collect_sorted_rows(anomaly_counters(events(spark, rows))) == [
        ("active_former_accounts", 1.0, "critical"),
        ("audit_log_deletes", 0.0, "normal"),
        ("failure_pct_24h", 10.0, "normal"),
        ("large_exports", 0.0, "normal"),
    ]

    custom_policy = AlertPolicy(
        active_former_accounts=Alert(1, "critical"), large_export_rows=999
    )
    assert collect_sorted_rows(
        anomaly_counters(
            events(spark, rows), as_of=to_utc_datetime(0), policy=custom_policy
        )
    ) == [
        ("active_former_accounts", 1.0, "normal"),
        ("audit_log_deletes", 0.0, "normal"),
        ("failure_pct_24h", 50.0, "review"),
        ("large_exports", 1.0, "review"),
    ]


def test_custom_rule_findings_are_included_in_user_ranking(spark):
    events_df = events(
        spark,
        [
            event(user_id="svc_a", result="FAILURE"),
            event(user_id="svc_a"),
            event(result="FAILURE"),
        ],
    )
    rules = {
        "failed": Rule("low", "It failed."),
        "service": Rule("high", "A service acted."),
    }
    findings_df = collect_findings(
        events_df,
        {"failed": is_failure()},
        {"service": events_df.filter(is_service_account())},
        rules,
    )
    assert collect_sorted_rows(findings_df, "rule", "event_id", "severity") == [
        ("failed", "E000", "low"),
        ("failed", "E002", "low"),
        ("service", "E000", "high"),
        ("service", "E001", "high"),
    ]
    assert collect_sorted_rows(persons_of_interest(findings_df)) == [
        ("svc_a", 1, 2, 3, ["failed", "service"])
    ]


def test_error_result_is_not_counted_as_failure(spark):
    events_df = events(
        spark, [event(result=result) for result in ("FAILURE", "ERROR", "SUCCESS")]
    )
    assert collect_sorted_rows(overview.overall_failure_rate(events_df)) == [
        (3, 1, 33.33)
    ]
    conditions = {"failed": is_failure(), "with_resource": F.col("resource") != ""}
    assert collect_sorted_rows(overview.conditional_counts(events_df, conditions)) == [
        (1, 0)
    ]


def test_crosstabs_count_every_event(spark):
    events_df = events(
        spark,
        [
            event(resource="a-b", **DATABASE_SELECT),
            event(resource="c", **DATABASE_SELECT),
            event(**SUCCESSFUL_LOGIN),
        ],
    )
    pivot_df = explore.activity_pivot(
        events_df, "user_id", "resource", ["a-b", "unused"]
    )
    assert pivot_df.columns == ["user_id", "n_a_b", "n_unused", "n_other"]
    assert collect_sorted_rows(pivot_df) == [("anna", 1, 0, 2)]
    assert collect_sorted_rows(explore.db_vs_auth_counts(events_df)) == [("anna", 2, 1)]


def test_timeline_includes_start_and_excludes_end(spark):
    timeline_df = explore.timeline(
        events(spark, map(event, [60, 59, 0, 0, -1])),
        to_utc_datetime(0),
        to_utc_datetime(60),
    )
    assert collect_sorted_rows(timeline_df, "position", "event_id") == [
        (1, "E002"),
        (2, "E003"),
        (3, "E001"),
    ]


def test_user_profiles_summarizes_only_selected_users(spark):
    rows = [event(action=action) for action in ("PUT", "PUT", "GET", "GET", "VIEW")]
    rows += [
        event("2026-03-12 23:00", **DATABASE_SELECT),
        event(user_id="someone else"),
    ]
    profiles_df = explore.user_profiles(events(spark, rows), users=["anna"])
    assert collect_sorted_rows(profiles_df) == [
        ("anna", 6, ["GET", "PUT", "SELECT"], ["SELECT", "VIEW"], 1, 1)
    ]
