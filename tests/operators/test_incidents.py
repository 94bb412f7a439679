"""Tests for incident grouping and the rule scorecard, using synthetic events."""

import pytest

from auditlens import schemas
from auditlens.operators.findings import incident_matches
from auditlens.operators.incidents import (
    event_verdicts,
    incidents,
    missed_events,
    rule_scorecard,
)
from auditlens.session import materialize
from tests.builders import (
    DATABASE_SELECT,
    FAILED_LOGIN,
    SUCCESSFUL_LOGIN,
    to_utc_datetime,
    event,
    events,
    make_df,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.comparison import get_physical_plan


def make_incident_events(prefix, times, **fields):
    return [
        event(f"2026-03-{time}", event_id=f"{prefix}{index}", **fields)
        for index, time in enumerate(times)
    ]


@pytest.fixture(scope="module")
def table(spark):
    rows = make_incident_events(
        "old", ["09 23:59", "09 23:59", "10 00:00", "12 10:00"], user_id="bo_old"
    )
    rows += make_incident_events(
        "slow",
        ["09 11:00", "10 11:59", "11 11:30", "11 12:00"],
        details={"rows_exported": 5},
    )
    rows += make_incident_events(
        "woke", ["02 10:00", *["10 10:00"] * 5, "11 10:00"], user_id="sleeper"
    )
    rows += make_incident_events("weekend", ["14 10:00", "15 10:00"], user_id="cy_ex")
    rows += make_incident_events("svc", ["14 10:00"], user_id="SYSTEM")
    rows += make_incident_events(
        "guess", ["12 10:00"] * 3, user_ip=None, **FAILED_LOGIN
    )
    rows += make_incident_events(
        "more", ["12 10:00"] * 2, user_ip=None, user_id="dee", **FAILED_LOGIN
    )
    rows += make_incident_events(
        "login", ["12 09:00"], user_id="eve", **SUCCESSFUL_LOGIN
    )
    rows += make_incident_events(
        "clock",
        ["12 10:00"],
        user_id="eve",
        timestamp_raw="2026-03-12T08:00:00Z",
        **DATABASE_SELECT,
    )
    return events(spark, rows)


@pytest.fixture(scope="module")
def matches(spark, table):
    lookup_dfs = [
        make_df(spark, [], schema)
        for schema in (schemas.ACCOUNTS, schemas.IP_RANGES, schemas.IP_WATCHLIST)
    ]
    return materialize(incident_matches(table, *lookup_dfs))


def test_groups_consecutive_days_into_ranked_incidents_with_evidence(matches):
    incidents_df, evidence_df = incidents(matches)
    assert collect_sorted_rows(
        incidents_df, "position", "rule", "first_event_id", "subject", "events", "users"
    ) == [
        (1, "former_employee_events", "old0", "bo_old", 3, 1),
        (2, "former_employee_events", "weekend0", "cy_ex", 2, 1),
        (3, "former_employee_events", "old3", "bo_old", 1, 1),
        (4, "failed_login_bursts", "guess0", None, 5, 2),
        (5, "recurring_exports", "slow0", "anna", 3, 1),
        (6, "dormant_reactivations", "woke1", "sleeper", 5, 1),
        (7, "auth_clock_conflicts", "clock0", "eve", 1, 1),
        (8, "weekend_users", "weekend0", "cy_ex", 2, 1),
    ]
    [(started_at, ended_at, description)] = collect_sorted_rows(
        incidents_df.filter("position = 1"), "started_at", "ended_at", "description"
    )
    assert (started_at, ended_at) == (
        to_utc_datetime("2026-03-09 23:59"),
        to_utc_datetime("2026-03-10"),
    )
    assert "3 event(s) of bo_old" in description and "Risk (critical)" in description
    assert collect_sorted_values(evidence_df.filter("first_event_id = 'slow0'")) == [
        "slow0",
        "slow1",
        "slow2",
    ]
    assert evidence_df.count() == 22


def test_scorecard_deduplicates_events_and_prefers_confirmed_over_dismissed(
    spark, table, matches
):
    event_ids_by_verdict = {
        "confirmed": ["old0", "old0", "weekend0", "svc0", "OLD1", "unknown", None],
        "dismissed": ["old0", "old2"],
        None: ["old3"],
    }
    case_notes = [
        {"event_ids": ids, "verdict": verdict}
        for verdict, ids in event_ids_by_verdict.items()
    ] + [{"verdict": "confirmed"}]
    verdicts_df = event_verdicts(table, make_df(spark, case_notes, schemas.CASE_NOTES))
    scorecard = {
        rule: metrics
        for rule, *metrics in collect_sorted_rows(rule_scorecard(matches, verdicts_df))
    }
    assert len(scorecard) == 15
    assert scorecard["former_employee_events"] == [6, 2, 1, 1, 2 / 3, 2 / 3]
    assert scorecard["weekend_users"] == [2, 1, 0, 0, 1.0, 1 / 3]
    assert scorecard["watchlist_hits"] == [0, 0, 0, 0, None, 0.0]
    assert scorecard["any"] == [20, 2, 1, 1, 2 / 3, 2 / 3]
    assert collect_sorted_values(missed_events(matches, verdicts_df)) == ["svc0"]


def test_dormant_reactivation_matches_avoid_shuffling_all_events(
    spark, configure, table
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    lookup_dfs = [
        make_df(spark, [], schema)
        for schema in (schemas.ACCOUNTS, schemas.IP_RANGES, schemas.IP_WATCHLIST)
    ]
    reactivations_df = incident_matches(table, *lookup_dfs).filter(
        "rule = 'dormant_reactivations'"
    )
    assert "hashpartitioning" not in get_physical_plan(reactivations_df)
    assert collect_sorted_values(reactivations_df) == [
        f"woke{index}" for index in range(1, 6)
    ]
