"""Tests for detecting anomalous account activity, using hand-computed expected results."""

from datetime import date

from auditlens import schemas
from auditlens.operators import accounts
from tests.builders import (
    DATABASE_SELECT,
    event,
    events,
    make_df,
    collect_sorted_rows,
    collect_sorted_values,
)


def make_daily_events(user_id, counts_by_day):
    return [
        event(f"2026-03-{day:02d}", user_id=user_id)
        for day, count in counts_by_day.items()
        for _ in range(count)
    ]


def test_user_id_prefixes_and_suffixes_match_literally(spark):
    user_ids = ["svc_a", "svcXa", "SYSTEM", "a_old", "bold", "a_ex", "alex", "a_OLD"]
    events_df = events(
        spark,
        [
            event(user_id=user_id, resource="export_jobs", **DATABASE_SELECT)
            for user_id in user_ids
        ],
    )
    assert collect_sorted_values(
        accounts.service_account_misuse(events_df), "user_id"
    ) == ["svc_a"]
    assert collect_sorted_values(
        accounts.former_employee_events(events_df), "user_id"
    ) == ["a_ex", "a_old"]


def test_spike_baseline_uses_last_seven_active_days(spark):
    rows = (
        make_daily_events("six", {1: 1, 25: 6})
        + make_daily_events("five", {1: 1, 25: 5})
        + make_daily_events("first day", {1: 50})
    )
    rows += make_daily_events(
        "long ago", {1: 40, 2: 2, **dict.fromkeys(range(3, 9), 1), 9: 7}
    )
    assert collect_sorted_rows(accounts.activity_spikes(events(spark, rows))) == [
        ("long ago", date(2026, 3, 9), 7, 1.14, 6.13),
        ("six", date(2026, 3, 25), 6, 1.0, 6.0),
    ]


def test_reactivation_requires_seven_inactive_days_and_five_events(spark):
    rows = (
        make_daily_events("wakes", {1: 1, 9: 5})
        + make_daily_events("too soon", {1: 1, 8: 5})
        + make_daily_events("too quiet", {1: 1, 9: 4})
    )
    reactivations_df = accounts.dormant_reactivations(events(spark, rows))
    assert collect_sorted_rows(reactivations_df) == [
        ("wakes", date(2026, 3, 9), 5, date(2026, 3, 1), 7)
    ]


def test_activity_on_termination_date_is_not_flagged(spark):
    accounts_df = make_df(
        spark,
        [{"user_id": "anna", "terminated_on": date(2026, 3, 11)}],
        schemas.ACCOUNTS,
    )
    events_df = events(
        spark,
        [
            event("2026-03-11 23:59:59"),
            event("2026-03-12 00:00:00"),
            event(user_id="unlisted"),
        ],
    )
    assert collect_sorted_rows(
        accounts.post_termination_activity(events_df, accounts_df),
        "event_id",
        "days_since",
    ) == [("E001", 1)]
    assert collect_sorted_values(
        accounts.classify_accounts(events_df, accounts_df), "category"
    ) == [None, None, "unknown"]


def test_flags_privileged_actions_without_ticket(spark):
    accounts_df = make_df(
        spark, [{"user_id": "root", "role": "admin"}], schemas.ACCOUNTS
    )
    database_update = DATABASE_SELECT | {"action": "UPDATE"}
    rows = [
        event(resource="/admin/users", details={"ticket_id": "  "}),
        event(user_id="root", details=None, **database_update),
        event(user_id="root", resource="/admin/users", **database_update),
        event(user_id="root", details={"ticket_id": 17}, **database_update),
        event(user_id="root", **DATABASE_SELECT),
        event(**database_update),
    ]
    assert collect_sorted_rows(
        accounts.privileged_without_ticket(events(spark, rows), accounts_df),
        "event_id",
        "reason",
    ) == [
        ("E000", "admin_resource"),
        ("E001", "admin_db_write"),
        ("E002", "admin_resource"),
    ]


def test_assigns_status_to_every_terminated_account(spark):
    terminated_accounts = [
        {"user_id": user_id, "terminated_on": date(2026, 3, 11)}
        for user_id in ("open", "tried", "quiet", "unseen")
    ]
    other_accounts = [
        {"user_id": "undated", "category": "former"},
        {"user_id": "anna", "category": "active"},
    ]
    rows = [
        event(user_id="open"),
        event(user_id="tried", result="FAILURE"),
        event("2026-03-11 23:59", user_id="quiet"),
    ]
    events_df = events(spark, [*rows, event(user_id="undated"), event()])
    status_df = accounts.leaver_account_status(
        events_df,
        make_df(spark, terminated_accounts + other_accounts, schemas.ACCOUNTS),
    )
    assert collect_sorted_rows(status_df, "user_id", "events", "status") == [
        ("open", 1, "still_open"),
        ("quiet", 0, "silent"),
        ("tried", 1, "attempted"),
        ("undated", 1, "still_open"),
        ("unseen", 0, "silent"),
    ]
