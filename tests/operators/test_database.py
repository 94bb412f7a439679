"""Tests for matching database activity to logins by day and two-hour window, and for timestamp consistency checks."""

from auditlens.operators import database
from auditlens.operators.timestamps import auth_clock_conflicts, timestamp_mismatches
from tests.builders import (
    DATABASE_SELECT,
    SUCCESSFUL_LOGIN,
    to_utc_datetime,
    event,
    events,
    collect_sorted_rows,
    collect_sorted_values,
)

DELETE = DATABASE_SELECT | {"action": "DELETE"}


def test_later_login_passes_same_day_check_but_fails_recent_login_check(spark):
    events_df = events(
        spark,
        [
            event("2026-03-12 01:00", **DELETE),
            event("2026-03-12 23:00", **SUCCESSFUL_LOGIN),
        ],
    )
    assert collect_sorted_rows(database.db_without_login(events_df)) == []
    assert collect_sorted_rows(database.deletes_without_login(events_df)) == []
    assert collect_sorted_rows(
        database.db_without_recent_login(events_df), "event_id", "last_login"
    ) == [("E000", None)]


def test_login_before_midnight_passes_recent_login_check_but_fails_same_day_check(
    spark,
):
    events_df = events(
        spark,
        [
            event("2026-03-13 00:01", **DELETE),
            event("2026-03-12 23:59", **SUCCESSFUL_LOGIN),
        ],
    )
    assert collect_sorted_rows(database.db_without_login(events_df)) == [
        ("anna", to_utc_datetime("2026-03-13").date(), 1)
    ]
    assert collect_sorted_values(database.deletes_without_login(events_df)) == ["E000"]
    assert collect_sorted_rows(database.db_without_recent_login(events_df)) == []


def test_recent_login_window_is_exactly_two_hours(spark):
    query_events = [
        event(second, **DATABASE_SELECT) for second in (-0.000001, 0, 7200, 7200.000001)
    ]
    unmatched_df = database.db_without_recent_login(
        events(spark, [*query_events, event(0, **SUCCESSFUL_LOGIN)])
    )
    assert collect_sorted_rows(unmatched_df, "event_id", "last_login") == [
        ("E000", None),
        ("E003", to_utc_datetime(0)),
    ]


def test_detects_conflict_when_wrong_timezone_reorders_query_and_login(spark):
    query_event = event(
        "2026-03-30 08:00",
        timestamp_raw="30.03.2026 08:00:00",
        timezone="local",
        **DATABASE_SELECT
    )
    conflicts_df = auth_clock_conflicts(
        events(spark, [query_event, event("2026-03-30 07:30", **SUCCESSFUL_LOGIN)])
    )
    assert collect_sorted_rows(conflicts_df) == [
        (
            "E000",
            "anna",
            to_utc_datetime("2026-03-30 08:00"),
            to_utc_datetime("2026-03-30 05:00"),
            True,
            False,
        )
    ]


def test_timestamp_mismatches_flags_dst_transitions_drift_and_unparseable_values(spark):
    timestamp_pairs = [
        ("29.03.2026 02:59:59", "2026-03-29 00:59:59.900"),
        ("29.03.2026 03:30:00", "2026-03-29 01:30:00"),
        ("29.03.2026 04:00:00", "2026-03-29 01:00:00"),
        ("25.10.2026 02:59:59", "2026-10-24 23:59:59"),
        ("25.10.2026 03:00:00", "2026-10-25 01:00:00"),
        ("25.10.2026 04:00:00", "2026-10-25 02:00:02"),
        ("2026-03-12T10:00:00Z", "2026-03-12 10:00:00"),
    ]
    events_df = events(
        spark,
        [
            event(stored, timestamp_raw=raw, timezone="local")
            for raw, stored in timestamp_pairs
        ],
    )
    assert collect_sorted_rows(
        timestamp_mismatches(events_df), "event_id", "status", "drift_s"
    ) == [
        ("E001", "nonexistent", 0),
        ("E004", "ambiguous", -3600),
        ("E005", "drift", -2),
        ("E006", "unreadable", None),
    ]
    assert collect_sorted_values(timestamp_mismatches(events_df, tolerance_s=2)) == [
        "E001",
        "E004",
        "E006",
    ]
