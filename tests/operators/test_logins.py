"""Tests for failed logins, account takeovers and sessionization, with hand-computed expected results."""

from auditlens.operators import logins
from auditlens.operators.sessions import login_sessions
from tests.builders import (
    DATABASE_SELECT,
    FAILED_LOGIN,
    SUCCESSFUL_LOGIN,
    LOGOUT,
    to_utc_datetime,
    event,
    events,
    collect_sorted_rows,
    collect_sorted_values,
)


def test_burst_window_includes_both_bounds_and_tied_timestamps(spark):
    failures_df = events(
        spark,
        [
            event(second, **FAILED_LOGIN)
            for second in (0, 100, 200, 600, 600, 600.000001, 1300)
        ],
    )
    window_counts = collect_sorted_rows(
        logins.failed_login_bursts(failures_df, threshold=1),
        "event_id",
        "window_failures",
    )
    assert [count for _, count in window_counts] == [1, 2, 3, 5, 5, 5, 1]
    assert collect_sorted_values(logins.failed_login_bursts(failures_df)) == [
        "E003",
        "E004",
        "E005",
    ]


def test_failures_with_null_ip_are_grouped_into_one_burst(spark):
    rows = [
        event(second, user_id=f"user{second}", user_ip=None, **FAILED_LOGIN)
        for second in range(5)
    ]
    assert collect_sorted_values(
        logins.failed_login_bursts(events(spark, [*rows, event(4, **FAILED_LOGIN)]))
    ) == ["E004"]


def test_top_n_tie_breaking_is_independent_of_partitioning(spark):
    user_ids = [f"user{index:02d}" for index in range(21)]
    failures_df = events(
        spark,
        [event(user_id=user_id, **FAILED_LOGIN) for user_id in reversed(user_ids)],
    )
    for num_partitions in (1, 7):
        assert (
            collect_sorted_values(
                logins.failed_logins_by_user(failures_df.repartition(num_partitions)),
                "user_id",
            )
            == user_ids[:20]
        )


def test_failed_logins_are_sorted_numerically_by_ip(spark):
    sorted_ips = [
        "9.0.0.1",
        "10.0.0.9",
        "10.0.0.10",
        "255.255.255.255",
        "100::1",
        "2001:db8::1",
        None,
    ]
    failures_df = events(
        spark, [event(user_ip=ip, **FAILED_LOGIN) for ip in reversed(sorted_ips)]
    )
    assert collect_sorted_rows(
        logins.failed_login_events(failures_df), "position", "user_ip"
    ) == list(enumerate(sorted_ips, start=1))


def test_detects_takeover_and_aggregates_subsequent_activity(spark):
    rows = [
        event(600, **SUCCESSFUL_LOGIN),
        event(600, user_ip="10.0.0.2", **SUCCESSFUL_LOGIN),
        event(601, **SUCCESSFUL_LOGIN),
        *(event(second, **FAILED_LOGIN) for second in (0, 1, 2, 3, 600)),
        event(599, details={"rows_exported": 1}),
        event(600, details={"rows_exported": "20"}, user_ip=None),
        event(700, details={"rows_exported": None}),
        event(
            7800, action="DELETE", resource="audit_log", details={"rows_exported": 300}
        ),
        event(7801, details={"rows_exported": 4000}),
    ]
    takeovers_df = logins.brute_force_takeovers(events(spark, rows))
    assert collect_sorted_rows(takeovers_df) == [
        ("E000", "anna", "10.0.0.1", to_utc_datetime(600), 5, 3, 320, 1)
    ]


def test_session_ends_at_logout_or_before_next_login(spark):
    off_hours_offset_s = 12 * 3600
    rows = [
        event(0),
        event(1, **SUCCESSFUL_LOGIN),
        event(2, **DATABASE_SELECT),
        event(3, **LOGOUT),
        event(4, **LOGOUT),
        event(5, **SUCCESSFUL_LOGIN),
        event(5, **SUCCESSFUL_LOGIN),
        event(6, **FAILED_LOGIN),
        event(off_hours_offset_s),
    ]
    assert collect_sorted_rows(login_sessions(events(spark, rows))) == [
        ("E001", "anna", to_utc_datetime(1), to_utc_datetime(3), 3, True, 0),
        ("E005", "anna", to_utc_datetime(5), to_utc_datetime(5), 1, False, 0),
        (
            "E006",
            "anna",
            to_utc_datetime(5),
            to_utc_datetime(off_hours_offset_s),
            3,
            False,
            1,
        ),
    ]
