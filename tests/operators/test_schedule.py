"""Boundary tests for off-hours and weekend activity detection."""

from auditlens.operators import schedule
from tests.builders import (
    SUCCESSFUL_LOGIN,
    event,
    events,
    collect_sorted_rows,
    collect_sorted_values,
)


def test_business_hours_include_entire_end_hour(spark):
    times = ["05:59:59", "06:00:00", "18:59:59", "19:00:00"]
    logins_df = events(
        spark, [event(f"2026-03-12 {time}", **SUCCESSFUL_LOGIN) for time in times]
    )
    assert collect_sorted_values(schedule.off_hours_logins(logins_df)) == [
        "E000",
        "E003",
    ]
    assert collect_sorted_values(
        schedule.off_hours_logins(logins_df, business_hours=(5, 17))
    ) == ["E002", "E003"]


def test_weekend_events_use_utc_date(spark):
    times = [
        "2026-03-06 23:59:59",
        "2026-03-07 00:00:00",
        "2026-03-08 23:59:59",
        "2026-03-09 00:00:00",
    ]
    weekend_df = schedule.weekend_events(events(spark, map(event, times)))
    assert collect_sorted_rows(weekend_df, "event_id", "day_name") == [
        ("E001", "Saturday"),
        ("E002", "Sunday"),
    ]


def test_weekend_users_excludes_service_accounts(spark):
    rows = [
        event("2026-03-07", user_id=user_id) for user_id in ("svc_a", "SYSTEM", "svcXa")
    ]
    rows += [
        event("2026-03-07", user_id="svcXa", result=result)
        for result in ("ERROR", "FAILURE")
    ]
    assert collect_sorted_rows(schedule.weekend_users(events(spark, rows))) == [
        ("svcXa", 3, 1, 2)
    ]
