"""Tests for detecting gaps and duplicate events in the audit trail."""

from auditlens.operators.integrity import duplicate_events, source_silences
from tests.builders import to_utc_datetime, event, events, collect_sorted_rows


def test_gaps_are_measured_per_source_system(spark):
    rows = [
        *map(event, [0, 7199.999, 7200, 14_400, 14_400, 50_000]),
        event(10_000, source_system="dc-01"),
    ]
    assert collect_sorted_rows(source_silences(events(spark, rows))) == [
        ("portal-web", to_utc_datetime(7200), to_utc_datetime(14_400), 7200),
        ("portal-web", to_utc_datetime(14_400), to_utc_datetime(50_000), 35_600),
    ]


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    # Spark's hash functions skip nulls, so these two events have the same hash.
    colliding_events = [
        event(resource="SUCCESS", result="1", details=None),
        event(resource=None, details="1"),
    ]
    duplicates_df = duplicate_events(
        events(spark, [*[event(user_ip=None)] * 3, *colliding_events])
    )
    assert collect_sorted_rows(duplicates_df, "event_id", "original_event_id") == [
        ("E001", "E000"),
        ("E002", "E000"),
    ]
