"""Tests for parsing the details column, export volumes and recurring export detection."""

from datetime import date

from auditlens.operators import exports
from auditlens.operators.details import details_key_inventory, flatten_details
from tests.builders import event, events, collect_sorted_rows

EXPORT_DETAILS = [{"rows_exported": size} for size in (10, "7", None, 1.5)] + [
    {},
    {"batch": {"rows_exported": 99}},
    None,
    "[]",
]


def test_exports_with_unparseable_size_are_still_counted(spark):
    events_df = events(spark, [event(details=details) for details in EXPORT_DETAILS])
    sizes = collect_sorted_rows(
        exports.top_exports(events_df), "event_id", "rows_exported"
    )
    assert sizes == [("E000", 10), ("E001", 7), ("E002", None), ("E003", None)]
    assert collect_sorted_rows(
        exports.daily_export_volume(events_df), "exports", "total_rows"
    ) == [(4, 17)]


def test_key_inventory_counts_values_by_type(spark):
    inventory_df = details_key_inventory(
        events(spark, [event(details=details) for details in EXPORT_DETAILS])
    )
    assert collect_sorted_rows(inventory_df) == [
        ("web_app", "batch", 1, 0, 0, 0, 1),
        ("web_app", "rows_exported", 4, 2, 1, 1, 0),
    ]


def test_key_inventory_counts_duplicate_key_once_using_last_value(spark):
    inventory_df = details_key_inventory(
        events(spark, [event(details='{"n": 1, "n": "one", "huge": 1e999}')])
    )
    assert collect_sorted_rows(inventory_df) == [
        ("web_app", "huge", 1, 1, 0, 0, 0),
        ("web_app", "n", 1, 0, 1, 0, 0),
    ]


def test_flatten_details_extracts_selected_keys_as_columns(spark):
    events_df = events(spark, [event(details={"retries": "3", "client.name": "cli"})])
    flattened_df = flatten_details(
        events_df, integers=["retries"], texts=["client.name"]
    )
    assert collect_sorted_rows(flattened_df, "retries", "`client.name`") == [(3, "cli")]


def test_bulk_movement_falls_back_to_rows_affected(spark):
    events_df = events(
        spark,
        [
            event(details={"rows_exported": size, "rows_affected": 5})
            for size in (None, 2)
        ],
    )
    assert collect_sorted_rows(
        exports.bulk_movement(events_df), "event_id", "rows_moved"
    ) == [("E000", 5), ("E001", 2)]


def test_total_that_overflows_long_still_ranks_first(spark):
    rows = [
        event(user_id=user_id, details={"rows_exported": 2**63 - 1})
        for user_id in ("anna", "zed", "zed")
    ]
    assert collect_sorted_rows(
        exports.daily_export_volume(events(spark, rows), n=1), "user_id", "total_rows"
    ) == [("zed", None)]


def test_recurring_exports_require_same_hour_on_consecutive_days(spark):
    times = [
        "02-27 15:00",
        "02-28 15:59",
        "02-28 15:30",
        "03-01 15:42",
        "03-02 16:00",
        "03-03 15:42",
        "03-04 15:42",
    ]
    events_df = events(
        spark, [event(f"2026-{time}", details={"rows_exported": 400}) for time in times]
    )
    assert collect_sorted_rows(exports.recurring_exports(events_df)) == [
        ("anna", 15, date(2026, 2, 27), date(2026, 3, 1), 3, 4, 1600)
    ]
