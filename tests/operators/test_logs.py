"""Tests for filtering, counting and reconciling log entries. The malformed lines are synthetic."""

import random
from collections import Counter

import pytest

from auditlens.functions.clock import NANOS_PER_SECOND, to_epoch_nanos
from auditlens.operators import logs
from auditlens.operators.reconcile import reconcile_stores
from tests.builders import (
    make_log_entries_df,
    entry,
    event,
    events,
    collect_sorted_rows,
    collect_sorted_values,
)


def test_label_regex_requires_full_match(spark):
    logs_df = make_log_entries_df(
        spark,
        [
            entry("", source_system=name)
            for name in ("db-1", "my-db-1", "web", "web\n", None)
        ],
    )
    assert collect_sorted_values(
        logs.log_select_regex(logs_df, "source_system", "db-.*|web"), "source_system"
    ) == ["db-1", "web"]


def test_field_filter_decodes_json_escapes_and_ignores_substring_matches(spark):
    matching_lines = [
        '{"user_id":"\\u0061nna"}',
        '{"user_id":"anna"}',
        '{"user_id":"bo","user_id":"anna"}',
    ]
    non_matching_lines = [
        '{"details":{"user_id":"anna"}}',
        '{"user_id":"anna"',
        '{"user_id":"anna "}',
        "user_id anna",
    ]
    assert (
        collect_sorted_values(
            logs.log_user_events(
                make_log_entries_df(
                    spark, map(entry, matching_lines + non_matching_lines)
                ),
                "anna",
            ),
            "line",
        )
        == matching_lines
    )


def test_numeric_filter_excludes_threshold_and_reads_only_direct_details_keys(spark):
    lines = [
        f'{{"details":{{"n":{value}}}}}'
        for value in ("100", "100.5", '"101"', '"lots"', "null")
    ]
    lines += [
        '{"n":500}',
        '{"details":{"inner":{"n":500}}}',
        '{"details":"{\\"n\\":500}"}',
    ]
    assert collect_sorted_values(
        logs.log_field_above(make_log_entries_df(spark, map(entry, lines)), "n", 100),
        "n",
    ) == [100.5, 101.0]


@pytest.mark.parametrize(
    ("span_s", "step_s"), [(300, 300), (3600, 900), (70, 30), (20, 60)]
)
def test_windows_exclude_start_and_include_end(spark, span_s, step_s):
    rng = random.Random(9)
    timestamps = [
        rng.randrange(-400, 400) * 10 * NANOS_PER_SECOND + rng.choice([-1, 0, 1])
        for _ in range(500)
    ]
    counts_df = logs.log_count_over_time(
        make_log_entries_df(spark, [entry("", ts_ns=ts) for ts in timestamps]),
        span_s,
        step_s=step_s,
    )

    window_ends = [index * step_s * NANOS_PER_SECOND for index in range(-300, 300)]
    expected = Counter(
        end
        for end in window_ends
        for ts in timestamps
        if end - span_s * NANOS_PER_SECOND < ts <= end
    )
    assert {
        to_epoch_nanos(end): count for end, count in collect_sorted_rows(counts_df)
    } == expected


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 9])
def test_log_tail_returns_latest_n_entries_across_ties_and_minute_boundaries(spark, n):
    newest_first = [
        entry("a", 120),
        entry("a", 60),
        entry("a", 60),
        entry("b", 60),
        entry("c", 59),
        entry("d", -600),
    ]
    tail_df = logs.log_tail(make_log_entries_df(spark, reversed(newest_first)), n)
    expected = [
        (position, row["ts_ns"], row["line"])
        for position, row in enumerate(newest_first[:n], start=1)
    ]
    assert collect_sorted_rows(tail_df, "position", "ts_ns", "line") == expected


def test_reconcile_stores_counts_each_discrepancy_type(spark):
    stream_labels = {"source_system": "portal-web", "source_type": "web_app"}
    lines = (
        ['{"event_id":"E000"}'] * 3
        + ['{"event_id":"unknown"}'] * 2
        + ['{"event_id":"E001"']
    )
    logs_df = make_log_entries_df(
        spark,
        [
            *(entry(line, **stream_labels) for line in lines),
            entry('{"event_id":"E002"}', source_type=None),
        ],
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            reconcile_stores(events(spark, [event()] * 3), logs_df)
        )
    ] == [
        (None, 0, 1, 0, 0, 0, 0),
        ("web_app", 3, 6, 1, 1, 2, 3),
    ]
