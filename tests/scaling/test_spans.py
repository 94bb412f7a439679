"""Tests for sweep-line aggregation over time intervals, checked against a brute-force comparison."""

import random

from pyspark.sql import functions as F

from auditlens.scaling.ordered import SLICE_ROWS_SETTING
from auditlens.scaling.spans import build_event_intervals, sum_over_intervals
from tests.builders import event, events, collect_sorted_rows


def test_sum_over_intervals_matches_brute_force(spark, configure):
    configure({SLICE_ROWS_SETTING: 25})
    rng = random.Random(4)
    points = [
        (rng.choice(["10.0.0.1", "10.0.0.1", "10.0.0.2", None]), rng.randrange(60))
        for _ in range(400)
    ]
    events_df = events(spark, [event(second, user_ip=ip) for ip, second in points])
    measures = {"spans": F.lit(1), "seconds": F.unix_seconds("timestamp_utc") % 60}

    result_df = sum_over_intervals(
        events_df,
        build_event_intervals(events_df, ["user_ip"], measures, before_s=2, after_s=5),
        ["user_ip"],
    )

    for (ip, second), (_, interval_count, seconds_sum) in zip(
        points, collect_sorted_rows(result_df, "event_id", *measures), strict=True
    ):
        matching_seconds = [
            other_second
            for other_ip, other_second in points
            if other_ip == ip and other_second - 2 <= second <= other_second + 5
        ]
        assert (interval_count, seconds_sum) == (
            len(matching_seconds),
            sum(matching_seconds),
        )
