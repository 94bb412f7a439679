"""Tests that approximate aggregations match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from auditlens.operators.sketches import approx_heavy_hitters
from auditlens.queries import estimates
from auditlens.queries import sql_terms as sql
from auditlens.vocabulary import MEASURES
from tests.builders import collect_sorted_rows
from tests.comparison import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, query):
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def test_approx_distinct_actors_within_error_bounds(spark, data_dir):
    query = f"""SELECT day, source_system, count(*), count(DISTINCT user_id), count(DISTINCT user_ip)
                    FROM (SELECT *, {sql.DAY} AS day FROM audit_events) GROUP BY CUBE (day, source_system)"""
    expected = {row[:2]: row[2:] for row in query_exact_rows(data_dir, query)}
    actual = collect_sorted_rows(estimates.approx_distinct_actors(spark, data_dir))

    assert len(actual) == len(expected)
    for day, system, event_count, *approx_counts in actual:
        assert event_count == expected[day, system][0]
        assert approx_counts == pytest.approx(expected[day, system][1:], rel=0.05)


def test_approx_size_percentiles_within_error_bounds(spark, data_dir):
    expected = {
        (system, measure): values
        for measure in MEASURES
        for system, values in query_exact_rows(
            data_dir,
            f"""SELECT source_system, list(size ORDER BY size)
                FROM (SELECT *, {sql.detail_integer(measure)} AS size FROM audit_events)
                WHERE size IS NOT NULL GROUP BY ALL""",
        )
    }
    actual = collect_sorted_rows(estimates.approx_size_percentiles(spark, data_dir))

    assert len(actual) == len(expected)
    for system, measure, count, min_value, max_value, *percentiles in actual:
        values = expected[system, measure]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def assert_heavy_hitters_match(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {item for item, count in exact_counts.items() if count >= 0.005 * total} <= {
        item for item, _, _ in actual
    }
    for item, reported_total, estimate in actual:
        assert reported_total == total
        assert exact_counts[item] >= 0.004 * total
        assert abs(estimate - exact_counts[item]) <= 0.001 * total


def test_approx_heavy_hitters_within_error_bounds(spark, data_dir):
    actual = collect_sorted_rows(estimates.approx_heavy_hitters(spark, data_dir))
    for column in ("user_id", "user_ip", "resource"):
        exact_counts = query_exact_rows(
            data_dir,
            f"SELECT {column}, count(*) FROM audit_events WHERE {column} NOT NULL GROUP BY ALL",
        )
        assert_heavy_hitters_match(
            [row[1:] for row in actual if row[0] == column], dict(exact_counts)
        )


def test_approx_heavy_hitters_at_thresholds_when_cardinality_exceeds_sketch_size(spark):
    bucket = F.col("id") % 10_000
    item = (
        F.when(bucket < 50, "on the limit")
        .when(bucket < 89, "just below")
        .otherwise(F.col("id").cast("string"))
    )
    heavy_hitters_df = approx_heavy_hitters(
        spark.range(0, 500_000, 1, 16).select(item.alias("resource")), ["resource"]
    )
    assert collect_sorted_rows(heavy_hitters_df) == [
        ("resource", "on the limit", 500_000, pytest.approx(2500, abs=500))
    ]
