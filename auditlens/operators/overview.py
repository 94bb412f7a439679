"""Summary statistics for audit events: volume, source systems, time range and failure rates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.arithmetic import rounded_ratio
from auditlens.functions.clock import seconds_between
from auditlens.functions.predicates import is_failure
from auditlens.scaling.sharing import aggregate_event_counts


def events_by_system(events: DataFrame) -> DataFrame:
    """Count events per source system."""
    return aggregate_event_counts(events, "source_system").select(
        "source_system", "events"
    )


def time_span(events: DataFrame) -> DataFrame:
    """Return one row with the first and last event timestamps and the seconds between them."""
    return aggregate_event_counts(events).select(
        *_time_span_columns(F.col("first_event"), F.col("last_event"))
    )


def distinct_users(events: DataFrame) -> DataFrame:
    """Return one row with the exact count of distinct user IDs."""
    return events.agg(_distinct_users_column())


def overall_failure_rate(events: DataFrame) -> DataFrame:
    """Return one row with the event count, failure count and failure percentage."""
    return events.agg(
        F.count("*").alias("total"),
        *_failure_rate_columns(F.count_if(is_failure()), F.count("*")),
    )


def failure_rate_by_system(events: DataFrame) -> DataFrame:
    """Return the event count, failure count and failure percentage per source system."""
    total = F.sum("events")
    failures = F.sum(F.when(is_failure(), F.col("events")).otherwise(0))
    result_counts = aggregate_event_counts(events, "source_system", "result")
    return result_counts.groupBy("source_system").agg(
        total.alias("total"), *_failure_rate_columns(failures, total)
    )


def conditional_counts(
    events: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row with the count of events matching each named condition, computed in a single pass."""
    return events.agg(*_conditional_count_columns(conditions))


def dataset_overview(
    events: DataFrame, conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row with all the dataset-level metrics above, computed in a single pass."""
    return events.agg(
        F.count("*").alias("events"),
        *_time_span_columns(F.min("timestamp_utc"), F.max("timestamp_utc")),
        _distinct_users_column(),
        *_failure_rate_columns(F.count_if(is_failure()), F.count("*")),
        *_conditional_count_columns(conditions or {}),
    )


def _time_span_columns(first_ts: Column, last_ts: Column) -> list[Column]:
    return [
        first_ts.alias("first_event"),
        last_ts.alias("last_event"),
        seconds_between(first_ts, last_ts).alias("span_s"),
    ]


def _distinct_users_column() -> Column:
    return F.count_distinct("user_id").alias("distinct_users")


def _failure_rate_columns(failures: Column, total: Column) -> list[Column]:
    return [
        failures.alias("failures"),
        rounded_ratio(100 * failures, total).alias("failure_pct"),
    ]


def _conditional_count_columns(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]
