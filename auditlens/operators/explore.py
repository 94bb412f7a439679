"""Exploratory views for auditors: pivot tables, flagged events, timelines and account profiles."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens import vocabulary
from auditlens.functions.clock import TimestampLike, timestamp_literal
from auditlens.functions.predicates import (
    is_authentication,
    is_database,
    is_failure,
    is_off_hours,
)
from auditlens.operators.database import LOGIN_LOOKBACK_S, db_without_recent_login
from auditlens.operators.scope import scope_events
from auditlens.scaling.joins import lookup_join
from auditlens.scaling.ordered import with_row_number
from auditlens.session import materialize


def activity_pivot(
    events: DataFrame,
    group_column: str,
    pivot_column: str,
    values: Sequence[str],
    prefix: str = "n_",
) -> DataFrame:
    """Count events by `group_column`, pivoted on the given `values` of `pivot_column`. Other values share one column."""
    return events.groupBy(group_column).agg(
        *_pivot_count_columns(pivot_column, values, f"{prefix}other", prefix)
    )


def hour_action_pivot(
    events: DataFrame, actions: Sequence[str] = vocabulary.ACTIONS
) -> DataFrame:
    """Count events by hour of day, pivoted on action."""
    return activity_pivot(events, "hour_utc", "action", actions)


def user_activity_pivot(
    events: DataFrame, systems: Sequence[str] = vocabulary.SOURCE_SYSTEMS
) -> DataFrame:
    """Count each account's events by system, by result, and by database versus authentication, in a single pass."""
    return events.groupBy("user_id").agg(
        F.count("*").alias("events"),
        *_pivot_count_columns("source_system", systems, "other_system"),
        *_pivot_count_columns("result", vocabulary.RESULTS, "other_result"),
        *_db_and_auth_count_columns(),
    )


def db_vs_auth_counts(events: DataFrame) -> DataFrame:
    """Count database and authentication events for each account."""
    return events.groupBy("user_id").agg(*_db_and_auth_count_columns())


def user_ip_counts(events: DataFrame) -> DataFrame:
    """Count events by account and IP address, in long format because IP cardinality is too high to pivot."""
    return events.groupBy("user_id", "user_ip").agg(F.count("*").alias("events"))


def _pivot_count_columns(
    column: str, values: Sequence[str], other_alias: str, prefix: str = ""
) -> list[Column]:
    """Build conditional counts. Unlike `pivot`, they need one shuffle instead of two and never produce nulls."""
    pivot_col = F.col(column)
    value_counts = [
        F.count_if(pivot_col == value).alias(prefix + re.sub(r"\W", "_", value.lower()))
        for value in values
    ]
    return [
        *value_counts,
        F.count_if(pivot_col.isNull() | ~pivot_col.isin(list(values))).alias(
            other_alias
        ),
    ]


def _db_and_auth_count_columns() -> list[Column]:
    return [
        F.count_if(is_database()).alias("db_events"),
        F.count_if(is_authentication()).alias("auth_events"),
    ]


def flag_events(events: DataFrame) -> DataFrame:
    """Flag each event that failed, occurred outside business hours, or shares its IP address with another event."""
    # Most IP addresses repeat, so those seen only once form the smaller table, often small enough to broadcast.
    single_use_ips = (
        events.groupBy("user_ip")
        .agg(F.count("*").alias("_uses"))
        .filter(F.col("_uses") == 1)
    )
    return lookup_join(events, materialize(single_use_ips), ["user_ip"]).select(
        "event_id",
        "timestamp_utc",
        "user_id",
        "user_ip",
        "action",
        is_failure().alias("is_failure"),
        is_off_hours().alias("is_off_hours"),
        (F.col("user_ip").isNotNull() & F.col("_uses").isNull()).alias("shares_ip"),
    )


def timeline(events: DataFrame, start: TimestampLike, end: TimestampLike) -> DataFrame:
    """Return events from all sources between `start` (inclusive) and `end` (exclusive), numbered chronologically."""
    columns = [
        "timestamp_utc",
        "source_system",
        "user_id",
        "user_ip",
        "action",
        "resource",
        "result",
        "details",
    ]
    scoped_events = scope_events(events, start, end).filter(
        F.col("timestamp_utc") < timestamp_literal(end)
    )
    scoped_events = scoped_events.select("event_id", *columns)
    return with_row_number(scoped_events, ["timestamp_utc", "event_id"]).select(
        "event_id", "position", *columns
    )


def user_profiles(
    events: DataFrame,
    users: Sequence[str] | None = None,
    top_n: int = 3,
    lookback_s: int = LOGIN_LOOKBACK_S,
) -> DataFrame:
    """Summarise the activity of every account, or only those in `users`.

    Each profile has the event count, the `top_n` most frequent actions, actions seen only once, and
    counts of off-hours events and of database events with no recent login.
    """
    if users is not None:
        events = events.filter(F.col("user_id").isin(list(users)))

    action_counts = events.groupBy("user_id", "action").agg(
        F.count("*").alias("times"), F.count_if(is_off_hours()).alias("off_hours")
    )
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("times"), "action")
    )
    top_actions = F.sort_array(
        F.collect_list(F.when(F.col("rank") <= top_n, F.struct("rank", "action")))
    )
    profiles = (
        action_counts.withColumn("rank", rank)
        .groupBy("user_id")
        .agg(
            F.sum("times").alias("events"),
            top_actions["action"].alias("top_actions"),
            F.sort_array(
                F.collect_list(F.when(F.col("times") == 1, F.col("action")))
            ).alias("rare_actions"),
            F.sum("off_hours").alias("off_hours_events"),
        )
    )
    uncovered_counts = (
        db_without_recent_login(events, lookback_s).groupBy("user_id").count()
    )
    return profiles.join(uncovered_counts, "user_id", "left").select(
        *profiles.columns, F.zeroifnull("count").alias("uncovered_db_events")
    )
