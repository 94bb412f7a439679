"""Off-hours, weekend and weekly activity patterns. All hours and days are in UTC."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.clock import utc_weekday
from auditlens.functions.predicates import (
    is_login,
    is_off_hours,
    is_human_account,
    is_success,
    is_weekend,
)
from auditlens.scaling.sharing import aggregate_event_counts
from auditlens.vocabulary import BUSINESS_HOURS

_DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def off_hours_events(
    events: DataFrame, business_hours: tuple[int, int] = BUSINESS_HOURS
) -> DataFrame:
    """Return events outside business hours, regardless of action."""
    return events.filter(is_off_hours(business_hours)).select(
        "event_id",
        "timestamp_utc",
        "hour_utc",
        "user_id",
        "user_ip",
        "source_system",
        "action",
        "result",
    )


def off_hours_logins(
    events: DataFrame, business_hours: tuple[int, int] = BUSINESS_HOURS
) -> DataFrame:
    """Return login attempts outside business hours, regardless of result."""
    return off_hours_events(events.filter(is_login()), business_hours).drop("action")


def off_hours_users(
    events: DataFrame, n: int = 15, business_hours: tuple[int, int] = BUSINESS_HOURS
) -> DataFrame:
    """Return the top `n` users by off-hours event count, with their distinct off-hours actions."""
    return (
        aggregate_event_counts(
            events.filter(is_off_hours(business_hours)), "user_id", "action"
        )
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("off_hours_events"),
            F.sort_array(F.collect_list("action")).alias("actions"),
        )
        .orderBy(F.desc("off_hours_events"), "user_id")
        .limit(n)
    )


def weekend_events(events: DataFrame) -> DataFrame:
    """Return all events on Saturdays and Sundays."""
    day_name = F.element_at(F.lit(_DAY_NAMES), utc_weekday()).alias("day_name")
    return events.filter(is_weekend()).select(
        "event_id",
        "timestamp_utc",
        day_name,
        "user_id",
        "source_system",
        "action",
        "resource",
        "result",
    )


def weekend_users(events: DataFrame) -> DataFrame:
    """Count weekend events per human user. Service accounts are excluded because they are expected to run on weekends."""
    return (
        events.filter(is_weekend() & is_human_account())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("weekend_events"),
            F.count_if(is_success()).alias("ok"),
            F.count_if(~is_success()).alias("not_ok"),
        )
    )


def hour_weekday_heatmap(events: DataFrame) -> DataFrame:
    """Count events by hour of day and day of week. Empty cells are omitted."""
    return aggregate_event_counts(events, "hour_utc", "dow_utc").select(
        "hour_utc", "dow_utc", "events"
    )


def user_hour_heatmap(events: DataFrame) -> DataFrame:
    """Count events by user and hour of day. Empty cells are omitted."""
    return events.groupBy("user_id", "hour_utc").agg(F.count("*").alias("events"))
