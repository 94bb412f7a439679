"""Detect database activity with no matching login, and summarise deletes. Service accounts are not exempt."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
)
from auditlens.functions.predicates import (
    is_database,
    is_delete,
    is_successful_auth_login,
)
from auditlens.scaling.joins import lookup_join
from auditlens.scaling.ordered import with_previous_non_null

LOGIN_LOOKBACK_S = 2 * SECONDS_PER_HOUR


def db_without_login(events: DataFrame) -> DataFrame:
    """Return user-days with database events but no successful login at any time on that UTC day."""
    return (
        events.filter(is_database() | is_successful_auth_login())
        .groupBy("user_id", utc_date().alias("day"))
        .agg(
            F.count("*").alias("db_events_that_day"),
            F.bool_and(is_database()).alias("only_database"),
        )
        .filter("only_database")
        .drop("only_database")
    )


def deletes_without_login(events: DataFrame) -> DataFrame:
    """Return database deletes by accounts with no successful login on the same UTC day."""
    events_with_day = events.withColumn("day", utc_date())
    login_days = (
        events_with_day.filter(is_successful_auth_login())
        .select("user_id", "day")
        .distinct()
    )
    unmatched_deletes = lookup_join(
        events_with_day.filter(is_database() & is_delete()),
        login_days,
        ["user_id", "day"],
        "left_anti",
    )
    return unmatched_deletes.select(
        "event_id", "timestamp_utc", "user_id", "user_ip", "resource", "result"
    )


def with_login_coverage(
    events: DataFrame,
    lookback_s: int = LOGIN_LOOKBACK_S,
    keys: Sequence[str] = ("user_id",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return database events with the account's `last_login` time and a `covered` flag.

    An event is covered if it occurs 0 to `lookback_s` seconds after a successful login, inclusive. Of the
    input columns, only `event_id`, `timestamp_utc` and those in `keys` and `keep` are retained.
    """
    # False sorts first, so a login precedes database events with the same timestamp.
    timeline = events.filter(is_database() | is_successful_auth_login()).select(
        "event_id",
        "timestamp_utc",
        *keys,
        *keep,
        is_database().alias("_is_database"),
        F.hash("event_id").alias("_tie")
    )
    login_time = F.when(~F.col("_is_database"), F.col("timestamp_utc"))
    is_recent = (
        micros_between("last_login", "timestamp_utc") <= lookback_s * MICROS_PER_SECOND
    )
    return (
        with_previous_non_null(
            timeline,
            keys,
            ["timestamp_utc", "_is_database", "_tie"],
            login_time,
            "last_login",
        )
        .filter("_is_database")
        .withColumn("covered", is_recent.eqNullSafe(True))
        .drop("_is_database", "_tie")
    )


def db_without_recent_login(
    events: DataFrame, lookback_s: int = LOGIN_LOOKBACK_S
) -> DataFrame:
    """Return database events with no successful login by the same account in the preceding `lookback_s` seconds."""
    uncovered_events = with_login_coverage(
        events, lookback_s, keep=["action", "resource"]
    ).filter(~F.col("covered"))
    return uncovered_events.select(
        "event_id", "timestamp_utc", "user_id", "action", "resource", "last_login"
    )


def delete_activity(events: DataFrame) -> DataFrame:
    """Count web application and database deletes by user, source type and resource."""
    return (
        events.filter(is_delete())
        .groupBy("user_id", "source_type", "resource")
        .agg(F.count("*").alias("deletes"))
    )
