"""Sessionize events across all source systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.predicates import (
    is_successful_auth_login,
    is_logout,
    is_off_hours,
)
from auditlens.scaling.ordered import with_previous_non_null


def login_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session, including its count of off-hours events.

    A successful auth login starts a session. The session contains the account's events up to and
    including the next logout, or up to the next successful auth login; there is no timeout.
    Events outside any session are dropped.
    """
    flagged_events = events.select(
        "user_id",
        "timestamp_utc",
        "event_id",
        is_successful_auth_login().alias("opens"),
        is_logout().alias("closes"),
        is_off_hours().alias("off_hours"),
    )
    login_event_id = F.when(F.col("opens"), F.col("event_id"))
    # Forward-fill the session state: a login sets the id for later events, and a logout resets it to null.
    session_state = F.when(
        F.col("opens") | F.col("closes"),
        F.struct(login_event_id.alias("login_event_id")),
    )
    return (
        with_previous_non_null(
            flagged_events,
            ["user_id"],
            ["timestamp_utc", "event_id"],
            session_state,
            "state",
        )
        .withColumn(
            "login_event_id", F.coalesce(login_event_id, "state.login_event_id")
        )
        .filter(F.col("login_event_id").isNotNull())
        .groupBy("login_event_id", "user_id")
        .agg(
            F.min("timestamp_utc").alias("started_at"),
            F.max("timestamp_utc").alias("ended_at"),
            F.count("*").alias("events"),
            F.bool_or("closes").alias("logged_out"),
            F.count_if("off_hours").alias("off_hours_events"),
        )
    )
