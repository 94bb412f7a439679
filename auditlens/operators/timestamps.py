"""Normalize source timestamps to UTC and detect conflicts with the stored timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions import clock
from auditlens.functions.json_text import with_column_evaluated_once, with_json_object
from auditlens.functions.predicates import is_database, is_successful_auth_login
from auditlens.operators.database import LOGIN_LOOKBACK_S, with_login_coverage
from auditlens.session import materialize
from auditlens.vocabulary import LOCAL_ZONE


def normalize_timestamps(records: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Convert the source timestamp to UTC for every record that is a JSON object, even if it fails validation."""
    parsed = with_json_object(records, "body", ["timestamp_raw"], "record").filter(
        F.col("record").isNotNull()
    )
    raw_timestamp = F.col("timestamp_raw")
    normalized = parsed.select("record_no", "record.timestamp_raw").withColumn(
        "derived_utc", clock.parse_source_time(raw_timestamp, zone)
    )
    raw_format = F.when(F.col("derived_utc").isNull(), "unreadable").otherwise(
        clock.source_format(raw_timestamp)
    )
    return normalized.select(
        "record_no", raw_timestamp, raw_format.alias("raw_format"), "derived_utc"
    )


def timestamp_mismatches(
    events: DataFrame, zone: str = LOCAL_ZONE, tolerance_s: int = 0
) -> DataFrame:
    """Return events whose timezone-naive source timestamp is unreliable.

    `status` is the first match among 'unreadable' (cannot be parsed), 'nonexistent' (in a DST gap),
    'ambiguous' (in a DST overlap) and 'drift' (more than `tolerance_s` from the stored timestamp).
    """
    local_events = with_column_evaluated_once(
        events.filter(F.col("timezone") == "local"),
        "reading",
        clock.parse_local_as_utc(F.col("timestamp_raw")),
    )
    local_time = F.col("reading")
    derived_utc = F.to_utc_timestamp(local_time, zone)
    drift_s = F.unix_seconds(derived_utc) - F.unix_seconds("timestamp_utc")
    status = (
        F.when(local_time.isNull(), "unreadable")
        .when(F.from_utc_timestamp(derived_utc, zone) != local_time, "nonexistent")
        .when(_is_ambiguous_local_time(local_time, derived_utc, zone), "ambiguous")
        .when(F.abs(drift_s) > tolerance_s, "drift")
    )
    return local_events.select(
        "event_id",
        "source_system",
        "timestamp_raw",
        "timestamp_utc",
        derived_utc.alias("derived_utc"),
        drift_s.alias("drift_s"),
        status.alias("status"),
    ).filter(F.col("status").isNotNull())


def _is_ambiguous_local_time(
    local_time: Column, first_utc: Column, zone: str
) -> Column:
    """Check whether the local time also maps to a second instant under the next day's UTC offset."""
    next_day = F.timestamp_seconds(F.unix_seconds(first_utc) + clock.SECONDS_PER_DAY)
    next_offset = F.unix_seconds(F.from_utc_timestamp(next_day, zone)) - F.unix_seconds(
        next_day
    )
    second_utc = F.timestamp_seconds(F.unix_seconds(local_time) - next_offset)
    return (second_utc != first_utc) & (
        F.from_utc_timestamp(second_utc, zone) == local_time
    )


def timezone_inventory(events: DataFrame) -> DataFrame:
    """Return the event count and the first and last timestamps per system and timezone label."""
    return events.groupBy("source_system", "timezone").agg(
        F.count("*").alias("events"),
        F.min("timestamp_utc").alias("first_event"),
        F.max("timestamp_utc").alias("last_event"),
    )


def auth_clock_conflicts(
    events: DataFrame, zone: str = LOCAL_ZONE, lookback_s: int = LOGIN_LOOKBACK_S
) -> DataFrame:
    """Return database events that follow a recent login by either stored or source timestamps, but not both.

    Each event is exploded into two rows, one per timestamp, so a single as-of lookup handles both.
    An unparseable source timestamp falls back to the stored timestamp.
    """
    source_time = F.coalesce(
        clock.parse_source_time(F.col("timestamp_raw"), zone), "timestamp_utc"
    )
    db_and_login_events = events.filter(
        is_database() | is_successful_auth_login()
    ).select(
        "event_id",
        "user_id",
        "source_type",
        "action",
        "result",
        F.col("timestamp_utc").alias("stored_time"),
        source_time.alias("source_time"),
    )
    timelines = (
        materialize(db_and_login_events)
        .withColumn("by_source", F.explode(F.lit([False, True])))
        .withColumn(
            "timestamp_utc",
            F.when(F.col("by_source"), F.col("source_time")).otherwise(
                F.col("stored_time")
            ),
        )
    )
    coverage = with_login_coverage(
        timelines,
        lookback_s,
        ["user_id", "by_source"],
        keep=["stored_time", "source_time"],
    )
    uncovered = coverage.filter(~F.col("covered"))
    return (
        uncovered.groupBy(
            "event_id",
            "user_id",
            F.col("stored_time").alias("timestamp_utc"),
            "source_time",
        )
        .agg(
            F.bool_and("by_source").alias("covered_stored"),
            (~F.bool_or("by_source")).alias("covered_source"),
        )
        .filter(F.col("covered_stored") | F.col("covered_source"))
    )
