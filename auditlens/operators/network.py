"""Source IP analysis: external IPs, watchlist matches and users with multiple IPs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket_index,
    seconds_between,
)
from auditlens.functions.predicates import is_external, is_internal_ip
from auditlens.scaling.ordered import with_previous_non_null
from auditlens.scaling.sharing import aggregate_event_counts
from auditlens.scaling.spans import sum_over_intervals
from auditlens.session import materialize
from auditlens.vocabulary import INTERNAL_NETWORKS


def external_ip_events(
    events: DataFrame, internal: Sequence[str] = INTERNAL_NETWORKS
) -> DataFrame:
    """Return events from IPs outside the `internal` networks."""
    return events.filter(is_external(internal)).select(
        "event_id",
        "timestamp_utc",
        "user_id",
        "user_ip",
        "source_system",
        "action",
        "resource",
        "result",
    )


def external_ip_summary(
    events: DataFrame, internal: Sequence[str] = INTERNAL_NETWORKS
) -> DataFrame:
    """Return the event count and first and last seen timestamps per user and external IP."""
    user_ip_counts = aggregate_event_counts(
        events.filter(is_external(internal)), "user_id", "user_ip"
    )
    return user_ip_counts.withColumnsRenamed(
        {"first_event": "first_seen", "last_event": "last_seen"}
    )


def ip_fingerprint(
    events: DataFrame, internal: Sequence[str] = INTERNAL_NETWORKS
) -> DataFrame:
    """Count internal and external events per user with any external activity. `total` includes events with no IP."""
    return (
        aggregate_event_counts(events, "user_id", "user_ip")
        .groupBy("user_id")
        .agg(
            F.sum(F.col("events") * is_internal_ip(internal).cast("int")).alias(
                "internal_events"
            ),
            F.sum(F.col("events") * is_external(internal).cast("int")).alias(
                "external_events"
            ),
            F.sum("events").alias("total"),
        )
        .filter(F.col("external_events") > 0)
    )


def filter_by_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep rows whose `user_ip` matches a watchlist `ip`. Duplicate watchlist entries do not duplicate rows."""
    return df.join(
        watchlist.select(F.col("ip").alias("user_ip")), "user_ip", "left_semi"
    )


def watchlist_hits(events: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return events from watchlisted IPs."""
    return filter_by_watchlist(events, watchlist).select(
        "event_id",
        "timestamp_utc",
        "user_id",
        "user_ip",
        "action",
        "result",
        "resource",
    )


def multi_ip_users(events: DataFrame) -> DataFrame:
    """Return users with more than one distinct IP over the whole period, along with those IPs."""
    return (
        events.filter(F.col("user_ip").isNotNull())
        .select("user_id", "user_ip")
        .distinct()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("distinct_ips"),
            F.sort_array(F.collect_list("user_ip")).alias("ips"),
        )
        .filter(F.col("distinct_ips") > 1)
    )


def detect_rapid_changes(events: DataFrame, column: str, max_gap_s: int) -> DataFrame:
    """Find events where `column` changed since the user's previous event, less than `max_gap_s` seconds earlier.

    Adds the previous event as the struct `previous`, and `gap_s`. Select only the required columns before calling.
    """
    event_struct = F.struct(*(name for name in events.columns if name != "user_id"))
    with_previous = with_previous_non_null(
        events, ["user_id"], ["timestamp_utc", "event_id"], event_struct, "previous"
    )
    is_within_gap = (
        micros_between("previous.timestamp_utc", "timestamp_utc")
        < max_gap_s * MICROS_PER_SECOND
    )
    changes = with_previous.filter(
        is_within_gap & (F.col(column) != F.col("previous")[column])
    )
    return changes.withColumn(
        "gap_s", seconds_between("previous.timestamp_utc", "timestamp_utc")
    )


def rapid_ip_switches(
    events: DataFrame, max_gap_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find a user's consecutive events from different IPs, even internal ones, less than `max_gap_s` seconds apart."""
    return detect_rapid_changes(_events_with_ip(events), "user_ip", max_gap_s).select(
        F.col("previous.event_id").alias("event_id"),
        F.col("event_id").alias("next_event_id"),
        "user_id",
        F.col("previous.timestamp_utc").alias("t1"),
        F.col("previous.user_ip").alias("ip1"),
        F.col("timestamp_utc").alias("t2"),
        F.col("user_ip").alias("ip2"),
        "gap_s",
    )


def multi_ip_windows(events: DataFrame, window_s: int = SECONDS_PER_HOUR) -> DataFrame:
    """Return events whose user has more than one distinct IP in the trailing `window_s` seconds.

    An IP is active for `window_s` seconds after each use. Each IP's uses are merged into non-overlapping
    intervals, so the distinct IP count equals the number of intervals that contain the event.
    """
    ip_events = _events_with_ip(events)
    micros = F.unix_micros("timestamp_utc")
    # Uses within one `window_s` bucket always overlap, so pre-aggregate them into one interval before the shuffle.
    usage_buckets = ip_events.groupBy(
        "user_id", "user_ip", time_bucket_index("timestamp_utc", window_s)
    ).agg(F.min(micros).alias("opens"), F.max(micros).alias("last_use"))
    next_start = F.lead("opens").over(
        Window.partitionBy("user_id", "user_ip").orderBy("opens")
    )
    intervals = usage_buckets.select(
        "user_id",
        F.col("user_ip").alias("span_id"),
        "opens",
        F.least(F.col("last_use") + window_s * MICROS_PER_SECOND, next_start - 1).alias(
            "closes"
        ),
        F.lit(1).alias("distinct_ips"),
    )
    return sum_over_intervals(ip_events, materialize(intervals), ["user_id"]).filter(
        F.col("distinct_ips") > 1
    )


def _events_with_ip(events: DataFrame) -> DataFrame:
    return events.filter(F.col("user_ip").isNotNull()).select(
        "event_id", "user_id", "timestamp_utc", "user_ip"
    )
