"""Brute-force detection: failed logins by user and IP, failure bursts and account takeovers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.addresses import ipv4_to_long
from auditlens.functions.arithmetic import WIDE_INTEGER_TYPE
from auditlens.functions.clock import SECONDS_PER_HOUR, SECONDS_PER_MINUTE
from auditlens.functions.details import get_detail_long
from auditlens.functions.predicates import (
    is_audit_log_delete,
    is_export,
    is_failed_login,
    is_successful_auth_login,
)
from auditlens.scaling.ordered import with_row_number
from auditlens.scaling.spans import build_event_intervals, sum_over_intervals
from auditlens.session import materialize

BURST_WINDOW_S = 10 * SECONDS_PER_MINUTE
BURST_THRESHOLD = 5


def failed_login_sources(events: DataFrame) -> DataFrame:
    """Aggregate failed logins per IP: count, distinct users, and first and last seen. Null IPs form one group."""
    return (
        events.filter(is_failed_login())
        .groupBy("user_ip")
        .agg(
            F.count("*").alias("failed_logins"),
            F.count_distinct("user_id").alias("distinct_users_attempted"),
            F.min("timestamp_utc").alias("first_seen"),
            F.max("timestamp_utc").alias("last_seen"),
        )
    )


def failed_logins_by_ip(events: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` IPs by failed login count."""
    return (
        failed_login_sources(events)
        .orderBy(F.desc("failed_logins"), F.asc_nulls_last("user_ip"))
        .limit(n)
    )


def failed_logins_by_user(events: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` usernames by failed login count, whether or not the accounts exist."""
    return (
        events.filter(is_failed_login())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("failed_logins"),
            F.count_distinct("user_ip").alias("distinct_source_ips"),
        )
        .orderBy(F.desc("failed_logins"), "user_id")
        .limit(n)
    )


def failed_login_bursts(
    events: DataFrame, window_s: int = BURST_WINDOW_S, threshold: int = BURST_THRESHOLD
) -> DataFrame:
    """Return failed logins whose IP has at least `threshold` failures in the trailing `window_s` seconds.

    Both window bounds are inclusive, and all failures with the same timestamp are counted. Null IPs
    form one group. The result has one row per qualifying login, not one per attack.
    """
    failures = materialize(
        events.filter(is_failed_login()).select(
            "event_id", "user_ip", "user_id", "timestamp_utc"
        )
    )
    failure_intervals = build_event_intervals(
        failures, ["user_ip"], {"window_failures": F.lit(1)}, after_s=window_s
    )
    return sum_over_intervals(failures, failure_intervals, ["user_ip"]).filter(
        F.col("window_failures") >= threshold
    )


def failed_login_events(events: DataFrame) -> DataFrame:
    """Return all failed logins, numbered in IP address order.

    IPv4 addresses sort first, numerically, followed by other addresses lexicographically, then nulls.
    """
    columns = ["user_ip", "timestamp_utc", "user_id", "source_system"]
    address = F.col("user_ip")
    non_ipv4_sort_key = 2**32 + address.isNull().cast("long")
    sort_keys = [
        F.coalesce(ipv4_to_long(address), non_ipv4_sort_key),
        address,
        "timestamp_utc",
        "event_id",
    ]
    failures = materialize(
        events.filter(is_failed_login()).select("event_id", *columns)
    )
    return with_row_number(failures, sort_keys).select("event_id", "position", *columns)


def brute_force_takeovers(
    events: DataFrame,
    window_s: int = BURST_WINDOW_S,
    threshold: int = BURST_THRESHOLD,
    aftermath_s: int = 2 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Find successful logins that follow a burst of failures for the same user and IP, and add impact metrics.

    The metrics cover the user's exports and audit log deletions, from any IP, in the next `aftermath_s` seconds.
    """
    impact_metrics = {
        "exports": is_export().cast("long"),
        "rows_exported": F.zeroifnull(get_detail_long("rows_exported")).cast(
            WIDE_INTEGER_TYPE
        ),
        "audit_log_deletes": F.zeroifnull(is_audit_log_delete().cast("long")),
    }
    impact_intervals = build_event_intervals(
        events.filter(is_export() | is_audit_log_delete()),
        ["user_id"],
        impact_metrics,
        before_s=aftermath_s,
    )
    takeovers = _logins_after_failures(events, window_s, threshold)
    with_impact = sum_over_intervals(
        materialize(takeovers), materialize(impact_intervals), ["user_id"]
    )
    return with_impact.withColumn(
        "rows_exported", F.col("rows_exported").try_cast("long")
    )


def _logins_after_failures(
    events: DataFrame, window_s: int, threshold: int
) -> DataFrame:
    keys = ["user_id", "user_ip"]
    failures = events.filter(is_failed_login() & F.col("user_ip").isNotNull())
    failure_intervals = materialize(
        build_event_intervals(
            failures, keys, {"failures_before": F.lit(1)}, after_s=window_s
        )
    )
    # Few (user, IP) pairs reach the threshold at all, so prefilter to sort only their logins by time.
    candidate_keys = materialize(
        failure_intervals.groupBy(*keys).count().filter(F.col("count") >= threshold)
    )
    logins = (
        events.filter(is_successful_auth_login())
        .join(candidate_keys, keys, "left_semi")
        .select("event_id", *keys, "timestamp_utc")
    )
    return sum_over_intervals(materialize(logins), failure_intervals, keys).filter(
        F.col("failures_before") >= threshold
    )
