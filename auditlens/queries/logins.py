"""Queries for failed logins, brute-force attacks and login sessions."""

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import logins, sessions
from auditlens.queries import sql_terms as sql
from auditlens.sources import tables

_FAILURES = f"(SELECT * FROM audit_events WHERE {sql.FAILED_LOGIN})"


def failed_logins_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 IP addresses by failed login count."""
    return logins.failed_logins_by_ip(tables.audit_events(spark, data_dir))


FAILED_LOGINS_BY_IP_SQL = f"""
SELECT user_ip, count(*) AS failed_logins, count(DISTINCT user_id) AS distinct_users_attempted, {sql.FIRST_LAST_SEEN}
FROM {_FAILURES}
GROUP BY ALL
ORDER BY failed_logins DESC, user_ip NULLS LAST
LIMIT 20
"""


def failed_logins_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 usernames by failed login count."""
    return logins.failed_logins_by_user(tables.audit_events(spark, data_dir))


FAILED_LOGINS_BY_USER_SQL = f"""
SELECT user_id, count(*) AS failed_logins, count(DISTINCT user_ip) AS distinct_source_ips
FROM {_FAILURES}
GROUP BY ALL
ORDER BY failed_logins DESC, user_id
LIMIT 20
"""


def failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect brute force: failed logins whose IP address has five or more failures in the trailing ten minutes."""
    return logins.failed_login_bursts(tables.audit_events(spark, data_dir)).drop(
        "user_id"
    )


FAILED_LOGIN_BURSTS_SQL = f"""
SELECT this.event_id, this.user_ip, this.timestamp_utc, count(*) AS window_failures
FROM {_FAILURES} AS this
JOIN {_FAILURES} AS other ON other.user_ip IS NOT DISTINCT FROM this.user_ip AND {sql.within_seconds("other", "this", 600)}
GROUP BY ALL
HAVING count(*) >= 5
"""


def failed_login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed logins, numbered in IP address order."""
    return logins.failed_login_events(tables.audit_events(spark, data_dir))


FAILED_LOGIN_EVENTS_SQL = f"""
SELECT event_id,
       row_number() OVER (
           ORDER BY {sql.ipv4_to_int("user_ip")} NULLS LAST, user_ip NULLS LAST, timestamp_utc, event_id
       ) AS position,
       user_ip, timestamp_utc, user_id, source_system
FROM {_FAILURES}
"""


def brute_force_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful brute-force logins with the account's exports and audit log deletes in the next two hours."""
    return logins.brute_force_takeovers(tables.audit_events(spark, data_dir))


BRUTE_FORCE_TAKEOVERS_SQL = f"""
WITH takeover AS (
    SELECT login.event_id, login.user_id, login.user_ip, login.timestamp_utc, count(*) AS failures_before
    FROM (SELECT * FROM audit_events WHERE {sql.SUCCESSFUL_LOGIN}) AS login
    JOIN {_FAILURES} AS guess
      ON guess.user_id = login.user_id AND guess.user_ip = login.user_ip AND {sql.within_seconds("guess", "login", 600)}
    GROUP BY ALL
    HAVING count(*) >= 5
), deed AS (
    SELECT user_id, timestamp_utc, {sql.EXPORT} AS exported, {sql.ROWS_EXPORTED} AS size,
           {sql.AUDIT_LOG_DELETE} AS erased
    FROM audit_events
)
SELECT takeover.*, {sql.count_if("exported")} AS exports, TRY_CAST(coalesce(sum(size), 0) AS BIGINT) AS rows_exported,
       {sql.count_if("erased")} AS audit_log_deletes
FROM takeover
JOIN deed ON deed.user_id = takeover.user_id AND {sql.within_seconds("takeover", "deed", 7200)}
GROUP BY ALL
"""


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's events across all sources, and count the off-hours events in each session."""
    return sessions.login_sessions(tables.audit_events(spark, data_dir))


LOGIN_SESSIONS_SQL = f"""
WITH counted AS (
    SELECT *, {sql.count_if(sql.SUCCESSFUL_LOGIN)} OVER (PARTITION BY user_id ORDER BY timestamp_utc, event_id) AS logins
    FROM audit_events
), placed AS (
    SELECT *, first_value(event_id) OVER since_login AS login_event_id,
           {sql.count_if("action = 'LOGOUT'")} OVER since_login - CAST(action = 'LOGOUT' AS INTEGER) AS logouts_before
    FROM counted
    WHERE logins > 0
    WINDOW since_login AS (PARTITION BY user_id, logins ORDER BY timestamp_utc, event_id)
)
SELECT login_event_id, user_id, min(timestamp_utc) AS started_at, max(timestamp_utc) AS ended_at, count(*) AS events,
       bool_or(action = 'LOGOUT') AS logged_out, {sql.count_if(sql.OFF_HOURS)} AS off_hours_events
FROM placed
WHERE logouts_before = 0
GROUP BY ALL
"""
