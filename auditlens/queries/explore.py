"""Exploratory queries: pivot tables, event flags, incident timelines and account profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from auditlens.functions.clock import TimestampLike
from auditlens.operators import explore
from auditlens.queries import sql_terms as sql
from auditlens.queries.database import DB_WITHOUT_RECENT_LOGIN_SQL
from auditlens.queries.settings import INCIDENT_END, INCIDENT_START
from auditlens.session import new_workspace_path
from auditlens.sources import tables
from auditlens.sources.folders import ResultTable
from auditlens.vocabulary import ACTIONS, RESULTS, SOURCE_SYSTEMS


def _pivot_counts_sql(
    column: str, values: tuple[str, ...], other_alias: str, prefix: str = ""
) -> str:
    conditions = {
        prefix + value.lower().replace("-", "_"): f"{column} = '{value}'"
        for value in values
    }
    conditions[other_alias] = f"{column} NOT IN {values}"
    return ", ".join(
        f'{sql.count_if(condition)} AS "{name}"'
        for name, condition in conditions.items()
    )


def user_activity_pivot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pivot each account's event counts by system and by result.

    IP address cardinality is too high to pivot, so counts by account and IP address are written in
    long format to the table at `output`.
    """
    events = tables.audit_events(spark, data_dir)
    ResultTable(spark, output or new_workspace_path(spark, "user-ip-counts")).replace(
        explore.user_ip_counts(events)
    )
    return explore.user_activity_pivot(events)


USER_ACTIVITY_PIVOT_SQL = f"""
SELECT user_id, count(*) AS events, {_pivot_counts_sql("source_system", SOURCE_SYSTEMS, "other_system")},
       {_pivot_counts_sql("result", RESULTS, "other_result")},
       {sql.count_if("source_type = 'database'")} AS db_events,
       {sql.count_if("source_type = 'authentication'")} AS auth_events
FROM audit_events
GROUP BY ALL
"""


def hour_action_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot event counts by UTC hour of day and action."""
    return explore.hour_action_pivot(tables.audit_events(spark, data_dir))


HOUR_ACTION_PIVOT_SQL = f"""
SELECT hour_utc, {_pivot_counts_sql("action", ACTIONS, "n_other", "n_")} FROM audit_events GROUP BY ALL
"""


def flag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events with flags for failure, off-hours activity and an IP address shared with another event."""
    return explore.flag_events(tables.audit_events(spark, data_dir))


FLAG_EVENTS_SQL = f"""
SELECT event_id, timestamp_utc, user_id, user_ip, action, result = 'FAILURE' AS is_failure,
       {sql.OFF_HOURS} AS is_off_hours, count(user_ip) OVER (PARTITION BY user_ip) > 1 AS shares_ip
FROM audit_events
"""


def incident_timeline(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = INCIDENT_START,
    end: TimestampLike = INCIDENT_END,
) -> DataFrame:
    """Return events from all sources in the incident's time range, numbered chronologically."""
    return explore.timeline(tables.audit_events(spark, data_dir), start, end)


INCIDENT_TIMELINE_SQL = f"""
SELECT event_id, row_number() OVER (ORDER BY timestamp_utc, event_id) AS position, timestamp_utc, source_system,
       user_id, user_ip, action, resource, result, details
FROM audit_events
WHERE timestamp_utc >= '{INCIDENT_START}+00' AND timestamp_utc < '{INCIDENT_END}+00'
"""


def user_profiles(
    spark: SparkSession, data_dir: str, users: Sequence[str] | None = None
) -> DataFrame:
    """Build an activity profile for each account, optionally filtered to `users`."""
    return explore.user_profiles(tables.audit_events(spark, data_dir), users)


USER_PROFILES_SQL = f"""
WITH habit AS (
    SELECT user_id, action, count(*) AS times, {sql.count_if(sql.OFF_HOURS)} AS off_hours,
           count(uncovered_id) AS uncovered
    FROM audit_events
    LEFT JOIN (SELECT event_id AS uncovered_id FROM ({DB_WITHOUT_RECENT_LOGIN_SQL})) ON uncovered_id = event_id
    GROUP BY ALL
)
SELECT user_id, CAST(sum(times) AS BIGINT) AS events, list(action ORDER BY times DESC, action)[:3] AS top_actions,
       coalesce(list(action ORDER BY action) FILTER (times = 1), []) AS rare_actions,
       CAST(sum(off_hours) AS BIGINT) AS off_hours_events, CAST(sum(uncovered) AS BIGINT) AS uncovered_db_events
FROM habit
GROUP BY ALL
"""
