"""Queries for off-hours activity, weekend activity and hourly heatmaps."""

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import schedule
from auditlens.queries import sql_terms as sql
from auditlens.sources import tables


def off_hours_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events outside business hours."""
    return schedule.off_hours_events(tables.audit_events(spark, data_dir))


OFF_HOURS_EVENTS_SQL = f"""
SELECT event_id, timestamp_utc, hour_utc, user_id, user_ip, source_system, action, result
FROM audit_events
WHERE {sql.OFF_HOURS}
"""


def off_hours_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return login attempts outside business hours."""
    return schedule.off_hours_logins(tables.audit_events(spark, data_dir))


OFF_HOURS_LOGINS_SQL = (
    f"SELECT * EXCLUDE (action) FROM ({OFF_HOURS_EVENTS_SQL}) WHERE action = 'LOGIN'"
)


def off_hours_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 accounts by off-hours event count, with their distinct actions."""
    return schedule.off_hours_users(tables.audit_events(spark, data_dir))


OFF_HOURS_USERS_SQL = f"""
SELECT user_id, count(*) AS off_hours_events, list_sort(list(DISTINCT action)) AS actions
FROM ({OFF_HOURS_EVENTS_SQL})
GROUP BY ALL
ORDER BY off_hours_events DESC, user_id
LIMIT 15
"""


def hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour of day and day of week."""
    return schedule.hour_weekday_heatmap(tables.audit_events(spark, data_dir))


HOUR_WEEKDAY_HEATMAP_SQL = (
    "SELECT hour_utc, dow_utc, count(*) AS events FROM audit_events GROUP BY ALL"
)


def user_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by account and hour of day."""
    return schedule.user_hour_heatmap(tables.audit_events(spark, data_dir))


USER_HOUR_HEATMAP_SQL = (
    "SELECT user_id, hour_utc, count(*) AS events FROM audit_events GROUP BY ALL"
)


def weekend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events on Saturdays and Sundays."""
    return schedule.weekend_events(tables.audit_events(spark, data_dir))


WEEKEND_EVENTS_SQL = f"""
SELECT event_id, timestamp_utc, dayname({sql.DAY}) AS day_name, user_id, source_system, action, resource, result
FROM audit_events
WHERE dow_utc >= 6
"""


def weekend_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekend events per account, excluding service and system accounts."""
    return schedule.weekend_users(tables.audit_events(spark, data_dir))


WEEKEND_USERS_SQL = f"""
SELECT user_id, count(*) AS weekend_events, {sql.count_if("result = 'SUCCESS'")} AS ok, weekend_events - ok AS not_ok
FROM ({WEEKEND_EVENTS_SQL})
WHERE NOT ({sql.SERVICE} OR user_id = 'SYSTEM')
GROUP BY user_id
"""
