"""Queries for bulk data movement and recurring exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from auditlens.functions.clock import TimestampLike
from auditlens.operators import exports
from auditlens.operators.scope import scope_events
from auditlens.queries import sql_terms as sql
from auditlens.queries.settings import BULK_DATA_SYSTEMS, PERIOD_END, PERIOD_START
from auditlens.sources import tables

_EXPORTS = f"(SELECT *, {sql.DAY} AS day, {sql.ROWS_EXPORTED} AS rows_exported FROM audit_events WHERE {sql.EXPORT})"


def top_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 exports by row count."""
    return exports.top_exports(tables.audit_events(spark, data_dir))


TOP_EXPORTS_SQL = f"""
SELECT event_id, timestamp_utc, user_id, user_ip, resource, rows_exported, details
FROM {_EXPORTS}
ORDER BY rows_exported DESC NULLS LAST, event_id
LIMIT 25
"""


def top_db_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 database operations by rows affected."""
    return exports.top_db_operations(tables.audit_events(spark, data_dir))


TOP_DB_OPERATIONS_SQL = f"""
SELECT event_id, timestamp_utc, user_id, source_system, action, resource, {sql.ROWS_AFFECTED} AS rows_affected
FROM audit_events
WHERE {sql.has_detail("rows_affected")}
ORDER BY rows_affected DESC NULLS LAST, event_id
LIMIT 25
"""


def daily_export_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 user-days by total rows exported."""
    return exports.daily_export_volume(tables.audit_events(spark, data_dir))


DAILY_EXPORT_VOLUME_SQL = f"""
SELECT user_id, day, count(*) AS exports, TRY_CAST(sum(rows_exported) AS BIGINT) AS total_rows
FROM {_EXPORTS}
GROUP BY user_id, day
ORDER BY sum(rows_exported) DESC NULLS LAST, user_id, day
LIMIT 20
"""


def scoped_bulk_movement(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = PERIOD_START,
    end: TimestampLike = PERIOD_END,
    systems: Sequence[str] = BULK_DATA_SYSTEMS,
) -> DataFrame:
    """Return the top 25 exports and database operations by row count for the given time range and systems."""
    return exports.bulk_movement(
        scope_events(tables.audit_events(spark, data_dir), start, end, systems)
    )


SCOPED_BULK_MOVEMENT_SQL = f"""
SELECT event_id, timestamp_utc, user_id, source_system, action, resource,
       coalesce({sql.ROWS_EXPORTED}, {sql.ROWS_AFFECTED}) AS rows_moved
FROM audit_events
WHERE {sql.IN_PERIOD} AND source_system IN {BULK_DATA_SYSTEMS} AND ({sql.EXPORT} OR {sql.has_detail("rows_affected")})
ORDER BY rows_moved DESC NULLS LAST, event_id
LIMIT 25
"""


def export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests to the export endpoint, ranked by rows exported in descending order."""
    return exports.export_requests(tables.audit_events(spark, data_dir))


EXPORT_REQUESTS_SQL = f"""
SELECT event_id, row_number() OVER (ORDER BY rows_exported DESC NULLS LAST, event_id) AS position,
       timestamp_utc, user_id, user_ip, result, rows_exported
FROM (SELECT *, {sql.ROWS_EXPORTED} AS rows_exported FROM audit_events WHERE resource = '/api/v2/export')
"""


def recurring_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect low-and-slow exfiltration: exports by one account in the same hour on three or more consecutive days."""
    return exports.recurring_exports(tables.audit_events(spark, data_dir))


RECURRING_EXPORTS_SQL = f"""
WITH RECURSIVE export_day AS (
    SELECT DISTINCT user_id, hour_utc, day FROM {_EXPORTS}
), run AS (
    SELECT user_id, hour_utc, day, day AS first_day
    FROM export_day
    ANTI JOIN (SELECT user_id, hour_utc, day + 1 AS day FROM export_day) USING (user_id, hour_utc, day)
    UNION ALL
    SELECT next.*, run.first_day
    FROM run
    JOIN export_day AS next ON next.user_id = run.user_id AND next.hour_utc = run.hour_utc AND next.day = run.day + 1
)
SELECT user_id, hour_utc, first_day, max(day) AS last_day, CAST(count(DISTINCT day) AS INTEGER) AS days,
       count(*) AS exports, TRY_CAST(sum(rows_exported) AS BIGINT) AS total_rows
FROM run
JOIN {_EXPORTS} USING (user_id, hour_utc, day)
GROUP BY ALL
HAVING count(DISTINCT day) >= 3
"""
