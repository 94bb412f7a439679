"""Queries for database activity without a login and for delete activity."""

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import database
from auditlens.queries import sql_terms as sql
from auditlens.sources import tables

_WITHOUT_LOGIN_THAT_DAY = f"""
(SELECT *, {sql.DAY} AS day FROM audit_events WHERE source_type = 'database')
ANTI JOIN (SELECT user_id, {sql.DAY} AS day FROM audit_events WHERE {sql.SUCCESSFUL_LOGIN}) USING (user_id, day)
"""


def db_without_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-days with database activity but no successful login."""
    return database.db_without_login(tables.audit_events(spark, data_dir))


DB_WITHOUT_LOGIN_SQL = f"""
SELECT user_id, day, count(*) AS db_events_that_day FROM {_WITHOUT_LOGIN_THAT_DAY} GROUP BY ALL
"""


def deletes_without_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return database deletes by accounts with no successful login on the same day."""
    return database.deletes_without_login(tables.audit_events(spark, data_dir))


DELETES_WITHOUT_LOGIN_SQL = f"""
SELECT event_id, timestamp_utc, user_id, user_ip, resource, result
FROM {_WITHOUT_LOGIN_THAT_DAY}
WHERE action = 'DELETE'
"""


def db_without_recent_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return database events with no successful login by the same account in the preceding two hours."""
    return database.db_without_recent_login(tables.audit_events(spark, data_dir))


DB_WITHOUT_RECENT_LOGIN_SQL = f"""
SELECT query.event_id, query.timestamp_utc, query.user_id, query.action, query.resource,
       login.timestamp_utc AS last_login
FROM (SELECT * FROM audit_events WHERE source_type = 'database') AS query
ASOF LEFT JOIN (SELECT * FROM audit_events WHERE {sql.SUCCESSFUL_LOGIN}) AS login
  ON query.user_id = login.user_id AND query.timestamp_utc >= login.timestamp_utc
WHERE ({sql.within_seconds("login", "query", 7200)}) IS NOT TRUE
"""


def delete_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delete events by account, source type and resource."""
    return database.delete_activity(tables.audit_events(spark, data_dir))


DELETE_ACTIVITY_SQL = """
SELECT user_id, source_type, resource, count(*) AS deletes FROM audit_events WHERE action = 'DELETE' GROUP BY ALL
"""
