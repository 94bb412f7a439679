"""Queries for service, former-employee, privileged and dormant accounts."""

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import accounts
from auditlens.queries import sql_terms as sql
from auditlens.sources import tables

_USER_DAYS = f"SELECT user_id, {sql.DAY} AS day, count(*) AS events FROM audit_events GROUP BY ALL"


def classify_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its account's category, department and role."""
    events = tables.audit_events(spark, data_dir).select(
        "event_id", "timestamp_utc", "user_id"
    )
    return accounts.classify_accounts(events, tables.accounts(spark, data_dir))


CLASSIFY_ACCOUNTS_SQL = """
SELECT event_id, timestamp_utc, event.user_id, if(accounts.user_id IS NULL, 'unknown', category) AS category,
       department, role
FROM audit_events AS event
LEFT JOIN accounts ON accounts.user_id = event.user_id
"""


def service_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service account's events by source type and action."""
    return accounts.service_account_activity(tables.audit_events(spark, data_dir))


SERVICE_ACCOUNT_ACTIVITY_SQL = f"""
SELECT user_id, source_type, action, count(*) AS events FROM audit_events WHERE {sql.SERVICE} GROUP BY ALL
"""


def service_account_misuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service account events that suggest interactive use by a person."""
    return accounts.service_account_misuse(tables.audit_events(spark, data_dir))


SERVICE_ACCOUNT_MISUSE_SQL = f"""
SELECT event_id, timestamp_utc, user_id, user_ip, source_system, action, resource
FROM audit_events
WHERE {sql.SERVICE}
  AND (regexp_matches(resource, '^/admin/|export') OR (source_type = 'web_app' AND action IN ('VIEW', 'SEARCH', 'GET')))
"""


def service_account_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service account's events during and outside business hours."""
    return accounts.service_account_hours(tables.audit_events(spark, data_dir))


SERVICE_ACCOUNT_HOURS_SQL = f"""
SELECT user_id, {sql.count_if(f"NOT {sql.OFF_HOURS}")} AS business_hours, {sql.count_if(sql.OFF_HOURS)} AS off_hours
FROM audit_events
WHERE {sql.SERVICE}
GROUP BY ALL
"""


def former_employee_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events from accounts whose name identifies a former employee."""
    return accounts.former_employee_events(tables.audit_events(spark, data_dir))


FORMER_EMPLOYEE_EVENTS_SQL = f"""
SELECT event_id, timestamp_utc, user_id, user_ip, source_system, action, result FROM audit_events WHERE {sql.FORMER_EMPLOYEE}
"""


def former_employee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the activity of each former employee's account."""
    return accounts.former_employee_summary(tables.audit_events(spark, data_dir))


FORMER_EMPLOYEE_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS events,
       {sql.count_if("result = 'SUCCESS'")} AS success, {sql.count_if("result = 'FAILURE'")} AS failure,
       min(timestamp_utc) AS first_event, max(timestamp_utc) AS last_event
FROM ({FORMER_EMPLOYEE_EVENTS_SQL})
GROUP BY ALL
"""


def post_termination_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that occurred after the account owner's termination date."""
    return accounts.post_termination_activity(
        tables.audit_events(spark, data_dir), tables.accounts(spark, data_dir)
    )


POST_TERMINATION_ACTIVITY_SQL = f"""
SELECT event_id, timestamp_utc, user_id, source_system, action, result, terminated_on,
       CAST({sql.DAY} - terminated_on AS INTEGER) AS days_since
FROM audit_events
JOIN accounts USING (user_id)
WHERE {sql.DAY} > terminated_on
"""


def leaver_account_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each former employee's account by its post-termination activity: none, attempted or successful."""
    return accounts.leaver_account_status(
        tables.audit_events(spark, data_dir), tables.accounts(spark, data_dir)
    )


LEAVER_ACCOUNT_STATUS_SQL = f"""
SELECT accounts.user_id, terminated_on, count(event_id) AS events, {sql.count_if("result = 'SUCCESS'")} AS successes,
       max(timestamp_utc) AS last_event,
       CASE WHEN events = 0 THEN 'silent' WHEN successes = 0 THEN 'attempted' ELSE 'still_open' END AS status
FROM accounts
LEFT JOIN audit_events AS event ON event.user_id = accounts.user_id AND ({sql.DAY} <= terminated_on) IS NOT TRUE
WHERE terminated_on IS NOT NULL OR category = 'former'
GROUP BY accounts.user_id, terminated_on
"""


def privileged_without_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return privileged actions that do not reference a change ticket."""
    return accounts.privileged_without_ticket(
        tables.audit_events(spark, data_dir), tables.accounts(spark, data_dir)
    )


PRIVILEGED_WITHOUT_TICKET_SQL = """
SELECT event_id, timestamp_utc, user_id, source_system, action, resource,
       CASE WHEN starts_with(resource, '/admin/') THEN 'admin_resource'
            WHEN role = 'admin' AND source_type = 'database' AND action IN ('INSERT', 'UPDATE', 'DELETE')
            THEN 'admin_db_write' END AS reason
FROM audit_events
LEFT JOIN accounts USING (user_id)
WHERE reason IS NOT NULL AND regexp_matches(json_extract_string(details, '$.ticket_id'), '[^ ]') IS NOT TRUE
"""


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when an account's event count exceeds five times its average over its previous seven active days."""
    return accounts.activity_spikes(tables.audit_events(spark, data_dir))


ACTIVITY_SPIKES_SQL = f"""
WITH user_day AS ({_USER_DAYS}), compared AS (
    SELECT today.*, list(past.events ORDER BY past.day DESC)[:7] AS recent
    FROM user_day AS today
    JOIN user_day AS past ON past.user_id = today.user_id AND past.day < today.day
    GROUP BY ALL
)
SELECT user_id, day, events, {sql.rounded_ratio("list_sum(recent)", "len(recent)")} AS baseline_7d,
       {sql.rounded_ratio("events * len(recent)", "list_sum(recent)")} AS spike_ratio
FROM compared
WHERE events * len(recent) > 5 * list_sum(recent)
"""


def dormant_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that become active again after at least seven days of inactivity."""
    return accounts.dormant_reactivations(tables.audit_events(spark, data_dir))


DORMANT_REACTIVATIONS_SQL = f"""
WITH user_day AS ({_USER_DAYS})
SELECT today.*, past.day AS previous_day, CAST(today.day - past.day - 1 AS INTEGER) AS idle_days
FROM user_day AS today
ASOF JOIN user_day AS past ON today.user_id = past.user_id AND today.day > past.day
WHERE today.events >= 5 AND idle_days >= 7
"""
