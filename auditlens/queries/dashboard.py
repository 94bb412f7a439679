"""Queries for the overview dashboard and its individual panels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from auditlens.functions.clock import TimestampLike
from auditlens.operators import panels
from auditlens.operators.scope import scope_events
from auditlens.plans.dashboard import dashboard_metrics, refresh_dashboard
from auditlens.queries import sql_terms as sql
from auditlens.queries.logs import LOG_TAIL_SQL
from auditlens.queries.settings import PERIOD_END, PERIOD_START
from auditlens.session import new_workspace_path
from auditlens.sources import tables

_SCOPED = f"(SELECT * FROM audit_events WHERE {sql.IN_PERIOD})"
_LISTED = "event_id, timestamp_utc, user_id, user_ip, source_system, action, result"


def _audit_period_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return scope_events(tables.audit_events(spark, data_dir), PERIOD_START, PERIOD_END)


def panel_system_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each system's share of the events in the audit period."""
    return panels.panel_system_share(_audit_period_events(spark, data_dir))


PANEL_SYSTEM_SHARE_SQL = f"""
SELECT source_system, count(*) AS events, 100 * count(*) / sum(count(*)) OVER () AS percent
FROM {_SCOPED}
GROUP BY source_system
"""


def panel_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour and system in the audit period."""
    return panels.panel_hourly_volume(_audit_period_events(spark, data_dir))


PANEL_HOURLY_VOLUME_SQL = f"""
SELECT {sql.period_start(3600)} AS hour_start, source_system, count(*) AS events FROM {_SCOPED} GROUP BY ALL
"""


def panel_result_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes, failures and errors in the audit period."""
    return panels.panel_result_breakdown(_audit_period_events(spark, data_dir))


PANEL_RESULT_BREAKDOWN_SQL = f"""
SELECT result, count(event_id) AS events
FROM (SELECT unnest(['SUCCESS', 'FAILURE', 'ERROR']) AS result)
LEFT JOIN {_SCOPED} USING (result)
GROUP BY ALL
"""


def panel_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 accounts by event count in the audit period."""
    return panels.panel_top_users(_audit_period_events(spark, data_dir))


PANEL_TOP_USERS_SQL = f"""
SELECT user_id, count(*) AS events FROM {_SCOPED} GROUP BY ALL ORDER BY events DESC, user_id LIMIT 15
"""


def panel_off_hours_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return login attempts outside business hours in the audit period."""
    return panels.panel_off_hours_logins(_audit_period_events(spark, data_dir))


PANEL_OFF_HOURS_LOGINS_SQL = (
    f"SELECT {_LISTED} FROM {_SCOPED} WHERE action = 'LOGIN' AND {sql.OFF_HOURS}"
)


def panel_external_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from external IP addresses in the audit period."""
    return panels.panel_external_ips(_audit_period_events(spark, data_dir))


PANEL_EXTERNAL_IPS_SQL = f"SELECT {_LISTED} FROM {_SCOPED} WHERE {sql.EXTERNAL}"


def panel_failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed logins per IP address in the audit period."""
    return panels.panel_failed_logins(_audit_period_events(spark, data_dir))


PANEL_FAILED_LOGINS_SQL = f"""
SELECT user_ip, count(*) AS failed_logins, count(DISTINCT user_id) AS distinct_users, {sql.FIRST_LAST_SEEN}
FROM {_SCOPED}
WHERE {sql.FAILED_LOGIN}
GROUP BY ALL
"""


def source_system_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct source systems for the dashboard's filter."""
    return panels.source_system_options(tables.audit_events(spark, data_dir))


SOURCE_SYSTEM_OPTIONS_SQL = "SELECT DISTINCT source_system FROM audit_events"


def overview_dashboard(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = PERIOD_START,
    end: TimestampLike = PERIOD_END,
    systems: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Refresh the datasets of all nine panels under `output`, and return their metrics in one table."""
    events = tables.audit_events(spark, data_dir)
    logs = tables.log_entries(spark, data_dir)
    output = output or new_workspace_path(spark, "dashboard")
    return dashboard_metrics(
        refresh_dashboard(events, logs, output, start, end, systems)
    )


OVERVIEW_DASHBOARD_SQL = f"""
SELECT 'systems' AS panel, source_system AS metric, CAST(NULL AS TIMESTAMPTZ) AS hour_start, events AS value, percent
FROM ({PANEL_SYSTEM_SHARE_SQL})
UNION ALL SELECT 'hourly', source_system, hour_start, events, NULL FROM ({PANEL_HOURLY_VOLUME_SQL})
UNION ALL SELECT 'results', result, NULL, events, NULL FROM ({PANEL_RESULT_BREAKDOWN_SQL})
UNION ALL SELECT 'top_users', user_id, NULL, events, NULL FROM ({PANEL_TOP_USERS_SQL})
UNION ALL SELECT 'failed_logins', user_ip, NULL, failed_logins, NULL FROM ({PANEL_FAILED_LOGINS_SQL})
UNION ALL SELECT 'options', source_system, NULL, NULL, NULL FROM ({SOURCE_SYSTEM_OPTIONS_SQL})
UNION ALL SELECT 'lists', 'off_hours_logins', NULL, count(*), NULL FROM ({PANEL_OFF_HOURS_LOGINS_SQL})
UNION ALL SELECT 'lists', 'external_ips', NULL, count(*), NULL FROM ({PANEL_EXTERNAL_IPS_SQL})
UNION ALL SELECT 'lists', 'log_tail', NULL, count(*), NULL FROM ({LOG_TAIL_SQL})
UNION ALL SELECT 'lists', 'bulk_movement', NULL, least(count(*), 25), NULL
          FROM {_SCOPED} WHERE {sql.EXPORT} OR {sql.has_detail("rows_affected")}
"""
