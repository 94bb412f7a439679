"""Queries that search log streams, aggregate them into time series, and reconcile them with the event table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    TimestampLike,
)
from auditlens.operators import logs, reconcile
from auditlens.queries import sql_terms as sql
from auditlens.queries.settings import (
    DATABASE_SYSTEM,
    TRACKED_ACCOUNT,
    PERIOD_END,
    PERIOD_START,
)
from auditlens.sources import tables
from auditlens.vocabulary import AUDIT_JOB

_FIELDS = ("event_id", "user_id", "user_ip", "action", "resource", "result")
_SIZES = ("rows_affected", "rows_exported")


def _fields_sql(*names: str) -> str:
    return ", ".join(f"{sql.line_field(name)} AS {name}" for name in names)


def _sizes_sql(*keys: str) -> str:
    def size_sql(key: str) -> str:
        value_sql = sql.line_field(f"details.{key}")
        type_sql = f"json_type({sql.json_object_or_null('line')}, '$.details.{key}')"
        return rf"TRY_CAST(if({type_sql} = 'DOUBLE', {value_sql}, regexp_extract({value_sql}, '^-?\d+(\.\d+)?$')) AS DOUBLE) AS {key}"

    return ", ".join(map(size_sql, keys))


def _audit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_select(tables.log_entries(spark, data_dir), job=AUDIT_JOB)


def log_select(
    spark: SparkSession, data_dir: str, system: str = DATABASE_SYSTEM
) -> DataFrame:
    """Return all log entries for the given source system."""
    return logs.drop_partition_columns(
        logs.log_select(tables.log_entries(spark, data_dir), source_system=system)
    )


LOG_SELECT_SQL = f"SELECT * FROM log_entries WHERE source_system = '{DATABASE_SYSTEM}'"


def log_text_search(
    spark: SparkSession,
    data_dir: str,
    systems: str = "portal-.*|db-.*",
    text: str = "export",
) -> DataFrame:
    """Return audit log entries that contain `text` and whose source system matches the `systems` regex."""
    streams = logs.log_select_regex(
        _audit_entries(spark, data_dir), "source_system", systems
    )
    return logs.drop_partition_columns(logs.log_line_contains(streams, text))


LOG_TEXT_SEARCH_SQL = """
SELECT * FROM log_entries
WHERE job = 'audit' AND regexp_full_match(source_system, 'portal-.*|db-.*') AND contains(line, 'export')
"""


def log_extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON audit log lines into columns, flagging malformed lines with `parse_error`."""
    parsed_entries = logs.log_extract_json(
        _audit_entries(spark, data_dir), _FIELDS, _SIZES
    )
    return parsed_entries.select(
        "source_system", "source_type", "ts_ns", "parse_error", *_FIELDS, *_SIZES
    )


LOG_EXTRACT_FIELDS_SQL = f"""
SELECT source_system, source_type, ts_ns, {sql.json_object_or_null("line")} IS NULL AS parse_error,
       {_fields_sql(*_FIELDS)}, {_sizes_sql(*_SIZES)}
FROM log_entries
WHERE job = 'audit'
"""


def log_heavy_db_operations(
    spark: SparkSession, data_dir: str, threshold: float = 100
) -> DataFrame:
    """Return database log entries for operations that affected more than `threshold` rows."""
    return logs.log_field_above(
        log_select(spark, data_dir, DATABASE_SYSTEM), "rows_affected", threshold
    )


LOG_HEAVY_DB_OPERATIONS_SQL = f"""
SELECT *, {_sizes_sql("rows_affected")} FROM ({LOG_SELECT_SQL}) WHERE rows_affected > 100
"""


def log_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed events in the audit streams."""
    return logs.drop_partition_columns(
        logs.log_failures(tables.log_entries(spark, data_dir))
    )


LOG_FAILURES_SQL = f"""
SELECT *, {_fields_sql("event_id", "user_id", "action")}
FROM log_entries
WHERE job = 'audit' AND {sql.line_field("result")} = 'FAILURE'
"""


def log_failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed logins in the authentication streams."""
    return logs.drop_partition_columns(
        logs.log_failed_logins(tables.log_entries(spark, data_dir))
    )


LOG_FAILED_LOGINS_SQL = f"""
SELECT *, {_fields_sql("user_id", "user_ip")}
FROM log_entries
WHERE source_type = 'authentication' AND {sql.line_field("action")} = 'LOGIN' AND {sql.line_field("result")} = 'FAILURE'
"""


def log_user_events(
    spark: SparkSession, data_dir: str, user_id: str = TRACKED_ACCOUNT
) -> DataFrame:
    """Return the log entries for `user_id` across all audit streams."""
    return logs.drop_partition_columns(
        logs.log_user_events(tables.log_entries(spark, data_dir), user_id)
    )


LOG_USER_EVENTS_SQL = f"""
SELECT * FROM log_entries WHERE job = 'audit' AND {sql.line_field("user_id")} = '{TRACKED_ACCOUNT}'
"""


def log_count_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count audit log entries per system in one-hour sliding windows with a 15-minute step."""
    return logs.log_count_over_time(
        _audit_entries(spark, data_dir),
        SECONDS_PER_HOUR,
        by=["source_system"],
        step_s=15 * SECONDS_PER_MINUTE,
    )


LOG_COUNT_OVER_TIME_SQL = """
WITH candidate AS (
    SELECT source_system, ts_ns, (ts_ns // 900000000000 + unnest(range(-1, 6))) * 900000000000 AS end_ns
    FROM log_entries
    WHERE job = 'audit'
)
SELECT make_timestamptz(end_ns // 1000) AS window_end, source_system, count(*) AS entries
FROM candidate
WHERE ts_ns > end_ns - 3600000000000 AND ts_ns <= end_ns
GROUP BY ALL
"""


def log_search_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time series of failed logins by IP address, heavy database operations by account and exports by system."""
    failed_login_filters = [("action", "LOGIN"), ("result", "FAILURE")]
    failed_login_search = logs.LogSearch(
        [("source_type", "authentication")], fields=failed_login_filters
    )
    heavy_db_search = logs.LogSearch(
        [("source_system", DATABASE_SYSTEM)], details_above=[("rows_affected", 100)]
    )
    export_search = logs.LogSearch(
        [("job", AUDIT_JOB)], [("source_system", "portal-.*|db-.*")], texts=["export"]
    )
    entries = tables.log_entries(spark, data_dir)
    series_by_search = {
        "log_failed_logins": logs.log_search_series(
            entries,
            failed_login_search,
            10 * SECONDS_PER_MINUTE,
            SECONDS_PER_MINUTE,
            by="user_ip",
        ),
        "log_heavy_db_operations": logs.log_search_series(
            entries, heavy_db_search, SECONDS_PER_HOUR, by="user_id"
        ),
        "log_text_search": logs.log_search_series(
            entries,
            export_search,
            5 * SECONDS_PER_MINUTE,
            2 * SECONDS_PER_MINUTE,
            by="source_system",
        ),
    }
    return reduce(
        DataFrame.union,
        (
            series.select(F.lit(name).alias("search"), "*")
            for name, series in series_by_search.items()
        ),
    )


LOG_SEARCH_SERIES_SQL = f"""
WITH hit AS (
    SELECT 'log_failed_logins' AS search, user_ip AS series, ts_ns, 600 AS span, 60 AS step
    FROM ({LOG_FAILED_LOGINS_SQL})
    UNION ALL
    SELECT 'log_heavy_db_operations', {_fields_sql("user_id")}, ts_ns, 3600, 3600 FROM ({LOG_HEAVY_DB_OPERATIONS_SQL})
    UNION ALL
    SELECT 'log_text_search', source_system, ts_ns, 300, 120 FROM ({LOG_TEXT_SEARCH_SQL})
), candidate AS (
    SELECT *, (ts_ns // 1000000000 // step + unnest(range(-1, 12))) * step AS end_s FROM hit
)
SELECT search, series, make_timestamptz(end_s * 1000000) AS window_end, count(*) AS entries
FROM candidate
WHERE ts_ns > (end_s - span) * 1000000000 AND ts_ns <= end_s * 1000000000
GROUP BY ALL
"""


def log_login_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count login entries from the authentication systems by result, in five-minute tumbling windows."""
    return logs.log_login_outcomes(tables.log_entries(spark, data_dir))


LOG_LOGIN_OUTCOMES_SQL = f"""
SELECT make_timestamptz((ts_ns + (300000000000 - ts_ns % 300000000000) % 300000000000) // 1000) AS window_end,
       {_fields_sql("result")}, count(*) AS entries
FROM log_entries
WHERE source_system IN ('dc-01', 'auth-svc') AND contains(line, 'LOGIN')
GROUP BY ALL
"""


def log_tail(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = PERIOD_START,
    end: TimestampLike = PERIOD_END,
) -> DataFrame:
    """Return the latest 10,000 audit log entries in the given time range."""
    return logs.log_tail(logs.log_between(_audit_entries(spark, data_dir), start, end))


LOG_TAIL_SQL = f"""
SELECT row_number() OVER (ORDER BY ts_ns DESC, line, source_system NULLS LAST, source_type NULLS LAST) AS position, *
FROM log_entries
WHERE job = 'audit' AND ts_ns BETWEEN epoch_ns(TIMESTAMP '{PERIOD_START}') AND epoch_ns(TIMESTAMP '{PERIOD_END}')
QUALIFY position <= 10000
"""


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the event table with the log store, counting discrepancies per day and stream."""
    return reconcile.reconcile_stores(
        tables.audit_events(spark, data_dir), tables.log_entries(spark, data_dir)
    )


RECONCILE_STORES_SQL = f"""
WITH entry AS MATERIALIZED (
    SELECT CAST(make_timestamp(ts_ns // 1000) AS DATE) AS day, source_system, source_type, {_fields_sql("event_id")}
    FROM log_entries
    WHERE job = 'audit'
), item AS (
    SELECT *, 'log' AS side, event_id IN (SELECT event_id FROM audit_events) AS matched FROM entry
    UNION ALL
    SELECT {sql.DAY}, source_system, source_type, event_id, 'table',
           event_id IN (SELECT event_id FROM entry WHERE event_id IS NOT NULL)
    FROM audit_events
)
SELECT day, source_system, source_type,
       {sql.count_if("side = 'table'")} AS stored_events,
       {sql.count_if("side = 'log'")} AS entries,
       {sql.count_if("side = 'table' AND NOT matched")} AS missing_events,
       {sql.count_if("event_id IS NULL")} AS unreadable_entries,
       {sql.count_if("side = 'log' AND event_id IS NOT NULL AND NOT matched")} AS orphan_entries,
       count(if(side = 'log', event_id, NULL)) - count(DISTINCT if(side = 'log', event_id, NULL)) AS repeated_entries
FROM item
GROUP BY ALL
"""
