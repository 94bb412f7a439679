"""Queries that normalize source timestamps and validate them against the stored UTC timestamps."""

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import timestamps
from auditlens.queries import sql_terms as sql
from auditlens.sources import tables

_READING = rf"""(CASE WHEN regexp_full_match(timestamp_raw, '\d\d\.\d\d\.\d\d\d\d {sql.TIME_OF_DAY}')
                      THEN try_strptime(timestamp_raw, '%d.%m.%Y %H:%M:%S') END)"""

# Riga is UTC+2 in winter and UTC+3 in summer. An offset is valid for a local timestamp if
# converting to UTC with that offset and back to Riga time gives the original value.
_IN_WINTER = f"timezone('UTC', {_READING} - INTERVAL 2 HOUR)"
_IN_SUMMER = f"timezone('UTC', {_READING} - INTERVAL 3 HOUR)"
_FITS_WINTER = f"(timezone('Europe/Riga', {_IN_WINTER}) = {_READING})"
_FITS_SUMMER = f"(timezone('Europe/Riga', {_IN_SUMMER}) = {_READING})"
_LOCAL_TIME = f"if({_FITS_SUMMER}, {_IN_SUMMER}, {_IN_WINTER})"
_SOURCE_TIME = rf"""if(regexp_full_match(timestamp_raw, '\d\d\d\d-\d\d-\d\dT{sql.TIME_OF_DAY}(Z|[+-]\d\d:\d\d)'),
                       TRY_CAST(timestamp_raw AS TIMESTAMPTZ), {_LOCAL_TIME})"""


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive UTC from each raw record's source timestamp, for use when its reported UTC time is not trusted."""
    return timestamps.normalize_timestamps(tables.raw_records(spark, data_dir))


NORMALIZE_TIMESTAMPS_SQL = f"""
WITH record AS (
    SELECT record_no, {sql.json_object_or_null("body")} AS object,
           json_extract_string(object, '$.timestamp_raw') AS timestamp_raw
    FROM raw_records
), derived AS (
    SELECT *, {_SOURCE_TIME} AS derived_utc FROM record WHERE object IS NOT NULL
)
SELECT record_no, timestamp_raw,
       CASE WHEN derived_utc IS NULL THEN 'unreadable' WHEN ends_with(timestamp_raw, 'Z') THEN 'utc'
            WHEN contains(timestamp_raw, 'T') THEN 'offset' ELSE 'local' END AS raw_format,
       derived_utc
FROM derived
"""


def timestamp_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return naive source timestamps that are unparseable, differ from the stored time, or fall in a DST gap or overlap."""
    return timestamps.timestamp_mismatches(tables.audit_events(spark, data_dir))


TIMESTAMP_MISMATCHES_SQL = f"""
SELECT event_id, source_system, timestamp_raw, timestamp_utc, {_LOCAL_TIME} AS derived_utc,
       CAST(epoch(derived_utc) - floor(epoch(timestamp_utc)) AS BIGINT) AS drift_s,
       CASE WHEN derived_utc IS NULL THEN 'unreadable'
            WHEN NOT {_FITS_WINTER} AND NOT {_FITS_SUMMER} THEN 'nonexistent'
            WHEN {_FITS_WINTER} AND {_FITS_SUMMER} THEN 'ambiguous'
            WHEN drift_s != 0 THEN 'drift' END AS status
FROM audit_events
WHERE audit_events.timezone = 'local' AND status IS NOT NULL
"""


def timezone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and time range per source system and time zone label."""
    return timestamps.timezone_inventory(tables.audit_events(spark, data_dir))


TIMEZONE_INVENTORY_SQL = """
SELECT source_system, timezone, count(*) AS events, min(timestamp_utc) AS first_event, max(timestamp_utc) AS last_event
FROM audit_events
GROUP BY ALL
"""


def auth_clock_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return database events for which stored and source timestamps disagree on whether there was a recent login."""
    return timestamps.auth_clock_conflicts(tables.audit_events(spark, data_dir))


AUTH_CLOCK_CONFLICTS_SQL = f"""
WITH timed AS MATERIALIZED (SELECT *, coalesce({_SOURCE_TIME}, timestamp_utc) AS source_time FROM audit_events)
SELECT query.event_id, query.user_id, query.timestamp_utc, query.source_time,
       bool_or({sql.within_seconds("login", "query", 7200)}) AS covered_stored,
       bool_or({sql.within_seconds("login", "query", 7200, "source_time")}) AS covered_source
FROM (SELECT * FROM timed WHERE source_type = 'database') AS query
JOIN (SELECT * FROM timed WHERE {sql.SUCCESSFUL_LOGIN}) AS login ON login.user_id = query.user_id
GROUP BY ALL
HAVING covered_stored != covered_source
"""
