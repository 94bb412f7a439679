"""Queries for gaps and duplicates in the audit trail."""

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import integrity
from auditlens.sources import tables


def source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of two hours or more between consecutive events from the same system."""
    return integrity.source_silences(tables.audit_events(spark, data_dir))


SOURCE_SILENCES_SQL = """
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS gap_s
FROM (
    SELECT source_system, timestamp_utc AS silent_from,
           lead(timestamp_utc) OVER (PARTITION BY source_system ORDER BY timestamp_utc) AS silent_until
    FROM audit_events
)
WHERE gap_s >= 7200
"""


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that duplicate another event's content under a different event ID."""
    return integrity.duplicate_events(tables.audit_events(spark, data_dir))


DUPLICATE_EVENTS_SQL = """
SELECT event_id,
       min(event_id) OVER (
           PARTITION BY timestamp_raw, timestamp_utc, timezone, source_system, source_type, user_id, user_ip,
                        action, resource, result, details
       ) AS original_event_id,
       timestamp_utc, user_id, source_system, action
FROM audit_events
QUALIFY event_id != original_event_id
"""
