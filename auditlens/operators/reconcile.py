"""Reconcile the event table with the log store, which should contain the same events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.clock import utc_date, utc_date_from_nanos
from auditlens.operators.logs import log_extract_json, log_select
from auditlens.vocabulary import AUDIT_JOB

_RECONCILIATION_METRICS = (
    "stored_events",
    "entries",
    "missing_events",
    "unreadable_entries",
    "orphan_entries",
    "repeated_entries",
)


def unlogged_events(
    events: DataFrame, logs: DataFrame, job: str = AUDIT_JOB
) -> DataFrame:
    """Return events whose ID appears in no parseable log line of the job, regardless of stream or timestamp."""
    return events.join(
        _entries_with_event_id(logs, job).select("event_id").distinct(),
        "event_id",
        "left_anti",
    )


def reconcile_stores(
    events: DataFrame, logs: DataFrame, job: str = AUDIT_JOB
) -> DataFrame:
    """Return both stores' row counts and their discrepancy counts per UTC day and stream.

    An event is missing if no entry in any group has its ID. An entry is unreadable if it has no ID,
    an orphan if no event has its ID, and repeated if it duplicates an ID within its day and stream.
    """
    stored_events = events.select(
        "event_id",
        F.struct(utc_date().alias("day"), "source_system", "source_type").alias(
            "event_group"
        ),
    )
    entry_group = F.struct(
        utc_date_from_nanos(F.col("ts_ns")).alias("day"), "source_system", "source_type"
    )
    # Pre-aggregate to a few rows per ID so heavily duplicated lines and null IDs don't skew the join.
    entry_counts = (
        _entries_with_event_id(logs, job)
        .groupBy("event_id", entry_group.alias("entry_group"))
        .count()
    )

    entry_count = F.col("count")
    has_id = F.col("event_id").isNotNull()
    discrepancies = stored_events.join(entry_counts, "event_id", "full").select(
        F.coalesce("entry_group", "event_group").alias("group"),
        entry_count.alias("entries"),
        entry_count.isNull().cast("long").alias("missing_events"),
        F.when(~has_id, entry_count).alias("unreadable_entries"),
        F.when(has_id & F.col("event_group").isNull(), entry_count).alias(
            "orphan_entries"
        ),
        F.when(has_id, entry_count - 1).alias("repeated_entries"),
    )
    stored_counts = stored_events.select(
        F.col("event_group").alias("group"), F.lit(1).alias("stored_events")
    )
    return (
        discrepancies.unionByName(stored_counts, allowMissingColumns=True)
        .groupBy("group.day", "group.source_system", "group.source_type")
        .agg(
            *(
                F.zeroifnull(F.sum(metric)).alias(metric)
                for metric in _RECONCILIATION_METRICS
            )
        )
    )


def _entries_with_event_id(logs: DataFrame, job: str) -> DataFrame:
    return log_extract_json(log_select(logs, job=job), ["event_id"])
