"""Filter events by time range and source system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.clock import TimestampLike, as_utc, timestamp_literal
from auditlens.schemas import EVENT_DATE


def scope_events(
    events: DataFrame,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    systems: Sequence[str] | None = None,
) -> DataFrame:
    """Return events between `start` and `end` (inclusive) from the given systems. None disables a filter.

    Spark does not derive a date filter from a timestamp filter, so on a table partitioned by
    `event_date` the range is also applied to that column to enable partition pruning.
    """
    is_partitioned = EVENT_DATE in events.columns
    if start is not None:
        events = events.filter(F.col("timestamp_utc") >= timestamp_literal(start))
        if is_partitioned:
            events = events.filter(F.col(EVENT_DATE) >= as_utc(start).date())
    if end is not None:
        events = events.filter(F.col("timestamp_utc") <= timestamp_literal(end))
        if is_partitioned:
            events = events.filter(F.col(EVENT_DATE) <= as_utc(end).date())
    if systems is not None:
        events = events.filter(F.col("source_system").isin(list(systems)))
    return events
