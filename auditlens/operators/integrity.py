"""Audit trail integrity checks: logging gaps and duplicate events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.clock import (
    SECONDS_PER_HOUR,
    time_bucket_index,
    seconds_between,
)
from auditlens.scaling.joins import lookup_join
from auditlens.schemas import RECORD_FIELDS
from auditlens.session import materialize


def source_silences(
    events: DataFrame, min_gap_s: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps of at least `min_gap_s` seconds between consecutive events from a source system.

    Gaps indicate a failed collector or disabled logging. Such a gap cannot fit inside a time bucket
    of `min_gap_s` seconds, so only each bucket's first and last timestamps need to be sorted.
    """
    buckets = events.groupBy(
        "source_system", time_bucket_index("timestamp_utc", min_gap_s)
    ).agg(
        F.min("timestamp_utc").alias("silent_until"),
        F.max("timestamp_utc").alias("last_event"),
    )
    gap_start = F.lag("last_event").over(
        Window.partitionBy("source_system").orderBy("last_event")
    )
    return (
        buckets.select("source_system", gap_start.alias("silent_from"), "silent_until")
        .withColumn("gap_s", seconds_between("silent_from", "silent_until"))
        .filter(F.col("gap_s") >= min_gap_s)
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Find events that duplicate another in every field except `event_id`, and therefore inflate counts.

    The event with the smallest ID is treated as the original and excluded from the result.
    """
    content_cols = [name for name in RECORD_FIELDS if name != "event_id"]
    # Group the full table by hash only, then compare all fields for the few rows that share a hash.
    hashed = events.select(*RECORD_FIELDS, F.xxhash64(*content_cols).alias("digest"))
    duplicate_hashes = hashed.groupBy("digest").count().filter(F.col("count") > 1)
    candidates = materialize(
        hashed.join(materialize(duplicate_hashes), "digest", "left_semi")
    )
    originals = candidates.groupBy(*content_cols).agg(
        F.min("event_id").alias("original_event_id")
    )
    return (
        lookup_join(candidates, originals, content_cols, "inner")
        .filter(F.col("event_id") != F.col("original_event_id"))
        .select(
            "event_id",
            "original_event_id",
            "timestamp_utc",
            "user_id",
            "source_system",
            "action",
        )
    )
