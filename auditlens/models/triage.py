"""Prioritise events for review using a model trained on auditors' verdicts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import predicates
from auditlens.functions.clock import TimestampLike, timestamp_literal, utc_date
from auditlens.models.behaviour import (
    event_type_conditions,
    aggregate_user_days,
    with_size_columns,
)
from auditlens.models.classifier import TRAIN, Scorer, split, with_features
from auditlens.scaling.joins import lookup_join
from auditlens.session import materialize

_DAILY_METRICS = (
    "events",
    "failed_logins",
    "good_logins",
    "off_hours",
    "external",
    "addresses",
    "largest_export",
)


def verdict_labels(notes: DataFrame) -> DataFrame:
    """Return a `label` per cited event ID: 1 if any note citing it is confirmed, otherwise 0 if any is dismissed."""
    verdict = F.col("verdict")
    return (
        notes.filter(verdict.isin("confirmed", "dismissed"))
        .select(
            F.explode("event_ids").alias("event_id"),
            (verdict == "confirmed").cast("int").alias("confirmed"),
        )
        .groupBy("event_id")
        .agg(F.max("confirmed").alias("label"))
    )


def triage_scores(
    events: DataFrame, notes: DataFrame, test_from: TimestampLike
) -> DataFrame:
    """Score each event with the probability that an auditor would confirm it as a finding.

    The model is trained on verdicts for events before `test_from`. Features come from the event itself
    and the daily activity of its account and IP address. Notes are used only for labels.
    """
    df = with_size_columns(events).join(
        materialize(verdict_labels(notes)), "event_id", "left"
    )
    df = df.withColumns(
        {
            "day": utc_date(),
            "split": split(F.col("timestamp_utc") < timestamp_literal(test_from)),
        }
    )
    df = lookup_join(df, materialize(_account_context(events)), ["user_id", "day"])
    df = lookup_join(df, materialize(_address_context(events)), ["user_ip", "day"])
    df = with_features(df, _features())
    return (
        Scorer.fit(df.filter(F.col("split") == TRAIN))
        .score(df)
        .select("event_id", "label", "split", "score")
    )


def _account_context(events: DataFrame) -> DataFrame:
    features = _account_features()
    return (
        aggregate_user_days(events)
        .withColumns(features)
        .select("user_id", "day", *features)
    )


def _account_features() -> dict[str, Column]:
    """Return features for the account's daily activity and its baseline across all days."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {f"day_{name}": F.col(name) for name in _DAILY_METRICS} | {
        "days_since_active": F.datediff("day", F.lag("day").over(user_window)),
        "relative_volume": F.col("events") / F.avg("events").over(unbounded_window),
        "usual_off_hours": F.avg(F.col("off_hours") / F.col("events")).over(
            unbounded_window
        ),
        "usual_external": F.avg(F.col("external") / F.col("events")).over(
            unbounded_window
        ),
        "usual_exports": F.avg(F.signum("exports")).over(unbounded_window),
    }


def _address_context(events: DataFrame) -> DataFrame:
    """Aggregate failed logins by IP address and day. Addresses with none are omitted to keep the table small."""
    return (
        events.filter(predicates.is_failed_login() & F.col("user_ip").isNotNull())
        .groupBy("user_ip", utc_date().alias("day"))
        .agg(
            F.count("*").alias("address_failures"),
            F.count_distinct("user_id").alias("address_names"),
        )
    )


def _features() -> list[Column]:
    numeric_columns = [
        "hour_utc",
        "rows_exported",
        "rows_affected",
        *_account_features(),
        "address_failures",
        "address_names",
    ]
    account_flags = [
        predicates.is_service_account(),
        predicates.is_former(),
        predicates.is_service_misuse(),
    ]
    return [
        *event_type_conditions().values(),
        *account_flags,
        *map(F.col, numeric_columns),
    ]
