"""Classify daily activity as human or automated to detect service accounts used by a person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.clock import TimestampLike, as_utc
from auditlens.models.behaviour import event_type_conditions, aggregate_user_days
from auditlens.models.classifier import TRAIN, Scorer, split, with_features
from auditlens.session import materialize


def human_likeness_scores(
    events: DataFrame, accounts: DataFrame, test_from: TimestampLike
) -> DataFrame:
    """Score each user-day from 0 to 1 by how closely it resembles human activity.

    `label` comes from the account directory: 1 for active employees and 0 for service accounts. The model
    is trained on labelled days before `test_from`. A high score for a service account indicates misuse.
    """
    category = F.col("category")
    labels = accounts.select(
        "user_id",
        F.when(category == "active", 1).when(category == "service", 0).alias("label"),
    )
    user_days = materialize(aggregate_user_days(events).join(labels, "user_id", "left"))
    user_days = with_features(user_days, _behaviour_features()).withColumn(
        "split", split(F.col("day") < as_utc(test_from).date())
    )
    scorer = Scorer.fit(user_days.filter(F.col("split") == TRAIN))
    return scorer.score(user_days).select(
        "user_id", "day", "events", "label", "split", "score"
    )


def _behaviour_features() -> list[Column]:
    """Return activity and timing features only. Names and IP addresses would leak the label and mask misuse."""
    type_ratios = [
        F.col(event_type) / F.col("events")
        for event_type in event_type_conditions()
        if event_type != "external"
    ]
    events_per_hour = F.col("events") / F.col("active_hours")
    return [
        *type_ratios,
        events_per_hour,
        *map(F.col, ["events", "first_hour", "last_hour", "active_hours"]),
    ]
