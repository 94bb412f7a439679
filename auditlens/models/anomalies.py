"""Unsupervised anomaly ranking of user-days."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.predicates import is_former, is_service_account
from auditlens.models.behaviour import aggregate_user_days
from auditlens.scaling.ordered import with_row_number
from auditlens.session import materialize

# Features are log-binned at two bins per power of two, so 128 bins cover any 64-bit value.
_NUM_BINS = 128


def user_day_anomaly_scores(events: DataFrame) -> DataFrame:
    """Score and rank every user-day. Higher scores are more anomalous.

    The model estimates each feature's empirical tail probabilities across all user-days. A day's
    score is the sum of its feature surprisals, -log P(X >= x), following Li et al., "ECOD:
    Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions" (2022).
    Only the right tail is scored, since low activity is not a threat.
    """
    features = _anomaly_features().values()
    bin_ids = F.array(
        *(
            index * _NUM_BINS + F.ceil(2 * F.log2(1 + feature))
            for index, feature in enumerate(features)
        )
    )
    user_days = materialize(
        aggregate_user_days(events).select(
            "user_id", "day", "events", bin_ids.cast("array<int>").alias("cells")
        )
    )

    surprisals = F.from_json(
        F.lit(json.dumps(_fit_surprisals(user_days, len(features)))), "array<double>"
    )
    score = F.aggregate(
        "cells", F.lit(0.0), lambda acc, bin_id: acc + F.get(surprisals, bin_id)
    )
    scored_df = user_days.select("user_id", "day", "events", score.alias("score"))
    return with_row_number(scored_df, [-F.col("score"), "user_id", "day"])


def _fit_surprisals(user_days: DataFrame, num_features: int) -> list[float]:
    """Return the surprisal of every bin of every feature. The result size is independent of the data size."""
    histogram = dict(
        user_days.select(F.explode("cells").alias("cell"))
        .groupBy("cell")
        .count()
        .collect()
    )
    counts = np.array(
        [histogram.get(bin_id, 0) for bin_id in range(num_features * _NUM_BINS)]
    ).reshape(num_features, _NUM_BINS)
    tail_counts = np.maximum(counts[:, ::-1].cumsum(axis=1)[:, ::-1], 1)
    return np.log(tail_counts[:, :1] / tail_counts).ravel().tolist()


def _anomaly_features() -> dict[str, Column]:
    """Return non-negative user-day features for which higher values are more suspicious."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def weight_by_rarity(count_col: str) -> Column:
        """Discount a daily event count by the fraction of the account's days on which it is nonzero."""
        return F.floor(
            F.col(count_col) * (1 - F.avg(F.signum(count_col)).over(unbounded_window))
            + 0.5
        )

    return {
        "failed_logins": F.col("failed_logins"),
        "addresses": F.col("addresses"),
        "largest_export": F.col("largest_export") / 100,
        "largest_operation": F.floor(F.col("largest_operation") / 1000),
        "audit_log_deletes": F.col("audit_log_deletes"),
        "unticketed_admin": F.col("unticketed_admin"),
        "database_without_login": F.when(
            F.col("good_logins") == 0, F.col("database")
        ).otherwise(0),
        "former_staff_activity": F.when(is_former(), F.col("events")).otherwise(0),
        "service_browsing": F.when(
            is_service_account(), weight_by_rarity("browsing")
        ).otherwise(0),
        "off_hours": weight_by_rarity("off_hours"),
        "weekend": F.when(~is_service_account(), F.col("weekend")).otherwise(0),
        "external": weight_by_rarity("external"),
        "volume": F.floor(F.col("events") / F.avg("events").over(unbounded_window) / 2),
        "weeks_idle": F.floor(
            F.zeroifnull(F.datediff("day", F.lag("day").over(user_window))) / 7
        ),
    }
