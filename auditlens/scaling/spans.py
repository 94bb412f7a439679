"""Sums over time intervals without a range join between events and intervals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.clock import MICROS_PER_SECOND
from auditlens.scaling.ordered import running_totals

# At equal timestamps, interval starts sort before events and interval ends after, so both bounds are inclusive.
_OPENING, _EVENT, _CLOSING = -1, 0, 1


def build_event_intervals(
    events: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    before_s: int = 0,
    after_s: int = 0,
) -> DataFrame:
    """Build one interval per event, from `before_s` seconds before it to `after_s` seconds after it."""
    event_micros = F.unix_micros("timestamp_utc")
    return events.select(
        *keys,
        F.col("event_id").alias("span_id"),
        (event_micros - before_s * MICROS_PER_SECOND).alias("opens"),
        (event_micros + after_s * MICROS_PER_SECOND).alias("closes"),
        *(amount.alias(name) for name, amount in amounts.items()),
    )


def sum_over_intervals(
    events: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add to each event the sum of each amount over the intervals that share its key and contain its timestamp.

    `intervals` has the `keys` columns; inclusive `opens` and `closes` bounds in epoch microseconds; a
    `span_id` that breaks ties between simultaneous intervals; and any number of non-null amount columns.

    This is a sweep-line algorithm: each interval adds its amounts at its start and subtracts them at
    its end, and each event takes the running totals. The cost is that of sorting the rows,
    regardless of how many intervals overlap.
    """
    amount_cols = [
        name
        for name in intervals.columns
        if name not in (*keys, "span_id", "opens", "closes")
    ]
    point_type = F.col("_turn")
    endpoints = intervals.withColumn(
        "_turn", F.explode(F.lit([_OPENING, _CLOSING]))
    ).select(
        *keys,
        F.when(point_type == _OPENING, F.col("opens"))
        .otherwise(F.col("closes"))
        .alias("_time"),
        point_type,
        F.hash("span_id").alias("_tie"),
        *(
            F.when(point_type == _OPENING, F.col(name))
            .otherwise(-F.col(name))
            .alias(name)
            for name in amount_cols
        ),
    )
    event_points = events.withColumns(
        {
            "_time": F.unix_micros("timestamp_utc"),
            "_turn": F.lit(_EVENT),
            "_tie": F.hash("event_id"),
        }
        | dict.fromkeys(amount_cols, F.lit(0))
    )
    order_by = ["_time", "_turn", "_tie"]
    all_points = event_points.unionByName(endpoints, allowMissingColumns=True)
    totals_df = running_totals(
        all_points, keys, order_by, {name: F.col(name) for name in amount_cols}
    )
    return totals_df.filter(point_type == _EVENT).drop(*order_by)
