"""Shared subsets and pre-aggregations that let a job with dozens of outputs scan the events only a few times."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.session import materialize

_SUBSET_COLUMN = "subset"
# Subsets are read in full and only a few times, so dictionary encoding and column statistics are not worth the cost.
_PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def subsets(rows: DataFrame, conditions: Mapping[str, Column]) -> dict[str, DataFrame]:
    """Materialize the rows matching each named condition in one scan, partitioned so each subset is read independently."""
    exploded_df = rows.withColumn(
        _SUBSET_COLUMN,
        F.explode(
            F.array(
                *(F.when(condition, name) for name, condition in conditions.items())
            )
        ),
    )
    partitioned_df = materialize(
        exploded_df.filter(F.col(_SUBSET_COLUMN).isNotNull()),
        partition_by=[_SUBSET_COLUMN],
        options=_PLAIN_PARQUET_OPTIONS,
    )
    return {
        name: partitioned_df.filter(F.col(_SUBSET_COLUMN) == name).select(*rows.columns)
        for name in conditions
    }


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array column with the names of the conditions that each row matches."""
    return F.array_remove(
        F.array(
            *(
                F.when(condition, name).otherwise("")
                for name, condition in conditions.items()
            )
        ),
        "",
    )


def aggregate_event_counts(events: DataFrame, *keys: str) -> DataFrame:
    """Return the `events` count and the `first_event` and `last_event` timestamps for each key.

    The input may already be aggregated by a superset of `keys`, in which case it is rolled up. An analysis
    that starts with this function can therefore run on either raw events or a shared pre-aggregation.
    """
    if "first_event" in events.columns:
        aggregates = (
            F.zeroifnull(F.sum("events")),
            F.min("first_event"),
            F.max("last_event"),
        )
    else:
        aggregates = F.count("*"), F.min("timestamp_utc"), F.max("timestamp_utc")
    return (
        events.groupBy(*keys)
        .agg(*aggregates)
        .toDF(*keys, "events", "first_event", "last_event")
    )


def tallies(
    events: DataFrame, keys: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Compute `aggregate_event_counts` for each named grouping set in one scan."""
    columns = list(
        dict.fromkeys(key for group_keys in keys.values() for key in group_keys)
    )
    groupings_by_column = {
        column: [name for name, group_keys in keys.items() if column in group_keys]
        for column in columns
    }
    exploded_df = events.withColumn(
        _SUBSET_COLUMN, F.explode(F.lit(list(keys)))
    ).withColumns(
        {
            column: F.when(F.col(_SUBSET_COLUMN).isin(names), F.col(column))
            for column, names in groupings_by_column.items()
        }
    )
    partitioned_df = materialize(
        aggregate_event_counts(exploded_df, _SUBSET_COLUMN, *columns),
        partition_by=[_SUBSET_COLUMN],
    )
    return {
        name: partitioned_df.filter(F.col(_SUBSET_COLUMN) == name).drop(
            _SUBSET_COLUMN, *set(columns) - set(group_keys)
        )
        for name, group_keys in keys.items()
    }
