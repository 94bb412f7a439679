"""Skew-tolerant window computations that split the rows of a hot key across tasks.

`Window.partitionBy("user_id")` sorts all of an account's rows in a single task, and a busy
service account can make up a third of the table. This module range-partitions each skewed key
into *slices* by sort order. The window runs within each slice, and a summary with one row per
slice carries the result forward from the preceding slices.

Slice boundaries come from a small sample, as in Spark's own range partitioning, and use every
sort column, so they also split a burst of events within one minute or with the same
timestamp. Sampling affects only the boundaries: any boundaries give the same result.

The input is read twice: once for the sample, and once for a shuffle that feeds both the summary and
the window. That shuffle includes every column, so select only the required columns first.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from auditlens.scaling.joins import lookup_join
from auditlens.session import cached

SLICE_ROWS_SETTING = "spark.auditlens.sliceRows"
DEFAULT_SLICE_ROWS = 10_000

_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 10
# Caps the size of the sample and the summary, regardless of input size.
_MAX_SLICES = 32_768

_KEY_HASH = "_key_hash"
_HEAVY = "_heavy"
_SLICE = "_slice"
_SORTABLE_JSON = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in `amounts` with its cumulative sum per key, including the current row.

    The `order_by` columns sort ascending with nulls first. Null keys form their own group.
    Amounts must not be null.
    """
    sliced_df, has_skew = _assign_slices(df.withColumns(dict(amounts)), keys, order_by)
    cumulative_window = (
        Window.partitionBy(_SLICE, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = sliced_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in amounts}
    )
    if not has_skew:
        return totals_df.drop(_HEAVY, _SLICE)

    offset_cols = {name: f"_carried_{name}" for name in amounts}
    summary_df = _aggregate_slices(
        sliced_df, keys, [F.sum(name).alias(offset_cols[name]) for name in amounts]
    )
    summary_df = summary_df.withColumns(
        {
            name: F.sum(name).over(_preceding_slices_window(keys))
            for name in offset_cols.values()
        }
    )
    return (
        lookup_join(totals_df, F.broadcast(summary_df), [_SLICE, *keys])
        .withColumns(
            {name: F.col(name) + F.zeroifnull(offset_cols[name]) for name in amounts}
        )
        .drop(_HEAVY, _SLICE, *offset_cols.values())
    )


def with_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the last non-null `value` among all preceding rows for the same key.

    This is equivalent to `lag` if `value` is never null, and to an as-of join if only some rows have a value.
    """
    sliced_df, has_skew = _assign_slices(df, keys, order_by)
    preceding_window = (
        Window.partitionBy(_SLICE, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    filled_df = sliced_df.withColumn(
        output_col, F.last(value, ignorenulls=True).over(preceding_window)
    )
    if not has_skew:
        return filled_df.drop(_HEAVY, _SLICE)

    last_in_slice = F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by)))
    summary_df = _aggregate_slices(sliced_df, keys, [last_in_slice.alias("_carried")])
    summary_df = summary_df.withColumn(
        "_carried",
        F.last("_carried", ignorenulls=True).over(_preceding_slices_window(keys)),
    )
    return (
        lookup_join(filled_df, F.broadcast(summary_df), [_SLICE, *keys])
        .withColumn(output_col, F.coalesce(output_col, "_carried"))
        .drop(_HEAVY, _SLICE, "_carried")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, a consecutive 1-based row number, either globally or per key.

    Every `order_by` expression sorts ascending with nulls first. To sort descending, negate a numeric
    column; to put nulls last, sort by `isNull()` first.
    """
    sort_cols = {
        f"_term_{index}": F.col(expr) if isinstance(expr, str) else expr
        for index, expr in enumerate(order_by)
    }
    return running_totals(
        df.withColumns(sort_cols), keys, list(sort_cols), {"position": F.lit(1)}
    ).drop(*sort_cols)


def _aggregate_slices(
    sliced_df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate skewed keys to one row per slice. At most two rows per boundary, so small enough to broadcast."""
    return sliced_df.filter(_HEAVY).groupBy(_SLICE, *keys).agg(*aggregates)


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return `df` with a slice ID column, and whether any key was split.

    The slices of a skewed key are numbered in sort order. Any other key has one slice, identified by the key hash.
    """
    hashed_df = df.withColumn(
        _KEY_HASH, F.xxhash64(*keys) if keys else F.lit(0).cast("long")
    )
    sort_cols = [_KEY_HASH, *order_by]
    boundaries = _compute_slice_boundaries(hashed_df.select(*sort_cols))

    skewed_hashes = ", ".join(
        f"{key_hash}L" for key_hash in {boundary[_KEY_HASH] for boundary in boundaries}
    )
    is_skewed = (
        F.expr(f"{_KEY_HASH} IN ({skewed_hashes})") if boundaries else F.lit(False)
    )
    indexed_df = _with_slice_index(
        hashed_df.withColumn(_HEAVY, is_skewed), sort_cols, boundaries
    )
    sliced_df = indexed_df.withColumn(_SLICE, F.coalesce(_SLICE, _KEY_HASH)).drop(
        _KEY_HASH
    )
    return (
        (_repartition_for_reuse(sliced_df, [_SLICE, *keys]), True)
        if boundaries
        else (sliced_df, False)
    )


def _repartition_for_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` so that all downstream consumers reuse a single shuffle.

    Spark reuses an exchange only if no consumer has pushed filters or column pruning below it. The filter here
    is always true, but it references every column and is nondeterministic, so it blocks both kinds of pushdown.
    """
    return df.repartition(*keys).filter(
        (F.spark_partition_id() >= 0) | (F.hash(*df.columns) == 0)
    )


def _compute_slice_boundaries(sort_keys_df: DataFrame) -> list[dict]:
    """Return slice boundaries in ascending order. Only keys larger than one slice have boundaries."""
    spark = sort_keys_df.sparkSession
    min_slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    # Sample enough rows for the minimum slice size in one scan, then use the count to downsample before collecting.
    sampled_df = sort_keys_df.sample(
        min(1.0, _SAMPLES_PER_SLICE / min_slice_rows), seed=0
    )
    with cached(
        sampled_df.select(F.to_json(F.struct("*"), _SORTABLE_JSON))
    ) as candidates_df:
        if (count := candidates_df.count()) < 2 * _SAMPLES_PER_SLICE:
            return []
        json_rows = candidates_df.sample(
            min(1.0, _max_slice_count(spark) * _SAMPLES_PER_SLICE / count), seed=1
        ).collect()
    samples = sorted(
        (json.loads(json_str) for (json_str,) in json_rows), key=_nulls_first_sort_key
    )
    samples_by_key = (
        list(key_samples)
        for _, key_samples in groupby(samples, key=itemgetter(_KEY_HASH))
    )
    return [
        boundary
        for key_samples in samples_by_key
        for boundary in key_samples[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    ]


def _max_slice_count(spark: SparkSession) -> int:
    """Return the number of slices needed to balance the shuffle partitions, capped at `_MAX_SLICES`."""
    adaptive_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        adaptive_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICES)


def _nulls_first_sort_key(place: dict) -> list[tuple]:
    return [(value is not None, value) for value in place.values()]


def _with_slice_index(
    df: DataFrame, place: Sequence[str], boundaries: list[dict]
) -> DataFrame:
    """Set the slice index of each skewed row to the number of boundaries at or before its sort key (the `place` columns).

    This is a binary search with one projection per step, which keeps it within whole-stage codegen. Each
    step embeds only the boundaries it might compare against, and adds one bit to the index.
    """
    schema = ArrayType(df.select(*place).schema)
    df = df.withColumns(
        {
            "_place": F.when(F.col(_HEAVY), F.struct(*place)),
            _SLICE: F.when(F.col(_HEAVY), 0),
        }
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        stride = 1 << bit
        pivots = F.from_json(
            F.lit(json.dumps(boundaries[stride - 1 :: 2 * stride])),
            schema,
            _SORTABLE_JSON,
        )
        is_at_or_after_pivot = F.get(pivots, F.col(_SLICE)) <= F.col("_place")
        df = df.withColumn(
            _SLICE, 2 * F.col(_SLICE) + F.when(is_at_or_after_pivot, 1).otherwise(0)
        )
    return df.drop("_place")
