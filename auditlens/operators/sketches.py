"""Approximate aggregations for long histories. Each scans the events once and shuffles only fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.clock import utc_date
from auditlens.operators.details import flatten_details
from auditlens.vocabulary import MEASURES

_MERGE_GROUPS = 256


def approx_distinct_actors(events: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct users and IPs per day and system. Rows with a null day or system are totals.

    The totals are unions of the daily HyperLogLog sketches. With 2**precision registers the
    standard error is 1.04 / sqrt(2**precision), or 0.8% by default.
    """

    def build_hll_sketch(column: str) -> Column:
        # Hash the value first: the sketch ignores empty strings, which are possible account names.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), precision
        )

    daily_sketches = events.groupBy(utc_date().alias("day"), "source_system").agg(
        F.count("*").alias("events"),
        build_hll_sketch("user_id").alias("users"),
        build_hll_sketch("user_ip").alias("ips"),
    )
    agg_exprs = [
        F.zeroifnull(F.sum("events")).alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        F.hll_sketch_estimate(F.hll_union_agg("ips")).alias("approx_ips"),
    ]
    grouped = daily_sketches.groupingSets(
        [["day", "source_system"], ["day"], ["source_system"]], "day", "source_system"
    )
    # Aggregate the grand total separately so that it produces a row even for empty input.
    return grouped.agg(*agg_exprs).unionByName(
        daily_sketches.agg(*agg_exprs), allowMissingColumns=True
    )


def approx_size_percentiles(
    events: DataFrame, measures: Sequence[str] = MEASURES, sketch_size: int = 16_384
) -> DataFrame:
    """Estimate p50, p95 and p99 of each measure per system, along with the exact count, min and max.

    The KLL sketch stores 64-bit integers, so each percentile is a value present in the data. At
    the default size the rank error is at most about 0.02%.
    """
    measure_values = (
        flatten_details(events, measures)
        .unpivot("source_system", list(measures), "measure", "value")
        .dropna()
    )
    partial_sketches = measure_values.groupBy(
        "source_system", "measure", _merge_group()
    ).agg(
        F.count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.kll_sketch_agg_bigint("value", sketch_size).alias("sketch"),
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", sketch_size)
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return partial_sketches.groupBy("source_system", "measure").agg(
        F.sum("value_count").alias("value_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        *(
            F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(rank)).alias(name)
            for name, rank in quantiles.items()
        ),
    )


def approx_heavy_hitters(
    events: DataFrame,
    dimensions: Sequence[str] = ("user_id", "user_ip", "resource"),
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Return values that make up at least `min_share` of a column's non-null values, with estimated counts.

    There are no false negatives, no value below `min_share - max_error` is returned, and counts are off
    by at most `max_error` of the total. A frequent-items sketch with n counters has an error of at most
    3.5 / n, so it is sized for half of `max_error` and the threshold is `min_share - max_error / 2`.
    """
    num_counters = F.lit(math.ceil(3.5 / (max_error / 2)))
    top_k = F.lit(math.ceil(1 / (min_share - max_error)))
    items = events.unpivot([], list(dimensions), "dimension", "item").filter(
        F.col("item").isNotNull()
    )
    partial_sketches = items.groupBy("dimension", _merge_group()).agg(
        F.count("*").alias("total"),
        F.call_function("approx_top_k_accumulate", F.col("item"), num_counters).alias(
            "sketch"
        ),
    )
    merged_sketches = partial_sketches.groupBy("dimension").agg(
        F.sum("total").alias("total"),
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        merged_sketches.select("dimension", "total", F.inline(top_items))
        .filter(F.col("count") >= (min_share - max_error / 2) * F.col("total"))
        .select("dimension", "item", "total", F.col("count").alias("approx_events"))
    )


def _merge_group() -> Column:
    """Return the salt for a two-stage merge, since a large scan produces too many sketches for one task."""
    return F.spark_partition_id() % _MERGE_GROUPS
