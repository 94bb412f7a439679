"""Analyse data exports: the largest transfers, daily totals and low-and-slow exfiltration.

A size that is not a valid 64-bit integer becomes null. The event is still counted, and ranks last.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.arithmetic import overflow_safe_sum
from auditlens.functions.clock import utc_date
from auditlens.functions.details import get_detail_long, has_detail_key
from auditlens.functions.predicates import is_export
from auditlens.scaling.ordered import with_row_number
from auditlens.session import materialize
from auditlens.vocabulary import EXPORT_ENDPOINT

_OPERATION_COLUMNS = (
    "event_id",
    "timestamp_utc",
    "user_id",
    "source_system",
    "action",
    "resource",
)


def top_exports(events: DataFrame, n: int = 25) -> DataFrame:
    """Return the `n` largest exports."""
    columns = [
        "event_id",
        "timestamp_utc",
        "user_id",
        "user_ip",
        "resource",
        "rows_exported",
        "details",
    ]
    return _top_n_by_size(_export_events(events).select(*columns), "rows_exported", n)


def top_db_operations(events: DataFrame, n: int = 25) -> DataFrame:
    """Return the `n` operations, from any source, that affected the most rows."""
    size = get_detail_long("rows_affected").alias("rows_affected")
    return _top_n_by_size(
        events.filter(has_detail_key("rows_affected")).select(
            *_OPERATION_COLUMNS, size
        ),
        "rows_affected",
        n,
    )


def bulk_movement(events: DataFrame, n: int = 25) -> DataFrame:
    """Return the `n` largest exports and operations combined. `rows_exported` takes precedence over `rows_affected`."""
    size = F.coalesce(
        get_detail_long("rows_exported"), get_detail_long("rows_affected")
    ).alias("rows_moved")
    return _top_n_by_size(
        events.filter(is_export() | has_detail_key("rows_affected")).select(
            *_OPERATION_COLUMNS, size
        ),
        "rows_moved",
        n,
    )


def daily_export_volume(events: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` user-days with the most exported rows. A total that overflows 64 bits is null but keeps its rank."""
    return (
        _daily_exports(events, "user_id")
        .orderBy(F.desc_nulls_last("total_rows"), "user_id", "day")
        .limit(n)
        .withColumn("total_rows", F.col("total_rows").try_cast("long"))
    )


def export_requests(events: DataFrame, resource: str = EXPORT_ENDPOINT) -> DataFrame:
    """Return all requests to the export endpoint, ranked by descending size with nulls last."""
    columns = ["timestamp_utc", "user_id", "user_ip", "result", "rows_exported"]
    requests = _with_export_size(events.filter(F.col("resource") == resource)).select(
        "event_id", *columns
    )
    size = F.col("rows_exported")
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    ranked_requests = with_row_number(
        materialize(requests), [size.isNull(), F.bitwise_not(size), "event_id"]
    )
    return ranked_requests.select("event_id", "position", *columns)


def recurring_exports(events: DataFrame, min_days: int = 3) -> DataFrame:
    """Return streaks of at least `min_days` consecutive days on which an account exported in the same hour."""
    group_keys = ["user_id", "hour_utc"]
    # Gaps and islands: the date minus the row number is constant across consecutive days, so it identifies the streak.
    streak_id = F.date_sub(
        "day", F.row_number().over(Window.partitionBy(*group_keys).orderBy("day"))
    )
    return (
        _daily_exports(events, *group_keys)
        .withColumn("run", streak_id)
        .groupBy(*group_keys, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.sum("exports").alias("exports"),
            F.sum("total_rows").try_cast("long").alias("total_rows"),
        )
        .filter(F.col("days") >= min_days)
        .drop("run")
    )


def _with_export_size(events: DataFrame) -> DataFrame:
    return events.withColumn("rows_exported", get_detail_long("rows_exported"))


def _export_events(events: DataFrame) -> DataFrame:
    return _with_export_size(events.filter(is_export()))


def _daily_exports(events: DataFrame, *keys: str) -> DataFrame:
    return (
        _export_events(events)
        .groupBy(*keys, utc_date().alias("day"))
        .agg(
            F.count("*").alias("exports"),
            overflow_safe_sum(F.col("rows_exported")).alias("total_rows"),
        )
    )


def _top_n_by_size(df: DataFrame, size_column: str, n: int) -> DataFrame:
    return df.orderBy(F.desc_nulls_last(size_column), "event_id").limit(n)
