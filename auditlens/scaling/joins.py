"""Skew-tolerant joins and size-checked broadcasts."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.session import materialize

BROADCAST_BYTES_SETTING = "spark.auditlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_CELL = 24
_MAX_RANGES = 24
_MAX_PREFIX_LENGTH = 24


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key, using null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if both sides of the join come
    directly from a shuffle. A table that was just grouped by `keys` would reuse its
    partitioning and prevent that; null-safe join keys force a separate shuffle.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(right_keys[key])) for key in keys)
    )
    return df.join(lookup_df.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate the size of `df` and hint a broadcast join if it is within the limit, otherwise a sort-merge join."""
    (size_bytes,) = df.agg(_size_in_bytes(df.columns)).first()
    return F.broadcast(df) if _fits_broadcast(df, size_bytes) else df.hint("merge")


def anti_join_stored(
    incoming_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `stored_df`. The first key column must not be null.

    The stored table is usually far larger than one batch, so the scan is limited to a few ranges
    covering the incoming keys. If those keys are small enough, they are broadcast to avoid
    shuffling the stored table. `incoming_df` is read twice.
    """
    incoming_keys = materialize(incoming_df.select(*keys))
    size_bytes, range_filter = _key_size_and_range_filter(incoming_keys)
    existing_keys = stored_df.filter(range_filter).select(*keys)
    if _fits_broadcast(incoming_df, size_bytes):
        existing_keys = lookup_join(
            existing_keys, F.broadcast(incoming_keys), keys, "left_semi"
        )
    return lookup_join(incoming_df, existing_keys, keys, "left_anti")


def _key_size_and_range_filter(keys_df: DataFrame) -> tuple[int, Column]:
    """Return the estimated size of `keys_df` in bytes and a range filter covering all values of its first column.

    Values are grouped into ranges by the longest prefix that yields about `_MAX_RANGES` ranges or fewer. One old ID
    in a batch of new ones therefore gets its own range, and the history between them is not scanned.
    """
    first_key = F.col(keys_df.columns[0])
    prefixes = [
        F.substring(first_key.cast("string"), 1, length)
        for length in range(_MAX_PREFIX_LENGTH + 1)
    ]
    size_bytes, *cardinalities = keys_df.agg(
        _size_in_bytes(keys_df.columns),
        *(F.approx_count_distinct(p, 0.2) for p in prefixes),
    ).first()
    prefix = prefixes[
        max(
            length for length, count in enumerate(cardinalities) if count <= _MAX_RANGES
        )
    ]
    ranges = keys_df.groupBy(prefix).agg(F.min(first_key), F.max(first_key)).collect()
    return size_bytes, reduce(
        or_,
        (first_key.between(lower, upper) for _, lower, upper in ranges),
        F.lit(False),
    )


def _size_in_bytes(columns: Sequence[str]) -> Column:
    cell_sizes = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string"))) + _BYTES_PER_CELL
        for name in columns
    )
    return F.zeroifnull(F.sum(reduce(add, cell_sizes)))


def _fits_broadcast(df: DataFrame, size_bytes: int) -> bool:
    return size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
