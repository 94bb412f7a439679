"""The four alert counters, each with a threshold-based status indicating whether it needs review."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions import predicates
from auditlens.functions.arithmetic import percentage
from auditlens.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    TimestampLike,
    timestamp_literal,
    micros_between,
    utc_date,
)


@dataclass(frozen=True)
class Alert:
    """An alert threshold. A counter gets `status` when its value exceeds `limit`, and 'normal' otherwise."""

    limit: float
    status: str


@dataclass(frozen=True)
class AlertPolicy:
    """Alert thresholds for each counter, and the row-count threshold for a large export."""

    active_former_accounts: Alert = Alert(0, "critical")
    failure_pct: Alert = Alert(10, "review")
    audit_log_deletes: Alert = Alert(0, "critical")
    large_exports: Alert = Alert(0, "review")
    large_export_rows: int = 1000


DEFAULT_POLICY = AlertPolicy()


def anomaly_counters(
    events: DataFrame,
    as_of: TimestampLike | None = None,
    policy: AlertPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the four counters as rows of `metric`, `value` and `status`.

    The failure rate covers the 24 hours up to `as_of`, which defaults to the latest event time. The three
    counts cover all events.
    """
    reference_time = (
        events.agg(F.max("timestamp_utc")).scalar()
        if as_of is None
        else timestamp_literal(as_of)
    )
    age_micros = micros_between("timestamp_utc", "_now")
    is_recent = (age_micros >= 0) & (age_micros < SECONDS_PER_DAY * MICROS_PER_SECOND)
    metrics = events.withColumn("_now", reference_time).agg(
        F.count_distinct(_active_former_user_id()).alias("active_former_accounts"),
        percentage(
            F.count_if(is_recent & predicates.is_failure()), F.count_if(is_recent)
        ).alias("failure_pct_24h"),
        F.count_if(predicates.is_audit_log_delete()).alias("audit_log_deletes"),
        F.count_if(predicates.is_large_export(policy.large_export_rows)).alias(
            "large_exports"
        ),
    )
    return _unpivot_with_status(metrics, [], "failure_pct_24h", policy)


def daily_counters(
    events: DataFrame, policy: AlertPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the four counters for each UTC day with events. `events` may be a streaming DataFrame.

    Structured Streaming does not support distinct aggregations, so former accounts are
    deduplicated per day first and then unioned with the events to be counted.
    """
    day = utc_date().alias("day")
    daily_former_accounts = (
        events.select(day, _active_former_user_id().alias("former_account"))
        .dropna()
        .distinct()
    )
    flags = events.select(
        day,
        predicates.is_failure().alias("failed"),
        predicates.is_audit_log_delete().alias("erased"),
        predicates.is_large_export(policy.large_export_rows).alias("exported"),
    )
    metrics = (
        flags.unionByName(daily_former_accounts, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.count("former_account").alias("active_former_accounts"),
            percentage(F.count_if("failed"), F.count("failed")).alias("failure_pct"),
            F.count_if("erased").alias("audit_log_deletes"),
            F.count_if("exported").alias("large_exports"),
        )
    )
    return _unpivot_with_status(metrics, ["day"], "failure_pct", policy)


def _active_former_user_id() -> Column:
    return F.when(predicates.is_former() & predicates.is_success(), F.col("user_id"))


def _unpivot_with_status(
    metrics: DataFrame, keys: Sequence[str], failure_metric: str, policy: AlertPolicy
) -> DataFrame:
    alerts = {
        "active_former_accounts": policy.active_former_accounts,
        failure_metric: policy.failure_pct,
        "audit_log_deletes": policy.audit_log_deletes,
        "large_exports": policy.large_exports,
    }
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric).cast("double").alias("value"),
            F.when(F.col(metric) > alert.limit, alert.status)
            .otherwise("normal")
            .alias("status"),
        )
        for metric, alert in alerts.items()
    ]
    return metrics.select(*keys, F.inline(F.array(*metric_structs)))
