"""Streaming alerts that evaluate each event against the other events in its lookback window.

A late event can change the result for events evaluated long before: a failure completes a burst,
or a login accounts for a database query. Keeping all history in per-key state would send all of an
attacker's traffic to a single task. Instead, a monitor stores the events it needs in a table
partitioned by day, and each micro-batch re-evaluates only the time ranges its new events affect.

Every alert change is appended to an alert log for a downstream notifier to consume.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from auditlens.functions.clock import SECONDS_PER_DAY, time_bucket_index
from auditlens.functions.predicates import (
    is_database,
    is_failed_login,
    is_successful_auth_login,
)
from auditlens.operators.database import LOGIN_LOOKBACK_S
from auditlens.operators.logins import BURST_THRESHOLD, BURST_WINDOW_S
from auditlens.scaling.joins import lookup_join
from auditlens.scaling.spans import build_event_intervals, sum_over_intervals
from auditlens.session import cached
from auditlens.sources.folders import COMMIT_COLUMN, AppendTable, DailyTable

RAISED = "raised"
REVISED = "revised"
WITHDRAWN = "withdrawn"


class Monitor(ABC):
    """Evaluates each event against events with the same `key` in the preceding `window_s` seconds."""

    key: ClassVar[str]
    alert_columns: ClassVar[str]
    window_s: int

    @abstractmethod
    def evidence(self, events: DataFrame) -> DataFrame:
        """Select the events and columns that this monitor needs."""

    @abstractmethod
    def assess(self, context_df: DataFrame, is_new: Column) -> DataFrame:
        """Add a `change` column: how the new events change each event's alert, or null if they do not."""

    def start(
        self, events: DataFrame, output_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. `events` must already be deduplicated."""
        writer = self.evidence(events).writeStream
        return start(
            writer.foreachBatch(
                lambda batch_df, batch_id: self.process(batch_df, batch_id, output_dir)
            ),
            output_dir,
            trigger_interval,
        )

    def process(self, batch_df: DataFrame, batch_id: int, output_dir: str) -> None:
        """Store a micro-batch and log its alert changes. Both commit under `batch_id`, so replays are idempotent."""
        alert_log = AppendTable(batch_df.sparkSession, f"{output_dir}/alerts")
        if alert_log.has_commit(batch_id + 1) or (
            batch_id > 0 and not alert_log.has_commit(batch_id - 1)
        ):
            raise RuntimeError(
                f"The checkpoint in {output_dir} does not belong to the alerts there. Use a new folder."
            )
        if alert_log.has_commit(batch_id):
            return

        evidence_table = DailyTable(batch_df.sparkSession, f"{output_dir}/evidence")
        with_day_df = batch_df.withColumn(
            "day", time_bucket_index("timestamp_utc", SECONDS_PER_DAY)
        )
        days = evidence_table.append(with_day_df.hint("rebalance", "day"), batch_id)
        margin_days = math.ceil(2 * self.window_s / SECONDS_PER_DAY)
        history_df = evidence_table.read(
            with_day_df.schema,
            {
                day + offset
                for day in days
                for offset in range(-margin_days, margin_days + 1)
            },
        )

        is_new = F.col(COMMIT_COLUMN) == batch_id
        with cached(self._near_arrivals(history_df, is_new)) as context_df:
            changes_df = self.assess(context_df, is_new).filter(
                F.col("change").isNotNull()
            )
            alert_log.append(changes_df.select(*self._log_schema().names), batch_id)

    def changes(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the log of raised, revised and withdrawn alerts, with the batch ID in the `commit` column."""
        return AppendTable(spark, f"{output_dir}/alerts").read(self._log_schema())

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Return the currently active alerts, one row per event."""
        columns = self._log_schema().names
        latest_df = (
            self.changes(spark, output_dir)
            .groupBy("event_id")
            .agg(F.max_by(F.struct(*columns), COMMIT_COLUMN).alias("latest"))
        )
        return (
            latest_df.select("latest.*")
            .filter(F.col("change") != WITHDRAWN)
            .drop("change")
        )

    def _near_arrivals(self, history_df: DataFrame, is_new: Column) -> DataFrame:
        """Return events with the same key as a new event, in the same or an adjacent `window_s` time bucket.

        A new event affects events in its own bucket and the next, whose lookback windows extend one bucket earlier.
        """
        history_df = history_df.withColumn(
            "period", time_bucket_index("timestamp_utc", self.window_s)
        )
        neighbor_buckets = F.explode(
            F.sequence(F.col("period") - 1, F.col("period") + 1)
        ).alias("period")
        affected_buckets_df = (
            history_df.filter(is_new).select(self.key, neighbor_buckets).distinct()
        )
        return lookup_join(
            history_df, affected_buckets_df, [self.key, "period"], "left_semi"
        )

    def _log_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.alert_columns}, change string")


@dataclass(frozen=True)
class BurstMonitor(Monitor):
    """Alerts on each failed login whose IP address has at least `threshold` failures within `window_s` seconds."""

    window_s: int = BURST_WINDOW_S
    threshold: int = BURST_THRESHOLD

    key = "user_ip"
    alert_columns = "event_id string, user_ip string, user_id string, timestamp_utc timestamp, window_failures bigint"

    def evidence(self, events: DataFrame) -> DataFrame:
        return events.filter(is_failed_login()).select(
            "event_id", "user_ip", "user_id", "timestamp_utc"
        )

    def assess(self, context_df: DataFrame, is_new: Column) -> DataFrame:
        increments = {"window_failures": F.lit(1), "new_failures": is_new.cast("int")}
        failure_intervals_df = build_event_intervals(
            context_df, [self.key], increments, after_s=self.window_s
        )
        counts_df = sum_over_intervals(context_df, failure_intervals_df, [self.key])
        failures = F.col("window_failures")
        new_failures = F.col("new_failures")
        was_alert = ~is_new & (failures - new_failures >= self.threshold)
        is_changed = (failures >= self.threshold) & (new_failures > 0)
        return counts_df.withColumn(
            "change", F.when(is_changed, F.when(was_alert, REVISED).otherwise(RAISED))
        )


@dataclass(frozen=True)
class DatabaseLoginMonitor(Monitor):
    """Alerts on database activity with no successful login by the account in the preceding `window_s` seconds.

    The alert is withdrawn if a matching login arrives late.
    """

    window_s: int = LOGIN_LOOKBACK_S

    key = "user_id"
    alert_columns = "event_id string, timestamp_utc timestamp, user_id string, user_ip string, action string, resource string"

    def evidence(self, events: DataFrame) -> DataFrame:
        return events.filter(is_database() | is_successful_auth_login()).select(
            "event_id",
            "timestamp_utc",
            "user_id",
            "user_ip",
            "action",
            "resource",
            "source_type",
        )

    def assess(self, context_df: DataFrame, is_new: Column) -> DataFrame:
        increments = {"logins": F.lit(1), "known_logins": (~is_new).cast("int")}
        login_intervals_df = build_event_intervals(
            context_df.filter(~is_database()),
            [self.key],
            increments,
            after_s=self.window_s,
        )
        counts_df = sum_over_intervals(
            context_df.filter(is_database()), login_intervals_df, [self.key]
        )
        has_login = F.col("logins") > 0
        had_login = F.col("known_logins") > 0
        change = F.when(is_new & ~has_login, RAISED).when(
            ~is_new & has_login & ~had_login, WITHDRAWN
        )
        return counts_df.withColumn("change", change)


BURST_ALERTS = BurstMonitor()
DB_LOGIN_ALERTS = DatabaseLoginMonitor()
