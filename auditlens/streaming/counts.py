"""Streaming aggregations: event volume, login outcomes and the daily alert counters.

To emit each window once and drop late data, pass a watermarked stream to `event_volume` or
`login_outcomes` and write the result to any sink in append mode.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from auditlens.functions.clock import SECONDS_PER_DAY, time_bucket_index
from auditlens.functions.predicates import is_authentication, is_login
from auditlens.operators.counters import daily_counters
from auditlens.scaling.joins import lookup_join
from auditlens.schemas import EVENTS
from auditlens.session import cached, setting
from auditlens.sources.folders import DailyTable

_NUM_WRITE_PARTITIONS = 8


def event_volume(
    events: DataFrame, span: str = "1 hour", step: str | None = None
) -> DataFrame:
    """Count events per source system in [start, end) windows, which are tumbling or, with `step`, sliding."""
    counts_df = events.groupBy(
        F.window("timestamp_utc", span, step), "source_system"
    ).agg(F.count("*").alias("events"))
    return counts_df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "source_system",
        "events",
    )


def login_outcomes(events: DataFrame, span: str = "5 minutes") -> DataFrame:
    """Count login attempts on the authentication systems per window and result."""
    return (
        events.filter(is_authentication() & is_login())
        .groupBy(F.window("timestamp_utc", span), "result")
        .agg(F.count("*").alias("logins"))
        .select(F.col("window.start").alias("window_start"), "result", "logins")
    )


@dataclass(frozen=True)
class StreamingCounts:
    """Upserts the result of a streaming `aggregate` into a table with one row per combination of `keys`.

    Running counts are held in Spark's state store. State grows with time rather than event volume
    (hourly counts add 8,760 rows per system per year), so every window stays open and late events update
    their own window. The first key must be a timestamp or date. Each micro-batch writes a new version,
    numbered by batch ID, of only the day partitions that it affects.

    Every state partition writes files in every micro-batch, so `state_partitions` should be far below the
    shuffle partition count of a large cluster. None uses one per core. The number is fixed on the first run.
    """

    aggregate: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    state_partitions: int | None = 4

    def start(
        self, events: DataFrame, output_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming aggregation over `events`."""
        spark = events.sparkSession
        writer = self.aggregate(events).writeStream.outputMode("update")
        num_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        with setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)):
            return start(
                writer.foreachBatch(partial(self._rewrite_days, output_dir)),
                output_dir,
                trigger_interval,
            )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the latest counts for every day."""
        table = DailyTable(spark, f"{output_dir}/counts")
        empty_events_df = spark.createDataFrame([], EVENTS)
        return _read_latest_counts(
            table, self.aggregate(empty_events_df).schema, table.days()
        )

    def _rewrite_days(
        self, output_dir: str, updates_df: DataFrame, batch_id: int
    ) -> None:
        table = DailyTable(updates_df.sparkSession, f"{output_dir}/counts")
        time_col = self.keys[0]
        day = (
            F.unix_date(time_col)
            if updates_df.schema[time_col].dataType == DateType()
            else time_bucket_index(time_col, SECONDS_PER_DAY)
        )
        with cached(updates_df):
            (days,) = updates_df.agg(F.collect_set(day)).first()
            unchanged_df = lookup_join(
                _read_latest_counts(table, updates_df.schema, days),
                updates_df,
                self.keys,
                "left_anti",
            )
            merged_df = updates_df.union(unchanged_df).select(
                F.struct("*").alias("counts"), day.alias("day")
            )
            table.append(
                merged_df.repartition(
                    min(len(days) or 1, _NUM_WRITE_PARTITIONS), "day"
                ),
                batch_id,
            )


def _read_latest_counts(
    table: DailyTable, schema: StructType, days: list[int]
) -> DataFrame:
    """Read the latest counts for `days`. They are stored in a struct to avoid a clash with the `day` partition column."""
    return table.read_newest(StructType().add("counts", schema), days).select(
        "counts.*"
    )


VOLUME = StreamingCounts(event_volume, ("window_start", "source_system"))
LOGIN_OUTCOMES = StreamingCounts(login_outcomes, ("window_start", "result"))
# This aggregation's state also tracks which former-employee accounts were seen on each day.
COUNTER_ALERTS = StreamingCounts(
    daily_counters, ("day", "metric"), state_partitions=None
)
