"""A streaming feed of the log entries that match a search."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from auditlens.operators.logs import log_failures


@dataclass(frozen=True)
class LogFeed:
    """Appends incoming log entries that match `search` to a table. `search` can be any chain of log operators."""

    search: Callable[[DataFrame], DataFrame]

    def start(
        self, logs: DataFrame, output_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over `logs`. Spark's file sink commits each micro-batch exactly once."""
        return start(
            self.search(logs)
            .writeStream.format("parquet")
            .option("path", f"{output_dir}/feed"),
            output_dir,
            trigger_interval,
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read all entries written to the feed so far."""
        return spark.read.parquet(f"{output_dir}/feed")


FAILURE_FEED = LogFeed(log_failures)
