"""Write multiple results concurrently, each as a `ResultTable` in its own directory."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.session import run_concurrently
from auditlens.sources.folders import ResultTable


def publish(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], output: str
) -> dict[str, DataFrame]:
    """Build each result, overwrite the table at `output/<name>`, and return the written tables.

    All results are staged before any is committed, so a failed write leaves the existing tables intact.
    """

    def stage_result(name: str) -> Callable[[], DataFrame]:
        return ResultTable(spark, f"{output}/{name}").prepare(builders[name]())

    pending_commits = run_concurrently(
        spark, {name: partial(stage_result, name) for name in builders}
    )
    return {name: commit() for name, commit in pending_commits.items()}


def row_counts(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per table, with its name in `name_col` and its `row_count`."""
    counts = [
        df.agg(F.lit(name).alias(name_col), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, counts)
