"""Parquet tables with atomic writes.

Spark writes to a hidden staging directory, which is then committed with a single rename. Readers never
see partial output from a failed job, and committed data is never modified or deleted, so earlier versions
remain as an audit trail. Like a streaming checkpoint, this requires a file system with atomic renames.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from auditlens.sources import files

COMMIT_COLUMN = "commit"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits to the table first. No rows were added; retry the job."""


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of numbered commits, each stored in a `commit=N` directory.

    Any Parquet reader can open `path` and sees the commit number as the partition column `commit`.
    """

    spark: SparkSession
    path: str

    def commits(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        return _list_versions(self.spark, self.path, f"{COMMIT_COLUMN}=")

    def has_commit(self, commit: int) -> bool:
        """Return whether the commit is complete. Unlike `commits`, this avoids a directory listing."""
        return files.exists(self.spark, self.folder(commit))

    def folder(self, commit: int) -> str:
        """Return the directory path of a commit."""
        return f"{self.path}/{COMMIT_COLUMN}={commit}"

    def next_commit(self) -> int:
        """Return the next commit number."""
        return max(self.commits(), default=-1) + 1

    def append(
        self, df: DataFrame, commit: int | None = None, partition_by: Sequence[str] = ()
    ) -> int:
        """Append `df` as a single commit and return the commit number.

        If `df` depends on the table's contents, call `next_commit()` before reading the table and pass
        it as `commit`. A concurrent commit then makes this write fail instead of duplicating rows.
        """
        commit = self.next_commit() if commit is None else commit
        self.finish(write_staged(df, self.path, partition_by), commit)
        return commit

    def finish(self, staging_name: str, commit: int) -> None:
        """Complete an append by committing a fully written staging directory."""
        _commit_staged(self.spark, self.path, staging_name, f"{COMMIT_COLUMN}={commit}")

    def read(self, schema: StructType, commit: int | None = None) -> DataFrame:
        """Read a snapshot of all commits, or only the given one. Later commits do not affect the result."""
        if commit is not None:
            return _read_commits(self.spark, self.path, [self.folder(commit)], schema)
        return _read_commits(
            self.spark, self.path, [self.path] if self.commits() else [], schema
        )


@dataclass(frozen=True)
class DailyTable:
    """A single-writer table partitioned as `day=D/commit=N`, where `day` is days since the Unix epoch.

    Partitioning by day first keeps the cost of reading a few days independent of the history size. A commit
    is atomic per partition only, so an interrupted job must retry its append before reading.
    """

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, commit: int) -> list[int]:
        """Append `df`, skipping day partitions that already have this commit, and return all days in `df`."""
        staging_path = f"{self.path}/{write_staged(df, self.path, ['day'])}"
        days = _list_versions(self.spark, staging_path, "day=")
        for day in days:
            target = f"{self.path}/day={day}/{COMMIT_COLUMN}={commit}"
            if not files.exists(self.spark, target):
                files.rename(self.spark, f"{staging_path}/day={day}", target)
        return days

    def read(self, schema: StructType, days: Iterable[int]) -> DataFrame:
        """Read the given day partitions, including the `commit` column."""
        paths = [
            day_path
            for day in sorted(days)
            if files.exists(self.spark, day_path := f"{self.path}/day={day}")
        ]
        return _read_commits(self.spark, self.path, paths, schema)

    def read_newest(self, schema: StructType, days: Iterable[int]) -> DataFrame:
        """Read the latest commit of each given day, for jobs whose commits replace the whole partition."""
        commits_by_day = {
            day: _list_versions(
                self.spark, f"{self.path}/day={day}", f"{COMMIT_COLUMN}="
            )
            for day in days
        }
        paths = [
            f"{self.path}/day={day}/{COMMIT_COLUMN}={commits[-1]}"
            for day, commits in commits_by_day.items()
            if commits
        ]
        return _read_commits(self.spark, self.path, paths, schema).select(*schema.names)

    def days(self) -> list[int]:
        """Return the days that have a partition."""
        return _list_versions(self.spark, self.path, "day=")


@dataclass(frozen=True)
class ResultTable:
    """A versioned table that each run fully replaces. The latest `edition-N` directory is the current version."""

    spark: SparkSession
    path: str

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return a DataFrame that reads the written files."""
        return self.prepare(df)()

    def prepare(self, df: DataFrame) -> Callable[[], DataFrame]:
        """Write `df` to a staging directory and return a callback that commits it as the new version."""
        version = max(self._editions(), default=0) + 1
        staging_name = write_staged(df, self.path)

        def commit_version() -> DataFrame:
            _commit_staged(self.spark, self.path, staging_name, f"edition-{version}")
            return self.spark.read.schema(df.schema).parquet(self._folder(version))

        return commit_version

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.spark.read.parquet(self.location())

    def location(self) -> str:
        """Return the Parquet directory of the current version."""
        versions = self._editions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        return self._folder(versions[-1])

    def superseded(self) -> list[str]:
        """Return the directories of earlier versions, which a retention policy may archive or delete."""
        return [self._folder(version) for version in self._editions()[:-1]]

    def _editions(self) -> list[int]:
        return _list_versions(self.spark, self.path, "edition-")

    def _folder(self, version: int) -> str:
        return f"{self.path}/edition-{version}"


def _read_commits(
    spark: SparkSession, base_path: str, paths: Sequence[str], schema: StructType
) -> DataFrame:
    schema = StructType([*schema, StructField(COMMIT_COLUMN, LongType())])
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).option("basePath", base_path).parquet(*paths)


def write_staged(
    df: DataFrame, parent_dir: str, partition_by: Sequence[str] = ()
) -> str:
    """Write `df` to a new staging directory that readers of `parent_dir` ignore, and return its name."""
    staging_name = f"_pending-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{parent_dir}/{staging_name}")
    return staging_name


def _commit_staged(
    spark: SparkSession, parent_dir: str, staging_name: str, target_name: str
) -> None:
    target = f"{parent_dir}/{target_name}"
    if files.exists(spark, target):
        raise ConcurrentWriteError(f"{target} exists already.")
    files.rename(spark, f"{parent_dir}/{staging_name}", target)
    # If another job just created the target, the rename nests our staging directory in it, where it stays hidden.
    if files.exists(spark, f"{target}/{staging_name}"):
        raise ConcurrentWriteError(f"{target} was written by another job.")


def _list_versions(spark: SparkSession, parent_dir: str, prefix: str) -> list[int]:
    visible_names = [
        name
        for name in files.list_dir(spark, parent_dir)
        if not name.startswith(("_", "."))
    ]
    if unexpected_names := [
        name for name in visible_names if not re.fullmatch(rf"{prefix}-?\d+", name)
    ]:
        raise ValueError(
            f"{parent_dir} holds {unexpected_names[0]}, so it is not a table of {prefix}N folders."
        )
    return sorted(int(name.removeprefix(prefix)) for name in visible_names)
