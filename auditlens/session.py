"""Spark session setup and management of intermediate results in shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from auditlens.sources import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_CONCURRENT_JOBS = 6
_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)

# The library works with any session. These settings only improve performance and output readability.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark otherwise averages shuffle block sizes, hiding hot keys from skew join handling.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the call site of every Column makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_STORAGE_DEFAULTS = {
    # Spark's default INT96 timestamps are slow and have no usable Parquet min/max statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Cached records are mostly unique text, so compression is slow and saves no space.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_SQL_DEFAULTS = _STORAGE_DEFAULTS | {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default Spark launches a job just to list files when there are more than 32 daily partitions.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Both the JVM and Python buffer several batches at once, and the 64 MB default gives no speedup.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Make `parse_json` keep the last value of a duplicate JSON key, matching `from_json`.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and SQL settings from spark-submit apply unless overridden here."""
    builder = SparkSession.builder.appName("auditlens").config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    Local sessions fall back to a temporary directory. The setting is required on a cluster,
    where a temporary directory would be lost if its node failed.
    """
    sc = spark.sparkContext
    if shared_dir := spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir():
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
        )
    shared_dir = tempfile.mkdtemp(prefix="auditlens-")
    sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_dir = f"{get_shared_dir(spark).rstrip('/')}/auditlens-{spark.sparkContext.applicationId}"
    return f"{app_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `rows` to Parquet in the shared directory and read them back, so they survive executor loss.

    Unlike a checkpoint, a Parquet table supports column pruning and has accurate size statistics, which
    Spark uses to decide whether to broadcast it. `options` are passed to the Parquet writer.
    """
    path = new_workspace_path(rows.sparkSession, "intermediate")
    if (tracked_paths := _intermediates.get()) is not None:
        tracked_paths.append(path)
    rows.write.options(**(options or {})).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that `materialize` wrote inside the `with` block.

    Write or collect results inside the block, since DataFrames created there may depend on those tables.
    """
    tracked_paths: list[str] = []
    token = _intermediates.set(tracked_paths)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for path in tracked_paths:
            files.remove(spark, path)


def run_concurrently[T](
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run jobs in a thread pool, keeping executors busy while any one job is in a small final stage."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Spark recomputes any lost partitions."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. A streaming query started inside the block keeps the value."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def storage_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the write and cache defaults of `build_session`, without overriding explicit settings."""
    with ExitStack() as stack:
        for key, value in _STORAGE_DEFAULTS.items():
            if spark.conf.get(key, None) is None:
                stack.enter_context(setting(spark, key, value))
        yield
