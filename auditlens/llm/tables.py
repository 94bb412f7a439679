"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditlens.session import materialize, setting
from auditlens.sources.tables import table_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_ROWS = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage to reduce executor disk and memory usage.

    Shuffle files are cleaned up immediately. Arrow batches are kept small because the JVM and Python each buffer several.
    """
    spark = df.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"), setting(
        spark, _ARROW_BATCH_BYTES_SETTING, "4m"
    ):
        return materialize(df)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each partition as an iterator of row dicts. Output keys not in `schema` are dropped."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _BATCH_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _BATCH_ROWS)
        )
        for results in batched(
            func(row for chunk in chunks for row in chunk.to_pylist()), _BATCH_ROWS
        ):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Map each row to zero or more output rows."""
    return map_partitions(
        df, lambda rows: (result for row in rows for result in func(row)), schema
    )


def num_salt_buckets(count: Column, bucket_size: int) -> Column:
    """Return the number of salt buckets (at least one) needed for each to hold about `bucket_size`."""
    return F.greatest(F.ceil(count / bucket_size), F.lit(1)).cast("int")


def assign_salt(num_buckets_col: str, *key_cols: str) -> Column:
    """Assign a salt by hashing `key_cols`. It is deterministic, so task retries produce the same result."""
    return F.pmod(F.xxhash64(*key_cols), F.col(num_buckets_col)).cast("int")


def all_salts(num_buckets_col: str) -> Column:
    """Return an array of all salt values for the row's group."""
    return F.sequence(F.lit(0), F.col(num_buckets_col) - 1)
