"""Readers for the audit tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from auditlens import schemas


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored events, one row per `event_id`. Any partition columns are kept for partition pruning."""
    return _read_table(spark, data_dir, "audit_events", schemas.EVENTS)


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records awaiting ingestion, numbered in arrival order."""
    return _read_table(spark, data_dir, "raw_records", schemas.RAW_RECORDS)


def log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read log lines with their stream labels and timestamps. A log store's partition columns are kept for pruning."""
    return _read_table(spark, data_dir, "log_entries", schemas.LOG_ENTRIES)


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account directory, one row per `user_id`."""
    return _read_table(spark, data_dir, "accounts", schemas.ACCOUNTS)


def ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained IP ranges, which may be nested, duplicated or malformed."""
    return _read_table(spark, data_dir, "ip_ranges", schemas.IP_RANGES)


def ip_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained list of suspicious IP addresses."""
    return _read_table(spark, data_dir, "ip_watchlist", schemas.IP_WATCHLIST)


def case_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the auditors' case notes, with their referenced events and verdicts."""
    return _read_table(spark, data_dir, "case_notes", schemas.CASE_NOTES)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data directory. It may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
