"""Builders for small test inputs. All accounts, IP addresses and records are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditlens import schemas
from auditlens.functions.clock import TimestampLike, as_utc, to_epoch_nanos

# A Thursday morning, aligned to a ten-minute boundary.
START_TIME = datetime(2026, 3, 12, 10, 0, tzinfo=UTC)

FAILED_LOGIN = {"source_type": "authentication", "action": "LOGIN", "result": "FAILURE"}
SUCCESSFUL_LOGIN = {
    "source_type": "authentication",
    "action": "LOGIN",
    "result": "SUCCESS",
}
LOGOUT = {"source_type": "authentication", "action": "LOGOUT"}
DATABASE_SELECT = {
    "source_system": "db-prod",
    "source_type": "database",
    "action": "SELECT",
}


def to_utc_datetime(when: TimestampLike | float) -> datetime:
    """Convert an ISO timestamp, or an offset in seconds from `START_TIME`, to a UTC datetime."""
    return (
        START_TIME + timedelta(seconds=when)
        if isinstance(when, int | float)
        else as_utc(when)
    )


def event(when: TimestampLike | float = 0, **fields) -> dict:
    """Build an event row with defaults overridden by `fields`. A dict passed as `details` is serialized to JSON."""
    timestamp = to_utc_datetime(when)
    row = {
        "timestamp_utc": timestamp,
        "timestamp_raw": timestamp.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "timezone": "UTC",
        "source_system": "portal-web",
        "source_type": "web_app",
        "user_id": "anna",
        "user_ip": "10.0.0.1",
        "action": "VIEW",
        "resource": None,
        "result": "SUCCESS",
        "details": "{}",
        "hour_utc": timestamp.hour,
        "dow_utc": timestamp.isoweekday(),
    } | fields
    return (
        row | {"details": json.dumps(row["details"])}
        if isinstance(row["details"], dict)
        else row
    )


def events(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create an events DataFrame. Rows without an `event_id` get E000, E001 and so on."""
    return make_df(
        spark,
        [{"event_id": f"E{index:03d}"} | row for index, row in enumerate(rows)],
        schemas.EVENTS,
    )


def record(event_id: str = "E1", without: Iterable[str] = (), **fields) -> str:
    """Build the JSON body of a valid raw record, overriding `fields` and omitting the keys in `without`."""
    body = {name: event().get(name) for name in schemas.RECORD_FIELDS}
    body |= {
        "event_id": event_id,
        "timestamp_utc": "2026-03-12T10:00:00Z",
        "details": {},
    } | fields
    return json.dumps(
        {name: value for name, value in body.items() if name not in without}
    )


def make_raw_records_df(
    spark: SparkSession,
    bodies: Iterable[str | None],
    first_record_no: int = 1,
    delivery_id: int = 1,
) -> DataFrame:
    """Create a raw records DataFrame, numbering `bodies` in arrival order."""
    rows = [
        {"record_no": record_no, "delivery_id": delivery_id, "body": body}
        for record_no, body in enumerate(bodies, first_record_no)
    ]
    return make_df(spark, rows, schemas.RAW_RECORDS)


def entry(line: str, when: TimestampLike | float = 0, **labels) -> dict:
    """Build a log entry row for the audit job, with default labels overridden by `labels`."""
    default_labels = {
        "job": "audit",
        "source_system": "dc-01",
        "source_type": "authentication",
    }
    return (
        default_labels
        | {"ts_ns": to_epoch_nanos(to_utc_datetime(when)), "line": line}
        | labels
    )


def make_log_entries_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a log entries DataFrame."""
    return make_df(spark, rows, schemas.LOG_ENTRIES)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    dict_rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(dict_rows, schema), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as tuples sorted ascending, nulls first. Timestamps are timezone-aware."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_values(df: DataFrame, column: str = "event_id") -> list:
    """Collect the values of one column in ascending order."""
    return [value for (value,) in collect_sorted_rows(df, column)]
