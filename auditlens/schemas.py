"""Schemas of the tables that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Fields of a raw audit record, as delivered by a source system.
RECORD_FIELDS = (
    "event_id",
    "timestamp_raw",
    "timestamp_utc",
    "timezone",
    "source_system",
    "source_type",
    "user_id",
    "user_ip",
    "action",
    "resource",
    "result",
    "details",
)
OPTIONAL_FIELDS = ("user_ip", "resource", "details")
SOURCE_TIME_FIELDS = ("timestamp_raw", "timezone")
REQUIRED_FIELDS = tuple(name for name in RECORD_FIELDS if name not in OPTIONAL_FIELDS)

# Partition column of the event table: the UTC date of timestamp_utc.
EVENT_DATE = "event_date"

# Labels that together identify a log stream.
STREAM_LABELS = ("job", "source_system", "source_type")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EVENTS = _build_schema(
    event_id=StringType(),
    timestamp_utc=TimestampType(),
    timestamp_raw=StringType(),
    timezone=StringType(),
    source_system=StringType(),
    source_type=StringType(),
    user_id=StringType(),
    user_ip=StringType(),
    action=StringType(),
    resource=StringType(),
    result=StringType(),
    details=StringType(),
    hour_utc=IntegerType(),
    dow_utc=IntegerType(),
)

RAW_RECORDS = _build_schema(
    record_no=LongType(), delivery_id=LongType(), body=StringType()
)

LOG_ENTRIES = _build_schema(
    job=StringType(),
    source_system=StringType(),
    source_type=StringType(),
    ts_ns=LongType(),
    line=StringType(),
)

ACCOUNTS = _build_schema(
    user_id=StringType(),
    category=StringType(),
    department=StringType(),
    role=StringType(),
    terminated_on=DateType(),
)

IP_RANGES = _build_schema(
    range_id=LongType(), cidr=StringType(), category=StringType(), city=StringType()
)

IP_WATCHLIST = _build_schema(ip=StringType(), reason=StringType())

CASE_NOTES = _build_schema(
    note_id=LongType(),
    description=StringType(),
    event_ids=ArrayType(StringType()),
    found_by=StringType(),
    risk=StringType(),
    verdict=StringType(),
)
