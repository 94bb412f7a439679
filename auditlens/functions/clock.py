"""Source timestamp parsing and UTC date/time arithmetic."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from auditlens.functions.arithmetic import floor_divide
from auditlens.vocabulary import LOCAL_ZONE

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
NANOS_PER_SECOND = 1_000_000_000
NANOS_DECIMAL_TYPE = DecimalType(22, 0)

TimestampLike = datetime | str

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SMALLEST_LONG = -(2**63)
_LARGEST_LONG = 2**63 - 1

_TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ISO_SECONDS = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_TIME_OF_DAY}"
_UTC_OFFSET = "[+-][0-9]{2}:[0-5][0-9]"
_LOCAL_TIMESTAMP_PATTERN = (
    rf"\A([0-9]{{2}})\.([0-9]{{2}})\.([0-9]{{4}}) ({_TIME_OF_DAY})\z"
)


def as_utc(timestamp: TimestampLike) -> datetime:
    """Convert a datetime or ISO 8601 string to an aware UTC datetime. Naive values are treated as UTC."""
    parsed = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def to_epoch_micros(timestamp: TimestampLike) -> int:
    """Convert a datetime or ISO 8601 string to epoch microseconds."""
    return (as_utc(timestamp) - _EPOCH) // timedelta(microseconds=1)


def to_epoch_nanos(timestamp: TimestampLike) -> int:
    """Convert a datetime or ISO 8601 string to epoch nanoseconds, clamped to 64 bits like `epoch_nanos`."""
    return max(_SMALLEST_LONG, min(_LARGEST_LONG, to_epoch_micros(timestamp) * 1000))


def timestamp_literal(timestamp: TimestampLike) -> Column:
    """Convert a datetime or ISO 8601 string to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_epoch_micros(timestamp)))


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC time bucket, such as an hour or five minutes."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def utc_date(timestamp: Column | str = "timestamp_utc") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        time_bucket_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_date_from_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a UTC date."""
    return F.date_from_unix_date(
        floor_divide(nanos, SECONDS_PER_DAY * NANOS_PER_SECOND).cast("int")
    )


def utc_hour(timestamp: Column | str = "timestamp_utc") -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_bucket_index(timestamp, SECONDS_PER_HOUR), 24).cast("int")


def utc_weekday(timestamp: Column | str = "timestamp_utc") -> Column:
    """Return the UTC weekday of a timestamp, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(timestamp)) + 1


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, rounded down."""
    return floor_divide(micros_between(start, end), MICROS_PER_SECOND)


def epoch_nanos(timestamp: Column | str, extra_nanos: Column | int = 0) -> Column:
    """Convert a timestamp column to epoch nanoseconds.

    A 64-bit integer covers the years 1677 to 2262. Out-of-range values are clamped so that one bad
    timestamp neither fails the load nor drops its entry. `overflow_nanos` returns the clamped-off amount.
    """
    in_range_nanos = F.try_add(
        F.try_multiply(F.unix_micros(timestamp), F.lit(1000)), F.lit(extra_nanos)
    )
    return F.coalesce(
        in_range_nanos,
        F.when(
            F.isnotnull(timestamp),
            _clamp_to_long(_epoch_nanos_decimal(timestamp, extra_nanos)),
        ),
    )


def overflow_nanos(timestamp: Column | str, extra_nanos: Column | int = 0) -> Column:
    """Return the exact epoch nanoseconds minus `epoch_nanos`, which is 0 whenever the value fits in 64 bits."""
    exact_nanos = _epoch_nanos_decimal(timestamp, extra_nanos)
    may_overflow = F.abs(F.unix_micros(timestamp)) >= _LARGEST_LONG // 1000
    return (
        F.when(may_overflow, exact_nanos - _clamp_to_long(exact_nanos))
        .otherwise(0)
        .cast(NANOS_DECIMAL_TYPE)
    )


def _clamp_to_long(value: Column) -> Column:
    return F.greatest(F.least(value, F.lit(_LARGEST_LONG)), F.lit(_SMALLEST_LONG)).cast(
        "long"
    )


def _epoch_nanos_decimal(timestamp: Column | str, extra_nanos: Column | int) -> Column:
    return F.unix_micros(timestamp).cast(NANOS_DECIMAL_TYPE) * 1000 + extra_nanos


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with a Z suffix, including fractional seconds only if nonzero."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    return F.concat(F.translate(utc_ntz.cast("string"), " ", "T"), F.lit("Z"))


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 string with seconds, an optional fraction, and Z or an offset. Return null otherwise."""
    return F.when(
        text.rlike(rf"\A{_ISO_SECONDS}(?:\.[0-9]+)?(?:Z|{_UTC_OFFSET})\z"),
        text.try_cast("timestamp"),
    )


def extract_submicro_nanos(text: Column) -> Column:
    """Extract fractional digits 7 to 9 of an ISO 8601 string, which exceed Spark's timestamp precision."""
    return F.rpad(F.regexp_extract(text, r"\.[0-9]{6}([0-9]{1,3})", 1), 3, "0").cast(
        "long"
    )


def parse_local_as_utc(text: Column) -> Column:
    """Parse a `dd.MM.yyyy HH:mm:ss` string as if it were UTC. Return null for other formats or invalid dates."""
    return F.when(
        text.rlike(_LOCAL_TIMESTAMP_PATTERN),
        F.regexp_replace(text, _LOCAL_TIMESTAMP_PATTERN, "$3-$2-$1T$4Z").try_cast(
            "timestamp"
        ),
    )


def parse_local_timestamp(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """Parse a `dd.MM.yyyy HH:mm:ss` string in `zone`. Return null for other formats or invalid dates.

    Times in a DST gap or overlap use the offset in effect before the transition.
    """
    return F.to_utc_timestamp(parse_local_as_utc(text), zone)


def source_format(text: Column) -> Column:
    """Detect the format of a source timestamp string: 'utc', 'offset', 'local', or null if none matches."""
    return (
        F.when(text.rlike(rf"\A{_ISO_SECONDS}Z\z"), "utc")
        .when(text.rlike(rf"\A{_ISO_SECONDS}{_UTC_OFFSET}\z"), "offset")
        .when(text.rlike(_LOCAL_TIMESTAMP_PATTERN), "local")
    )


def parse_source_time(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """Parse a source timestamp in any of the three supported formats. Return null if parsing fails."""
    has_zone = text.rlike(rf"\A{_ISO_SECONDS}(?:Z|{_UTC_OFFSET})\z")
    return F.when(has_zone, text.try_cast("timestamp")).otherwise(
        parse_local_timestamp(text, zone)
    )
