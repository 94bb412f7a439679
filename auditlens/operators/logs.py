"""Build, search and aggregate log stream entries.

The operators compose like the stages of a log query: select streams, filter lines, extract fields,
filter on fields, count. All except the counts and the tail also support streaming DataFrames.
If the input has the log store's partition columns, stream and time filters use partition pruning.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import ge, le

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import clock, json_text
from auditlens.functions.arithmetic import ceil_divide, floor_divide
from auditlens.functions.log_folders import (
    DATE_PARTITION_COLUMN,
    HASHED_PREFIX,
    LABEL_PARTITION_COLUMNS,
    encode_partition_value,
)
from auditlens.operators.records import is_valid
from auditlens.schemas import RECORD_FIELDS
from auditlens.sources.folders import COMMIT_COLUMN
from auditlens.vocabulary import AUDIT_JOB, AUTHENTICATION_SYSTEMS


def records_to_log_entries(
    validated_records: DataFrame, job: str = AUDIT_JOB
) -> DataFrame:
    """Convert each valid record to a log entry, keeping duplicates. The line is the full record as minified JSON."""
    return validated_records.filter(is_valid()).select(
        "record_no",
        F.lit(job).alias("job"),
        "source_system",
        "source_type",
        "ts_ns",
        "excess_ns",
        json_text.minify_json(F.col("body")).alias("line"),
    )


def events_to_log_entries(events: DataFrame, job: str = AUDIT_JOB) -> DataFrame:
    """Convert each stored event to a log entry. The line is a JSON record that round-trips to the same event."""
    scalar_cols = [
        (
            clock.format_iso_timestamp(name).alias(name)
            if name == "timestamp_utc"
            else F.col(name)
        )
        for name in RECORD_FIELDS
        if name != "details"
    ]
    # Concatenate the details as text; parsing and reserializing them would change their number formatting.
    json_prefix = json_text.strip_closing_bracket(
        F.to_json(F.struct(*scalar_cols), {"ignoreNullFields": "false"})
    )
    details = F.coalesce(json_text.minify_json(F.col("details")), F.lit("null"))
    return events.select(
        F.lit(job).alias("job"),
        "source_system",
        "source_type",
        clock.epoch_nanos("timestamp_utc").alias("ts_ns"),
        clock.overflow_nanos("timestamp_utc").alias("excess_ns"),
        F.concat(json_prefix, F.lit(',"details":'), details, F.lit("}")).alias("line"),
    )


def log_select(logs: DataFrame, **labels: str | Sequence[str]) -> DataFrame:
    """Select streams where each label equals the given value, or any value in the given sequence."""
    for label, allowed_values in labels.items():
        values = [
            F.lit(value)
            for value in (
                [allowed_values] if isinstance(allowed_values, str) else allowed_values
            )
        ]
        logs = logs.filter(F.col(label).isin(values))
        if (partition_col := LABEL_PARTITION_COLUMNS.get(label)) in logs.columns:
            logs = logs.filter(
                F.col(partition_col).isin(
                    [encode_partition_value(value) for value in values]
                )
            )
    return logs


def log_select_regex(logs: DataFrame, label: str, pattern: str) -> DataFrame:
    """Select streams whose label fully matches a regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    if (partition_col := LABEL_PARTITION_COLUMNS.get(label)) in logs.columns:
        logs = logs.filter(
            F.col(partition_col).rlike(anchored_pattern)
            | F.col(partition_col).startswith(HASHED_PREFIX)
        )
    return logs.filter(F.col(label).rlike(anchored_pattern))


def log_between(
    logs: DataFrame,
    start: clock.TimestampLike | None = None,
    end: clock.TimestampLike | None = None,
) -> DataFrame:
    """Filter to entries between `start` and `end`, inclusive. None leaves that side unbounded."""
    if start is not None:
        logs = _filter_by_time_bound(logs, ge, clock.to_epoch_nanos(start))
    if end is not None:
        logs = _filter_by_time_bound(logs, le, clock.to_epoch_nanos(end))
    return logs


def _filter_by_time_bound(
    logs: DataFrame, compare: Callable[[Column, Column], Column], nanos: int | None
) -> DataFrame:
    bound = F.lit(nanos).cast("long")
    if DATE_PARTITION_COLUMN in logs.columns:
        logs = logs.filter(
            compare(F.col(DATE_PARTITION_COLUMN), clock.utc_date_from_nanos(bound))
        )
    return logs.filter(compare(F.col("ts_ns"), bound))


def drop_partition_columns(logs: DataFrame) -> DataFrame:
    """Drop the log store's commit, date and label partition columns from a search result."""
    return logs.drop(
        COMMIT_COLUMN, DATE_PARTITION_COLUMN, *LABEL_PARTITION_COLUMNS.values()
    )


def log_line_contains(logs: DataFrame, text: str) -> DataFrame:
    """Filter to entries whose raw line contains `text`. JSON keys also match, and escapes are not decoded."""
    return logs.filter(F.col("line").contains(text))


def log_extract_json(
    logs: DataFrame, fields: Sequence[str] = (), numbers: Sequence[str] = ()
) -> DataFrame:
    """Extract each line's top-level `fields` as strings, and the `numbers` directly under `details` as doubles.

    If a line is not a well-formed JSON object, `parse_error` is true and all extracted fields are null.
    """
    fields_to_parse = list(dict.fromkeys([*fields, "details"] if numbers else fields))
    record = F.col("_record")
    parsed = json_text.with_json_object(
        logs, "line", fields_to_parse, "_record"
    ).withColumns(
        {"parse_error": record.isNull()} | {name: record[name] for name in fields}
    )
    return parsed.withColumns(
        {name: _detail_number(record["details"], name) for name in numbers}
    ).drop("_record")


def _detail_number(details: Column, key: str) -> Column:
    details_json = json_text.get_field_as_json(F.col("line"), "details", details)
    return F.when(
        json_text.may_contain_string(details, key),
        json_text.get_field_as_double(details_json, key),
    )


def log_fields_equal(
    logs: DataFrame, keep: Sequence[str] = (), **values: str
) -> DataFrame:
    """Filter to entries whose top-level fields equal the given values, adding the `keep` fields as columns.

    Lines are prefiltered so that only those that may contain the values are parsed.
    """
    candidates = logs
    for value in values.values():
        candidates = candidates.filter(
            json_text.may_contain_string(F.col("line"), value)
        )
    matches = json_text.with_json_object(
        candidates, "line", list(dict.fromkeys([*values, *keep])), "_record"
    )
    for name, value in values.items():
        matches = matches.filter(F.col("_record")[name] == value)
    return matches.select(
        *logs.columns, *(F.col("_record")[name].alias(name) for name in keep)
    )


def log_field_above(logs: DataFrame, field: str, threshold: float) -> DataFrame:
    """Filter to entries whose numeric `field`, directly under `details`, exceeds `threshold`."""
    candidates = logs.filter(json_text.may_contain_string(F.col("line"), field))
    return (
        log_extract_json(candidates, numbers=[field])
        .filter(F.col(field) > threshold)
        .drop("parse_error")
    )


def log_failures(logs: DataFrame, job: str = AUDIT_JOB) -> DataFrame:
    """Return the job's failed events across all source systems."""
    return log_fields_equal(
        log_select(logs, job=job),
        keep=["event_id", "user_id", "action"],
        result="FAILURE",
    )


def log_failed_logins(logs: DataFrame) -> DataFrame:
    """Return failed logins from the authentication streams."""
    auth_logs = log_select(logs, source_type="authentication")
    return log_fields_equal(
        auth_logs, keep=["user_id", "user_ip"], action="LOGIN", result="FAILURE"
    )


def log_user_events(logs: DataFrame, user_id: str, job: str = AUDIT_JOB) -> DataFrame:
    """Return a user's entries across all of the job's streams."""
    return log_fields_equal(log_select(logs, job=job), user_id=user_id)


def log_count_over_time(
    logs: DataFrame, span_s: int, by: Sequence[str] = (), step_s: int | None = None
) -> DataFrame:
    """Count entries in `span_s`-second windows that slide every `step_s` seconds. `window_end` is inclusive.

    Entries that fall in the same set of windows are pre-aggregated, so overlapping windows
    explode the partial counts rather than the individual entries.
    """
    step_s = step_s or span_s
    epoch_seconds = ceil_divide(F.col("ts_ns"), clock.NANOS_PER_SECOND)
    first_window = ceil_divide(epoch_seconds, step_s).alias("first_window")
    last_window = floor_divide(epoch_seconds + (span_s - 1), step_s).alias(
        "last_window"
    )
    return (
        logs.groupBy(first_window, last_window, *by)
        .count()
        .filter(F.col("first_window") <= F.col("last_window"))
        .withColumn("window", F.explode(F.sequence("first_window", "last_window")))
        .groupBy(F.timestamp_seconds(F.col("window") * step_s).alias("window_end"), *by)
        .agg(F.sum("count").alias("entries"))
    )


@dataclass(frozen=True)
class LogSearch:
    """Log filters combined with AND. Except for `texts`, the filter sequences contain (name, value) pairs."""

    labels: Sequence[tuple[str, str]] = ()
    label_patterns: Sequence[tuple[str, str]] = ()
    texts: Sequence[str] = ()
    fields: Sequence[tuple[str, str]] = ()
    details_above: Sequence[tuple[str, float]] = ()
    start: clock.TimestampLike | None = None
    end: clock.TimestampLike | None = None

    def __call__(self, logs: DataFrame) -> DataFrame:
        """Return the entries that match all filters, preserving the input columns."""
        filtered = log_between(logs, self.start, self.end)
        for label, value in self.labels:
            filtered = log_select(filtered, **{label: value})
        for label, pattern in self.label_patterns:
            filtered = log_select_regex(filtered, label, pattern)
        for text in self.texts:
            filtered = log_line_contains(filtered, text)
        if self.fields:
            filtered = log_fields_equal(filtered, **dict(self.fields))
        for key, threshold in self.details_above:
            filtered = log_field_above(filtered, key, threshold)
        return filtered.select(*logs.columns)


def log_search_series(
    logs: DataFrame,
    search: LogSearch,
    span_s: int,
    step_s: int | None = None,
    by: str | None = None,
) -> DataFrame:
    """Apply `log_count_over_time` to a search, with one `series` per value of the label or top-level field `by`.

    Missing and null values are grouped into one null series, as are all entries if `by` is None.
    """
    matches = search(logs)
    if by is None or by in LABEL_PARTITION_COLUMNS:
        series = F.col(by) if by else F.lit(None).cast("string")
    else:
        matches = json_text.with_json_object(matches, "line", [by], "_record")
        series = F.col("_record")[by]
    counts = log_count_over_time(
        matches.withColumn("series", series), span_s, ["series"], step_s
    )
    return counts.select("series", "window_end", "entries")


def log_login_outcomes(
    logs: DataFrame,
    systems: Sequence[str] = AUTHENTICATION_SYSTEMS,
    span_s: int = 5 * clock.SECONDS_PER_MINUTE,
) -> DataFrame:
    """Count lines from `systems` that contain LOGIN, by window and result. Brute-force attacks appear as spikes."""
    login_entries = log_line_contains(log_select(logs, source_system=systems), "LOGIN")
    return log_count_over_time(
        log_extract_json(login_entries, ["result"]), span_s, by=["result"]
    )


def log_tail(logs: DataFrame, n: int = 10_000) -> DataFrame:
    """Return the latest `n` entries, numbered newest first.

    A plain top-n would send `n` lines from every task to a single task. Instead, a first pass over
    only the timestamps finds a cutoff, and only lines at or after the cutoff are read.
    """
    newest_first = [
        F.desc("ts_ns"),
        "line",
        F.asc_nulls_last("source_system"),
        F.asc_nulls_last("source_type"),
    ]
    tail = (
        drop_partition_columns(_filter_by_time_bound(logs, ge, _tail_start(logs, n)))
        .orderBy(*newest_first)
        .limit(n)
    )
    return tail.select(
        F.row_number()
        .over(Window.orderBy(*newest_first))
        .cast("long")
        .alias("position"),
        "*",
    )


def _tail_start(logs: DataFrame, n: int) -> int | None:
    """Return the earliest entry timestamp in the minute that contains the `n`th newest entry."""
    minute = floor_divide(
        F.col("ts_ns"), clock.SECONDS_PER_MINUTE * clock.NANOS_PER_SECOND
    )
    minute_counts = logs.groupBy(minute).agg(
        F.min("ts_ns").alias("start"), F.count("*").alias("entries")
    )
    newer_entries = F.sum("entries").over(Window.orderBy(F.desc("start"))) - F.col(
        "entries"
    )
    latest_minutes = (
        minute_counts.orderBy(F.desc("start"))
        .limit(n)
        .withColumn("newer_entries", newer_entries)
    )
    return (
        latest_minutes.filter(F.col("newer_entries") < n).agg(F.min("start")).first()[0]
    )
