"""DuckDB SQL fragments shared by the SQL versions of the queries."""

from auditlens.queries.settings import PERIOD_END, PERIOD_START

DAY = "CAST(timezone('UTC', timestamp_utc) AS DATE)"
IN_PERIOD = (
    f"timezone('UTC', timestamp_utc) BETWEEN '{PERIOD_START}' AND '{PERIOD_END}'"
)
FAILED_LOGIN = "(action = 'LOGIN' AND result = 'FAILURE')"
SUCCESSFUL_LOGIN = (
    "(source_type = 'authentication' AND action = 'LOGIN' AND result = 'SUCCESS')"
)
OFF_HOURS = "(hour_utc NOT BETWEEN 6 AND 18)"
SERVICE = "starts_with(user_id, 'svc_')"
FORMER_EMPLOYEE = "(ends_with(user_id, '_old') OR ends_with(user_id, '_ex'))"
INTERNAL = r"regexp_full_match(user_ip, '(10\.\d+|192\.168)\.\d+\.\d+')"
EXTERNAL = f"(NOT {INTERNAL})"
AUDIT_LOG_DELETE = "(action = 'DELETE' AND resource = 'audit_log')"
TIME_OF_DAY = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
FIRST_LAST_SEEN = "min(timestamp_utc) AS first_seen, max(timestamp_utc) AS last_seen"


def has_detail(key: str) -> str:
    """Return a predicate that checks whether `details` contains the top-level `key`."""
    return f"coalesce(list_contains(json_keys(details), '{key}'), false)"


def detail_integer(key: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that reads a quoted or unquoted integer from `details`; null if invalid or too large for `sql_type`."""
    return rf"TRY_CAST(regexp_extract(json_extract_string(details, '$.{key}'), '^-?\d+$') AS {sql_type})"


EXPORT = has_detail("rows_exported")
ROWS_EXPORTED = detail_integer("rows_exported")
ROWS_AFFECTED = detail_integer("rows_affected")
LARGE_EXPORT = f"{detail_integer('rows_exported', 'DOUBLE')} > 1000"


def json_object_or_null(column: str) -> str:
    """Return SQL that evaluates to `column` if it is a valid JSON object, otherwise null."""
    return f"(CASE WHEN json_valid({column}) THEN CASE WHEN json_type({column}) = 'OBJECT' THEN {column} END END)"


def line_field(path: str) -> str:
    """Return SQL that extracts the JSON field at `path` from a log entry's `line` as a string."""
    return f"json_extract_string({json_object_or_null('line')}, '$.{path}')"


def ipv4_to_int(ip_expr: str) -> str:
    """Return SQL that converts a dotted IPv4 address to an integer, or null if it is invalid."""
    octet_pattern = r"(25[0-5]|2[0-4]\d|[01]?\d?\d)"
    int_expr = " + ".join(
        f"split_part({ip_expr}, '.', {index})::BIGINT * {256 ** (4 - index)}"
        for index in (1, 2, 3, 4)
    )
    return rf"(CASE WHEN regexp_full_match({ip_expr}, '{octet_pattern}(\.{octet_pattern}){{3}}') THEN {int_expr} END)"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for the exact ratio of two counts, rounded half up to two decimal places."""
    return f"CAST((1000 * ({numerator}) // nullif({denominator}, 0) + 5) // 10 AS DOUBLE) / 100"


def count_if(condition: str) -> str:
    """Return an aggregate that counts the rows matching `condition`."""
    return f"count(CASE WHEN {condition} THEN 1 END)"


def within_seconds(
    earlier_alias: str, later_alias: str, seconds: int, time_col: str = "timestamp_utc"
) -> str:
    """Return a predicate that checks whether the later row is 0 to `seconds` seconds (inclusive) after the earlier row."""
    return f"epoch_us({later_alias}.{time_col}) - epoch_us({earlier_alias}.{time_col}) BETWEEN 0 AND {seconds * 1_000_000}"


def iso_timestamp(timestamp_expr: str) -> str:
    """Return SQL that formats a timestamp as an ISO 8601 UTC string ending in Z."""
    return (
        f"replace(CAST(timezone('UTC', {timestamp_expr}) AS VARCHAR), ' ', 'T') || 'Z'"
    )


def period_start(seconds: int) -> str:
    """Return SQL for the start of the event's UTC time bucket, given the bucket size in seconds."""
    return f"to_timestamp(floor(epoch(timestamp_utc) / {seconds}) * {seconds})"
