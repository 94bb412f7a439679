"""Summary statistics for the dataset and profiling of the `details` column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions.predicates import is_failure, is_service_account
from auditlens.operators import details, overview
from auditlens.queries import sql_terms as sql
from auditlens.queries.settings import SUSPECT_IP
from auditlens.sources import tables
from auditlens.vocabulary import MEASURES

_FAILURES = sql.count_if("result = 'FAILURE'")
_FAILURE_FIGURES = f"{_FAILURES} AS failures, {sql.rounded_ratio(f'100 * {_FAILURES}', 'count(*)')} AS failure_pct"
_SPAN_FIGURES = """min(timestamp_utc) AS first_event, max(timestamp_utc) AS last_event,
       (epoch_us(max(timestamp_utc)) - epoch_us(min(timestamp_utc))) // 1000000 AS span_s"""


def dataset_overview(
    spark: SparkSession, data_dir: str, address: str = SUSPECT_IP
) -> DataFrame:
    """Summarise event count, time span, users, failure rate, service account events and failures from `address`."""
    conditions = {
        "service_events": is_service_account(),
        "address_failures": is_failure() & (F.col("user_ip") == address),
    }
    return overview.dataset_overview(tables.audit_events(spark, data_dir), conditions)


DATASET_OVERVIEW_SQL = f"""
SELECT count(*) AS events, {_SPAN_FIGURES},
       count(DISTINCT user_id) AS distinct_users, {_FAILURE_FIGURES},
       {sql.count_if(sql.SERVICE)} AS service_events,
       {sql.count_if(f"result = 'FAILURE' AND user_ip = '{SUSPECT_IP}'")} AS address_failures
FROM audit_events
"""


def events_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per source system."""
    return overview.events_by_system(tables.audit_events(spark, data_dir))


EVENTS_BY_SYSTEM_SQL = (
    "SELECT source_system, count(*) AS events FROM audit_events GROUP BY ALL"
)


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last event timestamps and the seconds between them."""
    return overview.time_span(tables.audit_events(spark, data_dir))


TIME_SPAN_SQL = f"SELECT {_SPAN_FIGURES} FROM audit_events"


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct user IDs."""
    return overview.distinct_users(tables.audit_events(spark, data_dir))


DISTINCT_USERS_SQL = (
    "SELECT count(DISTINCT user_id) AS distinct_users FROM audit_events"
)


def failure_rate_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and failure rate per source system."""
    return overview.failure_rate_by_system(tables.audit_events(spark, data_dir))


FAILURE_RATE_BY_SYSTEM_SQL = f"""
SELECT source_system, count(*) AS total, {_FAILURE_FIGURES} FROM audit_events GROUP BY ALL
"""


def flatten_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the row counts and duration from each event's `details` into typed columns."""
    flattened_df = details.flatten_details(tables.audit_events(spark, data_dir))
    return flattened_df.select(
        "event_id", "timestamp_utc", "user_id", "source_system", "action", *MEASURES
    )


FLATTEN_DETAILS_SQL = f"""
SELECT event_id, timestamp_utc, user_id, source_system, action, {sql.ROWS_EXPORTED} AS rows_exported,
       {sql.ROWS_AFFECTED} AS rows_affected, {sql.detail_integer("duration_ms")} AS duration_ms
FROM audit_events
"""


def details_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys in `details` and their JSON value types per source type."""
    return details.details_key_inventory(tables.audit_events(spark, data_dir))


DETAILS_KEY_INVENTORY_SQL = f"""
SELECT source_type, member.key AS detail_key, count(*) AS events,
       {sql.count_if("member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')")} AS number_values,
       {sql.count_if("member.type = 'VARCHAR'")} AS string_values,
       {sql.count_if("member.type = 'NULL'")} AS null_values,
       {sql.count_if("member.type IN ('OBJECT', 'ARRAY', 'BOOLEAN')")} AS other_values
FROM audit_events, LATERAL json_each(details) AS member
WHERE json_type(details) = 'OBJECT'
GROUP BY ALL
"""
