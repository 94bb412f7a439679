"""Load raw records from a data directory into stores under `output`. The data directory is never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.operators import records
from auditlens.operators.logs import log_extract_json, records_to_log_entries
from auditlens.operators.records import check_records, rejected_records
from auditlens.plans import load
from auditlens.queries import sql_terms as sql
from auditlens.scaling.ordered import with_row_number
from auditlens.schemas import (
    EVENTS,
    LOG_ENTRIES,
    RECORD_FIELDS,
    REQUIRED_FIELDS,
    STREAM_LABELS,
)
from auditlens.session import cached, new_workspace_path
from auditlens.sources import tables
from auditlens.sources.folders import COMMIT_COLUMN

_TEXT_FIELDS = [
    name for name in RECORD_FIELDS if name not in ("timestamp_utc", "details")
]
_MISSING = (
    f"if(json_extract_string(object, '$.{name}') IS NULL, 'missing:{name}', NULL)"
    for name in REQUIRED_FIELDS
)

# All raw records with their parsed fields and any rejection reasons.
CHECKED_RECORDS_SQL = rf"""
WITH parsed AS MATERIALIZED (
    SELECT *, {sql.json_object_or_null("body")} AS object FROM raw_records
), field AS MATERIALIZED (
    SELECT *, {", ".join(f"json_extract_string(object, '$.{name}') AS {name}" for name in _TEXT_FIELDS)},
           json_extract_string(object, '$.timestamp_utc') AS stated_time,
           coalesce(CAST(json_extract(object, '$.details') AS VARCHAR), '{{}}') AS details
    FROM parsed
), typed AS (
    SELECT *,
           if(regexp_full_match(stated_time, '\d\d\d\d-\d\d-\d\dT{sql.TIME_OF_DAY}(\.\d+)?(Z|[+-]\d\d:\d\d)'),
              TRY_CAST(stated_time AS TIMESTAMPTZ), NULL) AS timestamp_utc,
           regexp_extract(user_ip, '[^:]*$') AS ip_tail,
           if({sql.ipv4_to_int("ip_tail")} IS NULL, user_ip, regexp_replace(user_ip, '[^:]*$', '0:0')) AS hex_ip,
           len(regexp_extract_all(hex_ip, '[^:]+')) AS hex_groups,
           regexp_replace(hex_ip, '[0-9A-Fa-f]{{1,4}}', '0', 'g') AS ip_shape
    FROM field
)
SELECT *, if(object IS NULL, ['malformed'], list_sort(list_distinct([
    {", ".join(_MISSING)},
    if(stated_time IS NOT NULL AND timestamp_utc IS NULL, 'bad_timestamp', NULL),
    if(user_ip IS NULL OR {sql.ipv4_to_int("user_ip")} IS NOT NULL OR ip_shape = '0:0:0:0:0:0:0:0'
       OR (regexp_full_match(ip_shape, '(0(:0)*)?::(0(:0)*)?') AND hex_groups < 8), NULL, 'bad_ip')
]))) AS reasons
FROM typed
"""


def first_valid_events_sql(checked_records_sql: str, extra_columns: str = "") -> str:
    """Build SQL that selects the first valid record per event ID from `checked_records_sql` as event table rows."""
    return f"""
SELECT {", ".join(name for name in EVENTS.names if name in RECORD_FIELDS)},
       CAST(hour(timezone('UTC', timestamp_utc)) AS INTEGER) AS hour_utc,
       CAST(isodow({sql.DAY}) AS INTEGER) AS dow_utc {extra_columns}
FROM ({checked_records_sql})
WHERE len(reasons) = 0
QUALIFY record_no = min(record_no) OVER (PARTITION BY event_id)
"""


LOADED_EVENTS_SQL = first_valid_events_sql(CHECKED_RECORDS_SQL)


def _compact_json_sql(json_text: str) -> str:
    return rf"""array_to_string(regexp_extract_all({json_text}, '"(?:[^"\\]|\\.)*"|[^\s"]+'), '')"""


def _resolve_stores(spark: SparkSession, output: str | None) -> load.Stores:
    return load.Stores.under(spark, output or new_workspace_path(spark, "stores"))


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine records that violate the event table's constraints, and return them with all rejection reasons."""
    quarantine = _resolve_stores(spark, output).quarantine
    quarantine.add(rejected_records(check_records(tables.raw_records(spark, data_dir))))
    return (
        quarantine.read()
        .drop("position")
        .withColumn("delivery_id", F.col("delivery_id").try_cast("long"))
    )


QUARANTINE_BAD_RECORDS_SQL = f"""
SELECT record_no, delivery_id, reasons, body FROM ({CHECKED_RECORDS_SQL}) WHERE len(reasons) > 0
"""


def merge_new_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed an event table with the existing events, merge in the raw records, and return it with an `is_new` flag."""
    stores = _resolve_stores(spark, output)
    seed_commit = stores.events.insert_absent(tables.audit_events(spark, data_dir))
    load.merge_records(tables.raw_records(spark, data_dir), stores)
    return stores.events.read().select(
        *EVENTS.names, (F.col(COMMIT_COLUMN) > seed_commit).alias("is_new")
    )


MERGE_NEW_EVENTS_SQL = f"""
SELECT *, false AS is_new FROM audit_events
UNION ALL
SELECT *, true FROM ({LOADED_EVENTS_SQL}) ANTI JOIN audit_events USING (event_id)
"""


def resent_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records that reuse an event ID with different content, and what differs. A load would ignore them."""
    checked_records = check_records(tables.raw_records(spark, data_dir))
    return records.resent_record_conflicts(
        checked_records, tables.audit_events(spark, data_dir)
    )


def publish_log_streams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append valid records to the log store, and return the written entries numbered within each stream."""
    log_store = _resolve_stores(spark, output).logs
    with cached(
        records_to_log_entries(check_records(tables.raw_records(spark, data_dir)))
    ) as entries:
        written_entries = log_store.read(log_store.append(entries))
    numbered_entries = with_row_number(
        written_entries, ["ts_ns", "excess_ns", "record_no"], keys=STREAM_LABELS
    )
    return numbered_entries.select("record_no", *LOG_ENTRIES.names, "position")


PUBLISH_LOG_STREAMS_SQL = rf"""
SELECT record_no, 'audit' AS job, source_system, source_type,
       epoch_us(timestamp_utc) * 1000
           + CAST((regexp_extract(stated_time, '\.(\d+)', 1) || '000000000')[7:9] AS BIGINT) AS ts_ns,
       {_compact_json_sql("body")} AS line,
       row_number() OVER (PARTITION BY source_system, source_type ORDER BY ts_ns, record_no) AS position
FROM ({CHECKED_RECORDS_SQL})
WHERE len(reasons) = 0
"""


def backfill_log_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed the log store with the existing entries if empty, backfill missing events, and return the new entries."""
    log_store = _resolve_stores(spark, output).logs
    if log_store.next_commit() == 0:
        log_store.append(tables.log_entries(spark, data_dir), commit=0)
    backfilled_entries = load.backfill_log_store(
        tables.audit_events(spark, data_dir), log_store
    )
    return log_extract_json(backfilled_entries, ["event_id"]).select(
        "event_id", *LOG_ENTRIES.names
    )


BACKFILL_LOG_STORE_SQL = rf"""
SELECT event_id, 'audit' AS job, source_system, source_type, epoch_us(timestamp_utc) * 1000 AS ts_ns,
       CAST(to_json(struct_pack(
           event_id, timestamp_raw,
           timestamp_utc := {sql.iso_timestamp("timestamp_utc")},
           timezone, source_system, source_type, user_id, user_ip, action, resource, result, details := json(details)
       )) AS VARCHAR) AS line
FROM audit_events
ANTI JOIN (SELECT {sql.line_field("event_id")} AS event_id FROM log_entries WHERE job = 'audit') USING (event_id)
"""
