"""Daily per-account activity features used by the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions import predicates
from auditlens.functions.arithmetic import power_of_two
from auditlens.functions.clock import utc_date
from auditlens.operators.details import flatten_details


def with_size_columns(events: DataFrame) -> DataFrame:
    """Extract `rows_exported`, `rows_affected` and `ticket_id` from `details` for use by the models."""
    return flatten_details(
        events, integers=["rows_exported", "rows_affected"], texts=["ticket_id"]
    )


def event_type_conditions() -> dict[str, Column]:
    """Return a condition for each event type the models use, to be applied to the output of `with_size_columns`."""
    return {
        "off_hours": predicates.is_off_hours(),
        "weekend": predicates.is_weekend(),
        "failures": predicates.is_failure(),
        "failed_logins": predicates.is_failed_login(),
        "good_logins": predicates.is_successful_auth_login(),
        "logouts": predicates.is_logout(),
        "browsing": predicates.is_browsing(),
        "web": predicates.is_web(),
        "database": predicates.is_database(),
        "database_writes": predicates.is_database_write(),
        "upkeep": F.col("action").isin("HEALTH_CHECK", "BACKUP"),
        "deletes": predicates.is_delete(),
        "audit_log_deletes": predicates.is_audit_log_delete(),
        "exports": F.col("rows_exported").isNotNull(),
        "admin_pages": predicates.is_admin_resource(),
        "unticketed_admin": predicates.is_admin_resource()
        & predicates.is_blank(F.col("ticket_id")),
        "external": predicates.is_external(),
    }


def aggregate_user_days(events: DataFrame) -> DataFrame:
    """Return one row per account and UTC day with total `events`, counts by type, and hour, IP and size statistics.

    Partial aggregation reduces events to one row per IP address before the shuffle, so a busy day causes no skew.
    """
    hour_bit = power_of_two(F.col("hour_utc"))
    return (
        with_size_columns(events)
        .groupBy("user_id", utc_date().alias("day"))
        .agg(
            F.count("*").alias("events"),
            *(
                F.count_if(condition).alias(event_type)
                for event_type, condition in event_type_conditions().items()
            ),
            F.min("hour_utc").alias("first_hour"),
            F.max("hour_utc").alias("last_hour"),
            F.bit_count(F.bit_or(hour_bit)).alias("active_hours"),
            F.count_distinct("user_ip").alias("addresses"),
            F.greatest(F.max("rows_exported"), F.lit(0)).alias("largest_export"),
            F.greatest(F.max("rows_affected"), F.lit(0)).alias("largest_operation"),
        )
    )
