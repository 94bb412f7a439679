"""Detect anomalous use of service, former-employee, administrator and dormant accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import predicates
from auditlens.functions.arithmetic import rounded_ratio
from auditlens.functions.clock import utc_date
from auditlens.scaling.sharing import aggregate_event_counts
from auditlens.vocabulary import (
    BUSINESS_HOURS,
    FORMER_EMPLOYEE_SUFFIXES,
    SERVICE_PREFIX,
)


def classify_accounts(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's `category`, `department` and `role`. Users not in `accounts` get the category 'unknown'."""
    directory = accounts.select(
        "user_id", "category", "department", "role", F.lit(True).alias("_listed")
    )
    category = F.when(F.col("_listed"), F.col("category")).otherwise("unknown")
    return events.join(directory, "user_id", "left").select(
        *events.columns, category.alias("category"), "department", "role"
    )


def service_account_activity(
    events: DataFrame, prefix: str = SERVICE_PREFIX
) -> DataFrame:
    """Count each service account's events by source type and action."""
    service_events = events.filter(predicates.is_service_account(prefix))
    return aggregate_event_counts(
        service_events, "user_id", "source_type", "action"
    ).drop("first_event", "last_event")


def service_account_misuse(
    events: DataFrame, prefix: str = SERVICE_PREFIX
) -> DataFrame:
    """Return service-account events that suggest human use: browsing, administration or exports."""
    return events.filter(predicates.is_service_misuse(prefix)).select(
        "event_id",
        "timestamp_utc",
        "user_id",
        "user_ip",
        "source_system",
        "action",
        "resource",
    )


def service_account_hours(
    events: DataFrame,
    prefix: str = SERVICE_PREFIX,
    business_hours: tuple[int, int] = BUSINESS_HOURS,
) -> DataFrame:
    """Count each service account's events in and outside business hours. Automated activity should not follow them."""
    is_off_hours = predicates.is_off_hours(business_hours)
    return (
        aggregate_event_counts(
            events.filter(predicates.is_service_account(prefix)), "user_id", "hour_utc"
        )
        .groupBy("user_id")
        .agg(
            F.zeroifnull(F.sum(F.when(~is_off_hours, F.col("events")))).alias(
                "business_hours"
            ),
            F.zeroifnull(F.sum(F.when(is_off_hours, F.col("events")))).alias(
                "off_hours"
            ),
        )
    )


def former_employee_events(
    events: DataFrame, suffixes: Sequence[str] = FORMER_EMPLOYEE_SUFFIXES
) -> DataFrame:
    """Return all events from accounts whose name has a former-employee suffix."""
    return events.filter(predicates.is_former(suffixes)).select(
        "event_id",
        "timestamp_utc",
        "user_id",
        "user_ip",
        "source_system",
        "action",
        "result",
    )


def former_employee_summary(
    events: DataFrame, suffixes: Sequence[str] = FORMER_EMPLOYEE_SUFFIXES
) -> DataFrame:
    """Return event counts by result and the first and last event time for each former-employee account."""
    return (
        events.filter(predicates.is_former(suffixes))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(predicates.is_success()).alias("success"),
            F.count_if(predicates.is_failure()).alias("failure"),
            F.min("timestamp_utc").alias("first_event"),
            F.max("timestamp_utc").alias("last_event"),
        )
    )


def post_termination_activity(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return events on a UTC day after the account holder's termination date, regardless of account name."""
    terminated_accounts = accounts.filter(F.col("terminated_on").isNotNull()).select(
        "user_id", "terminated_on"
    )
    return (
        events.join(terminated_accounts, "user_id")
        .select(
            "event_id",
            "timestamp_utc",
            "user_id",
            "source_system",
            "action",
            "result",
            "terminated_on",
        )
        .withColumn("days_since", F.datediff(utc_date(), "terminated_on"))
        .filter(F.col("days_since") > 0)
    )


def leaver_account_status(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Report whether each former or departing employee's account was used after their termination date.

    `status` is 'still_open' if any event succeeded, 'attempted' if none did, and 'silent' if there were no
    events. For a former employee with no termination date, all events are counted.
    """
    is_leaver = F.col("terminated_on").isNotNull() | (F.col("category") == "former")
    leavers = accounts.filter(is_leaver).select("user_id", "terminated_on")
    daily_activity = events.groupBy("user_id", utc_date().alias("day")).agg(
        F.count("*").alias("events"),
        F.count_if(predicates.is_success()).alias("successes"),
        F.max("timestamp_utc").alias("last_event"),
    )
    post_termination_totals = (
        daily_activity.join(leavers, "user_id")
        .filter(
            F.col("terminated_on").isNull() | (F.col("day") > F.col("terminated_on"))
        )
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("events", "successes")),
            F.max("last_event").alias("last_event")
        )
    )
    status = (
        F.when(F.col("successes") > 0, "still_open")
        .when(F.col("events") > 0, "attempted")
        .otherwise("silent")
    )
    return (
        leavers.join(post_termination_totals, "user_id", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def privileged_without_ticket(
    events: DataFrame, accounts: DataFrame, ticket_key: str = "ticket_id"
) -> DataFrame:
    """Return administrative actions that do not reference a change ticket.

    `reason` is 'admin_resource' for any user accessing an admin page, otherwise 'admin_db_write'
    for a database write by an administrator.
    """
    is_admin_page = predicates.is_admin_resource()
    candidates = events.filter(
        (is_admin_page | predicates.is_database_write())
        & predicates.is_missing_ticket(ticket_key)
    )
    admins = accounts.filter(F.col("role") == "admin").select(
        "user_id", F.lit(True).alias("_is_admin")
    )
    reason = (
        F.when(is_admin_page, "admin_resource")
        .when(F.col("_is_admin"), "admin_db_write")
        .alias("reason")
    )
    return (
        candidates.join(admins, "user_id", "left")
        .select(
            "event_id",
            "timestamp_utc",
            "user_id",
            "source_system",
            "action",
            "resource",
            reason,
        )
        .filter(F.col("reason").isNotNull())
    )


def activity_spikes(events: DataFrame, lookback: int = 7, factor: int = 5) -> DataFrame:
    """Return user-days whose event count exceeds `factor` times the mean of the previous `lookback` active days.

    Days without events are skipped, and a user's first day has no baseline.
    """
    lookback_window = (
        Window.partitionBy("user_id").orderBy("day").rowsBetween(-lookback, -1)
    )
    daily_counts = _daily_event_counts(events).withColumns(
        {
            "recent_events": F.sum("events").over(lookback_window),
            "recent_days": F.count("*").over(lookback_window),
        }
    )
    # Multiply the day's count by the number of baseline days to compare against the mean in integer arithmetic.
    scaled_count = F.col("events") * F.col("recent_days")
    baseline_total = F.col("recent_events")
    return daily_counts.filter(scaled_count > factor * baseline_total).select(
        "user_id",
        "day",
        "events",
        rounded_ratio(baseline_total, F.col("recent_days")).alias("baseline_7d"),
        rounded_ratio(scaled_count, baseline_total).alias("spike_ratio"),
    )


def dormant_reactivations(
    events: DataFrame, min_idle_days: int = 7, min_events: int = 5
) -> DataFrame:
    """Return user-days with at least `min_events` events after at least `min_idle_days` calendar days of inactivity."""
    return (
        _daily_event_counts(events)
        .withColumn(
            "previous_day",
            F.lag("day").over(Window.partitionBy("user_id").orderBy("day")),
        )
        .withColumn("idle_days", F.datediff("day", "previous_day") - 1)
        .filter((F.col("events") >= min_events) & (F.col("idle_days") >= min_idle_days))
    )


def _daily_event_counts(events: DataFrame) -> DataFrame:
    """Count events per user and day, which limits per-user window partitions to one row per calendar day."""
    return events.groupBy("user_id", utc_date().alias("day")).agg(
        F.count("*").alias("events")
    )
