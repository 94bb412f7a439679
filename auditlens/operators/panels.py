"""Queries for the overview dashboard's event panels. Filter the events with `scope_events` first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.arithmetic import percentage
from auditlens.functions.clock import SECONDS_PER_HOUR, time_bucket_start
from auditlens.functions.predicates import is_login
from auditlens.operators.logins import failed_login_sources
from auditlens.operators.network import external_ip_events
from auditlens.operators.overview import events_by_system
from auditlens.operators.schedule import off_hours_events
from auditlens.scaling.sharing import aggregate_event_counts
from auditlens.vocabulary import RESULTS


def panel_system_share(events: DataFrame) -> DataFrame:
    """Return each source system's event count and percentage of the total."""
    counts = events_by_system(events)
    total = counts.agg(F.sum("events")).scalar()
    return counts.withColumn("percent", percentage(F.col("events"), total))


def panel_hourly_volume(events: DataFrame) -> DataFrame:
    """Count events per UTC hour and source system. Hours without events are omitted."""
    return aggregate_event_counts(
        with_hour_start(events), "hour_start", "source_system"
    ).drop("first_event", "last_event")


def with_hour_start(events: DataFrame) -> DataFrame:
    """Add `hour_start`, the start of the UTC hour, unless the input is pre-aggregated and already has it."""
    if "hour_start" in events.columns:
        return events
    return events.withColumn(
        "hour_start", time_bucket_start("timestamp_utc", SECONDS_PER_HOUR)
    )


def panel_result_breakdown(events: DataFrame) -> DataFrame:
    """Count events for each value in `RESULTS`, including zero counts."""
    sums = {
        result: F.sum(F.when(F.col("result") == result, F.col("events")))
        for result in RESULTS
    }
    counts = aggregate_event_counts(events, "result").agg(
        *(F.zeroifnull(count).alias(result) for result, count in sums.items())
    )
    return counts.unpivot([], list(RESULTS), "result", "events")


def panel_top_users(events: DataFrame, n: int = 15) -> DataFrame:
    """Return the top `n` users by event count, including service accounts."""
    return (
        aggregate_event_counts(events, "user_id")
        .select("user_id", "events")
        .orderBy(F.desc("events"), "user_id")
        .limit(n)
    )


def panel_off_hours_logins(events: DataFrame) -> DataFrame:
    """Return login attempts outside business hours."""
    return off_hours_events(events.filter(is_login())).drop("hour_utc")


def panel_external_ips(events: DataFrame) -> DataFrame:
    """Return events from outside the organisation's networks."""
    return external_ip_events(events).drop("resource")


def panel_failed_logins(events: DataFrame) -> DataFrame:
    """Aggregate failed logins per IP."""
    return failed_login_sources(events).withColumnRenamed(
        "distinct_users_attempted", "distinct_users"
    )


def source_system_options(events: DataFrame) -> DataFrame:
    """Return the distinct source systems for the dashboard filter. Pass the unfiltered events."""
    return events.select("source_system").distinct()
