"""Approximate aggregates and model scores. Results are not exact, so tests check bounds and held-out accuracy."""

from pyspark.sql import DataFrame, SparkSession

from auditlens.functions.clock import TimestampLike
from auditlens.models import anomalies, human_likeness, triage
from auditlens.operators import sketches
from auditlens.queries.settings import TEST_START_DATE
from auditlens.sources import tables


def approx_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account and IP address counts per day and system, with totals."""
    return sketches.approx_distinct_actors(tables.audit_events(spark, data_dir))


def approx_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate size and duration percentiles per system, for setting alert thresholds."""
    return sketches.approx_size_percentiles(tables.audit_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which accounts, IP addresses and resources appear in at least 0.5% of events."""
    return sketches.approx_heavy_hitters(tables.audit_events(spark, data_dir))


def user_day_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank user-days from most to least anomalous."""
    return anomalies.user_day_anomaly_scores(tables.audit_events(spark, data_dir))


def human_likeness_model(
    spark: SparkSession, data_dir: str, test_from: TimestampLike = TEST_START_DATE
) -> DataFrame:
    """Score each user-day by how closely it resembles human activity."""
    events = tables.audit_events(spark, data_dir)
    accounts = tables.accounts(spark, data_dir)
    return human_likeness.human_likeness_scores(events, accounts, test_from)


def event_triage_model(
    spark: SparkSession, data_dir: str, test_from: TimestampLike = TEST_START_DATE
) -> DataFrame:
    """Predict the probability that an auditor would confirm each event as a finding."""
    return triage.triage_scores(
        tables.audit_events(spark, data_dir),
        tables.case_notes(spark, data_dir),
        test_from,
    )
