"""Group findings into incidents and evaluate detection rules against auditor verdicts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.clock import format_iso_timestamp, utc_date
from auditlens.operators.findings import (
    INCIDENT_RULES,
    SEVERITIES,
    Rule,
    rule_attribute,
)
from auditlens.scaling.joins import lookup_join
from auditlens.scaling.ordered import with_row_number
from auditlens.session import materialize

ANY_RULE = "any"


def incidents(
    matches: DataFrame, rules: Mapping[str, Rule] = INCIDENT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Return the incident register, ranked by severity and event count, and an evidence table of each incident's events.

    An incident groups one rule's matches for one subject on consecutive UTC days. Both tables identify it by `rule`
    and `first_event_id`. Consecutive days are detected on daily aggregates to avoid skew from high-volume subjects.
    """
    dated_matches = materialize(matches.withColumn("day", utc_date()))
    subject_keys = ["rule", "subject"]
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the run.
    run_id = F.date_sub(
        "day", F.row_number().over(Window.partitionBy(*subject_keys).orderBy("day"))
    )
    days = dated_matches.groupBy(*subject_keys, "day").agg(
        F.min(F.struct("timestamp_utc", "event_id")).alias("first")
    )
    first_event_id = (
        F.min("first")
        .over(Window.partitionBy(*subject_keys, "run"))["event_id"]
        .alias("first_event_id")
    )
    days = days.withColumn("run", run_id).select(*subject_keys, "day", first_event_id)
    evidence = materialize(
        lookup_join(dated_matches, days, [*subject_keys, "day"], "inner")
    )

    summaries = evidence.groupBy("rule", "first_event_id", "subject").agg(
        F.min("timestamp_utc").alias("started_at"),
        F.max("timestamp_utc").alias("ended_at"),
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
    )
    summaries = materialize(
        summaries.withColumn("severity", rule_attribute(rules, "severity"))
    )
    severity_rank = F.array_position(F.lit(list(SEVERITIES)), F.col("severity"))
    ranked = with_row_number(
        summaries, [-severity_rank, -F.col("events"), "rule", "first_event_id"]
    )
    register = ranked.select(
        *summaries.columns[:2],
        "position",
        *summaries.columns[2:],
        _incident_description(rules)
    )
    return register, evidence.select(
        "rule", "first_event_id", "event_id", "timestamp_utc", "user_id"
    )


def _incident_description(rules: Mapping[str, Rule]) -> Column:
    return F.format_string(
        "%s %d event(s) of %s from %s to %s. Found by the rule %s. Risk (%s): %s",
        rule_attribute(rules, "description"),
        "events",
        F.coalesce("subject", F.lit("an unknown address")),
        format_iso_timestamp("started_at"),
        format_iso_timestamp("ended_at"),
        "rule",
        "severity",
        rule_attribute(rules, "risk"),
    ).alias("description")


def event_verdicts(events: DataFrame, notes: DataFrame) -> DataFrame:
    """Return events referenced by a closed note, with `confirmed` set to true if any note confirms them."""
    closed_notes = notes.filter(F.col("verdict").isin("confirmed", "dismissed"))
    cited_events = closed_notes.select(
        F.explode("event_ids").alias("event_id"), "verdict"
    )
    verdicts = cited_events.groupBy("event_id").agg(
        F.bool_or(F.col("verdict") == "confirmed").alias("confirmed")
    )
    return events.join(verdicts, "event_id")


def missed_events(matches: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return confirmed events that no rule matches (false negatives)."""
    return (
        verdicts.filter("confirmed")
        .drop("confirmed")
        .join(matches, "event_id", "left_anti")
    )


def rule_scorecard(
    matches: DataFrame, verdicts: DataFrame, rules: Mapping[str, Rule] = INCIDENT_RULES
) -> DataFrame:
    """Compute flagged event counts, verdict counts, precision and recall per rule and for all rules combined (`any`).

    `confirmed_alone` counts confirmed events matched by exactly one rule, which would be missed without that rule.
    """
    rules_by_event = matches.groupBy("event_id").agg(
        F.collect_set("rule").alias("rules")
    )
    labeled = rules_by_event.join(
        verdicts.select("event_id", "confirmed"), "event_id", "left"
    )
    labeled = labeled.withColumn("rule", F.explode(F.array_append("rules", ANY_RULE)))
    all_rules = matches.sparkSession.range(1).select(
        F.explode(F.lit([*rules, ANY_RULE])).alias("rule")
    )
    confirmed = F.col("confirmed")
    counts = labeled.unionByName(all_rules, allowMissingColumns=True).groupBy("rule")
    counts = counts.agg(
        F.count("event_id").alias("flagged"),
        F.count_if(confirmed).alias("confirmed"),
        F.count_if(~confirmed).alias("dismissed"),
        F.count_if(confirmed & (F.size("rules") == 1)).alias("confirmed_alone"),
    )
    return counts.withColumns(
        {
            "precision": F.try_divide(confirmed, confirmed + F.col("dismissed")),
            "recall": F.try_divide(
                confirmed, verdicts.agg(F.count_if(confirmed)).scalar()
            ),
        }
    )
