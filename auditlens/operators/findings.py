"""Build the findings register from detection rules, rank accounts by their findings, and verify cited evidence."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions import predicates
from auditlens.functions.clock import utc_date
from auditlens.operators.accounts import (
    dormant_reactivations,
    privileged_without_ticket,
)
from auditlens.operators.database import deletes_without_login
from auditlens.operators.exports import recurring_exports
from auditlens.operators.geography import geo_impossible_travel
from auditlens.operators.logins import failed_login_bursts
from auditlens.operators.network import watchlist_hits
from auditlens.operators.timestamps import auth_clock_conflicts
from auditlens.scaling.joins import broadcast_if_small, lookup_join
from auditlens.scaling.ordered import with_row_number
from auditlens.scaling.sharing import matching_condition_names, subsets
from auditlens.schemas import EVENT_DATE, SOURCE_TIME_FIELDS
from auditlens.session import run_concurrently, materialize
from auditlens.sources.folders import COMMIT_COLUMN

SEVERITIES = ("low", "medium", "high", "critical")


@dataclass(frozen=True)
class Rule:
    """Detection rule metadata: severity, description, risk, and the column that identifies a finding's subject."""

    severity: str
    description: str
    risk: str = "not assessed."
    subject: str = "user_id"


# Standard rules, where each match warrants review on its own.
RULES = {
    "audit_log_deletes": Rule(
        "critical",
        "Someone tried to delete from the audit log.",
        "the traces of other abuse may be gone.",
    ),
    "former_employee_events": Rule(
        "critical",
        "A former employee's account was used.",
        "someone outside the organisation may still have access.",
    ),
    "deletes_without_login": Rule(
        "high",
        "Database rows were deleted by an account with no login that day.",
        "authentication was bypassed.",
    ),
    "failed_login_bursts": Rule(
        "high",
        "One address failed to log in five or more times within ten minutes.",
        "a password may be guessed.",
        subject="user_ip",
    ),
    "geo_impossible_travel": Rule(
        "high",
        "The account was tried from two cities less than an hour apart.",
        "its password may be stolen.",
    ),
    "watchlist_hits": Rule(
        "high",
        "The event came from an address on the watchlist.",
        "an attacker may be at work.",
        subject="user_ip",
    ),
    "large_exports": Rule(
        "medium",
        "More than 1,000 rows were exported at once.",
        "data may be leaking in bulk.",
    ),
    "privileged_without_ticket": Rule(
        "medium",
        "An administrative action names no change ticket.",
        "nobody may have approved the change.",
    ),
    "service_account_misuse": Rule(
        "medium",
        "A service account browsed, administered or exported like a person.",
        "a person may hide behind it.",
    ),
    "off_hours_logins": Rule(
        "low",
        "Someone tried to log in outside business hours.",
        "the account may be used while nobody watches.",
    ),
}
# Adds rules whose matches are meaningful only in aggregate, and so are reported only as incidents.
INCIDENT_RULES = RULES | {
    "recurring_exports": Rule(
        "high",
        "The account exported in the same hour on three or more days in a row.",
        "data may be leaking slowly.",
    ),
    "auth_clock_conflicts": Rule(
        "medium",
        "Database use follows a login by one clock but not by the other.",
        "a time may have been forged.",
    ),
    "dormant_reactivations": Rule(
        "medium",
        "The account became busy after a week or more of silence.",
        "it may have been taken over.",
    ),
    "weekend_users": Rule(
        "low",
        "A personal account was used at the weekend.",
        "the work may be unauthorised.",
    ),
}

_EVIDENCE_COLUMNS = ("event_id", "user_id", "timestamp_utc")


def findings(
    events: DataFrame, accounts: DataFrame, ip_ranges: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return one row per standard rule and matching event."""
    standard_matches, _ = _run_standard_rules(events, accounts, ip_ranges, watchlist)
    return _with_rule_attributes(_union_rule_matches(standard_matches, RULES), RULES)


def incident_matches(
    events: DataFrame, accounts: DataFrame, ip_ranges: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return one row per rule in `INCIDENT_RULES` and matching event, including its `subject`."""
    events_with_day = events.withColumn("day", utc_date())
    jobs = {
        "standard": partial(
            _run_standard_rules, events, accounts, ip_ranges, watchlist
        ),
        "conflicts": partial(auth_clock_conflicts, events),
        "awakenings": lambda: broadcast_if_small(
            materialize(dormant_reactivations(events).select("user_id", "day"))
        ),
    }
    (standard_matches, exports), clock_conflicts, reactivations = run_concurrently(
        events.sparkSession, jobs
    ).values()
    exports = exports.withColumn("day", utc_date())
    streak_days = recurring_exports(exports).withColumn(
        "day", F.explode(F.sequence("first_day", "last_day"))
    )
    pattern_matches = {
        "recurring_exports": lookup_join(
            exports, streak_days, ["user_id", "hour_utc", "day"], "left_semi"
        ),
        "auth_clock_conflicts": clock_conflicts,
        "dormant_reactivations": lookup_join(
            events_with_day, reactivations, ["user_id", "day"], "left_semi"
        ),
        "weekend_users": events.filter(
            predicates.is_weekend() & predicates.is_human_account()
        ),
    }
    return _union_rule_matches(standard_matches | pattern_matches, INCIDENT_RULES)


def collect_findings(
    events: DataFrame,
    conditions: Mapping[str, Column],
    matches_by_rule: Mapping[str, DataFrame],
    rules: Mapping[str, Rule],
) -> DataFrame:
    """Build a findings register from custom rules.

    `conditions` are row-level predicates evaluated in a single scan. `matches_by_rule` holds the results
    of detectors that need more context. `rules` must have an entry for every rule name in either.
    """
    match_dfs = [
        df.select(F.lit(name).alias("rule"), *_EVIDENCE_COLUMNS)
        for name, df in matches_by_rule.items()
    ]
    if conditions:
        match_dfs.append(
            events.select(
                F.explode(matching_condition_names(conditions)).alias("rule"),
                *_EVIDENCE_COLUMNS
            )
        )
    return _with_rule_attributes(reduce(DataFrame.unionByName, match_dfs), rules)


def rule_attribute(rules: Mapping[str, Rule], attribute: str) -> Column:
    """Look up `attribute` for the rule named in the `rule` column."""
    values = [getattr(rule, attribute) for rule in rules.values()]
    return F.map_from_arrays(F.lit(list(rules)), F.lit(values))[F.col("rule")]


def _run_standard_rules(
    events: DataFrame, accounts: DataFrame, ip_ranges: DataFrame, watchlist: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the matching events for each standard rule, along with all export events.

    A single scan evaluates the row-level rules and selects the input subsets for the other detectors.
    """
    row_level_rules = {
        "audit_log_deletes": predicates.is_audit_log_delete(),
        "former_employee_events": predicates.is_former(),
        "service_account_misuse": predicates.is_service_misuse(),
        "off_hours_logins": predicates.is_login() & predicates.is_off_hours(),
    }
    input_filters = {
        "logins": predicates.is_login(),
        "failed_logins": predicates.is_failed_login(),
        "changes": predicates.is_admin_resource() | predicates.is_database_write(),
        "exports": predicates.is_export(),
    }
    event_subsets = subsets(
        events.drop(*SOURCE_TIME_FIELDS, "dow_utc", EVENT_DATE, COMMIT_COLUMN),
        row_level_rules | input_filters,
    )
    jobs = {
        "bursts": partial(failed_login_bursts, event_subsets["failed_logins"]),
        "travel": partial(geo_impossible_travel, event_subsets["logins"], ip_ranges),
    }
    login_bursts, impossible_travel = run_concurrently(
        events.sparkSession, jobs
    ).values()
    matches_by_rule = {name: event_subsets[name] for name in row_level_rules} | {
        "large_exports": event_subsets["exports"].filter(predicates.is_large_export()),
        "deletes_without_login": deletes_without_login(
            event_subsets["logins"].union(event_subsets["changes"])
        ),
        "failed_login_bursts": login_bursts,
        "geo_impossible_travel": impossible_travel.withColumnRenamed(
            "t2", "timestamp_utc"
        ),
        "watchlist_hits": watchlist_hits(events, watchlist),
        "privileged_without_ticket": privileged_without_ticket(
            event_subsets["changes"], accounts
        ),
    }
    return matches_by_rule, event_subsets["exports"]


def _union_rule_matches(
    matches_by_rule: Mapping[str, DataFrame], rules: Mapping[str, Rule]
) -> DataFrame:
    match_dfs = [
        df.select(
            F.lit(name).alias("rule"),
            *_EVIDENCE_COLUMNS,
            F.col(rules[name].subject).alias("subject")
        )
        for name, df in matches_by_rule.items()
    ]
    return reduce(DataFrame.union, match_dfs)


def _with_rule_attributes(matches: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    attributes = {
        name: rule_attribute(rules, name) for name in ("severity", "description")
    }
    return matches.select("rule", *_EVIDENCE_COLUMNS).withColumns(attributes)


def persons_of_interest(register: DataFrame, min_rules: int = 2) -> DataFrame:
    """Return accounts that match at least `min_rules` distinct rules, ranked by rule count and then finding count."""
    flagged_accounts = (
        register.groupBy("user_id", "rule")
        .count()
        .groupBy("user_id")
        .agg(
            F.count("*").cast("int").alias("rule_count"),
            F.sum("count").alias("findings"),
            F.sort_array(F.collect_list("rule")).alias("rules"),
        )
        .filter(F.col("rule_count") >= min_rules)
    )
    ranked_accounts = with_row_number(
        materialize(flagged_accounts),
        [-F.col("rule_count"), -F.col("findings"), "user_id"],
    )
    return ranked_accounts.select(
        "user_id", "position", "rule_count", "findings", "rules"
    )


def verify_cited_events(notes: DataFrame, events: DataFrame) -> DataFrame:
    """Validate each note's cited event IDs, returning match counts, unknown IDs and the matched events' time range.

    IDs can be mistyped by people or hallucinated by AI assistants, so they are checked before being used as evidence.
    """
    citations = notes.select(
        "note_id", F.explode_outer(F.array_distinct("event_ids")).alias("event_id")
    )
    event_time = F.col("timestamp_utc")
    citation_summary = (
        citations.join(events.select("event_id", event_time), "event_id", "left")
        .groupBy("note_id")
        .agg(
            F.count("event_id").cast("int").alias("cited"),
            F.count(event_time).cast("int").alias("found"),
            F.sort_array(
                F.collect_list(F.when(event_time.isNull(), F.col("event_id")))
            ).alias("unknown_ids"),
            F.min(event_time).alias("first_event"),
            F.max(event_time).alias("last_event"),
        )
    )
    cited_count = F.col("cited")
    status = (
        F.when(cited_count == 0, "no_evidence")
        .when(cited_count == F.col("found"), "verified")
        .otherwise("unverified")
    )
    return citation_summary.withColumn("status", status)
