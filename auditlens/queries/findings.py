"""Queries for alert counters, the findings and incident registers, and follow-up investigation."""

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import counters, findings, incidents, links
from auditlens.plans.reports import write_findings_register, write_incident_register
from auditlens.queries import (
    accounts,
    database,
    exports,
    logins,
    network,
    schedule,
    timestamps,
)
from auditlens.queries import sql_terms as sql
from auditlens.session import materialize, new_workspace_path
from auditlens.sources import tables
from auditlens.sources.folders import ResultTable


def _counters_sql(keys: str, failure_metric: str, is_recent: str) -> str:
    return f"""
WITH figure AS (
    SELECT {keys}
           CAST(count(DISTINCT if({sql.FORMER_EMPLOYEE} AND result = 'SUCCESS', user_id, NULL)) AS DOUBLE)
               AS active_former_accounts,
           100 * {sql.count_if(f"{is_recent} AND result = 'FAILURE'")} / nullif({sql.count_if(is_recent)}, 0)
               AS {failure_metric},
           CAST({sql.count_if(sql.AUDIT_LOG_DELETE)} AS DOUBLE) AS audit_log_deletes,
           CAST({sql.count_if(sql.LARGE_EXPORT)} AS DOUBLE) AS large_exports
    FROM (SELECT *, {sql.DAY} AS day, max(timestamp_utc) OVER () AS newest FROM audit_events)
    GROUP BY ALL
)
SELECT {keys} metric, value,
       CASE WHEN metric IN ('active_former_accounts', 'audit_log_deletes') AND value > 0 THEN 'critical'
            WHEN (metric = 'large_exports' AND value > 0) OR (metric = '{failure_metric}' AND value > 10) THEN 'review'
            ELSE 'normal' END AS status
FROM figure
UNPIVOT INCLUDE NULLS (value FOR metric IN (active_former_accounts, {failure_metric}, audit_log_deletes, large_exports))
"""


def anomaly_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four alert counters and their statuses."""
    return counters.anomaly_counters(tables.audit_events(spark, data_dir))


ANOMALY_COUNTERS_SQL = _counters_sql(
    "", "failure_pct_24h", "epoch_us(newest) - epoch_us(timestamp_utc) < 86400000000"
)


def daily_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four alert counters per day, to show when an alert started."""
    return counters.daily_counters(tables.audit_events(spark, data_dir))


DAILY_COUNTERS_SQL = _counters_sql("day,", "failure_pct", "true")


def _read_rule_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    readers = [
        tables.audit_events,
        tables.accounts,
        tables.ip_ranges,
        tables.ip_watchlist,
    ]
    return [reader(spark, data_dir) for reader in readers]


def findings_register(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the ten event-level rules, write their findings to the table at `output`, and return them."""
    return write_findings_register(
        *_read_rule_inputs(spark, data_dir),
        output or new_workspace_path(spark, "findings"),
    )


_MATCHES = {
    "audit_log_deletes": f"SELECT * FROM audit_events WHERE {sql.AUDIT_LOG_DELETE}",
    "former_employee_events": accounts.FORMER_EMPLOYEE_EVENTS_SQL,
    "deletes_without_login": database.DELETES_WITHOUT_LOGIN_SQL,
    "failed_login_bursts": logins.FAILED_LOGIN_BURSTS_SQL,
    "geo_impossible_travel": network.GEO_IMPOSSIBLE_TRAVEL_SQL,
    "watchlist_hits": network.WATCHLIST_HITS_SQL,
    "large_exports": f"SELECT * FROM audit_events WHERE {sql.LARGE_EXPORT}",
    "privileged_without_ticket": accounts.PRIVILEGED_WITHOUT_TICKET_SQL,
    "service_account_misuse": accounts.SERVICE_ACCOUNT_MISUSE_SQL,
    "off_hours_logins": schedule.OFF_HOURS_LOGINS_SQL,
}
FINDINGS_REGISTER_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS rule, event_id, user_id, timestamp_utc, '{rule.severity}' AS severity,
       $${rule.description}$$ AS description
FROM audit_events
SEMI JOIN ({_MATCHES[name]}) USING (event_id)
""" for name, rule in findings.RULES.items())


def incident_register(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all fourteen rules, write the incidents and their evidence under `output`, and return the incidents."""
    return write_incident_register(
        *_read_rule_inputs(spark, data_dir),
        output or new_workspace_path(spark, "incidents"),
    )


_INCIDENT_MATCHES = _MATCHES | {
    "recurring_exports": f"""
SELECT event_id FROM audit_events JOIN ({exports.RECURRING_EXPORTS_SQL}) USING (user_id, hour_utc)
WHERE {sql.EXPORT} AND {sql.DAY} BETWEEN first_day AND last_day""",
    "auth_clock_conflicts": timestamps.AUTH_CLOCK_CONFLICTS_SQL,
    "dormant_reactivations": f"""
SELECT event_id FROM audit_events JOIN ({accounts.DORMANT_REACTIVATIONS_SQL}) USING (user_id) WHERE {sql.DAY} = day""",
    "weekend_users": f"""
SELECT event_id FROM audit_events SEMI JOIN ({schedule.WEEKEND_USERS_SQL}) USING (user_id) WHERE dow_utc >= 6""",
}
INCIDENT_MATCHES_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS rule, event_id, user_id, timestamp_utc, {rule.subject} AS subject, {sql.DAY} AS day,
       '{rule.severity}' AS severity, $${rule.description}$$ AS happening, $${rule.risk}$$ AS risk
FROM audit_events
SEMI JOIN ({_INCIDENT_MATCHES[name]}) USING (event_id)
""" for name, rule in findings.INCIDENT_RULES.items())
INCIDENT_REGISTER_SQL = f"""
WITH incident AS (
    SELECT rule, first(event_id ORDER BY timestamp_utc, event_id) AS first_event_id, subject,
           min(timestamp_utc) AS started_at, max(timestamp_utc) AS ended_at, count(*) AS events,
           count(DISTINCT user_id) AS users, severity, happening, risk
    FROM (
        SELECT *, day - CAST(dense_rank() OVER (PARTITION BY rule, subject ORDER BY day) AS INTEGER) AS run
        FROM ({INCIDENT_MATCHES_SQL})
    )
    GROUP BY rule, subject, run, severity, happening, risk
)
SELECT rule, first_event_id,
       row_number() OVER (
           ORDER BY list_position(['critical', 'high', 'medium', 'low'], severity), events DESC, rule, first_event_id
       ) AS position,
       subject, started_at, ended_at, events, users, severity,
       printf('%s %d event(s) of %s from %s to %s. Found by the rule %s. Risk (%s): %s', happening, events,
              coalesce(subject, 'an unknown address'), {sql.iso_timestamp("started_at")}, {sql.iso_timestamp("ended_at")},
              rule, severity, risk) AS description
FROM incident
"""


def rule_scorecard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate each rule against auditor verdicts, and write confirmed events that no rule matched to `output`."""
    events, *lookup_tables = _read_rule_inputs(spark, data_dir)
    matches = materialize(
        findings.incident_matches(events, *lookup_tables).select("rule", "event_id")
    )
    verdicts = materialize(
        incidents.event_verdicts(events, tables.case_notes(spark, data_dir))
    )
    ResultTable(spark, output or new_workspace_path(spark, "missed")).replace(
        incidents.missed_events(matches, verdicts)
    )
    return incidents.rule_scorecard(matches, verdicts)


RULE_SCORECARD_SQL = f"""
WITH judged AS MATERIALIZED (
    SELECT event_id, min(verdict) AS verdict
    FROM (SELECT unnest(event_ids) AS event_id, verdict FROM case_notes WHERE verdict IN ('confirmed', 'dismissed'))
    SEMI JOIN audit_events USING (event_id)
    GROUP BY ALL
), flag AS (
    SELECT DISTINCT unnest([rule, 'any']) AS rule, event_id, rules
    FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS rules FROM ({INCIDENT_MATCHES_SQL}))
)
SELECT rule, count(event_id) AS flagged, {sql.count_if("verdict = 'confirmed'")} AS confirmed,
       {sql.count_if("verdict = 'dismissed'")} AS dismissed,
       {sql.count_if("verdict = 'confirmed' AND rules = 1")} AS confirmed_alone,
       confirmed / nullif(confirmed + dismissed, 0) AS precision,
       confirmed / nullif((SELECT count(*) FROM judged WHERE verdict = 'confirmed'), 0) AS recall
FROM (SELECT unnest({[*findings.INCIDENT_RULES, incidents.ANY_RULE]}) AS rule)
LEFT JOIN flag USING (rule)
LEFT JOIN judged USING (event_id)
GROUP BY rule
"""


def persons_of_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts flagged by at least two rules, listing the rules each one matched."""
    return findings.persons_of_interest(
        findings.findings(*_read_rule_inputs(spark, data_dir))
    )


PERSONS_OF_INTEREST_SQL = f"""
WITH suspect AS (
    SELECT user_id, list_sort(list(DISTINCT rule)) AS rules, count(*) AS findings
    FROM ({FINDINGS_REGISTER_SQL})
    GROUP BY ALL
)
SELECT user_id, row_number() OVER (ORDER BY len(rules) DESC, findings DESC, user_id) AS position,
       CAST(len(rules) AS INTEGER) AS rule_count, findings, rules
FROM suspect
WHERE len(rules) >= 2
"""


def verify_cited_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the event IDs cited in each case note exist in the event table."""
    return findings.verify_cited_events(
        tables.case_notes(spark, data_dir), tables.audit_events(spark, data_dir)
    )


VERIFY_CITED_EVENTS_SQL = """
WITH citation AS (SELECT note_id, unnest(list_distinct(event_ids)) AS event_id FROM case_notes)
SELECT note_id, CAST(count(event_id) AS INTEGER) AS cited, CAST(count(timestamp_utc) AS INTEGER) AS found,
       list_sort(list_distinct(list(if(timestamp_utc IS NULL, event_id, NULL)))) AS unknown_ids,
       min(timestamp_utc) AS first_event, max(timestamp_utc) AS last_event,
       CASE WHEN cited = 0 THEN 'no_evidence' WHEN found = cited THEN 'verified' ELSE 'unverified' END AS status
FROM case_notes
LEFT JOIN citation USING (note_id)
LEFT JOIN audit_events USING (event_id)
GROUP BY note_id
"""


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group external IP addresses into brute-force campaigns: connected components linked by attempted usernames."""
    return links.attack_campaigns(tables.audit_events(spark, data_dir))


ATTACK_CAMPAIGNS_SQL = f"""
WITH RECURSIVE guess AS (
    SELECT user_ip, user_id, count(*) AS tries
    FROM audit_events
    WHERE {sql.FAILED_LOGIN} AND {sql.EXTERNAL}
    GROUP BY ALL
), link AS (
    SELECT DISTINCT one.user_ip AS here, other.user_ip AS there FROM guess AS one JOIN guess AS other USING (user_id)
), reach AS (
    SELECT here AS user_ip, here AS origin FROM link GROUP BY here HAVING here = min(there)
    UNION
    SELECT there, origin FROM reach JOIN link ON here = user_ip WHERE there > origin
), member AS (
    SELECT user_ip, min(origin) AS campaign FROM reach GROUP BY ALL
), size AS (
    SELECT campaign, count(DISTINCT user_ip) AS addresses, count(DISTINCT user_id) AS users,
           CAST(sum(tries) AS BIGINT) AS failed_logins
    FROM member
    JOIN guess USING (user_ip)
    GROUP BY ALL
)
SELECT * FROM member JOIN size USING (campaign)
"""


def watchlist_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop count to the nearest watchlisted IP address via shared login IP addresses."""
    return links.watchlist_exposure_hops(
        tables.audit_events(spark, data_dir), tables.ip_watchlist(spark, data_dir)
    )


WATCHLIST_EXPOSURE_HOPS_SQL = f"""
WITH RECURSIVE visit AS (
    SELECT DISTINCT user_id, user_ip FROM audit_events WHERE {sql.SUCCESSFUL_LOGIN}
), exposed(user_id, hops, nearest_listed_ip) USING KEY (user_id) AS (
    SELECT user_id, 1, min(user_ip) FROM visit SEMI JOIN ip_watchlist ON ip = user_ip GROUP BY user_id
    UNION ALL
    SELECT theirs.user_id, min(hops) + 1, min(nearest_listed_ip)
    FROM exposed
    JOIN visit AS ours ON ours.user_id = exposed.user_id
    JOIN visit AS theirs ON theirs.user_ip = ours.user_ip
    WHERE theirs.user_id NOT IN (SELECT user_id FROM recurring.exposed)
    GROUP BY theirs.user_id
)
SELECT * FROM exposed
"""
