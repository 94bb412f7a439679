"""IP address queries: external access, watchlist matches, IP changes and geolocation."""

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import geography, network
from auditlens.queries import sql_terms as sql
from auditlens.sources import tables

_GAP_S = "(epoch_us(later.timestamp_utc) - epoch_us(earlier.timestamp_utc)) // 1000000"
_TURN = "row_number() OVER (PARTITION BY user_id ORDER BY timestamp_utc, event_id)"
_NEIGHBOURS = "step AS earlier JOIN step AS later ON later.user_id = earlier.user_id AND later.turn = earlier.turn + 1"


def multi_ip_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with events from more than one IP address."""
    return network.multi_ip_users(tables.audit_events(spark, data_dir))


MULTI_IP_USERS_SQL = """
SELECT user_id, len(ips) AS distinct_ips, ips
FROM (SELECT user_id, list_sort(list_distinct(list(user_ip))) AS ips FROM audit_events GROUP BY ALL)
WHERE len(ips) >= 2
"""


def rapid_ip_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's consecutive events from different IP addresses less than an hour apart."""
    return network.rapid_ip_switches(tables.audit_events(spark, data_dir))


RAPID_IP_SWITCHES_SQL = f"""
WITH step AS (SELECT *, {_TURN} AS turn FROM audit_events WHERE user_ip IS NOT NULL)
SELECT earlier.event_id, later.event_id AS next_event_id, earlier.user_id, earlier.timestamp_utc AS t1,
       earlier.user_ip AS ip1, later.timestamp_utc AS t2, later.user_ip AS ip2, {_GAP_S} AS gap_s
FROM {_NEIGHBOURS}
WHERE ip1 != ip2 AND gap_s < 3600
"""


def multi_ip_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose account used multiple IP addresses in the trailing one-hour window."""
    return network.multi_ip_windows(tables.audit_events(spark, data_dir))


MULTI_IP_WINDOWS_SQL = """
SELECT event_id, user_id, timestamp_utc, user_ip,
       count(DISTINCT user_ip) OVER (
           PARTITION BY user_id ORDER BY epoch_us(timestamp_utc) RANGE 3600000000 PRECEDING
       ) AS distinct_ips
FROM audit_events
WHERE user_ip IS NOT NULL
QUALIFY distinct_ips >= 2
"""


def ip_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count internal and external events for each account with at least one external event."""
    return network.ip_fingerprint(tables.audit_events(spark, data_dir))


IP_FINGERPRINT_SQL = f"""
SELECT user_id, {sql.count_if(sql.INTERNAL)} AS internal_events, {sql.count_if(sql.EXTERNAL)} AS external_events,
       count(*) AS total
FROM audit_events
GROUP BY ALL
HAVING external_events >= 1
"""


def external_ip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from IP addresses outside the organisation's networks."""
    return network.external_ip_events(tables.audit_events(spark, data_dir))


EXTERNAL_IP_EVENTS_SQL = f"""
SELECT event_id, timestamp_utc, user_id, user_ip, source_system, action, resource, result
FROM audit_events
WHERE {sql.EXTERNAL}
"""


def external_ip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and first and last seen times per account and external IP address."""
    return network.external_ip_summary(tables.audit_events(spark, data_dir))


EXTERNAL_IP_SUMMARY_SQL = f"""
SELECT user_id, user_ip, count(*) AS events, {sql.FIRST_LAST_SEEN} FROM ({EXTERNAL_IP_EVENTS_SQL}) GROUP BY ALL
"""


def watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from IP addresses on the watchlist."""
    return network.watchlist_hits(
        tables.audit_events(spark, data_dir), tables.ip_watchlist(spark, data_dir)
    )


WATCHLIST_HITS_SQL = """
SELECT event_id, timestamp_utc, user_id, user_ip, action, result, resource
FROM audit_events
SEMI JOIN ip_watchlist ON ip = user_ip
"""


def classify_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the category and city of its IP address."""
    events = tables.audit_events(spark, data_dir).select(
        "event_id", "user_id", "user_ip"
    )
    return geography.classify_ips(events, tables.ip_ranges(spark, data_dir))


CLASSIFY_IPS_SQL = rf"""
WITH entry AS (
    SELECT *, split_part(cidr, '/', 1) AS base, coalesce(TRY_CAST(split_part(cidr, '/', 2) AS INTEGER), 32) AS prefix
    FROM ip_ranges
    WHERE regexp_full_match(cidr, '[^/]+(/([012]?\d|3[012]))?')
), bounds AS MATERIALIZED (
    SELECT *, CAST(2 ** (32 - prefix) AS BIGINT) AS size, {sql.ipv4_to_int("base")} // size * size AS lowest FROM entry
), address AS MATERIALIZED (
    SELECT DISTINCT user_ip, {sql.ipv4_to_int("user_ip")} AS number FROM audit_events
), winner AS (
    SELECT *
    FROM address
    JOIN bounds ON number >= lowest AND number < lowest + size
    QUALIFY row_number() OVER (PARTITION BY user_ip ORDER BY size, range_id) = 1
)
SELECT event_id, user_id, user_ip, range_id, if(range_id IS NULL, 'unknown', category) AS category, city
FROM audit_events
LEFT JOIN winner USING (user_ip)
"""


def geo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by city and account for plotting on a map."""
    return geography.geo_activity(
        tables.audit_events(spark, data_dir), tables.ip_ranges(spark, data_dir)
    )


GEO_ACTIVITY_SQL = f"""
SELECT city, user_id, count(*) AS events, count(DISTINCT user_ip) AS distinct_ips FROM ({CLASSIFY_IPS_SQL}) GROUP BY ALL
"""


def geo_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's consecutive logins from different cities less than an hour apart."""
    return geography.geo_impossible_travel(
        tables.audit_events(spark, data_dir), tables.ip_ranges(spark, data_dir)
    )


GEO_IMPOSSIBLE_TRAVEL_SQL = f"""
WITH step AS (
    SELECT *, {_TURN} AS turn
    FROM audit_events
    JOIN (SELECT event_id, city FROM ({CLASSIFY_IPS_SQL})) USING (event_id)
    WHERE action = 'LOGIN' AND city IS NOT NULL
)
SELECT later.event_id, earlier.event_id AS previous_event_id, later.user_id,
       earlier.timestamp_utc AS t1, earlier.user_ip AS ip1, earlier.city AS city1,
       later.timestamp_utc AS t2, later.user_ip AS ip2, later.city AS city2, {_GAP_S} AS gap_s
FROM {_NEIGHBOURS}
WHERE city1 != city2 AND gap_s < 3600
"""
