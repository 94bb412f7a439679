"""Graph analysis of links between users and IP addresses to determine the scope of an attack or incident."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.predicates import (
    is_external,
    is_failed_login,
    is_successful_auth_login,
)
from auditlens.scaling.graph import connected_components, bfs_hop_counts
from auditlens.scaling.joins import lookup_join
from auditlens.session import materialize
from auditlens.vocabulary import INTERNAL_NETWORKS


def attack_campaigns(
    events: DataFrame, internal: Sequence[str] = INTERNAL_NETWORKS
) -> DataFrame:
    """Group external IPs into brute-force campaigns and add each campaign's size.

    Two IPs are linked if both have a failed login for the same username. A campaign is a connected
    component, identified by its minimum IP. Linking each IP only to the minimum IP that tried the
    same username (the anchor) yields the same components without generating all pairs.
    """
    failure_counts = (
        events.filter(is_failed_login() & is_external(internal))
        .groupBy("user_ip", "user_id")
        .count()
    )
    anchors = failure_counts.groupBy("user_id").agg(F.min("user_ip").alias("anchor"))
    edges = materialize(lookup_join(failure_counts, anchors, ["user_id"], "inner"))
    components = connected_components(
        edges.select("user_ip", "anchor")
    ).withColumnRenamed("node", "user_ip")

    # Each username has exactly one anchor IP, so counting anchor rows counts it once per campaign.
    ip_stats = edges.groupBy("user_ip").agg(
        F.count_if(F.col("user_ip") == F.col("anchor")).alias("names"),
        F.sum("count").alias("failures"),
    )
    members = ip_stats.join(components, "user_ip", "left").withColumn(
        "campaign", F.coalesce("component", "user_ip")
    )
    campaigns = members.groupBy("campaign").agg(
        F.count("*").alias("addresses"),
        F.sum("names").alias("users"),
        F.sum("failures").alias("failed_logins"),
    )
    return lookup_join(
        members.select("user_ip", "campaign"), campaigns, ["campaign"], "inner"
    )


def watchlist_exposure_hops(events: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute each user's hop count to a watchlisted IP, following IPs shared by successful logins.

    Users who logged in from a watchlisted IP are 1 hop away, users who share any login IP with
    them are 2 hops away, and so on. Unreachable users are excluded.
    """
    logins = events.filter(is_successful_auth_login() & F.col("user_ip").isNotNull())
    memberships = logins.select(
        F.col("user_id").alias("member"), F.col("user_ip").alias("group")
    )
    return bfs_hop_counts(
        memberships, watchlist.select(F.col("ip").alias("group"))
    ).select(
        F.col("member").alias("user_id"),
        "hops",
        F.col("origin").alias("nearest_listed_ip"),
    )
