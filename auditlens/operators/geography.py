"""IP geolocation using a lookup table of nested IPv4 ranges, and location-based analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.addresses import IPV4_PATTERN, ipv4_to_long
from auditlens.functions.arithmetic import power_of_two
from auditlens.functions.clock import SECONDS_PER_HOUR
from auditlens.functions.predicates import is_login
from auditlens.operators.network import detect_rapid_changes
from auditlens.scaling.joins import broadcast_if_small
from auditlens.session import materialize

# Ranges are looked up as octet-aligned blocks. These are the blocks' host bit counts, most specific first.
_BLOCK_BITS = (0, 8, 16, 24)


def classify_ips(df: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Add the `range_id`, `category` and `city` of the longest-prefix match for `user_ip`.

    Ties are broken by the lowest `range_id`. Unmatched IPs, including null and IPv6 addresses,
    get the category 'unknown'.

    A range join on `between` would compare every row with every range. Instead, the ranges are
    expanded into /32, /24, /16 and /8 blocks and matched with four equi-joins.
    """
    blocks = broadcast_if_small(materialize(_split_ranges_into_blocks(ip_ranges)))
    joined = df.withColumn("_address", ipv4_to_long(F.col("user_ip")))
    for bits in _BLOCK_BITS:
        join_condition = _block_key(F.col("_address"), F.lit(bits)) == F.col(
            f"within_{bits}._block"
        )
        joined = joined.join(blocks.alias(f"within_{bits}"), join_condition, "left")

    best_match = F.coalesce(*(F.col(f"within_{bits}._range") for bits in _BLOCK_BITS))
    return joined.select(
        *df.columns,
        best_match["range_id"].alias("range_id"),
        F.when(best_match.isNull(), "unknown")
        .otherwise(best_match["category"])
        .alias("category"),
        best_match["city"].alias("city"),
    )


def _split_ranges_into_blocks(ip_ranges: DataFrame) -> DataFrame:
    """Split each valid CIDR range into at most 256 blocks and keep the most specific range per block."""
    cidr = F.col("cidr")
    prefix_length = F.when(
        cidr.contains("/"), F.substring_index(cidr, "/", -1).cast("int")
    ).otherwise(32)
    valid_ranges = ip_ranges.filter(
        cidr.rlike(rf"\A{IPV4_PATTERN}(?:/(?:3[0-2]|[0-2]?[0-9]))?\z")
    ).withColumns(
        {
            "address": ipv4_to_long(F.substring_index(cidr, "/", 1)),
            "host_bits": 32 - prefix_length,
        }
    )

    host_bits = F.col("host_bits")
    block_bits = F.least(host_bits - host_bits % 8, F.lit(max(_BLOCK_BITS)))
    network_address = F.col("address") - F.col("address") % power_of_two(host_bits)
    block_starts = F.sequence(
        network_address,
        network_address + power_of_two(host_bits) - 1,
        power_of_two(block_bits),
    )
    return (
        valid_ranges.withColumn("start", F.explode(block_starts))
        .groupBy(_block_key(F.col("start"), block_bits).alias("_block"))
        .agg(
            F.min(F.struct("host_bits", "range_id", "category", "city")).alias("_range")
        )
    )


def _block_key(address: Column, host_bits: Column) -> Column:
    """Build a join key from the network bits, with a leading 1 bit to avoid collisions between block sizes."""
    return F.call_function("shiftright", address + 2**32, host_bits)


def geo_activity(events: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Count events and distinct IPs per city and user for a map. Events with no known location have a null city."""
    ip_counts = events.groupBy("user_id", "user_ip").count()
    return (
        classify_ips(ip_counts, ip_ranges)
        .groupBy("city", "user_id")
        .agg(F.sum("count").alias("events"), F.count("user_ip").alias("distinct_ips"))
    )


def geo_impossible_travel(
    events: DataFrame, ip_ranges: DataFrame, max_gap_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find a user's consecutive geolocated login attempts from different cities less than `max_gap_s` seconds apart."""
    logins = events.filter(is_login()).select(
        "event_id", "user_id", "timestamp_utc", "user_ip"
    )
    geolocated = (
        classify_ips(logins, ip_ranges)
        .filter(F.col("city").isNotNull())
        .drop("range_id", "category")
    )
    return detect_rapid_changes(materialize(geolocated), "city", max_gap_s).select(
        "event_id",
        F.col("previous.event_id").alias("previous_event_id"),
        "user_id",
        F.col("previous.timestamp_utc").alias("t1"),
        F.col("previous.user_ip").alias("ip1"),
        F.col("previous.city").alias("city1"),
        F.col("timestamp_utc").alias("t2"),
        F.col("user_ip").alias("ip2"),
        F.col("city").alias("city2"),
        "gap_s",
    )
