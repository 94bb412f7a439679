"""Tests for IP address expressions, using Python's `ipaddress` as the reference."""

import ipaddress
import random

from pyspark.sql import functions as F

from auditlens.functions.addresses import in_networks, ipv4_to_long, is_ip_address
from tests.builders import make_df, collect_sorted_rows


def parse_ip_or_none(text):
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


def test_ip_validation_and_ipv4_conversion_match_ipaddress(spark):
    rng = random.Random(2)
    octets = ["0", "9", "10", "199", "255"] * 3 + [
        "256",
        "1000",
        "",
        "-1",
        "a",
        " 1",
        "٣",
    ]
    hextets = ["0", "1", "db8", "FFFF"] * 4 + ["", "", "12345", "g", "1.2.3.4"]
    cases = {
        ".".join(rng.choices(octets, k=rng.choice([3, 4, 4, 4, 5])))
        for _ in range(3000)
    }
    cases |= {
        ":".join(rng.choices(hextets, k=rng.randrange(1, 11))) for _ in range(20_000)
    }
    cases |= {"::", "10.0.0.1\n", "10.0.0.1:80", "10.0.0.0/8", "[::1]"}

    text_col = F.col("text")
    result_df = make_df(spark, zip(cases), "text string").select(
        text_col,
        is_ip_address(text_col).alias("valid"),
        ipv4_to_long(text_col).alias("number"),
    )
    for case, is_valid, ip_long in collect_sorted_rows(result_df):
        address = parse_ip_or_none(case)
        assert is_valid == (address is not None), case
        assert ip_long == (
            int(address) if isinstance(address, ipaddress.IPv4Address) else None
        ), case


def test_in_networks_respects_cidr_boundaries(spark):
    cidrs = [
        "10.0.0.0/8",
        "172.16.0.0/12",
        "192.168.0.0/16",
        "198.51.100.0/24",
        "203.0.113.7/32",
    ]
    networks = [ipaddress.ip_network(cidr) for cidr in cidrs]
    cases = [
        str(boundary + offset)
        for network in networks
        for boundary in (network[0], network[-1])
        for offset in (-1, 0, 1)
    ]
    cases += ["100.0.0.1", "203.0.113.77", "::ffff:10.0.0.1", "10::1"]

    result_df = make_df(spark, zip(cases), "text string").withColumn(
        "inside", in_networks(F.col("text"), cidrs)
    )
    for case, is_in_network in collect_sorted_rows(result_df):
        assert is_in_network is any(
            parse_ip_or_none(case) in network for network in networks
        ), case
