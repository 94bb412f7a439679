"""Tests for IP classification, IP switching and impossible travel detection."""

import ipaddress
import random

from auditlens import schemas
from auditlens.operators import geography, network
from tests.builders import (
    SUCCESSFUL_LOGIN,
    event,
    events,
    make_df,
    collect_sorted_rows,
    collect_sorted_values,
)


def test_only_default_or_configured_networks_are_internal(spark):
    internal_ips = ["10.0.0.0", "10.255.255.255", "192.168.255.255"]
    external_ips = ["100.0.0.1", "11.0.0.0", "127.0.0.1", "172.16.0.1", "2001:db8::1"]
    events_df = events(
        spark, [event(user_ip=ip) for ip in [*internal_ips, *external_ips, None]]
    )
    assert (
        collect_sorted_values(network.external_ip_events(events_df), "user_ip")
        == external_ips
    )
    assert collect_sorted_rows(network.ip_fingerprint(events_df)) == [("anna", 3, 5, 9)]
    assert collect_sorted_rows(
        network.ip_fingerprint(events_df, internal=["172.16.0.0/12"])
    ) == [("anna", 1, 7, 9)]


def test_rapid_ip_switches_skip_null_ips_and_require_gap_under_one_hour(spark):
    time_ip_pairs = [
        (0, "10.0.0.1"),
        (10, None),
        (3599.5, "10.0.0.2"),
        (7199.5, "10.0.0.1"),
    ]
    switches_df = network.rapid_ip_switches(
        events(spark, [event(second, user_ip=ip) for second, ip in time_ip_pairs])
    )
    assert collect_sorted_rows(switches_df, "event_id", "next_event_id", "gap_s") == [
        ("E000", "E002", 3599)
    ]


def test_multi_ip_windows_count_distinct_ips_over_exactly_one_hour(spark):
    time_ip_pairs = [
        (-1, "10.0.0.1"),
        (0, "10.0.0.1"),
        (1, "10.0.0.2"),
        (3600, "10.0.0.2"),
        (3600.000001, "10.0.0.2"),
    ]
    windows_df = network.multi_ip_windows(
        events(spark, [event(second, user_ip=ip) for second, ip in time_ip_pairs])
    )
    assert collect_sorted_rows(windows_df, "event_id", "distinct_ips") == [
        ("E002", 2),
        ("E003", 2),
    ]


def test_impossible_travel_ignores_ip_changes_within_same_city(spark):
    ip_ranges = [
        (1, "10.0.0.0/16", "internal", "Riga"),
        (2, "192.168.1.0/24", "office_wifi", "Riga"),
        (3, "203.0.113.66", "anonymizer", "Oslo"),
    ]
    time_ip_pairs = [
        (0, "10.0.0.1"),
        (600, "192.168.1.5"),
        (900, "198.51.100.1"),
        (1800, "203.0.113.66"),
    ]
    logins_df = events(
        spark,
        [event(second, user_ip=ip, **SUCCESSFUL_LOGIN) for second, ip in time_ip_pairs],
    )
    travel_df = geography.geo_impossible_travel(
        logins_df, make_df(spark, ip_ranges, schemas.IP_RANGES)
    )
    assert collect_sorted_rows(
        travel_df, "previous_event_id", "event_id", "city1", "city2", "gap_s"
    ) == [("E001", "E003", "Riga", "Oslo", 1200)]


def test_classify_ips_uses_longest_prefix_match(spark):
    rng = random.Random(8)

    def generate_nearby_ip():
        return ipaddress.ip_address(0xCB007142 ^ rng.getrandbits(rng.randrange(33)))

    cidrs = [
        f"{generate_nearby_ip()}/{prefix_length}"
        for prefix_length in list(range(33)) * 4
    ]
    ranges_df = make_df(
        spark,
        [{"range_id": index, "cidr": cidr} for index, cidr in enumerate(cidrs)],
        schemas.IP_RANGES,
    )
    ips_df = make_df(
        spark, [(str(generate_nearby_ip()),) for _ in range(500)], "user_ip string"
    )

    networks = [ipaddress.ip_network(cidr, strict=False) for cidr in cidrs]
    classified_rows = collect_sorted_rows(
        geography.classify_ips(ips_df, ranges_df), "user_ip", "range_id"
    )
    assert len(classified_rows) == 500
    for user_ip, range_id in classified_rows:
        address = ipaddress.ip_address(user_ip)
        matching_ranges = [
            (-net.prefixlen, index)
            for index, net in enumerate(networks)
            if address in net
        ]
        assert range_id == min(matching_ranges)[1]
