"""IP address and network expressions. Spark has no IP address type, so these operate on strings."""

import ipaddress
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4_PATTERN = rf"{_OCTET}(?:\.{_OCTET}){{3}}"


def _build_ipv6_pattern() -> str:
    """Build a regex for the RFC 3986 IPv6address rule: eight groups, or at most seven around one `::`."""
    group = "[0-9A-Fa-f]{1,4}"

    def at_most(num_groups: int) -> str:
        return f"(?:(?:{group}:){{0,{num_groups - 1}}}{group})?" if num_groups else ""

    def exactly(num_groups: int) -> str:
        if num_groups < 2:
            return group * num_groups
        return f"(?:{group}:){{{num_groups - 2}}}(?:{group}:{group}|{IPV4_PATTERN})"

    return "|".join(
        [
            exactly(8),
            *(
                f"{at_most(7 - num_trailing)}::{exactly(num_trailing)}"
                for num_trailing in range(8)
            ),
        ]
    )


IPV6_PATTERN = _build_ipv6_pattern()


def is_ipv4(address: Column) -> Column:
    """Check whether a string is a dotted-decimal IPv4 address."""
    return address.rlike(rf"\A{IPV4_PATTERN}\z")


def is_ip_address(address: Column) -> Column:
    """Check whether a string is a single IPv4 or IPv6 address with no port, mask, zone ID or whitespace."""
    return address.rlike(rf"\A(?:{IPV4_PATTERN}|{IPV6_PATTERN})\z")


def ipv4_to_long(address: Column) -> Column:
    """Convert an IPv4 address to a long below 2**32, or null if it is not valid IPv4."""
    octets = [
        F.substring_index(F.substring_index(address, ".", position), ".", -1).cast(
            "long"
        )
        for position in (1, 2, 3, 4)
    ]
    return F.when(
        is_ipv4(address), reduce(lambda acc, octet: acc * 256 + octet, octets)
    )


def in_networks(address: Column, networks: Iterable[str]) -> Column:
    """Check whether a valid address is in any of the IPv4 CIDR ranges. IPv6 addresses never match."""
    conditions = [
        _in_network(address, ipaddress.IPv4Network(cidr, strict=False))
        for cidr in networks
    ]
    return reduce(or_, conditions, F.lit(False))


def _in_network(address: Column, network: ipaddress.IPv4Network) -> Column:
    if network.prefixlen in (8, 16, 24):
        # Octet-aligned networks reduce to a string prefix match, which can be pushed down to Parquet.
        octets = str(network.network_address).split(".")[: network.prefixlen // 8]
        return address.startswith(".".join(octets) + ".")
    return is_ipv4(address) & ipv4_to_long(address).between(
        int(network[0]), int(network[-1])
    )
