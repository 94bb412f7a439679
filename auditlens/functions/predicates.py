"""Row-level predicates on audit events, shared by all detectors to keep definitions consistent."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlens import vocabulary
from auditlens.functions.addresses import in_networks
from auditlens.functions.details import (
    get_detail_integer_string,
    get_detail_string,
    has_detail_key,
)


def is_success() -> Column:
    return F.col("result") == "SUCCESS"


def is_failure() -> Column:
    """Match denied actions. A system ERROR does not count as a failure."""
    return F.col("result") == "FAILURE"


def is_authentication() -> Column:
    return F.col("source_type") == "authentication"


def is_database() -> Column:
    return F.col("source_type") == "database"


def is_web() -> Column:
    return F.col("source_type") == "web_app"


def is_login() -> Column:
    """Match login attempts, regardless of result or source."""
    return F.col("action") == "LOGIN"


def is_logout() -> Column:
    return F.col("action") == "LOGOUT"


def is_failed_login() -> Column:
    """Match failed logins from any source."""
    return is_login() & is_failure()


def is_successful_auth_login() -> Column:
    """Match successful logins reported by an authentication system."""
    return is_authentication() & is_login() & is_success()


def is_delete() -> Column:
    return F.col("action") == "DELETE"


def is_audit_log_delete(table: str = vocabulary.AUDIT_LOG_TABLE) -> Column:
    """Match attempts to delete from the audit log table, regardless of result."""
    return is_delete() & (F.col("resource") == table)


def is_database_write() -> Column:
    return is_database() & F.col("action").isin(*vocabulary.WRITING_ACTIONS)


def is_browsing() -> Column:
    return is_web() & F.col("action").isin(*vocabulary.BROWSING_ACTIONS)


def is_admin_resource() -> Column:
    return F.col("resource").startswith(vocabulary.ADMIN_PATH)


def is_off_hours(business_hours: tuple[int, int] = vocabulary.BUSINESS_HOURS) -> Column:
    """Match events outside business hours. Bounds are inclusive UTC hours, so by default 18:59:59 is not off-hours."""
    first_hour, last_hour = business_hours
    return ~F.col("hour_utc").between(first_hour, last_hour)


def is_weekend() -> Column:
    return F.col("dow_utc").isin(*vocabulary.WEEKEND_DAYS)


def is_service_account(prefix: str = vocabulary.SERVICE_PREFIX) -> Column:
    """Match service accounts by user ID prefix. The OS system account is not a service account."""
    return F.col("user_id").startswith(prefix)


def is_human_account() -> Column:
    """Match accounts other than service accounts and the OS system account."""
    return ~is_service_account() & (F.col("user_id") != vocabulary.SYSTEM_ACCOUNT)


def is_service_misuse(prefix: str = vocabulary.SERVICE_PREFIX) -> Column:
    """Match interactive activity by service accounts: browsing, admin access or exports."""
    return is_service_account(prefix) & (
        is_browsing() | is_admin_resource() | F.col("resource").contains("export")
    )


def is_former(suffixes: Iterable[str] = vocabulary.FORMER_EMPLOYEE_SUFFIXES) -> Column:
    """Match former employees' accounts by user ID suffix."""
    return reduce(
        or_, (F.col("user_id").endswith(suffix) for suffix in suffixes), F.lit(False)
    )


def is_internal_ip(networks: Iterable[str] = vocabulary.INTERNAL_NETWORKS) -> Column:
    """Match events with a non-null IP address inside the internal networks."""
    address = F.col("user_ip")
    return address.isNotNull() & in_networks(address, networks)


def is_external(networks: Iterable[str] = vocabulary.INTERNAL_NETWORKS) -> Column:
    """Match events with a non-null IP address outside the internal networks. All IPv6 addresses are external."""
    address = F.col("user_ip")
    return address.isNotNull() & ~in_networks(address, networks)


def is_export() -> Column:
    """Match events with a `rows_exported` detail, even if its value is null or unparseable."""
    return has_detail_key("rows_exported")


def is_large_export(threshold: int = 1000) -> Column:
    """Match exports of more than `threshold` rows, including counts that overflow 64 bits."""
    return get_detail_integer_string("rows_exported").try_cast("double") > threshold


def is_blank(value: Column) -> Column:
    """Match strings that are null, empty or only spaces."""
    return F.coalesce(F.trim(value), F.lit("")) == ""


def is_missing_ticket(key: str = "ticket_id") -> Column:
    """Match events whose change ticket is missing, null or blank."""
    return is_blank(get_detail_string(key))
