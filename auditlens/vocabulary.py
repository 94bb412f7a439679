"""Documented values of the event columns.

The lists are not exhaustive: events may contain other values, which every job passes through.
"""

SOURCE_SYSTEMS = ("dc-01", "auth-svc", "portal-web", "check-api", "db-prod")
AUTHENTICATION_SYSTEMS = ("dc-01", "auth-svc")

RESULTS = ("SUCCESS", "FAILURE", "ERROR")

# Actions of the authentication, web and database sources, in that order.
ACTIONS = (
    "LOGIN",
    "LOGOUT",
    "PASSWORD_CHANGE",
    "HEALTH_CHECK",
    "GET",
    "POST",
    "PUT",
    "DELETE",
    "VIEW",
    "SEARCH",
    "UPDATE",
    "QUERY",
    "SELECT",
    "INSERT",
    "BACKUP",
)
BROWSING_ACTIONS = ("VIEW", "SEARCH", "GET")
WRITING_ACTIONS = ("INSERT", "UPDATE", "DELETE")

# Keys in the free-form `details` column that hold a size or a duration.
MEASURES = ("rows_exported", "rows_affected", "duration_ms")

# Naming conventions for service and former-employee accounts.
SERVICE_PREFIX = "svc_"
SYSTEM_ACCOUNT = "SYSTEM"
FORMER_EMPLOYEE_SUFFIXES = ("_old", "_ex")

# CIDR ranges of the organisation's internal networks.
INTERNAL_NETWORKS = ("10.0.0.0/8", "192.168.0.0/16")

# First and last business hour in UTC (inclusive), and the ISO weekday numbers of the weekend.
BUSINESS_HOURS = (6, 18)
WEEKEND_DAYS = (6, 7)

# Default time zone for source timestamps that do not specify one.
LOCAL_ZONE = "Europe/Riga"

# Resources monitored by the detectors.
ADMIN_PATH = "/admin/"
EXPORT_ENDPOINT = "/api/v2/export"
AUDIT_LOG_TABLE = "audit_log"

# The `job` label of log streams that contain audit events.
AUDIT_JOB = "audit"
