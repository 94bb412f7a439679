"""Settings for the current audit, used as defaults by the built-in queries."""

# The audit period in UTC. Both bounds are inclusive.
AUDIT_MONTH = "2026-03"
PERIOD_START = "2026-03-01 00:00:00"
PERIOD_END = "2026-04-01 00:00:00"

# The one-hour incident window, and the IP address and account under investigation.
INCIDENT_START = "2026-03-12 10:00:00"
INCIDENT_END = "2026-03-12 11:00:00"
SUSPECT_IP = "203.0.113.77"
TRACKED_ACCOUNT = "svc_relay"

# Systems that allow bulk data exports.
DATABASE_SYSTEM = "db-prod"
BULK_DATA_SYSTEMS = ("portal-web", DATABASE_SYSTEM)

# Train/test split: models are trained on data before this date and tested on the rest.
TEST_START_DATE = "2026-03-23"
