"""Column expressions for audit data. All run in the JVM and are independent of the session time zone."""
