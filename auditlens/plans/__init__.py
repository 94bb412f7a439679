"""Multi-step jobs that read, transform and write data: ingestion, the report pack, the dashboard and SQL scripts."""
