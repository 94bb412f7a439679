"""Continuous ingestion and real-time alerts with Structured Streaming.

Audit events can arrive weeks late and must still be processed, so no job here uses a watermark
to drop late data. Each job stores its checkpoint and output in the same directory, and resumes
from there after a restart with exactly-once semantics.
"""
