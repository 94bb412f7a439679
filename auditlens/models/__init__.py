"""Scoring models for what static rules miss: anomalous days, human-operated service accounts and events to review."""
