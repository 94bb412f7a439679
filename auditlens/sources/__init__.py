"""Data sources and sinks: delivered files, the event table, the log store and result tables."""
