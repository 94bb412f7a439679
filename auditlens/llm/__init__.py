"""Operators for preprocessing LLM training corpora.

Spark handles partitioning and shuffling; within each task, NumPy processes a few megabytes at a time.
Nothing else in the library imports this package.
"""
