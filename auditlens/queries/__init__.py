"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

A query runs an operator or job on the directory's tables with the default audit settings.
Each has a `<NAME>_SQL` reference implementation in DuckDB SQL, and the tests assert that the results match.
"""
