"""Predefined queries. Each takes a session and a directory of Parquet exports and returns a DataFrame.

Queries use the default dates, folds and seeds. Starter models evaluate all their boosting rounds;
other models use the quick boosting config. Any output is written to a new subdirectory of the
session's shared directory. For other settings or paths, call the underlying functions directly.

``sql/`` holds independent DuckDB reference implementations of the queries expressible in SQL.
"""
