"""Predefined queries over a data directory. Each is a function of `(spark, data_dir)` that returns a DataFrame.

See `queries.data` for the available tables. Queries that run a job write its output to a new scratch directory and
read their results from there.
"""
