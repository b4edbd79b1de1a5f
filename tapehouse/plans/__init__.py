"""Predefined pipelines over a folder of raw deliveries.

Each plan is a function that takes ``(spark, folder)`` and returns a single DataFrame. Plans that write
tables use a new warehouse under the session's shared folder. Each group of plans has a matching
``*_sql`` module with equivalent DuckDB queries, which the tests use to compute expected results.
"""
