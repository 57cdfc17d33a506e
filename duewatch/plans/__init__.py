"""Batch work, by subject.

Each module has transformations from DataFrames to DataFrames, followed by its jobs. A job takes a session
and the folder of input tables, writes whatever it maintains to a store, and returns its result. The `sql`
module of a package states the same results as plain DuckDB queries, which the tests compare with.
"""
