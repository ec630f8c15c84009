"""Batch jobs, grouped by domain.

A job is a function that takes `(spark, data_dir)` and returns a DataFrame. Input tables in
`data_dir` are read-only; jobs that write output accept an optional `location`. The logic lives in
reusable DataFrame transformations. A `.sql` file next to a job provides a DuckDB reference
implementation, and the tests check that both produce the same result.
"""
