"""Batch jobs that read input tables, apply operators, publish the results and record run metadata.

Every job is called as `job(spark, source)` and returns its result as a DataFrame. `source` specifies the location of
the input tables (see `headgate.sources.tables`). Jobs that write output accept a `warehouse` and default to a new
scratch warehouse. Validation jobs return their result whether the checks pass or fail; with `strict=True` they raise
`CheckFailed` on failure.
"""
