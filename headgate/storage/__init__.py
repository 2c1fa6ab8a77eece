"""Storage for job output: Parquet tables with atomic commits, run logs and scratch space."""
