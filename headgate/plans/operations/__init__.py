"""Operational jobs: demo tables, table profiling, run metrics and the scheduled run."""
