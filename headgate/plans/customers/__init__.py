"""Customer jobs: ingestion, validation, reports, current and historical records, and source monitoring."""
