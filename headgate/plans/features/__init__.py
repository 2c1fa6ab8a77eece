"""Jobs that build, refresh and monitor the per-user feature table."""
