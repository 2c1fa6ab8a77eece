"""Clickstream jobs: the merged event table, audits and user behaviour reports."""
