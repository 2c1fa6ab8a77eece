"""Churn model training, evaluation and versioning."""
