"""Training, evaluation and scoring jobs for the churn model."""
