"""PySpark jobs for customer data quality, clickstream features and churn prediction.

`headgate.jobs` lists every job. See `python -m headgate --help` to run them from the command line.
"""
