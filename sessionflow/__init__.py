"""Clickstream analytics on Spark.

Turns nested web-shop event exports into sessions with pre-purchase
features, weekly funnel facts, ranked drop-off issues, propensity-model
evaluations, review lists, decision tables and data-quality audits.

Every operator is a function from DataFrames to a DataFrame; the job
functions in :mod:`sessionflow.plans` chain them from the raw tables and
write the curated and report tables.
"""

__version__ = "0.1.0"
