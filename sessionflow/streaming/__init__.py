"""Continuous and incremental maintenance of the session, funnel and score tables."""
