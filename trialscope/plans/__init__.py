"""Analytical jobs, each ``job(spark, source, **params) -> DataFrame``."""
