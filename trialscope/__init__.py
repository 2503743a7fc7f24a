"""trialscope: demo-to-paid product analytics as Spark DataFrame jobs.

The library turns the raw tables of a subscription software business (sign-ups,
product event streams, demo subscriptions, revenue facts, sales contacts, users,
audit log, CRM leads, accountant invitations) into de-duplicated building blocks,
wide per-company attribution tables, ideal-customer cohorts, revenue rates,
data-quality checks and a demo-period engagement scorecard.

Every job is a function ``job(spark, source, **params) -> DataFrame`` where
``source`` is a folder of Parquet tables or a :class:`trialscope.sources.Tables`.
Jobs only build lazy plans; the caller decides when to act.
"""

from trialscope.session import build_session, checkpoint_dir
from trialscope.sources.tables import Tables, as_tables

__all__ = ["Tables", "as_tables", "build_session", "checkpoint_dir"]
