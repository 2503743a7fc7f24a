"""Raw tables by catalog name."""

from __future__ import annotations

import tempfile

import pytest

from trialscope.plans.attributes import first_demo_period
from trialscope.sources.tables import Tables


def test_jobs_read_tables_of_a_catalog_schema(spark, sf001):
    spark.sql(f"CREATE SCHEMA spark_catalog.sales LOCATION '{tempfile.mkdtemp(prefix='schema-')}'")
    for name in ("plans", "subscriptions"):
        spark.sql(f"CREATE TABLE spark_catalog.sales.{name} USING parquet LOCATION '{sf001}/{name}.parquet'")
    t = Tables.from_catalog(spark, "spark_catalog.sales")
    assert first_demo_period(spark, t).exceptAll(first_demo_period(spark, sf001)).count() == 0 < first_demo_period(spark, t).count()
    with pytest.raises(KeyError):
        t["companies"]
