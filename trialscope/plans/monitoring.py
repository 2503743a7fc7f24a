"""Regular reports: monthly growth, daily event volume and a profile of the raw tables."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope import vocab
from trialscope.functions import month_start, parse_date_key, safe_ratio
from trialscope.session import materialize
from trialscope.sources.ingest import companies_current, event_ingest
from trialscope.sources.tables import SCHEMAS, Tables, as_tables

GROWTH_MEASURES = ("sign_ups", "finished", "sales_qualified", "new_paying", "returned", "lost", "paying")


def monthly_growth_report(spark: SparkSession, source: "str | Tables", *, finish_event: str = vocab.WIZARD_COMPLETED) -> DataFrame:
    """Companies per month and country that signed up, finished onboarding, qualified, started, resumed, stopped and kept paying.

    A company counts in the month it first did the step. Nobody counts as lost
    after the latest month of revenue facts.
    """
    t = as_tables(spark, source)
    su, rf = t.sign_ups, t.revenue_facts

    def first_month(rows: DataFrame, company: str, when: "str | F.Column", measure: str) -> DataFrame:
        return (rows.groupBy(F.col(company).alias("id_company")).agg(month_start(F.min(when)).alias("month"))
                .select("id_company", "month", F.lit(measure).alias("measure")))

    paying = (rf.filter(rf.is_paying_logo == "yes").select("id_company", month_start("date").alias("month"))
              .filter(F.col("id_company").isNotNull() & F.col("month").isNotNull()).distinct())
    by_month = Window.partitionBy("id_company").orderBy("month")
    paying = paying.select("id_company", "month", F.lag("month").over(by_month).alias("before"), F.lead("month").over(by_month).alias("after"))
    next_month = F.add_months("month", 1)
    latest = rf.agg(month_start(F.max("date"))).scalar()
    state = F.when(F.col("before").isNull(), "new_paying").when(F.col("before") < F.add_months("month", -1), "returned")
    lost = (paying.filter(F.col("after").isNull() | (F.col("after") > next_month)).select("id_company", next_month.alias("month"))
            .filter(F.col("month") <= latest))
    steps = [
        first_month(su.filter(su.event_type == "LOGO"), "id_company", parse_date_key("id_date_registration"), "sign_ups"),
        first_month(event_ingest(spark, t).filter(F.col("event_name") == finish_event), "id_company", "event_time", "finished"),
        first_month(t.crm_leads, "company_id", "fecha_sql", "sales_qualified"),
        paying.select("id_company", "month", F.explode(F.array(F.lit("paying"), state)).alias("measure")),
        lost.select("id_company", "month", F.lit("lost").alias("measure")),
    ]
    rows = functools.reduce(DataFrame.union, steps).filter(
        F.col("id_company").isNotNull() & F.col("month").isNotNull() & F.col("measure").isNotNull())
    country = companies_current(spark, t).select("id_company", F.col("appversion").alias("country"))
    return (rows.join(country, "id_company", "left").groupBy("month", "country")
            .agg(*(F.count_if(F.col("measure") == m).alias(m) for m in GROWTH_MEASURES)))


def event_volume_watch(spark: SparkSession, source: "str | Tables", *, days: int = 28) -> DataFrame:
    """Each event's volume per day against the mean of the ``days`` before, to spot broken tracking.

    A name that falls silent keeps its rows, with 0 events, for ``days`` days. Every
    day's count is handed to the days after it, so one aggregate gives both numbers.
    """
    events = event_ingest(spark, source).withColumn("day", F.to_date("event_time")).filter(F.col("day").isNotNull())
    daily = materialize(events.groupBy("event_name", "day").agg(F.count("*").alias("n"), F.count_distinct("id_company").alias("who")))
    latest = daily.agg(F.max("day")).scalar()
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("ahead")
    today = F.col("ahead") == 0
    return (daily.select("*", ahead).withColumn("event_date", F.date_add("day", F.col("ahead"))).filter(F.col("event_date") <= latest)
            .groupBy("event_name", "event_date")
            .agg(F.sum(F.when(today, F.col("n")).otherwise(0)).alias("events"), F.sum(F.when(today, F.col("who")).otherwise(0)).alias("companies"),
                 (F.sum(F.when(today, 0).otherwise(F.col("n"))) / F.lit(float(days))).alias("usual"))
            .withColumn("ratio", safe_ratio("events", "usual")))


def raw_table_profile(spark: SparkSession, source: "str | Tables", *, prefix: str = "raw_") -> DataFrame:
    """Rows, nulls and approximate number of distinct values of each column of every raw table.

    The tables are first given catalog names, ``prefix`` and the table's name, and read by these.
    """
    t = as_tables(spark, source)

    def profile(name: str) -> DataFrame:
        t[name].createOrReplaceTempView(prefix + name)
        table = spark.table(prefix + name)
        columns = [F.struct(F.lit(c).alias("column_name"), F.count("*").alias("row_count"), F.count_if(F.col(c).isNull()).alias("null_count"),
                            F.approx_count_distinct(c, 0.02).alias("distinct_count")) for c in table.columns]
        return table.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))

    return functools.reduce(DataFrame.union, map(profile, SCHEMAS))
