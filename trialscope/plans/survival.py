"""How long demo companies stay unpaid, with those that have not paid yet counted for as long as they were watched."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope import vocab
from trialscope.functions import date_lit
from trialscope.plans.outcomes import demo_companies
from trialscope.session import materialize
from trialscope.sources.ingest import companies_current
from trialscope.sources.tables import Tables, as_tables

ARMS = ("listed", "rest")


def log_rank(days: DataFrame) -> tuple[float | None, float | None]:
    """Chi-square with one degree of freedom and its p-value for two groups; both null if nothing can differ.

    Reads a row for each day with an event: ``risk_0``, ``risk_1``, ``paid_0`` and ``paid_1``.
    """
    at_risk = (F.col("risk_0") + F.col("risk_1")).cast("double")
    paid = F.col("paid_0") + F.col("paid_1")
    share = F.col("risk_0") / at_risk
    spread = F.when(at_risk > 1, paid * share * (1 - share) * (at_risk - paid) / (at_risk - 1)).otherwise(0.0)
    excess, variance = days.agg(F.sum(F.col("paid_0") - paid * share), F.sum(spread)).first()
    if not variance:
        return None, None
    chi_square = excess * excess / variance
    return chi_square, math.erfc(math.sqrt(chi_square / 2))


def payment_survival(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT) -> DataFrame:
    """Share of demo companies still unpaid after each day on which one paid, for listed companies and the rest.

    Companies without a payment count up to the last day of the revenue facts. The
    log-rank test over both arms stands in every row. Companies are first added up
    by day, so all that follows has a row for each day since the first demo at most.
    """
    t = as_tables(spark, source)
    last_day = t.revenue_facts.agg(F.max("date")).scalar()
    listed = t.cohort_ids.select("id_company").distinct().withColumn("listed", F.lit(True))
    watched = (demo_companies(spark, t, product_id=product_id).join(listed, "id_company", "left").withColumn("last_day", last_day)
               .filter(F.col("first_day") <= F.col("last_day"))
               .select(F.coalesce("listed", F.lit(False)).alias("listed"), F.col("purchase_date").isNotNull().alias("paid"),
                       F.datediff(F.coalesce("purchase_date", "last_day"), "first_day").alias("day")))
    in_arm = (F.col("listed"), ~F.col("listed"))
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = watched.groupBy("day").agg(*(F.count_if(arm).alias(f"left_{k}") for k, arm in enumerate(in_arm)),
                                      *(F.count_if(arm & F.col("paid")).alias(f"paid_{k}") for k, arm in enumerate(in_arm)))
    days = materialize(days.select("day", "paid_0", "paid_1", *(F.sum(f"left_{k}").over(later).alias(f"risk_{k}") for k in (0, 1)))
                       .filter(F.col("paid_0") + F.col("paid_1") > 0))
    chi_square, p_value = log_rank(days)
    arms = [days.filter(F.col(f"paid_{k}") > 0)
            .select(F.lit(arm).alias("arm"), "day", F.col(f"risk_{k}").alias("at_risk"), F.col(f"paid_{k}").alias("paid"),
                    F.product(1 - F.col(f"paid_{k}") / F.col(f"risk_{k}")).over(earlier).alias("unpaid_share")) for k, arm in enumerate(ARMS)]
    return arms[0].union(arms[1]).select("*", F.lit(chi_square).cast("double").alias("chi_square"), F.lit(p_value).cast("double").alias("p_value"))


def payment_forecast(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT,
                     as_of: _dt.date = _dt.date(2025, 12, 1), weeks: int = 8) -> DataFrame:
    """Companies expected to start paying in each of the next weeks, per country, and how many did.

    The chance to pay on a day of the demo and after is the share of earlier companies
    that paid on it, among those that got there unpaid before ``as_of``. Companies are
    added up by country and day first, so the forecast has ``7 * weeks`` rows for each of these.
    """
    t = as_tables(spark, source)
    today = date_lit(as_of)
    country = companies_current(spark, t).select("id_company", F.col("appversion").alias("country"))
    known = F.col("purchase_date") < today
    rows = (demo_companies(spark, t, product_id=product_id).filter(F.col("first_day") < today).join(country, "id_company", "left")
            .select("country", F.coalesce(known, F.lit(False)).alias("paid"), F.datediff(today, "first_day").alias("age"),
                    F.datediff("purchase_date", "first_day").alias("paid_on"), F.datediff("purchase_date", today).alias("later")))
    rows = materialize(rows)
    reached = F.sum("left").over(Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0))
    rates = (rows.groupBy(F.when(F.col("paid"), F.col("paid_on")).otherwise(F.col("age") - 1).alias("day"))
             .agg(F.count("*").alias("left"), F.count_if("paid").alias("n")).select("day", (F.col("n") / reached).alias("rate")))
    week = lambda days: F.floor(F.col(days) / 7).cast("int") + 1
    still_open = rows.filter(~F.col("paid"))
    ahead = (still_open.groupBy("country", "age").agg(F.count("*").alias("open"))
             .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(7 * weeks - 1)))).withColumn("day", F.col("age") + F.col("ahead"))
             .join(rates, "day", "left").na.fill(0.0, ["rate"]))
    before = Window.partitionBy("country", "age").orderBy("ahead").rowsBetween(Window.unboundedPreceding, -1)
    unpaid = F.coalesce(F.product(1 - F.col("rate")).over(before), F.lit(1.0))
    expected = (ahead.withColumn("expected", F.col("open") * F.col("rate") * unpaid)
                .groupBy("country", week("ahead").alias("week")).agg(F.sum("open").alias("open"), F.sum("expected").alias("expected"))
                .withColumn("open", (F.col("open") / 7).cast("long")))
    actual = (still_open.filter(F.col("later") < 7 * weeks).groupBy(F.col("country").alias("paid_country"), week("later").alias("paid_week"))
              .agg(F.count("*").alias("actual")))
    return (expected.join(actual, F.col("country").eqNullSafe(F.col("paid_country")) & (F.col("week") == F.col("paid_week")), "left")
            .select("country", "week", "open", "expected", F.coalesce("actual", F.lit(0)).alias("actual")))
