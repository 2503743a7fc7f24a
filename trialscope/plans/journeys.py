"""The order in which companies do things in the product."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope import vocab
from trialscope.functions import category_of, safe_ratio
from trialscope.plans.outcomes import demo_companies
from trialscope.session import materialize
from trialscope.sources.ingest import companies_current, event_ingest
from trialscope.sources.tables import Tables, as_tables


def reached_steps(events: DataFrame, steps: Sequence[str], within_days: int) -> DataFrame:
    """``id_company, steps``: how many of the ``steps`` each company did in their order.

    Reads ``id_company, event_name, event_time``. Each event must be later than one
    that reached the step before, by at most ``within_days`` times 24 hours; any such choice
    counts. Companies that never did the first step are left out.

    Time is cut into stretches of that length. What an event can follow lies in its
    own stretch or the one before: there it follows if anything is earlier, here if
    the latest is near enough. So a company's events meet two times for each
    stretch, never each other, however many there are.
    """
    stretch = F.floor(F.datediff(F.to_date("event_time"), F.lit("1970-01-01").cast("date")) / within_days)
    events = events.withColumn("stretch", stretch)
    reached = events.filter(F.col("event_name") == steps[0])
    companies = [reached.select("id_company", F.lit(1).alias("step"))]
    for step, name in enumerate(steps[1:], 2):
        ends = reached.groupBy("id_company", "stretch").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        none = F.lit(None).cast("timestamp_ntz")
        before = (ends.select("id_company", "stretch", "first", none.alias("last"))
                  .union(ends.select("id_company", F.col("stretch") + 1, none, "last"))
                  .groupBy("id_company", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")))
        near = F.col("last") >= F.col("event_time") - F.make_dt_interval(F.lit(within_days))
        reached = (events.filter(F.col("event_name") == name).join(before, ["id_company", "stretch"])
                   .filter((F.col("first") < F.col("event_time")) | near).select(*events.columns))
        companies.append(reached.select("id_company", F.lit(step).alias("step")))
    rows = companies[0]
    for more in companies[1:]:
        rows = rows.union(more)
    return rows.groupBy("id_company").agg(F.max("step").alias("steps"))


def ordered_onboarding(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT,
                       steps: Sequence[str] = vocab.ONBOARDING_STEPS, within_days: int = 7) -> DataFrame:
    """How many companies get to each onboarding step in the intended order and without a long pause, per country."""
    t = as_tables(spark, source)
    events = materialize(event_ingest(spark, t).filter((F.col("id_product") == product_id) & F.col("event_name").isin(list(steps)))
                         .select("id_company", "event_name", "event_time"))
    country = companies_current(spark, t).select("id_company", F.col("appversion").alias("country"))
    counts = (reached_steps(events, steps, within_days).join(country, "id_company", "left")
              .groupBy("country").agg(F.array(*(F.count_if(F.col("steps") >= step) for step in range(1, len(steps) + 1))).alias("reached")))
    names = F.array(*map(F.lit, steps))
    return (counts.select("country", "reached", F.posexplode("reached").alias("at", "companies"))
            .select("country", (F.col("at") + 1).alias("step"), F.get(names, F.col("at")).alias("event_name"), "companies",
                    safe_ratio("companies", F.get("reached", F.lit(0))).alias("from_first"),
                    safe_ratio("companies", F.get("reached", F.col("at") - 1)).alias("from_previous")))


ORDERED_ONBOARDING_SQL = r"""
WITH RECURSIVE steps(step, event_name) AS (VALUES (1, 'ac-wizard-started'), (2, 'ac-role-chosen'), (3, 'ac-profile-completed'),
  (4, 'ac-tax-info-saved'), (5, 'ac-wizard-completed')),
clean AS (
  SELECT DISTINCT id_company, replace(regexp_replace(event_name, '^\s+|\s+$', '', 'g'), 'app', 'ac') AS event_name, event_time
  FROM product_events WHERE id_product = 2 AND id_company IS NOT NULL AND event_name IS NOT NULL),
events AS (SELECT id_company, step, event_time FROM clean JOIN steps USING (event_name)),
reached AS (
  SELECT * FROM events WHERE step = 1
  UNION
  SELECT e.* FROM reached r JOIN events e ON e.id_company = r.id_company AND e.step = r.step + 1
    AND e.event_time > r.event_time AND e.event_time <= r.event_time + INTERVAL 168 HOUR),
country AS (
  SELECT id_company, appversion AS country FROM (SELECT DISTINCT * FROM companies)
  QUALIFY row_number() OVER (PARTITION BY id_company ORDER BY registration_date DESC,
    (appversion IS NOT NULL)::INT + (profile IS NOT NULL)::INT + (sector IS NOT NULL)::INT + (segment_type_sales IS NOT NULL)::INT
      + (segment_type_onb IS NOT NULL)::INT + (employeesnumber IS NOT NULL)::INT + (phone IS NOT NULL)::INT DESC,
    profile NULLS LAST, sector NULLS LAST, segment_type_sales NULLS LAST, segment_type_onb NULLS LAST,
    employeesnumber NULLS LAST, phone NULLS LAST, appversion NULLS LAST) = 1),
furthest AS (SELECT id_company, MAX(step) AS furthest FROM reached GROUP BY 1),
counted AS (
  SELECT country, step, event_name, COUNT(*) FILTER (furthest >= step) AS companies
  FROM furthest LEFT JOIN country USING (id_company) CROSS JOIN steps GROUP BY ALL)
SELECT country, step, event_name, companies,
  companies / NULLIF(first_value(companies) OVER (PARTITION BY country ORDER BY step), 0) AS from_first,
  companies / NULLIF(lag(companies) OVER (PARTITION BY country ORDER BY step), 0) AS from_previous
FROM counted
"""


def chance_to_pay(steps: Mapping[tuple[str, str], int], removed: str | None = None) -> float:
    """Chance that a walk from ``start`` ends in ``paid``, by the number of steps from each state to each other.

    With ``removed``, every step into that state leads to ``lost`` instead.
    """
    states = sorted({one for one, _ in steps})
    number = {state: k for k, state in enumerate(states)}
    onward, paid, leaving = np.zeros((len(states), len(states))), np.zeros(len(states)), np.zeros(len(states))
    for (one, other), n in steps.items():
        leaving[number[one]] += n
        if other == "paid":
            paid[number[one]] += n
        elif other != "lost" and other != removed:
            onward[number[one], number[other]] += n
    chances = np.linalg.solve(np.eye(len(states)) - onward / leaving[:, None], paid / leaving)
    return float(chances[number["start"]])


def event_removal_effect(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT) -> DataFrame:
    """Payments that would be lost if an event were removed from all paths through the demo.

    A company's path are the feature events of its demo in order, then whether it
    paid. Spark counts the steps between events; what reaches the machine that solves
    the chances is a count for each pair of event names in the product's categories.
    """
    t = as_tables(spark, source)
    companies = materialize(demo_companies(spark, t, product_id=product_id))
    category = category_of("event_name")
    window = companies.select("id_company", "first_day", "last_day_adj", F.when(F.col("purchase_date").isNotNull(), "paid").otherwise("lost").alias("end"))
    events = (event_ingest(spark, t).filter((F.col("id_product") == product_id) & category.isNotNull() & (category != "Onboarding"))
              .select("id_company", "event_name", "event_time").join(window, "id_company")
              .filter(F.to_date("event_time").between(F.col("first_day"), F.col("last_day_adj"))))
    path = Window.partitionBy("id_company").orderBy("event_time", "event_name")
    ordered = materialize(events.select("id_company", "event_name", "end", F.coalesce(F.lag("event_name").over(path), F.lit("start")).alias("before"),
                                        F.lead("event_name").over(path).isNull().alias("last")))
    empty = window.join(ordered.select("id_company").distinct(), "id_company", "left_anti")
    steps = (ordered.select(F.col("before").alias("one"), F.col("event_name").alias("other"))
             .union(ordered.filter("last").select("event_name", "end")).union(empty.select(F.lit("start"), "end"))
             .groupBy("one", "other").count())
    counted = {(r.one, r.other): r["count"] for r in steps.collect()}
    users = {r.event_name: r.companies for r in ordered.groupBy("event_name").agg(F.count_distinct("id_company").alias("companies")).collect()}
    total = chance_to_pay(counted) if counted else 0.0
    effects = {name: 1 - chance_to_pay(counted, name) / total if total else None for name in users}
    paid, whole = sum(n for (_, other), n in counted.items() if other == "paid"), sum(effect or 0 for effect in effects.values())
    rows = [(name, users[name], None if effect is None else round(effect, 6), paid * effect / whole if whole else None) for name, effect in effects.items()]
    return spark.createDataFrame(rows, "event_name string, companies long, removal_effect double, payments double")
