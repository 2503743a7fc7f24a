"""Per-company attributes: demo period and its adjusted end, acquisition channel,
company size, revenue tier, registration device and platform, user position,
sales contacts, onboarding finish and milestones, product-qualified events.

These are the shared building blocks of the wide attribution tables and the
cohort studies. Each returns at most one row per company unless it says
otherwise; "first row per key" is either a ``row_number() = 1`` window
(planned with a partial group limit before the shuffle) or, over event-scale
inputs, a ``min(struct(...))`` aggregate with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import vocab
from trialscope.functions import (
    channel_group, contact_status as contact_status_of, date_lit, device_class,
    employee_band as employee_band_of, event_date, json_text, renamed_event,
    revenue_tier as revenue_tier_of, ts_lit,
)
from trialscope.operators.ranking import first_per_key
from trialscope.plans.base import demo_plan_ids, onboarding_finished, user_actions
from trialscope.sources.tables import Tables, as_tables

D = _dt.date
TS = _dt.datetime


# --------------------------------------------------------------------------- demo window

def first_demo_subscription(t: Tables, *, product_id: int = vocab.ACCOUNTING_PRODUCT, plan_pattern: str = "demo") -> DataFrame:
    """The subscription and plan columns of each company's first demo (earliest start, then smallest id)."""
    plans = demo_plan_ids(t, plan_pattern, product_id).select("id_plan", "plan_name", "internal_name")
    subs = t.subscriptions
    cands = subs.join(plans, subs.idplan == plans.id_plan, "inner")
    return first_per_key(cands, ["idcompany"], [F.col("datestart").asc_nulls_last(), F.col("id").asc_nulls_last()])


def first_demo_period(spark: SparkSession, source: "str | Tables", *,
                      product_id: int = vocab.ACCOUNTING_PRODUCT, plan_pattern: str = "demo") -> DataFrame:
    """Each company's first demo subscription of one product (earliest start, then smallest id)."""
    first = first_demo_subscription(as_tables(spark, source), product_id=product_id, plan_pattern=plan_pattern)
    return first.select(F.col("idcompany").alias("id_company"),
                        F.col("internal_name").alias("demo_internal_name"),
                        F.col("datestart").alias("demo_start"), F.col("dateend").alias("demo_end"))


FIRST_DEMO_PERIOD_SQL = """
SELECT id_company, demo_internal_name, demo_start, demo_end FROM (
  SELECT s.idcompany AS id_company, p.internal_name AS demo_internal_name, s.datestart AS demo_start,
         s.dateend AS demo_end,
         row_number() OVER (PARTITION BY s.idcompany ORDER BY s.datestart, s.id) AS rn
  FROM subscriptions s JOIN plans p ON s.idplan = p.id_plan
  WHERE p.id_product = 2 AND p.plan_name ILIKE '%demo%') WHERE rn = 1
"""


def purchases(t: Tables, *, product_id: int = vocab.ACCOUNTING_PRODUCT) -> DataFrame:
    """Earliest first-order date of the product per company (``event_product = 'NEW'``)."""
    rf = t.revenue_facts
    return (rf.filter((rf.id_product == product_id) & (rf.event_product == "NEW"))
            .groupBy("id_company").agg(F.min("date").alias("purchase_date")))


def demo_window(spark: SparkSession, source: "str | Tables", *,
                product_id: int = vocab.ACCOUNTING_PRODUCT, demo_days: int = 15) -> DataFrame:
    """Companies with a first demo: start and end (timestamps), purchase and adjusted end.

    ``demo_end_adj`` is the earlier of the purchase date (2099-12-31 when none)
    and the demo end date (start + ``demo_days`` when open).
    """
    t = as_tables(spark, source)
    demo = first_demo_period(spark, t, product_id=product_id)
    out = demo.join(purchases(t, product_id=product_id), "id_company", "left")
    end = F.coalesce(F.to_date("demo_end"), F.date_add(F.to_date("demo_start"), demo_days))
    return out.withColumn("demo_end_adj", F.least(F.coalesce("purchase_date", date_lit(vocab.NO_PURCHASE)), end))


def adjusted_demo_end(spark: SparkSession, source: "str | Tables", *,
                      product_id: int = vocab.ACCOUNTING_PRODUCT, demo_days: int = 15) -> DataFrame:
    """Per company: demo start and end, purchase date and the evaluation-window end under both rules.

    ``end_least`` is the earlier of (purchase, else 2099-12-31) and (demo end,
    else start + 15 days); ``end_case`` is the purchase when it precedes the
    demo end, else the demo end. Companies with a demo or a purchase appear.
    """
    t = as_tables(spark, source)
    demo = (first_demo_period(spark, t, product_id=product_id)
            .select("id_company", F.to_date("demo_start").alias("demo_start"),
                    F.to_date("demo_end").alias("demo_end")))
    out = demo.join(purchases(t, product_id=product_id), "id_company", "full_outer")
    end_least = F.least(F.coalesce("purchase_date", date_lit(vocab.NO_PURCHASE)),
                        F.coalesce("demo_end", F.date_add("demo_start", demo_days)))
    end_case = F.when(F.col("purchase_date") < F.col("demo_end"), F.col("purchase_date")).otherwise(F.col("demo_end"))
    return (out.select("id_company", "demo_start", "demo_end", "purchase_date",
                       end_least.alias("end_least"), end_case.alias("end_case"))
            .withColumn("demo_days", F.datediff("end_case", "demo_start")))


_DEMO_SQL = """
demo AS (
  SELECT id_company, demo_start, demo_end FROM (
    SELECT s.idcompany AS id_company, s.datestart AS demo_start, s.dateend AS demo_end,
           row_number() OVER (PARTITION BY s.idcompany ORDER BY s.datestart, s.id) AS rn
    FROM subscriptions s JOIN plans p ON s.idplan = p.id_plan
    WHERE p.id_product = 2 AND p.plan_name ILIKE '%demo%') WHERE rn = 1),
buy AS (
  SELECT id_company, MIN(date) AS purchase_date FROM revenue_facts
  WHERE id_product = 2 AND event_product = 'NEW' GROUP BY id_company),
win AS (
  SELECT demo.id_company, demo.demo_start, demo.demo_end, buy.purchase_date,
    LEAST(COALESCE(buy.purchase_date, DATE '2099-12-31'),
          COALESCE(CAST(demo.demo_end AS DATE), CAST(demo.demo_start AS DATE) + 15)) AS demo_end_adj
  FROM demo LEFT JOIN buy ON demo.id_company = buy.id_company)"""

ADJUSTED_DEMO_END_SQL = f"""
WITH {_DEMO_SQL},
j AS (
  SELECT COALESCE(d.id_company, b.id_company) AS id_company, CAST(d.demo_start AS DATE) AS demo_start,
         CAST(d.demo_end AS DATE) AS demo_end, b.purchase_date
  FROM demo d FULL OUTER JOIN buy b ON d.id_company = b.id_company),
k AS (
  SELECT *, LEAST(COALESCE(purchase_date, DATE '2099-12-31'), COALESCE(demo_end, demo_start + 15)) AS end_least,
         CASE WHEN purchase_date < demo_end THEN purchase_date ELSE demo_end END AS end_case
  FROM j)
SELECT id_company, demo_start, demo_end, purchase_date, end_least, end_case,
       CAST(end_case - demo_start AS INTEGER) AS demo_days
FROM k
"""


# --------------------------------------------------------------------------- PQL

def first_pql_unwindowed(spark: SparkSession, source: "str | Tables", *,
                         start: "TS | D" = D(2025, 9, 1), stream: str = "ac",
                         events: Sequence[str] = vocab.PQL_INVOICE_EVENTS) -> DataFrame:
    """First date of a product-qualified invoice event per company since ``start`` (no window check)."""
    ev = as_tables(spark, source).product_events
    return (ev.filter((ev.stream == stream) & (ev.event_time >= ts_lit(start)) & ev.event_name.isin(list(events)))
            .groupBy("id_company").agg(F.min(event_date("event_time")).alias("first_pql_date")))


FIRST_PQL_UNWINDOWED_SQL = """
SELECT id_company, MIN(CAST(event_time AS DATE)) AS first_pql_date FROM product_events
WHERE stream = 'ac' AND event_time >= TIMESTAMP '2025-09-01 00:00:00'
  AND event_name IN ('ac-sale-invoice-drafted', 'ac-sale-invoice-issued')
GROUP BY id_company
"""


def validated_first_pql(spark: SparkSession, source: "str | Tables", *,
                        product_id: int = vocab.ACCOUNTING_PRODUCT, start: "TS | D" = D(2025, 9, 1)) -> DataFrame:
    """First PQL date per company, kept only inside ``[demo start date, adjusted demo end]``."""
    t = as_tables(spark, source)
    pql = first_pql_unwindowed(spark, t, start=start)
    win = demo_window(spark, t, product_id=product_id)
    out = pql.join(win, "id_company", "inner")
    return (out.filter((F.col("first_pql_date") >= F.to_date("demo_start"))
                       & (F.col("first_pql_date") <= F.col("demo_end_adj")))
            .select("id_company", "first_pql_date"))


_PQL_SQL = """
pql AS (
  SELECT id_company, MIN(CAST(event_time AS DATE)) AS first_pql_date FROM product_events
  WHERE stream = 'ac' AND event_time >= TIMESTAMP '2025-09-01 00:00:00'
    AND event_name IN ('ac-sale-invoice-drafted', 'ac-sale-invoice-issued')
  GROUP BY id_company),
vpql AS (
  SELECT pql.id_company, pql.first_pql_date FROM pql JOIN win ON pql.id_company = win.id_company
  WHERE pql.first_pql_date >= CAST(win.demo_start AS DATE) AND pql.first_pql_date <= win.demo_end_adj)"""

VALIDATED_FIRST_PQL_SQL = f"WITH {_DEMO_SQL},{_PQL_SQL}\nSELECT * FROM vpql"


def pql_first_by_rule(spark: SparkSession, source: "str | Tables", *,
                      product_id: int = vocab.ACCOUNTING_PRODUCT,
                      switch_date: D = vocab.PQL_SWITCH_DATE,
                      before: str = vocab.INVOICE_DRAFTED, after: str = vocab.INVOICE_ISSUED) -> DataFrame:
    """First product-qualified event time per company under the dated rule switch, inside the demo.

    Before ``switch_date`` the draft event qualifies, from it on the issued
    one. The window runs from the demo start time to the adjusted end date at
    00:00, so events later on the end day are outside.
    """
    t = as_tables(spark, source)
    ev = t.product_events
    name = renamed_event("event_name")
    switch = ts_lit(switch_date)
    rule = ((ev.event_time < switch) & (name == before)) | ((ev.event_time >= switch) & (name == after))
    qual = ev.filter(rule).select(F.col("id_company").alias("ev_company"), "event_time")
    win = demo_window(spark, t, product_id=product_id).select("id_company", "demo_start", "demo_end_adj")
    cond = ((qual.ev_company == win.id_company) & (qual.event_time >= win.demo_start)
            & (qual.event_time <= F.col("demo_end_adj").cast("timestamp_ntz")))
    return (qual.join(win, cond, "inner").groupBy("id_company")
            .agg(F.min("event_time").alias("first_pql_time")))


PQL_FIRST_BY_RULE_SQL = f"""
WITH {_DEMO_SQL},
q AS (
  SELECT id_company, event_time FROM product_events
  WHERE (event_time < TIMESTAMP '2025-08-01 00:00:00' AND replace(event_name, 'app', 'ac') = 'ac-sale-invoice-drafted')
     OR (event_time >= TIMESTAMP '2025-08-01 00:00:00' AND replace(event_name, 'app', 'ac') = 'ac-sale-invoice-issued'))
SELECT win.id_company, MIN(q.event_time) AS first_pql_time
FROM q JOIN win ON q.id_company = win.id_company
 AND q.event_time >= win.demo_start AND q.event_time <= CAST(win.demo_end_adj AS TIMESTAMP)
GROUP BY win.id_company
"""


def feature_events_window(spark: SparkSession, source: "str | Tables", *,
                          product_id: int = vocab.ACCOUNTING_PRODUCT,
                          features: Sequence[str] = vocab.FEATURE_EVENTS) -> DataFrame:
    """Feature events of each company from its onboarding finish date to its adjusted demo end."""
    t = as_tables(spark, source)
    finish = onboarding_finished(spark, t, product_id=product_id)
    win = demo_window(spark, t, product_id=product_id).select("id_company", "demo_end_adj")
    bounds = finish.join(win, "id_company", "inner")
    acts = (user_actions(spark, t, product_id=product_id)
            .filter(F.col("event_name").isin(list(features)))
            .select(F.col("id_company").alias("ev_company"), "event_name", "event_time", "event_date"))
    cond = ((acts.ev_company == bounds.id_company) & (acts.event_date >= bounds.onb_finished_date)
            & (acts.event_date <= bounds.demo_end_adj))
    return acts.join(bounds, cond, "inner").select("id_company", "event_name", "event_time").distinct()


FEATURE_EVENTS_WINDOW_SQL = f"""
WITH {_DEMO_SQL},
fin AS (
  SELECT id_company, MIN(CAST(event_time AS DATE)) AS onb_finished_date FROM product_events
  WHERE stream IN ('attribution','ac','pql') AND id_product = 2 AND event_name = 'ac-wizard-completed'
  GROUP BY id_company),
acts AS (
  SELECT DISTINCT id_company, replace(event_name, 'app', 'ac') AS event_name, event_time
  FROM product_events WHERE stream IN ('attribution','ac','pql') AND id_product = 2)
SELECT DISTINCT acts.id_company, acts.event_name, acts.event_time
FROM acts JOIN fin ON acts.id_company = fin.id_company
JOIN win ON acts.id_company = win.id_company
WHERE acts.event_name IN ('ac-sale-invoice-issued','ac-purchase-bill-recorded','ac-bank-account-linked',
  'ac-bank-match-closed','ac-entry-posted','ac-report-built','ac-report-opened','ac-cash-in-logged',
  'ac-cash-out-logged','ac-expense-receipt-added')
  AND CAST(acts.event_time AS DATE) >= fin.onb_finished_date
  AND CAST(acts.event_time AS DATE) <= win.demo_end_adj
"""


# --------------------------------------------------------------------------- onboarding

def onboarding_finish_backend(spark: SparkSession, source: "str | Tables", *,
                              stream: str = "mql", event_name: str = vocab.SETUP_FINISHED_BACKEND,
                              start: "TS | D" = D(2025, 9, 1)) -> DataFrame:
    """First back-end onboarding-finished event per company since ``start``, with day and device class.

    The earliest event is a ``min`` over a struct of the ordering columns,
    aggregated map-side, so a very active account sends one partial row per task.
    """
    ev = as_tables(spark, source).product_events
    rows = ev.filter((ev.stream == stream) & (ev.event_name == event_name) & (ev.event_timestamp >= ts_lit(start)))
    first = rows.groupBy("id_company").agg(F.min(F.struct(
        "event_time", "event_timestamp", F.col("device_category").isNull().alias("_nd"),
        "device_category")).alias("_f"))
    return first.select("id_company", event_date("_f.event_time").alias("finish_date"),
                        device_class("_f.device_category").alias("finish_device"))


ONBOARDING_FINISH_BACKEND_SQL = """
SELECT id_company, CAST(event_time AS DATE) AS finish_date,
  CASE WHEN device_category = 'desktop' THEN 'pc' WHEN device_category = 'mobile' THEN 'mobile' ELSE 'other' END
    AS finish_device
FROM (SELECT *, row_number() OVER (PARTITION BY id_company
        ORDER BY event_time, event_timestamp, device_category ASC NULLS LAST) AS rn
      FROM product_events
      WHERE stream = 'mql' AND event_name = 'ac-setup-finished-backend'
        AND event_timestamp >= TIMESTAMP '2025-09-01 00:00:00') WHERE rn = 1
"""


def onboarding_milestones(spark: SparkSession, source: "str | Tables", *,
                          milestones: dict[str, str] = vocab.MILESTONES) -> DataFrame:
    """First date of each onboarding milestone per company and product (conditional-min pivot)."""
    ev = as_tables(spark, source).product_events
    rows = (ev.select("id_company", "id_product", "event_time", renamed_event("event_name").alias("name"))
            .filter(F.col("name").isin(list(milestones.values()))))
    aggs = [F.min(F.when(F.col("name") == name, event_date("event_time"))).alias(column)
            for column, name in milestones.items()]
    return rows.groupBy("id_company", "id_product").agg(*aggs)


ONBOARDING_MILESTONES_SQL = """
WITH r AS (SELECT id_company, id_product, event_time, replace(event_name, 'app', 'ac') AS name FROM product_events)
SELECT id_company, id_product,
  MIN(CASE WHEN name = 'ac-wizard-started' THEN CAST(event_time AS DATE) END) AS wizard_started,
  MIN(CASE WHEN name = 'ac-profile-completed' THEN CAST(event_time AS DATE) END) AS profile_completed,
  MIN(CASE WHEN name = 'ac-role-chosen' THEN CAST(event_time AS DATE) END) AS role_chosen,
  MIN(CASE WHEN name = 'ac-tax-info-saved' THEN CAST(event_time AS DATE) END) AS tax_info_saved,
  MIN(CASE WHEN name = 'ac-wizard-completed' THEN CAST(event_time AS DATE) END) AS wizard_completed
FROM r WHERE name IN ('ac-wizard-started','ac-profile-completed','ac-role-chosen','ac-tax-info-saved',
  'ac-wizard-completed')
GROUP BY id_company, id_product
"""


def onboarding_finish_inferred(spark: SparkSession, source: "str | Tables", *,
                               product_id: int = vocab.ACCOUNTING_PRODUCT) -> DataFrame:
    """Onboarding finish per company: the finish event, else PQL use, else purchase.

    ``finish_pql_rule`` is the other rule: the finish event, else the demo
    start when the company had a validated PQL. ``source`` names the origin
    of ``finish_any``.
    """
    t = as_tables(spark, source)
    fin = onboarding_finish_backend(spark, t).select("id_company", "finish_date")
    pql = validated_first_pql(spark, t, product_id=product_id)
    adj = adjusted_demo_end(spark, t, product_id=product_id).select("id_company", "purchase_date", "demo_start")
    ids = fin.select("id_company").union(pql.select("id_company")).union(adj.select("id_company")).distinct()

    def attach(left: DataFrame, right: DataFrame) -> DataFrame:
        r = right.withColumnRenamed("id_company", "_rid")
        return left.join(r, left.id_company.eqNullSafe(r["_rid"]), "left").drop("_rid")

    out = attach(attach(attach(ids, fin), pql), adj)
    finish_any = F.coalesce("finish_date", "first_pql_date", "purchase_date")
    rule = (F.when(F.col("finish_date").isNotNull(), F.col("finish_date"))
            .when(F.col("first_pql_date").isNotNull(), F.col("demo_start")))
    origin = (F.when(F.col("finish_date").isNotNull(), F.lit("event"))
              .when(F.col("first_pql_date").isNotNull(), F.lit("pql"))
              .when(F.col("purchase_date").isNotNull(), F.lit("purchase")))
    return (out.select("id_company", finish_any.alias("finish_any"), rule.alias("finish_pql_rule"),
                       origin.alias("source"))
            .filter(F.col("finish_any").isNotNull()))


ONBOARDING_FINISH_INFERRED_SQL = f"""
WITH {_DEMO_SQL},{_PQL_SQL},
fin AS (
  SELECT id_company, CAST(event_time AS DATE) AS finish_date FROM (
    SELECT *, row_number() OVER (PARTITION BY id_company ORDER BY event_time) AS rn FROM product_events
    WHERE stream = 'mql' AND event_name = 'ac-setup-finished-backend'
      AND event_timestamp >= TIMESTAMP '2025-09-01 00:00:00') WHERE rn = 1),
adj AS (
  SELECT COALESCE(d.id_company, b.id_company) AS id_company, CAST(d.demo_start AS DATE) AS demo_start,
         b.purchase_date
  FROM demo d FULL OUTER JOIN buy b ON d.id_company = b.id_company),
ids AS (SELECT id_company FROM fin UNION SELECT id_company FROM vpql UNION SELECT id_company FROM adj),
o AS (
  SELECT ids.id_company, fin.finish_date, vpql.first_pql_date, adj.purchase_date, adj.demo_start
  FROM ids LEFT JOIN fin ON ids.id_company IS NOT DISTINCT FROM fin.id_company
  LEFT JOIN vpql ON ids.id_company IS NOT DISTINCT FROM vpql.id_company
  LEFT JOIN adj ON ids.id_company IS NOT DISTINCT FROM adj.id_company)
SELECT id_company, COALESCE(finish_date, first_pql_date, purchase_date) AS finish_any,
  CASE WHEN finish_date IS NOT NULL THEN finish_date WHEN first_pql_date IS NOT NULL THEN demo_start END
    AS finish_pql_rule,
  CASE WHEN finish_date IS NOT NULL THEN 'event' WHEN first_pql_date IS NOT NULL THEN 'pql'
       WHEN purchase_date IS NOT NULL THEN 'purchase' END AS source
FROM o WHERE COALESCE(finish_date, first_pql_date, purchase_date) IS NOT NULL
"""


# --------------------------------------------------------------------------- company dimensions

def acquisition_channel(spark: SparkSession, source: "str | Tables", *,
                        product_id: int = vocab.ACCOUNTING_PRODUCT, country: str | None = "colombia",
                        small_scale: bool = True) -> DataFrame:
    """One acquisition channel per company: the greatest name, a null channel first; with its group."""
    ch = as_tables(spark, source).channels
    cond = ch.id_product == product_id
    if country is not None:
        cond = cond & (ch.app_version == country)
    first = first_per_key(ch.filter(cond), ["id_company"], [F.col("initial_utm_channel").desc_nulls_first()])
    return first.select("id_company", F.col("initial_utm_channel").alias("channel_name"),
                        channel_group("initial_utm_channel", small_scale).alias("channel_group"))


_CHANNEL_GROUP_SQL = """CASE WHEN {c} IN ('Búsqueda pagada','Redes pagadas','Creadores') THEN 'Paid'
       WHEN {c} IN ('Búsqueda orgánica','Tráfico directo','Referidos','Redes orgánicas') THEN 'Orgánico'
       WHEN {c} IN ('Correo de nutrición','Marketing de producto','Otros','Eventos','Alianzas') THEN 'Baja Escala'
       ELSE 'Otros' END"""

ACQUISITION_CHANNEL_SQL = f"""
SELECT id_company, initial_utm_channel AS channel_name,
  {_CHANNEL_GROUP_SQL.format(c='initial_utm_channel')} AS channel_group
FROM (SELECT *, row_number() OVER (PARTITION BY id_company ORDER BY initial_utm_channel DESC NULLS FIRST) AS rn
      FROM channels WHERE id_product = 2 AND app_version = 'colombia') WHERE rn = 1
"""


def employee_band(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Employee-count band and phone per company, from its earliest record."""
    co = as_tables(spark, source).companies
    first = first_per_key(co, ["id_company"], [F.col("registration_date").asc_nulls_last(),
                                               F.col("employeesnumber").asc_nulls_last(),
                                               F.col("phone").asc_nulls_last()])
    return first.select("id_company", employee_band_of("employeesnumber").alias("employee_band"), "phone")


EMPLOYEE_BAND_SQL = """
SELECT id_company,
  CASE WHEN employeesnumber = '1' THEN '1'
       WHEN employeesnumber IN ('2-5', '6-10') THEN '2-10'
       WHEN employeesnumber IN ('11-20', '21-30') THEN '11-30'
       WHEN employeesnumber = '31-50' THEN '31-50'
       WHEN employeesnumber IN ('Más de 50', '51-200', '200+') THEN '51+' END AS employee_band,
  phone
FROM (SELECT *, row_number() OVER (PARTITION BY id_company
        ORDER BY registration_date, employeesnumber ASC NULLS LAST, phone ASC NULLS LAST) AS rn
      FROM companies) WHERE rn = 1
"""


def revenue_tier(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Latest CRM revenue tier per company as a revenue band label."""
    leads = as_tables(spark, source).crm_leads
    first = first_per_key(leads, ["company_id"], [F.col("last_modified").desc_nulls_last(),
                                                  F.col("lead_id").desc_nulls_last()])
    return first.select(F.col("company_id").alias("id_company"), revenue_tier_of("mql_tier").alias("revenue_tier"))


REVENUE_TIER_SQL = """
SELECT company_id AS id_company,
  CASE WHEN mql_tier = 'Micro' THEN '0-15M COP' WHEN mql_tier = 'Core 2' THEN '15M-50M COP'
       WHEN mql_tier = 'Core 3' THEN '50M+ COP' ELSE 'Sin clasificacion' END AS revenue_tier
FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY last_modified DESC, lead_id DESC) AS rn
      FROM crm_leads) WHERE rn = 1
"""


def registration_device(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Device of each company's earliest registered user (ties by smallest user id)."""
    us = as_tables(spark, source).app_users
    first = first_per_key(us.filter(us.idcompany.isNotNull()), ["idcompany"],
                          [F.col("dateregistry").asc_nulls_last(), F.col("id").asc_nulls_last()])
    return first.select(F.col("idcompany").alias("id_company"), F.col("device_type").alias("sign_up_device"))


REGISTRATION_DEVICE_SQL = """
SELECT idcompany AS id_company, device_type AS sign_up_device
FROM (SELECT *, row_number() OVER (PARTITION BY idcompany ORDER BY dateregistry, id) AS rn
      FROM app_users WHERE idcompany IS NOT NULL) WHERE rn = 1
"""


def user_position(spark: SparkSession, source: "str | Tables", *, key: str = "position") -> DataFrame:
    """Job position of each company's main user (local id 1, smallest user id), from JSON metadata."""
    us = as_tables(spark, source).app_users
    first = first_per_key(us.filter((us.idlocal == 1) & us.idcompany.isNotNull()), ["idcompany"],
                          [F.col("id").asc_nulls_last()])
    return first.select(F.col("idcompany").alias("id_company"), json_text("metadata", key).alias("position"))


USER_POSITION_SQL = """
SELECT idcompany AS id_company,
  CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.position') END AS position
FROM (SELECT *, row_number() OVER (PARTITION BY idcompany ORDER BY id) AS rn
      FROM app_users WHERE idlocal = 1 AND idcompany IS NOT NULL) WHERE rn = 1
"""


def registration_platform(spark: SparkSession, source: "str | Tables", *,
                          product_id: int = vocab.ACCOUNTING_PRODUCT, event_type: str = "LOGO") -> DataFrame:
    """Platform (app or web) of each signed-up company's registration rows; 'web' when none."""
    t = as_tables(spark, source)
    log = t.activity_log
    platform = (F.when((log.origin == "mobile-app") & (log.operation == "registerFromApi"), F.lit("app"))
                .when((log.origin == "web") & (log.operation == "register"), F.lit("web")))
    regs = (log.filter(log.resource == "company").select(F.col("idcompany").alias("_rc"), platform.alias("_p"))
            .filter(F.col("_p").isNotNull()))
    su = t.sign_ups
    kept = su.filter((su.id_product == product_id) & (su.event_type == event_type)).select("id_company")
    out = kept.join(regs, kept.id_company == regs["_rc"], "left")
    return out.select("id_company", F.coalesce("_p", F.lit("web")).alias("platform"))


REGISTRATION_PLATFORM_SQL = """
WITH r AS (
  SELECT idcompany, CASE WHEN origin = 'mobile-app' AND operation = 'registerFromApi' THEN 'app'
                         WHEN origin = 'web' AND operation = 'register' THEN 'web' END AS p
  FROM activity_log WHERE resource = 'company')
SELECT s.id_company, COALESCE(r.p, 'web') AS platform
FROM sign_ups s LEFT JOIN (SELECT * FROM r WHERE p IS NOT NULL) r ON s.id_company = r.idcompany
WHERE s.id_product = 2 AND s.event_type = 'LOGO'
"""


# --------------------------------------------------------------------------- sales contacts

def contact_status(spark: SparkSession, source: "str | Tables", *,
                   kinds: Sequence[str] | None = vocab.CONTACT_KINDS) -> DataFrame:
    """Each sales contact of the chosen kinds, classified from its free-text note."""
    sa = as_tables(spark, source).sales_touches
    if kinds is not None:
        sa = sa.filter(sa.gestion.isin(list(kinds)))
    return sa.select("id_company", event_date("fecha").alias("contact_date"), "gestion", "detalle_gestion",
                     contact_status_of("detalle_gestion").alias("contact_status"))


_CONTACT_SQL = """CASE WHEN regexp_matches(detalle_gestion, 'cuelga|incorrecto|sin datos|errado|no.*comunicaci.n|incontactable', 'i')
         THEN 'Incontactable'
       WHEN regexp_matches(detalle_gestion, 'duplicada|estudiante|competencia|lista negra|prueba', 'i')
         THEN 'No Perfil (Junk)'
       ELSE 'Contactable' END"""

CONTACT_STATUS_SQL = f"""
SELECT id_company, CAST(fecha AS DATE) AS contact_date, gestion, detalle_gestion,
  {_CONTACT_SQL} AS contact_status
FROM sales_touches WHERE gestion IN ('Llamada', 'Correo', 'WhatsApp')
"""


def last_sales_contact(spark: SparkSession, source: "str | Tables", *,
                       product_id: int = vocab.ACCOUNTING_PRODUCT,
                       kinds: Sequence[str] = vocab.CONTACT_KINDS) -> DataFrame:
    """Latest sales contact inside each company's demo window, with its contactability class.

    The window runs from 00:00 of the demo start date to 00:00 of the adjusted
    end date (both inclusive); ties on time go to the smallest note, then kind.
    """
    t = as_tables(spark, source)
    sa = t.sales_touches.filter(F.col("gestion").isin(list(kinds)))
    win = demo_window(spark, t, product_id=product_id).select(
        F.col("id_company").alias("_wc"), F.to_date("demo_start").cast("timestamp_ntz").alias("_from"),
        F.col("demo_end_adj").cast("timestamp_ntz").alias("_to"))
    cond = (sa.id_company == win["_wc"]) & (sa.fecha >= win["_from"]) & (sa.fecha <= win["_to"])
    rows = sa.join(win, cond, "inner")
    first = first_per_key(rows, ["id_company"], [F.col("fecha").desc_nulls_last(),
                                                 F.col("detalle_gestion").asc_nulls_last(),
                                                 F.col("gestion").asc_nulls_last()])
    return first.select("id_company", event_date("fecha").alias("contact_date"), "gestion",
                        contact_status_of("detalle_gestion").alias("contact_status"))


LAST_SALES_CONTACT_SQL = f"""
WITH {_DEMO_SQL},
r AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.id_company
           ORDER BY s.fecha DESC, s.detalle_gestion ASC NULLS LAST, s.gestion ASC NULLS LAST) AS rn
  FROM sales_touches s JOIN win ON s.id_company = win.id_company
  WHERE s.gestion IN ('Llamada', 'Correo', 'WhatsApp')
    AND s.fecha >= CAST(CAST(win.demo_start AS DATE) AS TIMESTAMP)
    AND s.fecha <= CAST(win.demo_end_adj AS TIMESTAMP))
SELECT id_company, CAST(fecha AS DATE) AS contact_date, gestion, {_CONTACT_SQL} AS contact_status
FROM r WHERE rn = 1
"""


def sales_touch_activity(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per company: sales touches by contactability class, first and last touch time."""
    sa = as_tables(spark, source).sales_touches
    cls = contact_status_of("detalle_gestion")
    rows = sa.filter(sa.id_company.isNotNull()).withColumn("_cls", cls)
    return rows.groupBy("id_company").agg(
        F.count(F.lit(1)).alias("touches"),
        F.count(F.when(F.col("_cls") == "Incontactable", F.lit(1))).alias("incontactable"),
        F.count(F.when(F.col("_cls") == "No Perfil (Junk)", F.lit(1))).alias("junk"),
        F.count(F.when(F.col("_cls") == "Contactable", F.lit(1))).alias("contactable"),
        F.min("fecha").alias("first_touch"), F.max("fecha").alias("last_touch"))


SALES_TOUCH_ACTIVITY_SQL = f"""
WITH r AS (SELECT id_company, fecha, {_CONTACT_SQL} AS cls FROM sales_touches WHERE id_company IS NOT NULL)
SELECT id_company, COUNT(*) AS touches,
  COUNT(CASE WHEN cls = 'Incontactable' THEN 1 END) AS incontactable,
  COUNT(CASE WHEN cls = 'No Perfil (Junk)' THEN 1 END) AS junk,
  COUNT(CASE WHEN cls = 'Contactable' THEN 1 END) AS contactable,
  MIN(fecha) AS first_touch, MAX(fecha) AS last_touch
FROM r GROUP BY id_company
"""
