"""Data-quality checks: sign-up and channel control totals, migrated-event
volume, id overlap between systems, event coverage, duplicate keys, event
arrival lateness and orphan events.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import vocab
from trialscope.functions import date_lit, event_date, month_start, parse_date_key, ts_lit
from trialscope.operators.ranking import duplicate_keys, first_per_key
from trialscope.plans.base import demo_plan_ids
from trialscope.sources.ingest import event_ingest
from trialscope.sources.tables import Tables, as_tables

D = _dt.date


def _qa_cohort(t: Tables, product_id: int, country: str, start: D, end: D) -> DataFrame:
    su = t.sign_ups
    rows = su.filter((su.id_product == product_id) & (su.app_version == country))
    d = parse_date_key("id_date_registration")
    return rows.filter((d >= date_lit(start)) & (d <= date_lit(end)))


def qa_signups(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT,
               country: str = "colombia", start: D = D(2025, 12, 1), end: D = D(2025, 12, 31)) -> DataFrame:
    """Distinct companies that signed up for a product in one country in a date range (one row)."""
    t = as_tables(spark, source)
    return _qa_cohort(t, product_id, country, start, end).agg(F.count_distinct("id_company").alias("companies"))


QA_SIGNUPS_SQL = """
SELECT COUNT(DISTINCT id_company) AS companies FROM sign_ups
WHERE id_product = 2 AND app_version = 'colombia'
  AND try_strptime(CAST(id_date_registration AS VARCHAR), '%Y%m%d')::DATE BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
"""


def qa_channels(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT,
                country: str = "colombia", start: D = D(2025, 12, 1), end: D = D(2025, 12, 31)) -> DataFrame:
    """Distinct signed-up companies per acquisition channel; companies without a channel count under null."""
    t = as_tables(spark, source)
    cohort = _qa_cohort(t, product_id, country, start, end).select("id_company").filter(
        F.col("id_company").isNotNull()).distinct()
    ch = t.channels
    chans = (ch.filter((ch.id_product == product_id) & (ch.app_version == country))
             .select("id_company", F.col("initial_utm_channel").alias("channel_name")).distinct())
    return (cohort.join(chans, "id_company", "left").groupBy("channel_name")
            .agg(F.count_distinct("id_company").alias("companies")))


QA_CHANNELS_SQL = """
WITH c AS (
  SELECT DISTINCT id_company FROM sign_ups
  WHERE id_product = 2 AND app_version = 'colombia' AND id_company IS NOT NULL
    AND try_strptime(CAST(id_date_registration AS VARCHAR), '%Y%m%d')::DATE BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'),
ch AS (SELECT DISTINCT id_company, initial_utm_channel FROM channels WHERE id_product = 2 AND app_version = 'colombia')
SELECT ch.initial_utm_channel AS channel_name, COUNT(DISTINCT c.id_company) AS companies
FROM c LEFT JOIN ch ON c.id_company = ch.id_company GROUP BY 1
"""


def _migrated_rows(t: Tables, start: D | None, events: Sequence[str] | None) -> DataFrame:
    ev = t.product_events
    cond = ev.stream.isin(["ac", "attribution"])
    if start is not None:
        cond = cond & (ev.event_time >= ts_lit(start))
    if events is not None:
        cond = cond & ev.event_name.isin(list(events))
    return ev.filter(cond)


def qa_event_volume(spark: SparkSession, source: "str | Tables", *, start: D = D(2024, 1, 1),
                    rename: tuple[str, str] = (vocab.INVOICE_DRAFTED, vocab.INVOICE_ISSUED),
                    events: Sequence[str] = vocab.QA_EVENTS) -> DataFrame:
    """Monthly volume and distinct companies of the migrated events, one event seen in both streams once.

    Per-stream de-duplication, a union and a second de-duplication collapse
    into one distinct over (company, renamed name, time).
    """
    t = as_tables(spark, source)
    rows = _migrated_rows(t, start, None)
    old, new = rename
    name = F.when(F.col("event_name") == old, F.lit(new)).otherwise(F.col("event_name"))
    uniq = rows.select("id_company", name.alias("event_name"), "event_time").distinct()
    return (uniq.filter(F.col("event_name").isin(list(events)))
            .groupBy(month_start("event_time").alias("time_month"), "event_name")
            .agg(F.count(F.lit(1)).alias("total_events"), F.count_distinct("id_company").alias("companies")))


_QA_LIST = ("('ac-wizard-started','ac-profile-completed','ac-role-chosen','ac-tax-info-saved','ac-wizard-completed',"
            "'ac-setup-finished-backend','ac-product-added','ac-sale-invoice-issued','ac-purchase-bill-recorded',"
            "'ac-report-built','ac-cash-in-logged','ac-expense-receipt-added','ac-report-opened','ac-teammate-invited')")

QA_EVENT_VOLUME_SQL = f"""
WITH s AS (
  SELECT DISTINCT stream, id_company, event_name, event_time FROM product_events
  WHERE stream IN ('ac', 'attribution') AND event_time >= TIMESTAMP '2024-01-01 00:00:00'),
u AS (
  SELECT DISTINCT id_company,
    CASE WHEN event_name = 'ac-sale-invoice-drafted' THEN 'ac-sale-invoice-issued' ELSE event_name END AS event_name,
    event_time FROM s)
SELECT CAST(date_trunc('month', event_time) AS DATE) AS time_month, event_name, COUNT(*) AS total_events,
       COUNT(DISTINCT id_company) AS companies
FROM u WHERE event_name IN {_QA_LIST} GROUP BY 1, 2
"""


def qa_id_match(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT,
                key_from: int = 20240101, start: D = D(2024, 1, 1),
                events: Sequence[str] = vocab.QA_EVENTS) -> DataFrame:
    """Signed-up companies and how many of them appear in the migrated event streams (one row)."""
    t = as_tables(spark, source)
    su = t.sign_ups
    registered = (su.filter((su.id_product == product_id) & (su.id_date_registration >= key_from)
                            & su.id_company.isNotNull()).select("id_company").distinct())
    found = (_migrated_rows(t, start, events).select(F.col("id_company").alias("found_id"))
             .filter(F.col("found_id").isNotNull()).distinct())
    out = registered.join(found, registered.id_company == found.found_id, "left")
    return out.agg(F.count("id_company").alias("registered_companies"),
                   F.count("found_id").alias("found_companies"))


QA_ID_MATCH_SQL = f"""
WITH r AS (SELECT DISTINCT id_company FROM sign_ups
           WHERE id_product = 2 AND id_date_registration >= 20240101 AND id_company IS NOT NULL),
f AS (SELECT DISTINCT id_company FROM product_events
      WHERE stream IN ('ac', 'attribution') AND event_time >= TIMESTAMP '2024-01-01 00:00:00'
        AND event_name IN {_QA_LIST})
SELECT COUNT(r.id_company) AS registered_companies, COUNT(f.id_company) AS found_companies
FROM r LEFT JOIN f ON r.id_company = f.id_company
"""


def qa_event_coverage(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT,
                      key_from: int = 20250701, key_to: int = 20260131,
                      countries: Sequence[str] = vocab.COVERAGE_COUNTRIES,
                      events: Sequence[str] = vocab.QA_EVENTS, correction: float = 0.96) -> DataFrame:
    """Per tracked event: signed-up companies that fired it, and their percent of a corrected total.

    The universe total is a one-row aggregate used as a scalar subquery: Spark
    computes it once and inlines the value, so no join is planned for it.
    """
    t = as_tables(spark, source)
    su = t.sign_ups
    universe = (su.filter((su.id_product == product_id) & su.id_date_registration.between(key_from, key_to)
                          & su.app_version.isin(list(countries)))
                .select("id_company").filter(F.col("id_company").isNotNull()).distinct())
    total = universe.agg(F.count(F.lit(1))).scalar()
    fired = (_migrated_rows(t, None, events).join(universe, "id_company", "left_semi")
             .groupBy("event_name").agg(F.count_distinct("id_company").alias("companies_found")))
    pct = F.round(F.lit(100.0) * F.col("companies_found")
                  / F.nullif(F.col("total_universe") * F.lit(correction), F.lit(0.0)), 2)
    return (fired.withColumn("total_universe", total)
            .select("event_name", "total_universe", "companies_found", pct.alias("pct")))


QA_EVENT_COVERAGE_SQL = f"""
WITH u AS (SELECT DISTINCT id_company FROM sign_ups
           WHERE id_product = 2 AND id_date_registration BETWEEN 20250701 AND 20260131
             AND app_version IN ('colombia','costaRica','republicaDominicana','mexico') AND id_company IS NOT NULL),
t AS (SELECT COUNT(*) AS total_universe FROM u),
e AS (SELECT event_name, COUNT(DISTINCT id_company) AS companies_found FROM product_events
      WHERE stream IN ('ac', 'attribution') AND event_name IN {_QA_LIST}
        AND id_company IN (SELECT id_company FROM u)
      GROUP BY event_name)
SELECT e.event_name, t.total_universe, e.companies_found,
       round(100.0 * e.companies_found / NULLIF(t.total_universe * 0.96, 0), 2) AS pct
FROM e CROSS JOIN t
"""


def first_demo_any_product(t: Tables, plan_pattern: str = "demo") -> DataFrame:
    """Per company: its earliest demo subscription of any product, ties to the highest id."""
    plans = demo_plan_ids(t, plan_pattern).select("id_plan")
    subs = t.subscriptions
    cands = subs.join(plans, subs.idplan == plans.id_plan, "inner").withColumnRenamed("idcompany", "id_company")
    return first_per_key(cands, ["id_company"], [F.col("datestart").asc_nulls_last(), F.col("id").desc_nulls_last()])


def duplicate_check(spark: SparkSession, source: "str | Tables", *, frame: DataFrame | None = None,
                    keys: Sequence[str] = ("id_company",)) -> DataFrame:
    """Key values occurring in more than one row of a table, with their row count.

    Without ``frame`` the check runs on the first-demo table, which must come
    out empty.
    """
    t = as_tables(spark, source)
    checked = frame if frame is not None else first_demo_any_product(t)
    return duplicate_keys(checked, list(keys))


DUPLICATE_CHECK_SQL = """
WITH f AS (
  SELECT * FROM (
    SELECT s.idcompany AS id_company,
           row_number() OVER (PARTITION BY s.idcompany ORDER BY s.datestart, s.id DESC) AS rn
    FROM subscriptions s JOIN plans p ON s.idplan = p.id_plan WHERE p.plan_name ILIKE '%demo%') WHERE rn = 1)
SELECT id_company, COUNT(*) AS n_rows FROM f GROUP BY id_company HAVING COUNT(*) > 1
"""


def event_lateness_profile(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per load day and stream: rows, late rows (> 24 h), worst delay in days, null-key and old-name rows."""
    ev = as_tables(spark, source).product_events
    delay_us = F.expr("timestampdiff(MICROSECOND, event_time, loaded_at)")
    return (ev.groupBy(event_date("loaded_at").alias("load_date"), "stream")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("loaded_at") > F.col("event_time") + F.expr("INTERVAL 24 HOURS"), F.lit(1)))
                 .alias("late_rows"),
                 F.floor(F.max(delay_us) / F.lit(86_400_000_000)).cast("int").alias("max_delay_days"),
                 F.count(F.when(F.col("id_company").isNull() | F.col("id_product").isNull()
                                | F.col("event_name").isNull(), F.lit(1))).alias("null_key_rows"),
                 F.count(F.when(F.col("event_name").startswith("app-"), F.lit(1))).alias("renamed_rows")))


EVENT_LATENESS_PROFILE_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, stream, COUNT(*) AS rows,
  COUNT(CASE WHEN loaded_at > event_time + INTERVAL 24 HOUR THEN 1 END) AS late_rows,
  CAST(floor(MAX(date_diff('microsecond', event_time, loaded_at)) / 86400000000.0) AS INTEGER) AS max_delay_days,
  COUNT(CASE WHEN id_company IS NULL OR id_product IS NULL OR event_name IS NULL THEN 1 END) AS null_key_rows,
  COUNT(CASE WHEN starts_with(event_name, 'app-') THEN 1 END) AS renamed_rows
FROM product_events GROUP BY 1, 2
"""


def orphan_events(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Company-products whose clean events have no valid sign-up, or precede the first sign-up.

    Clean events are first reduced to counts per (company, product, day) with
    a partial aggregate, so the join with the first sign-ups moves one row per
    active day, not one per event.
    """
    t = as_tables(spark, source)
    daily = (event_ingest(spark, t).groupBy("id_company", "id_product", event_date("event_time").alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))
    su = t.sign_ups
    first = (su.select("id_company", "id_product", parse_date_key("id_date_registration").alias("d"))
             .filter(F.col("d").isNotNull()).groupBy("id_company", "id_product").agg(F.min("d").alias("first_sign_up")))
    joined = daily.join(first, ["id_company", "id_product"], "left")
    per = joined.groupBy("id_company", "id_product").agg(
        F.sum("n").alias("all_events"),
        F.sum(F.when(F.col("day") < F.col("first_sign_up"), F.col("n"))).alias("early_events"),
        F.max("first_sign_up").alias("first_sign_up"))
    status = (F.when(F.col("first_sign_up").isNull(), F.lit("no_sign_up"))
              .when(F.col("early_events") > 0, F.lit("early_events")))
    events = F.when(F.col("first_sign_up").isNull(), F.col("all_events")).otherwise(F.col("early_events"))
    return (per.select("id_company", "id_product", status.alias("status"), events.cast("long").alias("events"))
            .filter(F.col("status").isNotNull()))


ORPHAN_EVENTS_SQL = r"""
WITH c AS (
  SELECT id_company, id_product, event_time FROM product_events
  WHERE id_company IS NOT NULL AND id_product IS NOT NULL AND event_name IS NOT NULL
    AND regexp_replace(event_name, '^\s+|\s+$', '', 'g') <> ''
  GROUP BY id_company, id_product, replace(regexp_replace(event_name, '^\s+|\s+$', '', 'g'), 'app', 'ac'), event_time),
f AS (
  SELECT id_company, id_product, MIN(try_strptime(CAST(id_date_registration AS VARCHAR), '%Y%m%d')::DATE) AS fs
  FROM sign_ups GROUP BY 1, 2),
j AS (
  SELECT c.id_company, c.id_product, COUNT(*) AS all_events,
    COUNT(CASE WHEN CAST(c.event_time AS DATE) < f.fs THEN 1 END) AS early_events, MAX(f.fs) AS fs
  FROM c LEFT JOIN f ON c.id_company = f.id_company AND c.id_product = f.id_product GROUP BY 1, 2)
SELECT id_company, id_product, CASE WHEN fs IS NULL THEN 'no_sign_up' ELSE 'early_events' END AS status,
  CASE WHEN fs IS NULL THEN all_events ELSE early_events END AS events
FROM j WHERE fs IS NULL OR early_events > 0
"""
