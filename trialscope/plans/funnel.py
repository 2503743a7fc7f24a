"""Acquisition and conversion summaries: the sign-up funnel, event reach,
sign-ups by channel group and month, and conversion by ideal-customer profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import vocab
from trialscope.functions import channel_group, in_list, month_start, parse_date_key, safe_ratio
from trialscope.operators.ranking import first_per_key
from trialscope.plans.attributes import acquisition_channel, registration_device
from trialscope.sources.ingest import event_ingest, valid_events_of
from trialscope.sources.tables import Tables, as_tables


def conversion_funnel(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT,
                      finish_event: str = vocab.WIZARD_COMPLETED,
                      pql_events: tuple[str, ...] = vocab.PQL_EVENTS) -> DataFrame:
    """Per sign-up month and country: new companies, and how many finished onboarding, qualified and paid.

    Stage flags are computed once per company (a partial aggregate over the
    valid events, whose copies change no flag), then joined to the cohort.
    """
    t = as_tables(spark, source)
    su = t.sign_ups
    month = month_start(parse_date_key("id_date_registration"))
    cohort = (su.filter((su.id_product == product_id) & (su.event_type == "LOGO"))
              .select("id_company", F.col("app_version").alias("country"), month.alias("sign_up_month"))
              .filter(F.col("sign_up_month").isNotNull()).distinct())
    ev = valid_events_of(t.product_events).filter(F.col("id_product") == product_id)
    stages = ev.groupBy("id_company").agg(
        F.max((F.col("event_name") == finish_event).cast("int")).alias("_finished"),
        F.max(in_list("event_name", pql_events).cast("int")).alias("_qualified"))
    rf = t.revenue_facts
    paid = (rf.filter((rf.id_product == product_id) & (rf.event_logo == "NEW")).select("id_company").distinct()
            .withColumn("_paid", F.lit(1)))
    out = cohort.join(stages, "id_company", "left").join(paid, "id_company", "left")
    agg = out.groupBy("sign_up_month", "country").agg(
        F.count_distinct("id_company").alias("signed_up"),
        F.count_distinct(F.when(F.col("_finished") == 1, F.col("id_company"))).alias("finished"),
        F.count_distinct(F.when(F.col("_qualified") == 1, F.col("id_company"))).alias("qualified"),
        F.count_distinct(F.when(F.col("_paid") == 1, F.col("id_company"))).alias("paid"))
    return agg.withColumn("rate_paid", safe_ratio("paid", "signed_up"))


_CLEAN_SQL = r"""clean AS (
  SELECT id_company, id_product, replace(regexp_replace(event_name, '^\s+|\s+$', '', 'g'), 'app', 'ac') AS event_name,
         event_time
  FROM product_events
  WHERE id_company IS NOT NULL AND id_product IS NOT NULL AND event_name IS NOT NULL
    AND regexp_replace(event_name, '^\s+|\s+$', '', 'g') <> ''
  GROUP BY 1, 2, 3, 4)"""

CONVERSION_FUNNEL_SQL = f"""
WITH {_CLEAN_SQL},
c AS (SELECT DISTINCT id_company, app_version AS country,
        CAST(date_trunc('month', try_strptime(CAST(id_date_registration AS VARCHAR), '%Y%m%d')) AS DATE) AS sign_up_month
      FROM sign_ups WHERE id_product = 2 AND event_type = 'LOGO'
        AND try_strptime(CAST(id_date_registration AS VARCHAR), '%Y%m%d') IS NOT NULL),
st AS (SELECT id_company, MAX(CASE WHEN event_name = 'ac-wizard-completed' THEN 1 ELSE 0 END) AS fin,
         MAX(CASE WHEN event_name IN ('ac-sale-invoice-drafted','ac-sale-invoice-issued','ac-purchase-bill-recorded',
           'ac-entry-posted','ac-report-built','ac-cash-in-logged','ac-bank-account-linked',
           'ac-expense-receipt-added') THEN 1 ELSE 0 END) AS q
       FROM clean WHERE id_product = 2 GROUP BY id_company),
p AS (SELECT DISTINCT id_company FROM revenue_facts WHERE id_product = 2 AND event_logo = 'NEW')
SELECT c.sign_up_month, c.country, COUNT(DISTINCT c.id_company) AS signed_up,
  COUNT(DISTINCT CASE WHEN st.fin = 1 THEN c.id_company END) AS finished,
  COUNT(DISTINCT CASE WHEN st.q = 1 THEN c.id_company END) AS qualified,
  COUNT(DISTINCT p.id_company) AS paid,
  CAST(COUNT(DISTINCT p.id_company) AS DOUBLE) / NULLIF(COUNT(DISTINCT c.id_company), 0) AS rate_paid
FROM c LEFT JOIN st ON c.id_company = st.id_company LEFT JOIN p ON c.id_company = p.id_company
GROUP BY 1, 2
"""


def event_reach_approx(spark: SparkSession, source: "str | Tables", *, rsd: float = 0.01) -> DataFrame:
    """Per month and event name: exact clean-event count and approximate distinct companies.

    ``approx_count_distinct`` (HyperLogLog++) keeps a fixed-size sketch per
    group, so a month holding most events never gathers its company ids.
    """
    ev = event_ingest(spark, source)
    return (ev.groupBy(month_start("event_time").alias("event_month"), "event_name")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("id_company", rsd).alias("companies")))


# Exact counterpart of the approximate reach, to check its error.
EVENT_REACH_EXACT_SQL = f"""
WITH {_CLEAN_SQL}
SELECT CAST(date_trunc('month', event_time) AS DATE) AS event_month, event_name, COUNT(*) AS events,
       COUNT(DISTINCT id_company) AS companies
FROM clean GROUP BY 1, 2
"""


def signups_by_channel_month(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """New-company sign-ups per month, country and acquisition channel group (no channel: 'Otros')."""
    t = as_tables(spark, source)
    su = t.sign_ups
    rows = (su.filter(su.event_type == "LOGO")
            .select("id_company", "id_product", "app_version",
                    month_start(parse_date_key("id_date_registration")).alias("sign_up_month"))
            .filter(F.col("sign_up_month").isNotNull()))
    ch = first_per_key(t.channels, ["id_company", "id_product", "app_version"],
                       [F.col("initial_utm_channel").desc_nulls_first()])
    ch = ch.select("id_company", "id_product", "app_version", channel_group("initial_utm_channel").alias("_group"))
    out = rows.join(ch, ["id_company", "id_product", "app_version"], "left")
    return (out.groupBy("sign_up_month", F.col("app_version").alias("country"),
                        F.coalesce("_group", F.lit("Otros")).alias("channel_group"))
            .agg(F.count_distinct("id_company").alias("companies")))


_GROUP_SQL = """CASE WHEN {c} IN ('Búsqueda pagada','Redes pagadas','Creadores') THEN 'Paid'
       WHEN {c} IN ('Búsqueda orgánica','Tráfico directo','Referidos','Redes orgánicas') THEN 'Orgánico'
       WHEN {c} IN ('Correo de nutrición','Marketing de producto','Otros','Eventos','Alianzas') THEN 'Baja Escala'
       ELSE 'Otros' END"""

SIGNUPS_BY_CHANNEL_MONTH_SQL = f"""
WITH s AS (
  SELECT id_company, id_product, app_version,
    CAST(date_trunc('month', try_strptime(CAST(id_date_registration AS VARCHAR), '%Y%m%d')) AS DATE) AS sign_up_month
  FROM sign_ups WHERE event_type = 'LOGO' AND try_strptime(CAST(id_date_registration AS VARCHAR), '%Y%m%d') IS NOT NULL),
ch AS (
  SELECT id_company, id_product, app_version, {_GROUP_SQL.format(c='initial_utm_channel')} AS g FROM (
    SELECT *, row_number() OVER (PARTITION BY id_company, id_product, app_version
      ORDER BY initial_utm_channel DESC NULLS FIRST) AS rn FROM channels) WHERE rn = 1)
SELECT s.sign_up_month, s.app_version AS country, COALESCE(ch.g, 'Otros') AS channel_group,
       COUNT(DISTINCT s.id_company) AS companies
FROM s LEFT JOIN ch ON s.id_company = ch.id_company AND s.id_product = ch.id_product AND s.app_version = ch.app_version
GROUP BY 1, 2, 3
"""


def icp_profile(group_col: str = "channel_group", device_col: str = "sign_up_device"):
    """'<channel group> + <device>', or '+ sin dato' when the device is unknown."""
    return F.concat(F.col(group_col), F.lit(" + "), F.coalesce(F.col(device_col), F.lit("sin dato")))


def conversion_by_profile(spark: SparkSession, source: "str | Tables", *,
                          product_id: int = vocab.ACCOUNTING_PRODUCT, country: str = "colombia") -> DataFrame:
    """Demo conversion rate per ideal-customer profile (channel group x registration device)."""
    t = as_tables(spark, source)
    su = t.sign_ups
    cohort = (su.filter((su.id_product == product_id) & (su.event_type == "LOGO") & (su.app_version == country)
                        & parse_date_key("id_date_registration").isNotNull())
              .select("id_company").distinct())
    chan = acquisition_channel(spark, t, product_id=product_id, country=country).select("id_company", "channel_group")
    dev = registration_device(spark, t)
    rf = t.revenue_facts
    paid = (rf.filter((rf.id_product == product_id) & (rf.event_logo == "NEW")).select("id_company").distinct()
            .withColumn("_paid", F.lit(1)))
    out = (cohort.join(chan, "id_company", "left").join(dev, "id_company", "left").join(paid, "id_company", "left")
           .withColumn("channel_group", F.coalesce("channel_group", F.lit("Otros"))))
    agg = out.groupBy(icp_profile().alias("icp_profile")).agg(
        F.count(F.lit(1)).alias("companies"), F.count("_paid").alias("payers"))
    return agg.withColumn("rate", safe_ratio("payers", "companies"))


CONVERSION_BY_PROFILE_SQL = f"""
WITH c AS (SELECT DISTINCT id_company FROM sign_ups WHERE id_product = 2 AND event_type = 'LOGO'
             AND app_version = 'colombia' AND try_strptime(CAST(id_date_registration AS VARCHAR), '%Y%m%d') IS NOT NULL),
ch AS (SELECT id_company, {_GROUP_SQL.format(c='initial_utm_channel')} AS g FROM (
         SELECT *, row_number() OVER (PARTITION BY id_company ORDER BY initial_utm_channel DESC NULLS FIRST) AS rn
         FROM channels WHERE id_product = 2 AND app_version = 'colombia') WHERE rn = 1),
d AS (SELECT idcompany AS id_company, device_type FROM (
        SELECT *, row_number() OVER (PARTITION BY idcompany ORDER BY dateregistry, id) AS rn
        FROM app_users WHERE idcompany IS NOT NULL) WHERE rn = 1),
p AS (SELECT DISTINCT id_company FROM revenue_facts WHERE id_product = 2 AND event_logo = 'NEW'),
j AS (SELECT COALESCE(ch.g, 'Otros') || ' + ' || COALESCE(d.device_type, 'sin dato') AS icp_profile, p.id_company AS paid
      FROM c LEFT JOIN ch ON c.id_company = ch.id_company LEFT JOIN d ON c.id_company = d.id_company
      LEFT JOIN p ON c.id_company = p.id_company)
SELECT icp_profile, COUNT(*) AS companies, COUNT(paid) AS payers,
       CAST(COUNT(paid) AS DOUBLE) / NULLIF(COUNT(*), 0) AS rate
FROM j GROUP BY icp_profile
"""
