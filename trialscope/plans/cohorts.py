"""Ideal-customer-profile cohort studies.

All three start from the same base: new (first-product) sign-ups of one
product and country since a date, inner-joined to companies whose
current record has the chosen profile in that country. Per-company blocks are then
left-joined on the company id:

* ``icp0_cohort``: channel, size band and phone, revenue tier, registration
  device, user position, back-end onboarding finish with its device, the
  window-checked first PQL, purchase, demo window and the last sales contact;
  kept when there is any evidence of onboarding (finish, PQL or purchase).
* ``icp1_cohort``: three-way channel group crossed with the registration
  device, an un-windowed first PQL and the adjusted demo end; kept for
  Paid/Orgánico channels and pc/mobile devices.
* ``icp2_cohort``: as ``icp1_cohort`` with the finish taken from the back-end
  stream, kept where the finish device is 'other'.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import vocab
from trialscope.functions import channel_group, event_date, ts_lit
from trialscope.operators.ranking import first_per_key
from trialscope.plans.attributes import (
    demo_window, employee_band, first_pql_unwindowed, last_sales_contact, onboarding_finish_backend,
    purchases, registration_device, revenue_tier, user_position, validated_first_pql,
)
from trialscope.plans.attribution import first_sign_ups
from trialscope.sources.ingest import companies_current
from trialscope.sources.tables import Tables, as_tables

D = _dt.date


def profile_sign_ups(t: Tables, *, start: D, country: str, product_id: int, profile: str) -> DataFrame:
    """New sign-ups of the product and country since ``start`` whose company's current record has the profile; one row each."""
    rows = (first_sign_ups(t, product_id=product_id, country=country, start=start)
            .select("id_company", "id_product", "sign_up_date", "country", "segment_type_onb"))
    current = companies_current(t.spark, t)
    prof = (current.filter((current.appversion == country) & (current.profile == profile))
            .select("id_company", "segment_type_sales", F.col("sector").alias("company_sector")))
    return rows.join(prof, "id_company")


def _channel(t: Tables, product_id: int, country: str, small_scale: bool) -> DataFrame:
    ch = t.channels
    first = first_per_key(ch.filter((ch.id_product == product_id) & (ch.app_version == country)),
                          ["id_company"], [F.col("initial_utm_channel").desc_nulls_first()])
    return first.select("id_company", F.col("initial_utm_channel").alias("acquisition_channel_name"),
                        channel_group("initial_utm_channel", small_scale).alias("acquisition_channel_group"))


def icp0_cohort(spark: SparkSession, source: "str | Tables", *, start: D = D(2025, 9, 1),
                country: str = "colombia", product_id: int = vocab.ACCOUNTING_PRODUCT,
                profile: str = "entrepreneur") -> DataFrame:
    """Profile sign-ups with any onboarding evidence and their full attribute set."""
    t = as_tables(spark, source)
    base = profile_sign_ups(t, start=start, country=country, product_id=product_id, profile=profile)
    chan = _channel(t, product_id, country, small_scale=True).drop("acquisition_channel_group")
    size = employee_band(spark, t).withColumnRenamed("employee_band", "company_employees") \
        .withColumnRenamed("phone", "company_phone")
    tier = revenue_tier(spark, t).withColumnRenamed("revenue_tier", "company_revenue_tier")
    device = registration_device(spark, t).withColumnRenamed("sign_up_device", "sign_up_device_category")
    pos = user_position(spark, t).withColumnRenamed("position", "user_company_position")
    fin = onboarding_finish_backend(spark, t).filter(F.col("id_company").isNotNull())
    pql = validated_first_pql(spark, t, product_id=product_id)
    buy = purchases(t, product_id=product_id)
    win = demo_window(spark, t, product_id=product_id).select(
        "id_company", F.to_date("demo_start").alias("demo_start_date"), "demo_end_adj")
    contact = last_sales_contact(spark, t, product_id=product_id).select("id_company", "contact_date",
                                                                         F.col("contact_status").alias("_cs"))
    out = base
    for block in (chan, size, tier, device, pos, fin, pql, buy, win, contact):
        out = out.join(block, "id_company", "left")
    finish = F.coalesce("finish_date", "first_pql_date", "purchase_date")
    return (out.withColumn("onb_finish_date_adj", finish).filter(F.col("onb_finish_date_adj").isNotNull())
            .select("country", "id_company", "id_product", "sign_up_date", "acquisition_channel_name",
                    "sign_up_device_category", "company_employees", "company_phone", "company_sector",
                    "company_revenue_tier", "user_company_position", "segment_type_onb", "segment_type_sales",
                    "onb_finish_date_adj", F.col("finish_device").alias("onb_finish_device"), "first_pql_date",
                    "purchase_date", "demo_start_date", "demo_end_adj", "contact_date",
                    F.coalesce("_cs", F.lit("Incontactable")).alias("contact_status")))


def _icp_cohort(spark: SparkSession, t: Tables, *, start: D, country: str, product_id: int, profile: str,
                finish: DataFrame, groups: Sequence[str], devices: Sequence[str]) -> DataFrame:
    base = profile_sign_ups(t, start=start, country=country, product_id=product_id, profile=profile)
    chan = _channel(t, product_id, country, small_scale=False)
    device = registration_device(spark, t).withColumnRenamed("sign_up_device", "sign_up_device_category")
    pql = first_pql_unwindowed(spark, t, start=start).filter(F.col("id_company").isNotNull())
    buy = purchases(t, product_id=product_id)
    win = demo_window(spark, t, product_id=product_id).select(
        "id_company", F.to_date("demo_start").alias("demo_start_date"), "demo_end_adj")
    out = base
    for block in (chan, device, finish, pql, buy, win):
        out = out.join(block, "id_company", "left")
    evidence = F.coalesce("finish_date", "first_pql_date", "purchase_date")
    profile_col = F.concat(F.col("acquisition_channel_group"), F.lit(" + "), F.col("sign_up_device_category"))
    return (out.withColumn("onb_finish_date_adj", evidence).withColumn("icp_profile", profile_col)
            .filter(F.col("onb_finish_date_adj").isNotNull()
                    & F.col("acquisition_channel_group").isin(list(groups))
                    & F.col("sign_up_device_category").isin(list(devices))))


_ICP_COLUMNS = ("country", "id_company", "id_product", "sign_up_date", "acquisition_channel_name",
                "acquisition_channel_group", "sign_up_device_category", "onb_finish_date_adj", "first_pql_date",
                "purchase_date", "demo_start_date", "demo_end_adj", "icp_profile")


def icp1_cohort(spark: SparkSession, source: "str | Tables", *, start: D = D(2025, 9, 1),
                country: str = "colombia", product_id: int = vocab.ACCOUNTING_PRODUCT,
                profile: str = "entrepreneur", groups: Sequence[str] = ("Paid", "Orgánico"),
                devices: Sequence[str] = ("pc", "mobile"),
                finish_event: str = vocab.WIZARD_COMPLETED, finish_stream: str = "attribution") -> DataFrame:
    """Sign-ups split by channel group (Paid / Orgánico) and registration device (pc / mobile)."""
    t = as_tables(spark, source)
    ev = t.product_events
    finish = (ev.filter((ev.stream == finish_stream) & (ev.event_name == finish_event)
                        & (ev.event_time >= ts_lit(start)) & (ev.id_product == product_id))
              .groupBy("id_company").agg(F.min(event_date("event_time")).alias("finish_date")))
    out = _icp_cohort(spark, t, start=start, country=country, product_id=product_id, profile=profile,
                      finish=finish, groups=groups, devices=devices)
    return out.select(*_ICP_COLUMNS)


def icp2_cohort(spark: SparkSession, source: "str | Tables", *, start: D = D(2025, 9, 1),
                country: str = "colombia", product_id: int = vocab.ACCOUNTING_PRODUCT,
                profile: str = "entrepreneur", groups: Sequence[str] = ("Paid", "Orgánico"),
                devices: Sequence[str] = ("pc", "mobile"), finish_device: str = "other") -> DataFrame:
    """As ``icp1_cohort`` with the back-end finish event, for companies whose finish device is ``finish_device``."""
    t = as_tables(spark, source)
    finish = onboarding_finish_backend(spark, t, start=start).filter(F.col("id_company").isNotNull())
    out = _icp_cohort(spark, t, start=start, country=country, product_id=product_id, profile=profile,
                      finish=finish, groups=groups, devices=devices)
    return (out.filter(F.col("finish_device") == finish_device)
            .select(*_ICP_COLUMNS, F.col("finish_device").alias("onb_finish_device")))
