"""Wide per-company attribution and behaviour tables.

The attribution chain starts from new sign-ups of one product and country and
attaches, by left joins on the company (and product), the acquisition channel,
registration device, onboarding milestones, company profile and size, user
position, revenue tier, the first demo period with its adjusted end, the first
purchase, the last sales contact inside the demo and the first
product-qualified event inside the demo.

Some joins are guarded: the company profile is attached only when the company
chose a role during onboarding, and the profile-dependent attributes only for
the chosen profile. The guard sits in the join condition, never in a filter,
so a company failing it keeps its row with nulls in those columns.

Every attached block holds at most one row per company (or company and
product), built with aggregates or ``row_number() = 1`` picks, so the chain
never fans out; all joins are on the company id, letting Spark reuse one
hash partitioning of the cohort across the chain.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import vocab
from trialscope.functions import (
    channel_group, lookup, contact_status as contact_status_of, date_lit, event_date, parse_date_key, renamed_event, ts_lit,
)
from trialscope.operators.ranking import first_per_key
from trialscope.plans.accounts import invited_companies
from trialscope.plans.attributes import (
    acquisition_channel, adjusted_demo_end, employee_band, first_demo_period, first_demo_subscription, last_sales_contact,
    onboarding_milestones, pql_first_by_rule, purchases,
    registration_device, revenue_tier, user_position,
)
from trialscope.sources.ingest import companies_current
from trialscope.session import materialize
from trialscope.sources.tables import Tables, as_tables

D = _dt.date

ICP_PROFILES = ("Orgánico + PC", "Orgánico + Mobile", "Paid + PC", "Paid + Mobile")


def first_sign_ups(t: Tables, *, product_id: int, country: str | None, start: D | None = None,
                   end: D | None = None, event_type: str | None = "LOGO") -> DataFrame:
    """One sign-up per (company, product): the first-product (LOGO) row first, then the earliest key."""
    su = t.sign_ups
    d = parse_date_key("id_date_registration")
    cond = su.id_product == product_id
    if country is not None:
        cond = cond & (su.app_version == country)
    if start is not None:
        cond = cond & (d >= date_lit(start))
    if end is not None:
        cond = cond & (d <= date_lit(end))
    rows = su.filter(cond).withColumn("sign_up_date", d)
    first = first_per_key(rows, ["id_company", "id_product"], [
        F.when(F.col("event_type") == "LOGO", 1).otherwise(2).asc(),
        F.col("id_date_registration").asc_nulls_last(), F.col("segment_type_onb").asc_nulls_last(),
        F.col("segment_type_billing").asc_nulls_last(), F.col("product_name").asc_nulls_last()])
    if event_type is not None:
        first = first.filter(F.col("event_type") == event_type)
    return first.select(
        "id_company", "id_product", "product_name", F.col("app_version").alias("country"),
        F.when(F.col("event_type") == "LOGO", F.lit("New User")).otherwise(F.lit("New Product Subscriber"))
        .alias("sign_up_type"),
        "sign_up_date", "segment_type_onb", "segment_type_def", "segment_type_billing")


def _qualifying_pql(t: Tables, switch_date: D, since: D) -> DataFrame:
    """ac-stream invoice events under the dated rule switch (draft before, issued from the switch)."""
    ev = t.product_events
    name = renamed_event("event_name")
    switch = ts_lit(switch_date)
    rule = ((ev.event_time < switch) & (name == vocab.INVOICE_DRAFTED)) | (
        (ev.event_time >= switch) & (name == vocab.INVOICE_ISSUED))
    return (ev.filter((ev.stream == "ac") & (ev.event_time >= ts_lit(since)) & rule)
            .select(F.col("id_company").alias("_pc"), F.col("id_product").alias("_pp"), "event_time"))


def feature_event_rows(t: Tables, *, switch_date: D = vocab.PQL_SWITCH_DATE, since: D = D(2025, 1, 1),
                       features: Sequence[str] = vocab.FEATURE_EVENTS) -> DataFrame:
    """Feature events of the ac stream: the invoice event under the rule switch plus the fixed feature list."""
    ev = t.product_events
    name = renamed_event("event_name")
    switch = ts_lit(switch_date)
    others = [f for f in features if f not in vocab.PQL_INVOICE_EVENTS]
    rule = (((ev.event_time < switch) & (name == vocab.INVOICE_DRAFTED))
            | ((ev.event_time >= switch) & (name == vocab.INVOICE_ISSUED)) | name.isin(others))
    return (ev.filter((ev.stream == "ac") & (ev.event_time >= ts_lit(since)) & rule)
            .select(F.col("id_company").alias("_fc"), name.alias("event_name"), "event_time",
                    event_date("event_time").alias("event_date"))
            .distinct())


def attribution_chain(spark: SparkSession, source: "str | Tables", *, start: D = D(2025, 9, 1),
                      country: str = "colombia", product_id: int = vocab.ACCOUNTING_PRODUCT,
                      profile: str = "entrepreneur", pql_switch_date: D = vocab.PQL_SWITCH_DATE,
                      pql_since: D = D(2025, 1, 1), infer_finish: bool = False) -> DataFrame:
    """The wide attribution row of every new sign-up (unfiltered); see the module notes.

    With ``infer_finish`` the onboarding finish falls back to the demo start
    when the company had a product-qualified event in the demo.
    """
    t = as_tables(spark, source)
    base = first_sign_ups(t, product_id=product_id, country=country, start=start)
    chan = acquisition_channel(spark, t, product_id=product_id, country=country).select(
        "id_company", F.col("channel_name").alias("acquisition_channel_name"), "channel_group")
    device = registration_device(spark, t).withColumnRenamed("sign_up_device", "sign_up_device_category")
    miles = onboarding_milestones(spark, t).select(
        "id_company", "id_product", F.col("wizard_started").alias("onb_started_date"),
        F.col("role_chosen").alias("role_selected_date"), F.col("profile_completed").alias("user_info_date"),
        F.col("tax_info_saved").alias("account_info_date"), F.col("wizard_completed").alias("onb_event_date"))
    current = companies_current(spark, t)
    prof = current.select(F.col("id_company").alias("_prof_id"), F.col("profile").alias("company_profile"))
    dims = current.select(F.col("id_company").alias("_dim_id"), F.col("sector").alias("company_sector"),
                          F.col("segment_type_sales").alias("_segment_sales"))
    size = employee_band(spark, t).select(F.col("id_company").alias("_size_id"),
                                          F.col("employee_band").alias("company_employees"),
                                          F.col("phone").alias("company_phone"))
    pos = user_position(spark, t).select(F.col("id_company").alias("_pos_id"),
                                         F.col("position").alias("user_company_position"))
    tier = revenue_tier(spark, t).select(F.col("id_company").alias("_tier_id"),
                                         F.col("revenue_tier").alias("company_revenue_tier"))
    demo = first_demo_period(spark, t, product_id=product_id).select(
        F.col("id_company").alias("_demo_id"), "demo_internal_name", "demo_start", "demo_end")
    buy = purchases(t, product_id=product_id).select(F.col("id_company").alias("_buy_id"), "purchase_date")

    out = (base.join(chan, "id_company", "left").join(device, "id_company", "left")
           .join(miles, ["id_company", "id_product"], "left"))
    # Guarded joins: the guard is part of the join condition.
    out = out.join(prof, (out.id_company == prof["_prof_id"]) & out.role_selected_date.isNotNull(), "left")
    is_profile = F.col("company_profile") == profile
    for block, key in ((dims, "_dim_id"), (size, "_size_id"), (pos, "_pos_id"), (tier, "_tier_id"),
                       (demo, "_demo_id"), (buy, "_buy_id")):
        out = out.join(block, (out.id_company == block[key]) & is_profile, "left").drop(key)
    out = out.drop("_prof_id")

    end_adj = F.when(F.col("purchase_date") < F.col("demo_end"), F.col("purchase_date").cast("timestamp_ntz")) \
        .otherwise(F.col("demo_end"))
    out = out.withColumn("demo_end_adj", end_adj).withColumn(
        "demo_days", F.datediff(F.to_date("demo_end_adj"), F.to_date("demo_start")))

    # Demo windows per company, built from the per-company blocks (not from the chain itself).
    win = (demo.join(buy, demo["_demo_id"] == buy["_buy_id"], "left")
           .select(F.col("_demo_id").alias("_wc"), F.col("demo_start").alias("_ws"),
                   F.when(F.col("purchase_date") < F.col("demo_end"), F.col("purchase_date").cast("timestamp_ntz"))
                   .otherwise(F.col("demo_end")).alias("_we")))

    # Last sales contact inside [demo start, adjusted end] (timestamps), one per company.
    sa = t.sales_touches
    sa = sa.filter(sa.gestion.isin(list(vocab.CONTACT_KINDS)))
    touches = sa.join(win, (sa.id_company == win["_wc"]) & (sa.fecha >= win["_ws"]) & (sa.fecha <= win["_we"]), "inner")
    last = first_per_key(touches, ["id_company"], [F.col("fecha").desc_nulls_last(),
                                                   F.col("detalle_gestion").asc_nulls_last(),
                                                   F.col("gestion").asc_nulls_last()])
    last = last.select(F.col("id_company").alias("_lc"), F.col("fecha").alias("last_contact_time"),
                       F.col("gestion").alias("last_contact_kind"),
                       F.col("detalle_gestion").alias("last_contact_note"),
                       contact_status_of("detalle_gestion").alias("_cls"))
    out = out.join(last, (out.id_company == last["_lc"]) & out.demo_start.isNotNull(), "left").drop("_lc")
    out = out.withColumn("contactability", F.coalesce("_cls", F.lit("Incontactable"))).drop("_cls")
    out = out.withColumn("segment_type_sales",
                         F.when(F.col("contactability") == "Contactable", F.col("_segment_sales"))).drop("_segment_sales")
    out = out.withColumn("segment_first_12_months", F.coalesce("segment_type_sales", "segment_type_onb"))

    # First product-qualified event of the product inside the demo window.
    pq = _qualifying_pql(t, pql_switch_date, pql_since).filter(F.col("_pp") == product_id)
    pql = (pq.join(win, (pq["_pc"] == win["_wc"]) & (pq.event_time >= win["_ws"]) & (pq.event_time <= win["_we"]), "inner")
           .groupBy("_wc").agg(F.to_date(F.min("event_time")).alias("first_pql_date")))
    out = out.join(pql, (out.id_company == pql["_wc"]) & out.demo_start.isNotNull(), "left").drop("_wc")

    finish = F.col("onb_event_date")
    if infer_finish:
        finish = F.when(F.col("onb_event_date").isNotNull(), F.col("onb_event_date")).when(
            F.col("first_pql_date").isNotNull(), F.to_date("demo_start"))
    return out.withColumn("onb_finished_date", finish)


ATTRIBUTION_COLUMNS = (
    "sign_up_type", "sign_up_date", "id_company", "country", "product_name", "id_product",
    "acquisition_channel_name", "sign_up_device_category", "onb_started_date", "role_selected_date",
    "company_profile", "user_info_date", "user_company_position", "account_info_date", "company_sector",
    "company_employees", "company_phone", "company_revenue_tier", "onb_finished_date", "segment_type_onb",
    "demo_internal_name", "demo_start", "demo_end", "demo_end_adj", "demo_days", "purchase_date",
    "last_contact_time", "last_contact_kind", "last_contact_note", "contactability", "segment_type_sales",
    "segment_first_12_months", "first_pql_date")


def user_attribution(spark: SparkSession, source: "str | Tables", *, profile: str = "entrepreneur",
                     **params) -> DataFrame:
    """Wide attribution row per new sign-up of the profile that finished onboarding."""
    chain = attribution_chain(spark, source, profile=profile, **params)
    return (chain.filter(F.col("onb_finished_date").isNotNull() & (F.col("company_profile") == profile))
            .select(*ATTRIBUTION_COLUMNS))


def icp_matrix(channel_group_col: str = "channel_group", device_col: str = "sign_up_device_category") -> Column:
    """Ideal-customer profile: organic or paid channel crossed with the registration device."""
    g = F.col(channel_group_col)
    d = F.col(device_col)
    dev = F.when(d == "pc", F.lit("PC")).when(d == "mobile", F.lit("Mobile")).otherwise(F.lit("Other Device"))
    return (F.when(g == "Orgánico", F.concat(F.lit("Orgánico + "), dev))
            .when(g == "Paid", F.concat(F.lit("Paid + "), dev))
            .otherwise(F.lit("Non-ICP Profile")))


def user_attribution_icp(spark: SparkSession, source: "str | Tables", *, profile: str = "entrepreneur",
                         icp_profiles: Sequence[str] = ICP_PROFILES, **params) -> DataFrame:
    """Attribution row plus channel category, PQL-inferred finish and ICP profile, for chosen profiles."""
    chain = attribution_chain(spark, source, profile=profile, infer_finish=True, **params)
    chain = chain.withColumn("channel_category", F.col("channel_group")).withColumn("icp_profile", icp_matrix())
    return (chain.filter(F.col("onb_finished_date").isNotNull() & (F.col("company_profile") == profile)
                         & F.col("icp_profile").isin(list(icp_profiles)))
            .select(*ATTRIBUTION_COLUMNS, "channel_category", "icp_profile"))


def restrict_to_companies(rows: DataFrame, company_ids: "DataFrame | Sequence[int]") -> DataFrame:
    """Keep the rows of the given companies: a DataFrame with ``id_company`` (semi join) or a short id list."""
    if isinstance(company_ids, DataFrame):
        return rows.join(company_ids.select("id_company"), "id_company", "left_semi")
    return rows.filter(F.col("id_company").isin(list(company_ids)))


def cohort_attribution(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT,
                       profile: str = "entrepreneur") -> DataFrame:
    """The wide attribution row of the companies listed in ``cohort_ids``, whatever their country.

    One row for each listed company of the profile that signed up for the product
    first, chose a role and finished onboarding.
    """
    t = as_tables(spark, source)
    cohort = t.cohort_ids.select("id_company").distinct()
    listed = lambda rows: rows.join(cohort, "id_company", "left_semi")
    su = t.sign_ups
    first = first_per_key(
        listed(su.filter((su.id_product == product_id) & (su.event_type == "LOGO"))).withColumn("sign_up_date", parse_date_key("id_date_registration")),
        ["id_company"], [F.col(c).asc_nulls_last() for c in ("sign_up_date", "app_version", "segment_type_onb")])
    base = first.select("id_company", F.col("app_version").alias("country"), "sign_up_date", "segment_type_onb")
    miles = onboarding_milestones(spark, t).filter(
        (F.col("id_product") == product_id) & F.col("role_chosen").isNotNull() & F.col("wizard_completed").isNotNull()).drop("id_product")
    current = (companies_current(spark, t).filter(F.col("profile") == profile)
               .select("id_company", "sector", "segment_type_sales"))
    ch = t.channels
    channel = first_per_key(listed(ch.filter(ch.id_product == product_id)), ["id_company", "app_version"],
                            [F.col("initial_utm_channel").desc_nulls_first()])
    channel = channel.select("id_company", F.col("app_version").alias("country"), F.col("initial_utm_channel").alias("channel_name"),
                             channel_group("initial_utm_channel").alias("channel_group"))
    rf = t.revenue_facts
    order = F.struct("date", F.col("event_logo").isNull().alias("none"), "event_logo")
    payment = (listed(rf.filter((rf.id_product == product_id) & (rf.event_product == "NEW") & rf.date.isNotNull()))
               .groupBy("id_company").agg(F.min(order).alias("_first")).select("id_company", F.col("_first.event_logo").alias("payment_event")))
    plan = first_demo_subscription(t, product_id=product_id).select(F.col("idcompany").alias("id_company"), "id_plan", "plan_name")
    pql = pql_first_by_rule(spark, t, product_id=product_id).select("id_company", F.to_date("first_pql_time").alias("first_pql_date"))
    out = base.join(miles, "id_company").join(current, "id_company").join(channel, ["id_company", "country"], "left")
    for block in (registration_device(spark, t), user_position(spark, t), employee_band(spark, t), revenue_tier(spark, t), plan,
                  adjusted_demo_end(spark, t, product_id=product_id), payment, pql, last_sales_contact(spark, t, product_id=product_id)):
        out = out.join(block, "id_company", "left")
    status = F.coalesce("contact_status", F.lit("Incontactable"))
    abroad = lookup("revenue_tier", dict(zip(vocab.REVENUE_TIERS.values(), vocab.REVENUE_TIERS_ABROAD, strict=True)))
    return out.select(
        "id_company", "country", "sign_up_date", "channel_name", F.coalesce("channel_group", F.lit("Otros")).alias("channel_group"),
        "sign_up_device", "wizard_started", "role_chosen", "profile_completed", "tax_info_saved", "wizard_completed", "position", "sector",
        F.coalesce(F.when(status == "Contactable", F.col("segment_type_sales")), "segment_type_onb").alias("segment"),
        "employee_band", "phone",
        F.when(F.col("country") == "colombia", F.col("revenue_tier")).otherwise(F.coalesce(abroad, "revenue_tier")).alias("revenue_tier"),
        "id_plan", "plan_name", "demo_start", "demo_end", "end_case", "demo_days", "purchase_date", "payment_event", "first_pql_date",
        "contact_date", "gestion", status.alias("contact_status"))


def _with_features(spark: SparkSession, source: "str | Tables", rows: DataFrame, start_col: Column,
                   company_ids: "DataFrame | Sequence[int] | None", switch_date: D, features: Sequence[str]) -> DataFrame:
    """Each row with its feature events dated from ``start_col`` to the adjusted demo end (or one null event).

    The same result as a left range join of rows to events, planned for a
    skewed event table: the range join runs as an inner join driven by the
    events, where adaptive execution can split the partition of a company
    with a very large history (a left outer join can split only its left
    side). Only the in-window matches, a few weeks per company, are then
    left-joined to the rows.
    """
    t = as_tables(spark, source)
    if company_ids is not None:
        rows = restrict_to_companies(rows, company_ids)
    keys = ["id_company", "id_product"]
    feats = feature_event_rows(t, switch_date=switch_date, features=features)
    win = rows.select(*keys, start_col.alias("_from"), F.to_date("demo_end_adj").alias("_to"))
    hits = (feats.join(win, (feats["_fc"] == win.id_company) & (feats.event_date >= win["_from"])
                       & (feats.event_date <= win["_to"]), "inner")
            .select(*keys, "event_name", "event_time", "event_date"))
    return rows.join(hits, keys, "left").select(*rows.columns, "event_name", "event_time", "event_date")


def user_behaviour(spark: SparkSession, source: "str | Tables", *,
                   company_ids: "DataFrame | Sequence[int] | None" = None,
                   pql_switch_date: D = vocab.PQL_SWITCH_DATE, features: Sequence[str] = vocab.PLAIN_FEATURE_EVENTS, **params) -> DataFrame:
    """Attribution rows with their feature events from onboarding finish to the adjusted demo end."""
    rows = materialize(user_attribution(spark, source, pql_switch_date=pql_switch_date, **params))
    return _with_features(spark, source, rows, F.col("onb_finished_date"), company_ids, pql_switch_date, features)


def user_behaviour_icp(spark: SparkSession, source: "str | Tables", *,
                       company_ids: "DataFrame | Sequence[int] | None" = None,
                       pql_switch_date: D = vocab.PQL_SWITCH_DATE, features: Sequence[str] = vocab.FEATURE_EVENTS, **params) -> DataFrame:
    """ICP attribution rows with their feature events from the demo start to the adjusted demo end."""
    rows = materialize(user_attribution_icp(spark, source, pql_switch_date=pql_switch_date, **params))
    return _with_features(spark, source, rows, F.to_date(F.col("demo_start")), company_ids, pql_switch_date, features)


# --------------------------------------------------------------------------- sign-up attributes

def user_attributes(spark: SparkSession, source: "str | Tables", *, start: D = D(2025, 12, 1),
                    end: D = D(2025, 12, 31), country: str = "colombia",
                    product_id: int = vocab.ACCOUNTING_PRODUCT) -> DataFrame:
    """One wide attribute row per new sign-up, companies invited by an accountant removed.

    Channel defaults to 'calculando...' while unknown, platform to 'web'. A
    company is 'Incontactable' when an open sales touch says it could not be
    reached, or it has no phone.
    """
    t = as_tables(spark, source)
    base = first_sign_ups(t, product_id=product_id, country=country, start=start, end=end)
    base = base.join(invited_companies(t), "id_company", "left_anti")
    chan = acquisition_channel(spark, t, product_id=product_id, country=country).select(
        "id_company", F.col("channel_name").alias("_channel"))
    device = registration_device(spark, t).withColumnRenamed("sign_up_device", "sign_up_device_type")
    log = t.activity_log
    platform = (F.when((log.origin == "mobile-app") & (log.operation == "registerFromApi"), F.lit("app"))
                .when((log.origin == "web") & (log.operation == "register"), F.lit("web")))
    regs = log.filter(log.resource == "company").select("idcompany", "datetime", platform.alias("platform")).filter(
        F.col("platform").isNotNull())
    first_reg = first_per_key(regs, ["idcompany"], [F.col("datetime").asc_nulls_last(), F.col("platform").asc()])
    first_reg = first_reg.select(F.col("idcompany").alias("id_company"), F.col("platform").alias("_platform"))
    current = companies_current(spark, t).select(
        "id_company", "segment_type_sales", F.col("profile").alias("company_profile"),
        F.col("phone").alias("company_phone"), F.col("employeesnumber").alias("company_employees"))
    pos = user_position(spark, t).withColumnRenamed("position", "user_company_position")
    tier = revenue_tier(spark, t).withColumnRenamed("revenue_tier", "company_onb_revenue_tiers")
    sa = t.sales_touches
    unreachable = (sa.filter(F.coalesce(sa.estado_actual, F.lit(False))
                             & ((sa.contactable == F.lit(False))
                                | (contact_status_of("detalle_gestion") == "Incontactable")))
                   .select("id_company").distinct().withColumn("_unreachable", F.lit(True)))
    out = (base.join(chan, "id_company", "left").join(device, "id_company", "left")
           .join(first_reg, "id_company", "left").join(current, "id_company", "left")
           .join(pos, "id_company", "left").join(tier, "id_company", "left")
           .join(unreachable, "id_company", "left"))
    contact = (F.when(F.col("_unreachable"), F.lit("Incontactable"))
               .when(F.col("company_phone").isNull() | (F.trim("company_phone") == ""), F.lit("Incontactable"))
               .otherwise(F.lit("Contactable")))
    return out.select(
        "id_company", "country", "product_name", "id_product", "sign_up_type", "sign_up_date", "segment_type_onb",
        "segment_type_sales", "segment_type_billing",
        F.coalesce("_channel", F.lit("calculando...")).alias("acquisition_channel_name"),
        "sign_up_device_type", F.coalesce("_platform", F.lit("web")).alias("sign_up_platform_type"),
        "company_profile", "company_phone", "company_employees", "user_company_position",
        "company_onb_revenue_tiers", contact.alias("contactability"))


# --------------------------------------------------------------------------- marketing-qualified

def mql_attribution(spark: SparkSession, source: "str | Tables", *, start: D = D(2025, 9, 1),
                    country: str = "colombia", product_id: int = vocab.ACCOUNTING_PRODUCT,
                    profile: str = "entrepreneur", finish_event: str = vocab.SETUP_FINISHED_BACKEND,
                    front_end_finish_event: str = vocab.WIZARD_COMPLETED) -> DataFrame:
    """Marketing-qualified attribution of small companies: channel group, size band, device, finish, demo.

    The finish is the back-end onboarding event that the server logged last (with
    its device class), next to the first day on which the front end reported one;
    the demo is the company's first demo period.
    """
    t = as_tables(spark, source)
    co = companies_current(spark, t)
    chosen = co.filter(co.profile == profile).select("id_company", F.col("profile").alias("company_profile"))
    base = first_sign_ups(t, product_id=product_id, country=country, start=start).join(chosen, "id_company", "inner")
    chan = acquisition_channel(spark, t, product_id=product_id, country=country, small_scale=True)
    size = employee_band(spark, t).select("id_company", "employee_band")
    device = registration_device(spark, t)
    ev = t.product_events
    fin = ev.filter((ev.stream == "mql") & (ev.event_name == finish_event))
    latest = fin.groupBy("id_company").agg(F.max(F.struct(
        "event_timestamp", "event_time", "device_category")).alias("_f"))
    latest = latest.select("id_company", F.col("_f.event_time").alias("onb_finished_time"),
                           F.when(F.col("_f.device_category") == "desktop", "pc")
                           .when(F.col("_f.device_category") == "mobile", "mobile").otherwise("other")
                           .alias("onb_finished_device"))
    front_end = (ev.filter((ev.stream == "attribution") & (ev.event_name == front_end_finish_event) & (ev.id_product == product_id))
                 .groupBy("id_company").agg(F.to_date(F.min("event_time")).alias("onb_finished_frontend_date")))
    demo = first_demo_period(spark, t, product_id=product_id)
    buy = purchases(t, product_id=product_id)
    out = (base.join(front_end, "id_company", "left").join(chan, "id_company", "left").join(size, "id_company", "left")
           .join(device, "id_company", "left").join(latest, "id_company", "left")
           .join(demo, "id_company", "left").join(buy, "id_company", "left"))
    return out.select("id_company", "country", "sign_up_date", "company_profile", "segment_type_onb",
                      "channel_name", "channel_group", "employee_band", "sign_up_device", "onb_finished_time",
                      "onb_finished_device", "onb_finished_frontend_date", "demo_internal_name", "demo_start", "demo_end", "purchase_date")
