"""What becomes of demo companies: who pays, after what, and how soon.

All jobs but two start from the same companies: those with a first demo of the
product, except the ones that had bought it before that demo began.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import vocab
from trialscope.functions import in_list, safe_ratio
from trialscope.plans.attributes import (
    acquisition_channel, contact_status, demo_window, employee_band, last_sales_contact, pql_first_by_rule, registration_device, revenue_tier,
)
from trialscope.plans.base import demo_plans
from trialscope.session import materialize
from trialscope.sources.ingest import companies_current, event_ingest
from trialscope.sources.tables import Tables, as_tables


def demo_companies(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT) -> DataFrame:
    """Companies with a first demo: its first and last day, the adjusted last day and the purchase date.

    ``last_day`` is 15 days after the first where the demo has no end.
    """
    rows = demo_window(spark, source, product_id=product_id)
    first = F.to_date("demo_start")
    return (rows.filter(~F.coalesce(F.col("purchase_date") < first, F.lit(False)))
            .select("id_company", first.alias("first_day"), F.coalesce(F.to_date("demo_end"), F.date_add(first, 15)).alias("last_day"),
                    F.col("demo_end_adj").alias("last_day_adj"), "purchase_date"))


def _demo_events(spark: SparkSession, t: Tables, companies: DataFrame, product_id: int) -> DataFrame:
    """``id_company, event_name`` once for each event that a company did during its demo."""
    events = (event_ingest(spark, t).filter(F.col("id_product") == product_id)
              .select("id_company", "event_name", F.to_date("event_time").alias("day")).distinct())
    window = companies.select("id_company", "first_day", "last_day_adj")
    return (events.join(window, "id_company").filter(F.col("day").between(F.col("first_day"), F.col("last_day_adj")))
            .select("id_company", "event_name").distinct())


def _channel_group(spark: SparkSession, t: Tables, product_id: int) -> DataFrame:
    return acquisition_channel(spark, t, product_id=product_id, country=None).select("id_company", "channel_group")


def _count(condition: Column, name: str) -> Column:
    return F.count_if(condition).alias(name)


def repeat_demo_outcome(spark: SparkSession, source: "str | Tables", *, countries: Sequence[str] = vocab.COUNTRIES,
                        products: Mapping[int, str] = vocab.PRODUCTS) -> DataFrame:
    """How many companies pay after one, two, or three and more demos, per product and country.

    Demos are counted by the day they start, whatever their product, up to the
    first payment of the product signed up for.
    """
    t = as_tables(spark, source)
    su, rf = t.sign_ups, t.revenue_facts
    signed = (su.filter(su.app_version.isin(list(countries)) & su.id_product.isin(list(products)))
              .select(F.col("app_version").alias("country"), "id_product", "id_company").distinct())
    paid = rf.filter(rf.event_product == "NEW").groupBy("id_company", "id_product").agg(F.min("date").alias("paid_on"))
    starts = demo_plans(spark, t).select("id_company", "demo_start_at").distinct()
    tried = (signed.join(paid, ["id_company", "id_product"], "left").join(starts, "id_company")
             .filter(F.col("paid_on").isNull() | (F.col("demo_start_at") <= F.col("paid_on")))
             .groupBy("country", "id_product", "id_company").agg(F.count("demo_start_at").alias("n"), F.max("paid_on").alias("paid_on"))
             .filter(F.col("n") > 0))
    return (tried.groupBy("country", "id_product", F.least("n", F.lit(3)).cast("int").alias("demos"))
            .agg(F.count("*").alias("companies"), F.count("paid_on").alias("paid"))
            .withColumn("rate", safe_ratio("paid", "companies")))


def sales_touch_lift(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT) -> DataFrame:
    """Paying rate of demo companies that sales reached during the demo against the rest, per profile and channel group."""
    t = as_tables(spark, source)
    touched = last_sales_contact(spark, t, product_id=product_id).select("id_company", F.lit(True).alias("_touched"))
    rows = (demo_companies(spark, t, product_id=product_id).join(touched, "id_company", "left")
            .join(companies_current(spark, t).select("id_company", "profile"), "id_company", "left")
            .join(_channel_group(spark, t, product_id), "id_company", "left"))
    was_touched, pays = F.col("_touched").isNotNull(), F.col("purchase_date").isNotNull()
    counts = rows.groupBy("profile", F.coalesce("channel_group", F.lit("Otros")).alias("channel_group")).agg(
        _count(was_touched, "touched"), _count(was_touched & pays, "touched_paid"),
        _count(~was_touched, "untouched"), _count(~was_touched & pays, "untouched_paid"))
    return (counts.withColumn("touched_rate", safe_ratio("touched_paid", "touched"))
            .withColumn("untouched_rate", safe_ratio("untouched_paid", "untouched"))
            .withColumn("lift", safe_ratio("touched_rate", "untouched_rate")))


def sales_touch_effect(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT,
                       demo_days: int = 15, outcome_days: int = 30) -> DataFrame:
    """What a sales contact adds: payments after it, against like companies that were uncontacted and unpaid on the same demo day.

    Companies are alike if profile, channel group and country are. Every company counts
    once for each of the first demo days, so contacted companies and their peers meet as
    sums and never one by one. Results are per profile and channel group.
    """
    t = as_tables(spark, source)
    companies = demo_companies(spark, t, product_id=product_id)
    contacts = contact_status(spark, t).select("id_company", "contact_date").distinct()
    day = F.datediff("contact_date", "first_day")
    contacted = (contacts.join(companies.select("id_company", "first_day"), "id_company").filter(day.between(0, demo_days))
                 .groupBy("id_company").agg(F.min(day).alias("contacted")))
    rows = (companies.withColumn("paid", F.datediff("purchase_date", "first_day")).join(contacted, "id_company", "left")
            .join(companies_current(spark, t).select("id_company", "profile", F.col("appversion").alias("country")), "id_company", "left")
            .join(_channel_group(spark, t, product_id), "id_company", "left")
            .withColumn("channel_group", F.coalesce("channel_group", F.lit("Otros")))
            .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(demo_days)))).filter(F.coalesce(F.col("paid") > F.col("day"), F.lit(True))))
    treated, peer = F.col("contacted") == F.col("day"), F.coalesce(F.col("contacted") > F.col("day"), F.lit(True))
    pays = F.col("paid") <= F.col("day") + outcome_days
    cells = (rows.groupBy("profile", "channel_group", "country", "day")
             .agg(_count(treated, "treated"), _count(treated & pays, "treated_paid"), _count(peer, "peers"), _count(peer & pays, "peers_paid"))
             .filter(F.col("treated") > 0))
    matched = lambda value: F.coalesce(F.sum(F.when(F.col("peers") > 0, value)), F.lit(0))
    return (cells.groupBy("profile", "channel_group")
            .agg(F.sum("treated").alias("treated"), matched(F.col("treated")).alias("matched"), matched(F.col("treated_paid")).alias("_paid"),
                 matched(F.col("treated") * safe_ratio("peers_paid", "peers")).alias("_peers"))
            .withColumn("treated_rate", safe_ratio("_paid", "matched")).withColumn("peer_rate", safe_ratio("_peers", "matched"))
            .withColumn("lift", safe_ratio("treated_rate", "peer_rate")).drop("_paid", "_peers"))


def time_to_onboard(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT,
                    finish_event: str = vocab.WIZARD_COMPLETED) -> DataFrame:
    """Approximate quartiles of the hours from sign-up to onboarding finish, per channel group and device."""
    t = as_tables(spark, source)
    su = t.sign_ups
    signed = su.filter((su.id_product == product_id) & (su.event_type == "LOGO")).select("id_company").distinct()
    registered = t.companies.groupBy("id_company").agg(F.min("registration_date").alias("_from"))
    finished = (event_ingest(spark, t).filter((F.col("id_product") == product_id) & (F.col("event_name") == finish_event))
                .groupBy("id_company").agg(F.min("event_time").alias("_to")))
    hours = F.timestamp_diff("MICROSECOND", F.col("_from"), F.col("_to")) / 3.6e9
    rows = (signed.join(registered, "id_company").join(finished, "id_company").withColumn("hours", hours)
            .filter(F.col("hours").isNotNull())
            .join(_channel_group(spark, t, product_id), "id_company", "left").join(registration_device(spark, t), "id_company", "left"))
    return (rows.groupBy(F.coalesce("channel_group", F.lit("Otros")).alias("channel_group"), "sign_up_device")
            .agg(F.count("*").alias("n"), F.percentile_approx("hours", [0.25, 0.5, 0.75], 10_000).alias("_q"))
            .select("channel_group", "sign_up_device", "n", *(F.get("_q", F.lit(i)).alias(name) for i, name in enumerate(("p25", "p50", "p75")))))


def experiment_outcome(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT,
                       finish_event: str = vocab.WIZARD_COMPLETED) -> DataFrame:
    """How the demos of the companies listed in ``cohort_ids`` went against all others, per country."""
    t = as_tables(spark, source)
    companies = materialize(demo_companies(spark, t, product_id=product_id))
    flag = lambda rows, name: rows.select("id_company").distinct().withColumn(name, F.lit(True))
    finished = _demo_events(spark, t, companies, product_id).filter(F.col("event_name") == finish_event)
    rows = (companies.join(flag(t.cohort_ids, "_listed"), "id_company", "left").join(flag(finished, "_finished"), "id_company", "left")
            .join(flag(pql_first_by_rule(spark, t, product_id=product_id), "_qualified"), "id_company", "left")
            .join(companies_current(spark, t).select("id_company", F.col("appversion").alias("country")), "id_company", "left"))
    arm = F.when(F.col("_listed"), "listed").otherwise("rest")
    return (rows.groupBy("country", arm.alias("arm"))
            .agg(F.count("*").alias("companies"), F.count("_finished").alias("finished"), F.count("_qualified").alias("qualified"),
                 F.count("purchase_date").alias("paid"), _count(F.col("purchase_date") <= F.col("last_day"), "paid_in_demo"),
                 F.median(F.datediff("purchase_date", "first_day")).alias("median_days"))
            .select("country", "arm", "companies", "finished", "qualified", "paid", "paid_in_demo",
                    safe_ratio("paid_in_demo", "companies").alias("paid_in_demo_rate"), "median_days"))


def pql_event_lift(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT,
                   pql_events: Sequence[str] = vocab.PQL_EVENTS) -> DataFrame:
    """For each event, how often companies that did it in their demo pay, against those that did not."""
    t = as_tables(spark, source)
    companies = materialize(demo_companies(spark, t, product_id=product_id))
    total, total_paid = companies.agg(F.count("*"), F.count("purchase_date")).first()
    did = _demo_events(spark, t, companies, product_id).join(companies.select("id_company", "purchase_date"), "id_company")
    counts = did.groupBy("event_name").agg(F.count("*").alias("users"), F.count("purchase_date").alias("users_paid"))
    return (counts.select("event_name", in_list("event_name", pql_events).alias("is_pql"), "users", "users_paid",
                          (F.lit(total) - F.col("users")).cast("long").alias("others"),
                          (F.lit(total_paid) - F.col("users_paid")).cast("long").alias("others_paid"))
            .withColumn("users_rate", safe_ratio("users_paid", "users"))
            .withColumn("others_rate", safe_ratio("others_paid", "others"))
            .withColumn("lift", safe_ratio("users_rate", "others_rate")))


def icp_search(spark: SparkSession, source: "str | Tables", *, product_id: int = vocab.ACCOUNTING_PRODUCT,
               most: int = 3, missing: str = "sin dato") -> DataFrame:
    """Paying conversion of demo companies for every combination of up to three of their attributes.

    Attributes outside a combination are null; a company without a value has
    ``missing``. ``rate_low`` is the lower end of the Wilson interval of 95 %, by which
    small groups with a lucky rate fall behind.
    """
    t = as_tables(spark, source)
    rows = demo_companies(spark, t, product_id=product_id).select("id_company", F.col("purchase_date").isNotNull().alias("paid"))
    for block in (companies_current(spark, t).select("id_company", F.col("appversion").alias("country"), "profile", "sector"),
                  employee_band(spark, t).select("id_company", "employee_band"), _channel_group(spark, t, product_id),
                  registration_device(spark, t).select("id_company", "sign_up_device"), revenue_tier(spark, t).select("id_company", "revenue_tier")):
        rows = rows.join(block, "id_company", "left")
    names = ("country", "profile", "sector", "employee_band", "channel_group", "sign_up_device", "revenue_tier")
    known = rows.select("paid", *(F.coalesce(name, F.lit("Otros" if name == "channel_group" else missing)).alias(name) for name in names))
    # Companies that are alike in everything are added up before they are dealt to the combinations.
    known = materialize(known.groupBy(*names).agg(F.count("*").alias("companies"), F.count_if("paid").alias("payers")))
    total = known.agg(F.sum("payers") / F.sum("companies")).scalar()
    sets = [[F.col(name) for name in chosen] for size in range(1, most + 1) for chosen in combinations(names, size)]
    z = 1.96
    n, rate = F.col("companies"), F.col("rate")
    low = (rate + z * z / (2 * n) - z * F.sqrt(rate * (1 - rate) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    return (known.groupingSets(sets, *map(F.col, names)).agg(F.sum("companies").alias("companies"), F.sum("payers").alias("payers"))
            .withColumn("rate", safe_ratio("payers", "companies"))
            .withColumn("rate_low", F.when(F.col("payers") == 0, 0.0).otherwise(low)).withColumn("lift", safe_ratio(rate, total)))
