"""Conversion propensity: score each new demo company's chance to pay.

Features per company (first product sign-up with a valid date): acquisition
channel group, registration device, company profile, and its behaviour in the
first ``window_days`` days after sign-up from the clean event table: usage
events, distinct active days, product-qualified use and onboarding finish.
Behaviour from the day of payment on is left out. The label is a first payment
of the product within ``horizon_days`` after those days.

A logistic regression (Spark ML, distributed gradient steps) is fitted on what
was known at ``cutoff``: companies whose horizon had passed by then and that had
not paid within the first days. It is applied to those that signed up from
``cutoff`` on.
Behaviour is reduced to counts per (company, day) before it meets the
sign-up windows, so the range join moves one row per active day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import vocab
from trialscope.functions import channel_group, in_list, parse_date_key
from trialscope.operators.ranking import first_per_key
from trialscope.plans.attributes import registration_device
from trialscope.session import materialize
from trialscope.sources.ingest import companies_current, event_ingest
from trialscope.sources.tables import Tables, as_tables

D = _dt.date

CATEGORICAL = ("channel_group", "device", "profile")
NUMERIC = ("log_events", "active_days", "pql_used", "finished")


def propensity_features(spark: SparkSession, source: "str | Tables", *,
                        product_id: int = vocab.ACCOUNTING_PRODUCT, window_days: int = 14,
                        horizon_days: int = 60) -> DataFrame:
    """One feature row per signed-up company, with its first payment date and label."""
    t = as_tables(spark, source)
    su = t.sign_ups
    rows = (su.filter((su.id_product == product_id) & (su.event_type == "LOGO"))
            .select("id_company", parse_date_key("id_date_registration").alias("sign_up_date"))
            .filter(F.col("sign_up_date").isNotNull()))
    cohort = rows.groupBy("id_company").agg(F.min("sign_up_date").alias("sign_up_date"))

    ch = t.channels.filter(F.col("id_product") == product_id)
    chan = first_per_key(ch, ["id_company"], [F.col("initial_utm_channel").desc_nulls_first(),
                                              F.col("app_version").asc_nulls_last()])
    chan = chan.select("id_company", channel_group("initial_utm_channel").alias("channel_group"))
    dev = registration_device(spark, t).withColumnRenamed("sign_up_device", "device")
    prof = companies_current(spark, t).select("id_company", "profile")

    ev = event_ingest(spark, t).filter(F.col("id_product") == product_id)
    usage = ev.filter(~F.col("event_name").isin(list(vocab.NON_USAGE_EVENTS)))
    daily = usage.groupBy("id_company", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(in_list("event_name", vocab.PQL_EVENTS).cast("int")).alias("pql"),
        F.max((F.col("event_name") == vocab.WIZARD_COMPLETED).cast("int")).alias("fin"))
    d = daily.withColumnRenamed("id_company", "_dc")
    rf = t.revenue_facts
    paid = (rf.filter((rf.id_product == product_id) & (rf.event_logo == "NEW")).groupBy("id_company").agg(F.min("date").alias("paid_on")))
    cohort = cohort.join(paid, "id_company", "left")
    inwin = (cohort.join(d, (cohort.id_company == d["_dc"]) & (d.day >= cohort.sign_up_date)
                         & (d.day < F.least(F.date_add(cohort.sign_up_date, window_days), cohort.paid_on)), "inner")
             .groupBy("id_company").agg(F.sum("n").alias("events"), F.count(F.lit(1)).alias("active_days"),
                                        F.max("pql").alias("pql_used"), F.max("fin").alias("finished")))
    after = F.datediff("paid_on", "sign_up_date") - window_days
    out = (cohort.join(chan, "id_company", "left").join(dev, "id_company", "left").join(prof, "id_company", "left")
           .join(inwin, "id_company", "left"))
    return out.select(
        "id_company", "sign_up_date", "paid_on",
        F.coalesce("channel_group", F.lit("Otros")).alias("channel_group"),
        F.coalesce("device", F.lit("sin dato")).alias("device"),
        F.coalesce("profile", F.lit("sin dato")).alias("profile"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.log1p(F.coalesce("events", F.lit(0)).cast("double")).alias("log_events"),
        F.coalesce("active_days", F.lit(0)).cast("double").alias("active_days"),
        F.coalesce("pql_used", F.lit(0)).cast("double").alias("pql_used"),
        F.coalesce("finished", F.lit(0)).cast("double").alias("finished"),
        F.coalesce(after.between(0, horizon_days - 1), F.lit(False)).cast("double").alias("label"))


def undecided(features: DataFrame, window_days: int = 14) -> DataFrame:
    """Companies that had not paid when their first days were over."""
    return features.filter(F.col("paid_on").isNull() | (F.datediff("paid_on", "sign_up_date") >= window_days))


def known_at(features: DataFrame, cutoff: D, window_days: int = 14, horizon_days: int = 60) -> DataFrame:
    """The undecided companies whose label was certain before ``cutoff``."""
    return undecided(features, window_days).filter(F.date_add("sign_up_date", window_days + horizon_days) <= F.lit(cutoff))


def propensity_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    """Index and one-hot the categorical features, assemble with the numeric ones, logistic regression."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def fit_propensity(features: DataFrame, **params) -> PipelineModel:
    return propensity_pipeline(**params).fit(features)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability of paying."""
    pred = model.transform(features)
    return pred.withColumn("score", vector_to_array("probability")[1])


def conversion_propensity(spark: SparkSession, source: "str | Tables", *, cutoff: D = D(2025, 7, 1),
                          product_id: int = vocab.ACCOUNTING_PRODUCT, window_days: int = 14,
                          horizon_days: int = 60) -> DataFrame:
    """Paying propensity of each company that signed up from ``cutoff`` on, learned from earlier ones."""
    feats = propensity_features(spark, source, product_id=product_id, window_days=window_days, horizon_days=horizon_days)
    feats = materialize(feats)
    past = known_at(feats, cutoff, window_days, horizon_days)
    new = feats.filter(F.col("sign_up_date") >= F.lit(cutoff))
    model = fit_propensity(past)
    return score(model, new).select("id_company", "sign_up_date", "channel_group", "device", "profile", "events",
                                    F.col("active_days").cast("long").alias("active_days"),
                                    F.col("pql_used").cast("int").alias("pql_used"),
                                    F.col("finished").cast("int").alias("finished"), "score")
