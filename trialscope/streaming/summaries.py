"""Visits, active companies over several days and unanswered companies, kept by the event stream.

Each is a small table by event date that ``streaming.events`` keeps up to date, and a
function that puts the days together. Events are never read again for that.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope import vocab
from trialscope.functions import in_list
from trialscope.sources.tables import SCHEMAS
from trialscope.streaming.events import DEFAULT_MAX_BYTES_PER_TRIGGER, run_clean_event_stream

PAUSE_MINUTES = 30


# --------------------------------------------------------------------------- visits

def _joined(parts: DataFrame, *keys: str) -> DataFrame:
    """Parts of visits put together where one follows another by at most the pause."""
    order = Window.partitionBy(*keys).orderBy("visit_start")
    pause = F.coalesce(F.col("visit_start") - F.lag("visit_end").over(order) > F.make_dt_interval(mins=F.lit(PAUSE_MINUTES)), F.lit(True))
    return (parts.withColumn("new", pause.cast("int")).withColumn("visit", F.sum("new").over(order)).groupBy(*keys, "visit")
            .agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("events").alias("events"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("event_names")))).alias("event_names")).drop("visit"))


def visits_by_day(clean: DataFrame) -> DataFrame:
    """The visits of each company, cut at midnight.

    Events within one half hour always belong together, so they are added up first.
    What is left to put in order is at most 48 rows for a company and day, however
    many events it has.
    """
    half_hour = F.floor((F.hour("event_time") * 60 + F.minute("event_time")) / PAUSE_MINUTES)
    parts = (clean.groupBy("id_company", F.to_date("event_time").alias("event_date"), half_hour.alias("half_hour"))
             .agg(F.min("event_time").alias("visit_start"), F.max("event_time").alias("visit_end"), F.count("*").alias("events"),
                  F.collect_set("event_name").alias("event_names")))
    return _joined(parts, "id_company", "event_date")


def read_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every visit kept under ``root``, put together over midnight."""
    visits = _joined(spark.read.parquet(os.path.join(root, "visits")), "id_company")
    minutes = F.timestamp_diff("MICROSECOND", F.col("visit_start"), F.col("visit_end")) / 6e7
    return visits.select("id_company", "visit_start", "visit_end", minutes.alias("minutes"), "events", "event_names")


# --------------------------------------------------------------------------- active companies over several days

def company_sketches(clean: DataFrame, excluded: Sequence[str] = vocab.NON_USAGE_EVENTS) -> DataFrame:
    """A sketch of the active companies of each day and product; its estimates are off by 1.6 % on average."""
    usage = clean.filter(~F.col("event_name").isin(list(excluded)))
    return usage.groupBy(F.to_date("event_time").alias("event_date"), "id_product").agg(F.hll_sketch_agg("id_company", 12).alias("companies"))


def read_rolling_active(spark: SparkSession, root: str, periods: tuple[int, int] = (7, 28)) -> DataFrame:
    """Companies active in the last 7 and 28 days, for each day and product, from the sketches kept under ``root``."""
    days = spark.read.parquet(os.path.join(root, "active_sketches"))
    last = days.agg(F.max("event_date")).scalar()
    aged = (days.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))))
            .withColumn("activity_date", F.date_add("event_date", F.col("age"))).filter(F.col("activity_date") <= last))
    active = lambda period: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < period, F.col("companies")))), F.lit(0))
    return aged.groupBy("activity_date", "id_product").agg(*(active(period).cast("long").alias(f"active_{period}") for period in periods))


# --------------------------------------------------------------------------- unanswered companies

def first_qualified(clean: DataFrame, product_id: int = vocab.ACCOUNTING_PRODUCT, events: Sequence[str] = vocab.PQL_EVENTS) -> DataFrame:
    """The first product-qualified event of each company on each day."""
    return (clean.filter((F.col("id_product") == product_id) & in_list("event_name", events))
            .groupBy(F.to_date("event_time").alias("event_date"), "id_company").agg(F.min(F.struct("event_time", "event_name")).alias("first")))


def run_contact_stream(spark: SparkSession, landing: str, root: str, kinds: Sequence[str] = vocab.CONTACT_KINDS,
                       max_bytes_per_trigger: int = DEFAULT_MAX_BYTES_PER_TRIGGER) -> None:
    """Keep the sales contacts of a landing folder under ``root``, and the latest time in it, contacts of other kinds included.

    A batch that is repeated after a stop replaces what it had written.
    """
    def keep(batch: DataFrame, epoch_id: int) -> None:
        made = (batch.filter(F.col("fecha").isNotNull())
                .groupBy("id_company", F.col("fecha").alias("contact_time")).agg(F.bool_or(in_list("gestion", kinds)).alias("contact")))
        made.write.mode("overwrite").parquet(os.path.join(root, "contacts", f"epoch={epoch_id}"))

    stream = spark.readStream.schema(SCHEMAS["sales_touches"]).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(landing)
    query = (stream.writeStream.foreachBatch(keep).option("checkpointLocation", os.path.join(root, "_contact_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_unanswered(spark: SparkSession, root: str, within_days: int = 3) -> DataFrame:
    """Companies that sales did not contact within some days of their first product-qualified event.

    Companies whose days are not over by the latest contact are left out. A late
    event or contact changes what is kept under ``root``, and so the companies
    reported from then on.
    """
    first = (spark.read.parquet(os.path.join(root, "qualified")).groupBy("id_company").agg(F.min("first").alias("first"))
             .select("id_company", F.col("first.event_time").alias("qualified_at"), F.col("first.event_name").alias("event_name"))
             .withColumn("due_at", F.col("qualified_at") + F.make_dt_interval(F.lit(within_days))))
    contacts = spark.read.parquet(os.path.join(root, "contacts"))
    latest = contacts.agg(F.max("contact_time")).scalar()
    made = contacts.filter("contact").select(F.col("id_company").alias("contacted"), "contact_time")
    answered = ((F.col("id_company") == F.col("contacted")) & F.col("contact_time").between(F.col("qualified_at"), F.col("due_at")))
    return first.filter(F.col("due_at") <= latest).join(made, answered, "left_anti")


SUMMARIES = {"visits": visits_by_day, "active_sketches": company_sketches, "qualified": first_qualified}


def run_summaries(spark: SparkSession, landing: str, root: str, *names: str, **limits: int | None) -> None:
    """Bring the named summaries under ``root`` up to date with the event files in ``landing``."""
    run_clean_event_stream(spark, landing, root, summaries={name: SUMMARIES[name] for name in names}, **limits)
