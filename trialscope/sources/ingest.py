"""Clean-table ingestion: product events, sign-ups, revenue facts, company master.

Each ``*_clean`` function returns the clean rows as a lazy DataFrame; each
``write_*`` function materialises the clean table (and a quarantine table
with the raw rows that failed validation) under a root folder. Writes use
overwrite mode, so re-running on the same input leaves the same tables.

Clean event key: (id_company, id_product, event_name, event_time). The same
event arriving from several collection streams, or replayed, collapses into
one row that keeps its earliest ``loaded_at`` and the sorted set of streams.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import vocab
from trialscope.functions import parse_date_key
from trialscope.operators.ranking import first_per_key
from trialscope.session import materialize
from trialscope.sources.tables import Tables, as_tables

EVENT_KEY = ("id_company", "id_product", "event_name", "event_time")
CLEAN_EVENT_COLUMNS = EVENT_KEY + ("first_loaded_at", "streams")


def _strip(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def bad_event(df: DataFrame) -> Column:
    """Rows that cannot be keyed: no company, product or name, or a blank name."""
    return (F.col("id_company").isNull() | F.col("id_product").isNull() | F.col("event_name").isNull()
            | (_strip(F.col("event_name")) == ""))


def valid_events_of(raw: DataFrame, old_text: str = vocab.OLD_NAME_TEXT,
                    new_text: str = vocab.NEW_NAME_TEXT) -> DataFrame:
    """The raw event rows that can be keyed, with normalised names; copies from several streams stay."""
    name = F.replace(_strip(F.col("event_name")), F.lit(old_text), F.lit(new_text))
    return raw.filter(~bad_event(raw)).select(
        "id_company", "id_product", name.alias("event_name"), "event_time", "loaded_at", "stream")


def clean_events_of(raw: DataFrame, old_text: str = vocab.OLD_NAME_TEXT,
                    new_text: str = vocab.NEW_NAME_TEXT) -> DataFrame:
    """Validate, normalise and de-duplicate raw event rows (any subset of the raw table)."""
    return (valid_events_of(raw, old_text, new_text).groupBy(*EVENT_KEY)
            .agg(F.min("loaded_at").alias("first_loaded_at"),
                 F.array_sort(F.collect_set("stream")).alias("streams")))


def quarantined_events_of(raw: DataFrame) -> DataFrame:
    """The raw rows that fail validation, as they came."""
    return raw.filter(bad_event(raw))


def event_ingest(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Clean product events: validated, names normalised, cross-stream and replayed copies merged."""
    return clean_events_of(as_tables(spark, source).product_events)


EVENT_INGEST_SQL = r"""
SELECT id_company, id_product, replace(regexp_replace(event_name, '^\s+|\s+$', '', 'g'), 'app', 'ac') AS event_name,
       event_time, MIN(loaded_at) AS first_loaded_at, list_sort(list_distinct(list(stream))) AS streams
FROM product_events
WHERE id_company IS NOT NULL AND id_product IS NOT NULL AND event_name IS NOT NULL
  AND regexp_replace(event_name, '^\s+|\s+$', '', 'g') <> ''
GROUP BY 1, 2, 3, 4
"""


def _balanced_for_write(df: DataFrame, partition_col: str, *order: str) -> DataFrame:
    """Range-partition on the output partition column (then the given columns), so each task
    writes a contiguous, size-balanced slice: few files per partition, no single hot task."""
    return df.repartitionByRange(partition_col, *order).sortWithinPartitions(partition_col, *order)


def write_event_ingest(spark: SparkSession, source: "str | Tables", out_root: str) -> dict[str, str]:
    """Write the clean event table (partitioned by event date) and the quarantine table."""
    t = as_tables(spark, source)
    raw = t.product_events
    # Computed once: the range partitioning below reads its input twice, first to find where to cut.
    clean = materialize(clean_events_of(raw).withColumn("event_date", F.to_date("event_time")))
    paths = {"clean": os.path.join(out_root, "events_clean"),
             "quarantine": os.path.join(out_root, "events_quarantine")}
    (_balanced_for_write(clean, "event_date", "id_company", "event_time")
     .write.mode("overwrite").partitionBy("event_date").parquet(paths["clean"]))
    quarantined_events_of(raw).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def read_clean_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a written clean event table with its columns in key order."""
    return spark.read.parquet(path).select(*CLEAN_EVENT_COLUMNS)


# --------------------------------------------------------------------------- sign-ups

SIGN_UP_COLUMNS = ("id_company", "id_product", "product_name", "app_version", "event_type", "sign_up_date",
                   "segment_type_onb", "segment_type_def", "segment_type_billing")


def _bad_sign_up() -> Column:
    return parse_date_key("id_date_registration").isNull() | F.col("id_product").isNull()


def sign_ups_ingest(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Clean sign-ups: exact repeats collapsed, date key parsed, unusable rows left out."""
    su = as_tables(spark, source).sign_ups
    return (su.filter(~_bad_sign_up()).distinct()
            .withColumn("sign_up_date", parse_date_key("id_date_registration"))
            .select(*SIGN_UP_COLUMNS))


SIGN_UPS_INGEST_SQL = """
WITH s AS (SELECT DISTINCT * FROM sign_ups)
SELECT id_company, id_product, product_name, app_version, event_type,
       try_strptime(CAST(id_date_registration AS VARCHAR), '%Y%m%d')::DATE AS sign_up_date,
       segment_type_onb, segment_type_def, segment_type_billing
FROM s
WHERE id_product IS NOT NULL AND try_strptime(CAST(id_date_registration AS VARCHAR), '%Y%m%d') IS NOT NULL
"""


def write_sign_ups_ingest(spark: SparkSession, source: "str | Tables", out_root: str) -> dict[str, str]:
    """Write clean sign-ups partitioned by country, and the quarantined raw rows."""
    t = as_tables(spark, source)
    paths = {"clean": os.path.join(out_root, "sign_ups_clean"),
             "quarantine": os.path.join(out_root, "sign_ups_quarantine")}
    clean = sign_ups_ingest(spark, t).withColumn("country", F.col("app_version"))
    (_balanced_for_write(clean, "country", "id_company")
     .write.mode("overwrite").partitionBy("country").parquet(paths["clean"]))
    t.sign_ups.filter(_bad_sign_up()).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


# --------------------------------------------------------------------------- revenue facts

REVENUE_COLUMNS = ("id_company", "id_product", "product_name", "date", "date_month", "app_version", "event_logo",
                   "event_product", "is_paying_logo", "is_paying_product", "amount_discount", "segment_type_def")


def revenue_facts_ingest(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Distinct revenue facts with the number of copies of each (nulls compare equal)."""
    rf = as_tables(spark, source).revenue_facts
    return rf.groupBy(*REVENUE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


REVENUE_FACTS_INGEST_SQL = f"""
SELECT {', '.join(REVENUE_COLUMNS)}, COUNT(*) AS n_copies FROM revenue_facts GROUP BY ALL
"""


def write_revenue_facts_ingest(spark: SparkSession, source: "str | Tables", out_root: str) -> str:
    """Write the clean revenue facts partitioned by month."""
    path = os.path.join(out_root, "revenue_facts_clean")
    clean = revenue_facts_ingest(spark, source)
    (_balanced_for_write(clean, "date_month", "id_company")
     .write.mode("overwrite").partitionBy("date_month").parquet(path))
    return path


# --------------------------------------------------------------------------- company master

COMPANY_COLUMNS = ("id_company", "appversion", "profile", "sector", "segment_type_sales", "segment_type_onb",
                   "registration_date", "employeesnumber", "phone")


def ranked_records(companies: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The distinct records of the company master, and the order that puts a company's current record first.

    The latest registration wins; ties go to the most complete record, then to
    the smallest text values in a fixed column order.
    """
    filled = sum(F.col(c).isNotNull().cast("int") for c in COMPANY_COLUMNS)
    order = [F.col("registration_date").desc_nulls_last(), filled.desc()] + [
        F.col(c).asc_nulls_last() for c in ("profile", "sector", "segment_type_sales", "segment_type_onb",
                                            "employeesnumber", "phone", "appversion")]
    return companies.select(*COMPANY_COLUMNS).distinct(), order


def companies_current(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """One current record per company from a master table holding conflicting versions.

    ``ranked_records`` says which record is current. ``versions`` counts the
    company's distinct records (an aggregate, joined back).
    """
    co, order = ranked_records(as_tables(spark, source).companies)
    current = first_per_key(co, ["id_company"], order)
    versions = co.groupBy("id_company").agg(F.count(F.lit(1)).alias("versions"))
    return current.join(versions, "id_company").select(*COMPANY_COLUMNS, "versions")


COMPANIES_CURRENT_SQL = f"""
WITH c AS (SELECT DISTINCT {', '.join(COMPANY_COLUMNS)} FROM companies),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id_company ORDER BY registration_date DESC NULLS LAST,
    ({' + '.join(f'CAST({c} IS NOT NULL AS INTEGER)' for c in COMPANY_COLUMNS)}) DESC,
    profile ASC NULLS LAST, sector ASC NULLS LAST, segment_type_sales ASC NULLS LAST,
    segment_type_onb ASC NULLS LAST, employeesnumber ASC NULLS LAST, phone ASC NULLS LAST,
    appversion ASC NULLS LAST) AS rn,
    COUNT(*) OVER (PARTITION BY id_company) AS versions
  FROM c)
SELECT {', '.join(COMPANY_COLUMNS)}, versions FROM r WHERE rn = 1
"""


def write_companies_current(spark: SparkSession, source: "str | Tables", path: str) -> str:
    """Write the current-record table, replacing the previous version at ``path``."""
    companies_current(spark, source).write.mode("overwrite").parquet(path)
    return path
