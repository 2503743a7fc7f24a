"""What was known about a company on a given day.

The company master and the sign-ups hold dated, partly conflicting records. They become one
table of periods for each company, which a fact is joined to by its date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.functions import parse_date_key
from trialscope.operators.ranking import first_per_key
from trialscope.sources.incremental import run_folder
from trialscope.sources.ingest import ranked_records
from trialscope.sources.tables import Tables, as_tables


def _profile_changes(t: Tables) -> DataFrame:
    """The profile that holds from each day on which the company master got a record of the company."""
    records, order = ranked_records(t.companies)
    daily = first_per_key(records.withColumn("day", F.to_date("registration_date")), ["id_company", "day"], order)
    return daily.select("id_company", "day", F.struct("profile").alias("profile"))


def _segment_changes(t: Tables) -> DataFrame:
    """Each day from which another segment than before holds, by the sign-ups of any product."""
    daily = (t.sign_ups.select("id_company", parse_date_key("id_date_registration").alias("day"), F.col("segment_type_def").alias("segment"))
             .filter(F.col("day").isNotNull() & F.col("segment").isNotNull())
             .groupBy("id_company", "day").agg(F.min("segment").alias("segment")))
    before = F.lag("segment").over(Window.partitionBy("id_company").orderBy("day"))
    return (daily.withColumn("before", before).filter(~F.col("segment").eqNullSafe(F.col("before")))
            .select("id_company", "day", F.struct("segment", F.col("day").alias("since")).alias("segment")))


def company_periods(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """``id_company, profile, segment, segment_since, valid_from, valid_to``: one row for each period without a change.

    A company's periods follow each other without gaps, from its first record on;
    the last has no end. ``valid_to`` is the last day of a period. The profile is
    that of the record which was current then, the segment that of the latest
    sign-up with one, and ``segment_since`` the day from which it held. Each is
    null as long as there is none.
    """
    t = as_tables(spark, source)
    changes = (_profile_changes(t).unionByName(_segment_changes(t), allowMissingColumns=True)
               .groupBy("id_company", "day").agg(F.max("profile").alias("profile"), F.max("segment").alias("segment")))
    company = Window.partitionBy("id_company").orderBy("day")
    known = lambda name: F.last(name, ignorenulls=True).over(company.rowsBetween(Window.unboundedPreceding, 0))
    state = F.struct("profile.profile", "segment.segment")
    return (changes.withColumns({"profile": known("profile"), "segment": known("segment")})
            .withColumn("new", ~F.coalesce(state == F.lag(state).over(company), F.lit(False))).filter("new")
            .select("id_company", "profile.profile", "segment.segment", F.col("segment.since").alias("segment_since"),
                    F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(company), 1).alias("valid_to")))


def company_history(spark: SparkSession, source: "str | Tables", root: str | None = None) -> DataFrame:
    """Profile and segment of each company on the day of each of its payments.

    The periods are written first, to ``root`` or a new folder under the shared
    checkpoint folder, for other jobs to use. Payments drive the join, so those of
    one very large company are split over tasks.
    """
    t = as_tables(spark, source)
    path = f"{root or run_folder(spark, 'company_history')}/company_periods"
    company_periods(spark, t).write.mode("overwrite").parquet(path)
    periods = spark.read.parquet(path)
    rf = t.revenue_facts
    payments = rf.filter(rf.is_paying_product == "yes").select("id_company", "id_product", F.col("date").alias("payment_date")).distinct()
    held = ((payments.id_company == periods.id_company) & (payments.payment_date >= periods.valid_from)
            & (payments.payment_date <= F.coalesce(periods.valid_to, payments.payment_date)))
    return payments.join(periods, held, "left").select(payments.id_company, "id_product", "payment_date", "profile", "segment", "segment_since")


COMPANY_HISTORY_SQL = """
WITH paid AS (
  SELECT DISTINCT id_company, id_product, date AS payment_date FROM revenue_facts WHERE is_paying_product = 'yes'),
record AS (
  SELECT DISTINCT p.id_company, p.payment_date, c.* EXCLUDE (id_company)
  FROM paid p JOIN companies c ON c.id_company = p.id_company AND CAST(c.registration_date AS DATE) <= p.payment_date),
current_record AS (
  SELECT id_company, payment_date, profile FROM record
  QUALIFY row_number() OVER (PARTITION BY id_company, payment_date ORDER BY registration_date DESC,
    (appversion IS NOT NULL)::INT + (profile IS NOT NULL)::INT + (sector IS NOT NULL)::INT + (segment_type_sales IS NOT NULL)::INT
      + (segment_type_onb IS NOT NULL)::INT + (employeesnumber IS NOT NULL)::INT + (phone IS NOT NULL)::INT DESC,
    profile NULLS LAST, sector NULLS LAST, segment_type_sales NULLS LAST, segment_type_onb NULLS LAST,
    employeesnumber NULLS LAST, phone NULLS LAST, appversion NULLS LAST) = 1),
dated AS (
  SELECT id_company, try_strptime(CAST(id_date_registration AS VARCHAR), '%Y%m%d')::DATE AS day, MIN(segment_type_def) AS segment
  FROM sign_ups WHERE segment_type_def IS NOT NULL AND try_strptime(CAST(id_date_registration AS VARCHAR), '%Y%m%d') IS NOT NULL
  GROUP BY ALL),
latest AS (
  SELECT p.id_company, p.payment_date, MAX(d.day) AS day, arg_max(d.segment, d.day) AS segment
  FROM (SELECT DISTINCT id_company, payment_date FROM paid) p JOIN dated d ON d.id_company = p.id_company AND d.day <= p.payment_date
  GROUP BY ALL),
since AS (
  SELECT l.id_company, l.payment_date, l.segment, (
    SELECT MIN(d.day) FROM dated d WHERE d.id_company = l.id_company AND d.day <= l.day AND d.day > COALESCE((
      SELECT MAX(o.day) FROM dated o WHERE o.id_company = l.id_company AND o.day < l.day AND o.segment <> l.segment), DATE '0001-01-01')) AS segment_since
  FROM latest l)
SELECT p.id_company, p.id_product, p.payment_date, c.profile, s.segment, s.segment_since
FROM paid p LEFT JOIN current_record c USING (id_company, payment_date) LEFT JOIN since s USING (id_company, payment_date)
"""
