"""Structured Streaming forms of event ingestion and daily activity.

Both read raw product-event files from a landing folder as a stream and use
``foreachBatch`` to upsert each micro-batch into the clean event table
(:class:`trialscope.sources.incremental.EventTable`). The upsert keeps the
earliest load time and the union of streams per key, so it is idempotent:
a micro-batch replayed after a failure (Structured Streaming re-runs the last
uncommitted batch from its checkpoint) leaves the table unchanged, and no row
is ever dropped for being late, whatever its delay.

Summaries such as daily activity are written tables with a partition for each
event date: after each upsert the dates that the batch touched are computed anew
from the clean table and replace what was there, so late events correct past days
and leave all others alone.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialscope import vocab
from trialscope.sources.incremental import EventTable, _fs_exists
from trialscope.sources.ingest import clean_events_of, quarantined_events_of
from trialscope.sources.tables import SCHEMAS


# Default micro-batch size: about 1 GiB of compressed Parquet per trigger.
DEFAULT_MAX_BYTES_PER_TRIGGER = 1 << 30


def read_event_stream(spark: SparkSession, landing: str, *, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = DEFAULT_MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Raw product-event files of a landing folder as a stream (fixed schema).

    Micro-batches are sized by bytes, so a backfill of many small daily files
    is taken in few batches while a large load is still split. A file count
    bound may be given instead (``max_files_per_trigger``).
    """
    reader = spark.readStream.schema(SCHEMAS["product_events"])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(landing)


def _raw_columns(df: DataFrame) -> DataFrame:
    return df.select(*SCHEMAS["product_events"].fieldNames())


def daily_activity_of(clean: DataFrame, excluded: Sequence[str] = vocab.NON_USAGE_EVENTS) -> DataFrame:
    """Per event date and product: distinct active companies and clean usage events."""
    usage = clean.filter(~F.col("event_name").isin(list(excluded)))
    return (usage.groupBy(F.to_date("event_time").alias("event_date"), "id_product")
            .agg(F.count_distinct("id_company").alias("active_companies"), F.count(F.lit(1)).alias("events")))


#: A function from clean events to a summary with an ``event_date``, in which each date depends on its own events alone.
Summary = Callable[[DataFrame], DataFrame]


class CleanEventSink:
    """foreachBatch target: upsert into the clean table, quarantine bad rows, refresh the summaries of touched dates."""

    def __init__(self, spark: SparkSession, root: str, *, with_daily: bool = False,
                 excluded: Sequence[str] = vocab.NON_USAGE_EVENTS, summaries: Mapping[str, Summary] | None = None):
        self.table = EventTable(spark, os.path.join(root, "table"))
        self.root = root
        self.summaries = dict(summaries or {})
        if with_daily:
            self.summaries["daily_active"] = lambda clean: daily_activity_of(clean, excluded)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        raw = _raw_columns(batch)
        touched = self.table.merge(clean_events_of(raw))
        bad = quarantined_events_of(raw).withColumn("epoch", F.lit(epoch_id))
        (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(self.table.quarantine))
        for name, summary in self.summaries.items() if touched else ():
            rows = summary(self.table.read(touched)).checkpoint(eager=True)
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_date").parquet(os.path.join(self.root, name)))


def start_clean_event_stream(spark: SparkSession, landing: str, root: str, *, with_daily: bool = False,
                             max_files_per_trigger: int | None = None,
                             max_bytes_per_trigger: int | None = DEFAULT_MAX_BYTES_PER_TRIGGER,
                             available_now: bool = True, summaries: Mapping[str, Summary] | None = None) -> StreamingQuery:
    """Start the ingestion stream; progress is checkpointed under ``root`` so a restart resumes."""
    sink = CleanEventSink(spark, root, with_daily=with_daily, summaries=summaries)
    stream = read_event_stream(spark, landing, max_files_per_trigger=max_files_per_trigger,
                               max_bytes_per_trigger=max_bytes_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(sink).option("checkpointLocation", os.path.join(root, "_stream_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_clean_event_stream(spark: SparkSession, landing: str, root: str, *, with_daily: bool = False,
                           max_files_per_trigger: int | None = None,
                           max_bytes_per_trigger: int | None = DEFAULT_MAX_BYTES_PER_TRIGGER,
                           summaries: Mapping[str, Summary] | None = None) -> EventTable:
    """Process everything in the landing folder (available-now trigger) and wait for it."""
    query = start_clean_event_stream(spark, landing, root, with_daily=with_daily,
                                     max_files_per_trigger=max_files_per_trigger,
                                     max_bytes_per_trigger=max_bytes_per_trigger, summaries=summaries)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return EventTable(spark, os.path.join(root, "table"))


def read_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """The daily activity table kept by the stream."""
    path = os.path.join(root, "daily_active")
    if not _fs_exists(spark, path):
        return spark.createDataFrame([], "event_date date, id_product int, active_companies long, events long")
    return spark.read.parquet(path).select("event_date", "id_product", "active_companies", "events")


DAILY_ACTIVE_COMPANIES_SQL = r"""
WITH clean AS (
  SELECT id_company, id_product, replace(regexp_replace(event_name, '^\s+|\s+$', '', 'g'), 'app', 'ac') AS event_name,
         event_time
  FROM product_events
  WHERE id_company IS NOT NULL AND id_product IS NOT NULL AND event_name IS NOT NULL
    AND regexp_replace(event_name, '^\s+|\s+$', '', 'g') <> ''
  GROUP BY 1, 2, 3, 4)
SELECT CAST(event_time AS DATE) AS event_date, id_product, COUNT(DISTINCT id_company) AS active_companies,
       COUNT(*) AS events
FROM clean
WHERE event_name NOT IN ('ac-page-viewed','ac-session-started','ac-help-opened','ac-logout','ac-plan-page-viewed',
  'ac-checkout-started','ac-app-settings-opened')
GROUP BY 1, 2
"""
