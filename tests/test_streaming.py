"""The streaming event ingestion and daily activity, run over files landed by the test."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from sql_checks import assert_same, canon_rows, duck
from trialscope.sources import ingest
from trialscope.streaming import events as stream_events


def _land(spark, odd, landing, days=None):
    raw = spark.read.parquet(f"{odd}/product_events.parquet").withColumn("load_date", F.to_date("loaded_at"))
    if days is not None:
        raw = raw.filter(F.col("load_date").isin(days))
    raw.write.mode("append").partitionBy("load_date").parquet(landing)


def _rows(df):
    return canon_rows(tuple(r) for r in df.select(*ingest.CLEAN_EVENT_COLUMNS).collect())


def test_stream_restarts_and_ends_equal_to_batch_ingest(spark, odd):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    raw = spark.read.parquet(f"{odd}/product_events.parquet")
    days = sorted(r.d for r in raw.select(F.to_date("loaded_at").alias("d")).distinct().collect() if r.d)
    half = len(days) // 2
    # First run over half of the history, in several micro-batches.
    _land(spark, odd, landing, days[:half])
    stream_events.run_clean_event_stream(spark, landing, out, with_daily=True, max_files_per_trigger=100)
    # More files arrive; the restarted stream takes only the new ones.
    _land(spark, odd, landing, days[half:])
    table = stream_events.run_clean_event_stream(spark, landing, out, with_daily=True,
                                                 max_files_per_trigger=100)
    assert _rows(table.read()) == _rows(ingest.event_ingest(spark, odd))
    daily = stream_events.read_daily_activity(spark, out)
    assert_same(daily, duck(odd), stream_events.DAILY_ACTIVE_COMPANIES_SQL)
