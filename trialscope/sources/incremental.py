"""Incremental upkeep of the clean event table.

Raw rows arrive in daily load batches (the calendar date of ``loaded_at``),
late ones included. Each batch is cleaned like the full ingestion and merged
by key into the clean table, which is partitioned by event date:

* only the event dates the batch touches are read (partition pruning) and
  written again, as a new version beside the old one;
* the merge keeps the earliest ``first_loaded_at`` and the union of streams,
  so it is associative, commutative and idempotent: re-applying a batch, or
  splitting the history at other boundaries, gives the same table;
* one small log file, written last, switches readers to the new version and
  records the load dates in it. A run that stops before that leaves the table
  as it was;
* a restart begins with the last logged load date, because more rows may have
  arrived on that day since. Rows of a batch that fail validation go to a
  quarantine table partitioned by load date.

Several pending daily batches may be merged in one pass; because the merge is
associative this equals applying them one by one. Passes are sized by volume:
consecutive load days are packed until a pass holds ``max_rows_per_pass`` raw
rows (and at most ``max_days_per_pass`` days), so a backfill of a small history
runs in few passes while a large daily load is still merged on its own.
"""

from __future__ import annotations

import datetime as _dt
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.session import checkpoint_dir
from trialscope.sources.ingest import CLEAN_EVENT_COLUMNS, EVENT_KEY, clean_events_of, quarantined_events_of
from trialscope.sources.tables import Tables, as_tables


CLEAN_EVENTS = ("id_company long, id_product int, event_name string, event_time timestamp_ntz, "
                "first_loaded_at timestamp_ntz, streams array<string>")
COMMIT = "version long, event_dates array<date>, load_dates array<date>"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class EventTable:
    """A clean event table at ``root`` with its quarantine and batch log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.data = os.path.join(root, "events")
        self.quarantine = os.path.join(root, "quarantine")
        self.log = os.path.join(root, "_batches")

    def _commits(self) -> list:
        """The log, oldest first: one small row per merge."""
        if not _fs_exists(self.spark, self.log):
            return []
        return sorted(self.spark.read.schema(COMMIT).parquet(self.log).collect(), key=lambda r: r.version)

    def read(self, event_dates: list[_dt.date] | None = None) -> DataFrame:
        """The table, or the given event dates of it: for each date the version written last."""
        versions = {d: r.version for r in self._commits() for d in r.event_dates}
        wanted = [f"{v}/{d}" for d, v in versions.items() if event_dates is None or d in set(event_dates)]
        if not wanted:
            return self.spark.createDataFrame([], CLEAN_EVENTS)
        files = self.spark.read.schema(f"{CLEAN_EVENTS}, version long, event_date date").parquet(self.data)
        # Events without a time have no date, which the log gives as None.
        date = F.coalesce(F.col("event_date").cast("string"), F.lit("None"))
        return files.filter(F.concat_ws("/", "version", date).isin(wanted)).select(*CLEAN_EVENT_COLUMNS)

    def applied_batches(self) -> list[_dt.date]:
        """Load dates already merged."""
        return sorted({d for r in self._commits() for d in r.load_dates})

    def last_batch(self) -> _dt.date | None:
        done = self.applied_batches()
        return done[-1] if done else None

    def merge(self, clean_batch: DataFrame, load_dates: list[_dt.date] | None = None) -> list[_dt.date]:
        """Upsert clean rows by key and log ``load_dates`` as merged; return the event dates touched."""
        if not checkpoint_dir(self.spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before merging")
        # The batch is read twice (touched dates, then the merge): materialise it once.
        batch = clean_batch.checkpoint(eager=True)
        # The touched dates are few (a load day carries events up to a few weeks old).
        touched = [r.d for r in batch.select(F.to_date("event_time").alias("d")).distinct().collect()]
        version = time.time_ns()
        if touched:
            merged = (self.read(touched).unionByName(batch).groupBy(*EVENT_KEY)
                      .agg(F.min("first_loaded_at").alias("first_loaded_at"),
                           F.array_sort(F.array_distinct(F.flatten(F.collect_list("streams")))).alias("streams"))
                      .withColumn("event_date", F.to_date("event_time")))
            # One very large company fills many tasks, as its events are also dealt out by time.
            order = ["event_date", "id_company", "event_time"]
            (merged.repartitionByRange(*order).sortWithinPartitions(*order)
             .write.partitionBy("event_date").parquet(os.path.join(self.data, f"version={version}")))
        self.commit(version, touched, load_dates or [])
        return touched

    def commit(self, version: int, event_dates: list[_dt.date], load_dates: list[_dt.date]) -> None:
        """Switch readers to ``version`` for ``event_dates``."""
        (self.spark.createDataFrame([(version, event_dates, load_dates)], COMMIT).coalesce(1)
         .write.mode("append").parquet(self.log))

    def quarantine_rows(self, raw_batch: DataFrame) -> None:
        bad = quarantined_events_of(raw_batch).withColumn("load_date", F.to_date("loaded_at"))
        (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_date").parquet(self.quarantine))


def load_dates(raw: DataFrame) -> list[_dt.date]:
    """Distinct load dates of the raw table (one small row per day)."""
    return sorted(r.d for r in raw.select(F.to_date("loaded_at").alias("d")).distinct().collect())


def rows_per_load_date(raw: DataFrame) -> dict[_dt.date, int]:
    """Raw row count of every load date (one small row per day, partial counts combined map-side)."""
    counts = raw.groupBy(F.to_date("loaded_at").alias("d")).agg(F.count(F.lit(1)).alias("n")).collect()
    return {r.d: r.n for r in counts if r.d is not None}


def plan_passes(day_rows: dict[_dt.date, int], max_rows_per_pass: int,
                max_days_per_pass: int) -> list[list[_dt.date]]:
    """Pack consecutive load dates into passes of at most ``max_rows_per_pass`` rows and ``max_days_per_pass`` days.

    A single day larger than the row bound forms a pass of its own.
    """
    passes: list[list[_dt.date]] = []
    current: list[_dt.date] = []
    rows = 0
    for day in sorted(day_rows):
        n = day_rows[day]
        if current and (rows + n > max_rows_per_pass or len(current) >= max_days_per_pass):
            passes.append(current)
            current, rows = [], 0
        current.append(day)
        rows += n
    if current:
        passes.append(current)
    return passes


def apply_batches(spark: SparkSession, raw: DataFrame, table: EventTable, dates: list[_dt.date]) -> None:
    """Clean and merge the raw rows loaded on ``dates`` as one pass, then log those dates."""
    if not dates:
        return
    day = F.to_date("loaded_at")
    lo = _dt.datetime.combine(min(dates), _dt.time())
    hi = _dt.datetime.combine(max(dates) + _dt.timedelta(days=1), _dt.time())
    batch = raw.filter((F.col("loaded_at") >= F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz"))
                       & (F.col("loaded_at") < F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz"))
                       & day.isin(dates))
    table.quarantine_rows(batch)
    table.merge(clean_events_of(batch), dates)


def run_incremental_merge(spark: SparkSession, source: "str | Tables", table_root: str, *,
                          through: _dt.date | None = None, max_days_per_pass: int = 366,
                          max_rows_per_pass: int = 50_000_000) -> EventTable:
    """Apply every pending daily batch (from the last logged one, up to ``through``) in date order."""
    t = as_tables(spark, source)
    raw = t.product_events
    table = EventTable(spark, table_root)
    last = table.last_batch()
    pending = {d: n for d, n in rows_per_load_date(raw).items()
               if (last is None or d >= last) and (through is None or d <= through)}
    for dates in plan_passes(pending, max_rows_per_pass, max_days_per_pass):
        apply_batches(spark, raw, table, dates)
    return table


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/trialscope/{name}-{stamp}-{os.getpid()}"


def event_incremental_merge(spark: SparkSession, source: "str | Tables", *, table_root: str | None = None,
                            max_days_per_pass: int = 366, max_rows_per_pass: int = 50_000_000) -> DataFrame:
    """Build the clean event table by merging every daily load batch in order; return the table."""
    root = table_root or run_folder(spark, "event_merge")
    table = run_incremental_merge(spark, source, root, max_days_per_pass=max_days_per_pass,
                                  max_rows_per_pass=max_rows_per_pass)
    return table.read()
