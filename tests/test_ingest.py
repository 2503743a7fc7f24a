"""Clean-table writes, quarantine, re-runs and the incremental merge."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sql_checks import canon_rows, duck
from trialscope.sources import incremental, ingest
from trialscope.sources.tables import Tables


def _rows(df):
    return canon_rows(tuple(r) for r in df.select(*ingest.CLEAN_EVENT_COLUMNS).collect())


def test_event_ingest_write_is_repeatable(spark, odd):
    out = tempfile.mkdtemp(prefix="ingest-")
    expected = _rows(ingest.event_ingest(spark, odd))
    for _ in range(2):
        paths = ingest.write_event_ingest(spark, odd, out)
        assert _rows(ingest.read_clean_events(spark, paths["clean"])) == expected
    bad = duck(odd).sql("""SELECT COUNT(*) FROM product_events WHERE id_company IS NULL OR id_product IS NULL
        OR event_name IS NULL OR trim(event_name) = ''""").fetchall()[0][0]
    assert spark.read.parquet(paths["quarantine"]).count() == bad > 0
    parts = spark.read.parquet(paths["clean"]).select("event_date").distinct().count()
    assert parts > 1


def test_incremental_merge_resumes_and_is_idempotent(spark, odd):
    root = tempfile.mkdtemp(prefix="merge-")
    expected = _rows(ingest.event_ingest(spark, odd))
    raw = spark.read.parquet(f"{odd}/product_events.parquet")
    days = incremental.load_dates(raw)
    stop = days[len(days) // 2]
    table = incremental.run_incremental_merge(spark, odd, root, through=stop, max_days_per_pass=400)
    assert table.last_batch() == stop
    partial = _rows(table.read())
    assert sum(partial.values()) < sum(expected.values())
    # Re-applying an already merged batch leaves the table unchanged.
    incremental.apply_batches(spark, raw, table, [stop])
    assert _rows(table.read()) == partial
    # A restart resumes after the logged batch and ends equal to the full ingestion.
    table = incremental.run_incremental_merge(spark, odd, root, max_days_per_pass=400)
    assert table.last_batch() == days[-1]
    assert _rows(table.read()) == expected


def test_write_other_clean_tables(spark, odd):
    out = tempfile.mkdtemp(prefix="clean-")
    paths = ingest.write_sign_ups_ingest(spark, odd, out)
    assert spark.read.parquet(paths["clean"]).count() == ingest.sign_ups_ingest(spark, odd).count()
    assert spark.read.parquet(paths["quarantine"]).count() > 0
    path = ingest.write_revenue_facts_ingest(spark, odd, out)
    assert spark.read.parquet(path).count() == ingest.revenue_facts_ingest(spark, odd).count()
    current = ingest.write_companies_current(spark, odd, f"{out}/companies_current")
    assert spark.read.parquet(current).select("id_company").distinct().count() == spark.read.parquet(current).count()


def test_streams_sorted_and_first_load_kept(spark):
    # Made-up rows for the test: one event from two streams, one replay, one bad row.
    t0 = dt.datetime(2025, 1, 1, 10)
    rows = [(1, 2, t0, "app-x ", "pql", None, None, dt.datetime(2025, 1, 3)),
            (1, 2, t0, "ac-x", "ac", None, None, dt.datetime(2025, 1, 2)),
            (1, 2, t0, "ac-x", "ac", None, None, dt.datetime(2025, 1, 5)),
            (None, 2, t0, "ac-x", "ac", None, None, dt.datetime(2025, 1, 2))]
    raw = spark.createDataFrame(rows,
                                "id_company long, id_product int, event_time timestamp_ntz, event_name string, "
                                "stream string, event_timestamp timestamp_ntz, device_category string, "
                                "loaded_at timestamp_ntz")
    out = ingest.clean_events_of(raw).collect()
    assert len(out) == 1
    assert out[0].event_name == "ac-x" and out[0].streams == ["ac", "pql"]
    assert out[0].first_loaded_at == dt.datetime(2025, 1, 2)


def test_plan_passes_packs_consecutive_days_by_rows():
    days = [dt.date(2025, 1, d) for d in range(1, 7)]
    counts = dict(zip(days, [5, 5, 20, 1, 1, 1]))
    passes = incremental.plan_passes(counts, max_rows_per_pass=10, max_days_per_pass=2)
    assert passes == [days[0:2], days[2:3], days[3:5], days[5:6]]
    assert [d for p in passes for d in p] == days
    assert incremental.plan_passes({}, 10, 2) == []


def test_incremental_merge_in_many_small_passes(spark, odd):
    root = tempfile.mkdtemp(prefix="merge-small-")
    expected = _rows(ingest.event_ingest(spark, odd))
    raw = spark.read.parquet(f"{odd}/product_events.parquet")
    total = raw.count()
    table = incremental.run_incremental_merge(spark, odd, root, max_rows_per_pass=total // 5 + 1)
    assert _rows(table.read()) == expected
    assert table.applied_batches() == incremental.load_dates(raw)


def test_rows_that_arrive_later_on_a_merged_day_are_not_lost(spark, odd):
    root = tempfile.mkdtemp(prefix="merge-noon-")
    raw = spark.read.parquet(f"{odd}/product_events.parquet")
    day = incremental.load_dates(raw)[5]
    noon = dt.datetime.combine(day, dt.time(12))
    of_day = raw.filter(F.to_date("loaded_at") == day)
    for rows in (of_day.filter(F.col("loaded_at") < noon), of_day):
        table = incremental.run_incremental_merge(spark, Tables.from_frames(spark, {"product_events": rows}), root)
    assert _rows(table.read()) == _rows(ingest.clean_events_of(of_day))


def test_a_merge_that_stops_before_its_log_entry_changes_nothing(spark, odd, monkeypatch):
    root = tempfile.mkdtemp(prefix="merge-stop-")
    raw = spark.read.parquet(f"{odd}/product_events.parquet")
    first, second = incremental.load_dates(raw)[5:7]
    table = incremental.EventTable(spark, root)
    incremental.apply_batches(spark, raw, table, [first])
    before = _rows(table.read())
    with monkeypatch.context() as patch:
        patch.setattr(table, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            incremental.apply_batches(spark, raw, table, [second])
    assert _rows(table.read()) == before
    incremental.apply_batches(spark, raw, table, [second])
    both = raw.filter(F.to_date("loaded_at").isin([first, second]))
    assert _rows(table.read()) == _rows(ingest.clean_events_of(both))


def test_events_without_a_time_stay_in_the_table(spark, tmp_path):
    table = incremental.EventTable(spark, str(tmp_path / "table"))
    rows = [(1, 2, "made up", None, None, ["a"]), (1, 2, "made up", dt.datetime(2024, 1, 5), None, ["a"])]
    for _ in range(2):
        table.merge(spark.createDataFrame(rows, incremental.CLEAN_EVENTS))
    assert table.read().count() == 2
