"""Summaries kept by the event stream: late and repeated rows, restarts, and a plain count over the same tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from small_tables import event, tables, time
from sql_checks import assert_same, duck
from trialscope.sources import ingest
from trialscope.sources.tables import load
from trialscope.streaming import summaries

VISITS_SQL = r"""
WITH clean AS (
  SELECT DISTINCT id_company, id_product, replace(regexp_replace(event_name, '^\s+|\s+$', '', 'g'), 'app', 'ac') AS event_name, event_time
  FROM product_events WHERE id_company IS NOT NULL AND id_product IS NOT NULL AND regexp_replace(event_name, '^\s+|\s+$', '', 'g') <> ''),
begun AS (
  SELECT *, CASE WHEN event_time - lag(event_time) OVER c <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM clean WINDOW c AS (PARTITION BY id_company ORDER BY event_time)),
numbered AS (SELECT *, SUM(new) OVER (PARTITION BY id_company ORDER BY event_time, new DESC ROWS UNBOUNDED PRECEDING) AS visit FROM begun)
SELECT id_company, MIN(event_time) AS visit_start, MAX(event_time) AS visit_end,
  date_diff('microsecond', MIN(event_time), MAX(event_time)) / 6e7 AS minutes, COUNT(*) AS events, list_sort(list_distinct(list(event_name))) AS event_names
FROM numbered GROUP BY id_company, visit
"""


@pytest.fixture
def land(spark):
    """Adds rows to a landing folder and runs the summaries over what is new."""
    root = tempfile.mkdtemp(prefix="summaries-")

    def run(*rows, names=("visits", "active_sketches", "qualified")):
        tables(spark, product_events=list(rows)).product_events.write.mode("append").parquet(f"{root}/landing")
        summaries.run_summaries(spark, f"{root}/landing", f"{root}/out", *names)
        return f"{root}/out"

    return run


def test_late_events_extend_and_join_visits(spark, land):
    at = lambda hour, minute=0, day=1: dt.datetime(2025, 3, day, hour, minute)
    found = lambda root: {(r.id_company, r.visit_start): (r.visit_end, r.minutes, r.events, r.event_names) for r in summaries.read_visits(spark, root).collect()}
    root = land(event(1, at(23, 10), "b"), event(1, at(23, 40), "a"), event(1, at(0, 11, 2), "c"), event(2, at(9), "a"), event(2, at(9), "a"))
    assert found(root) == {(1, at(23, 10)): (at(23, 40), 30.0, 2, ["a", "b"]), (1, at(0, 11, 2)): (at(0, 11, 2), 0.0, 1, ["c"]),
                           (2, at(9)): (at(9), 0.0, 1, ["a"])}
    late = {**event(1, at(0, 5, 2), "a"), "loaded_at": at(0, 0, 20)}
    assert found(land(late, late, event(2, at(9), "a"))) == {(1, at(23, 10)): (at(0, 11, 2), 61.0, 4, ["a", "b", "c"]), (2, at(9)): (at(9), 0.0, 1, ["a"])}


def test_visits_equal_a_plain_count(spark, odd):
    root = tempfile.mkdtemp(prefix="visits-")
    load(spark, odd, "product_events").repartition(4).write.parquet(f"{root}/landing")
    summaries.run_summaries(spark, f"{root}/landing", f"{root}/out", "visits", max_files_per_trigger=2)
    visits = summaries.read_visits(spark, f"{root}/out")
    assert_same(visits, duck(odd), VISITS_SQL)
    assert visits.agg({"events": "sum"}).first()[0] == ingest.event_ingest(spark, odd).count()


def test_active_companies_of_the_last_days(spark, land):
    uses = [event(c, time(3, 1), "ac-entry-posted") for c in range(100)] + [event(c, time(3, 5), "ac-entry-posted") for c in range(50, 150)]
    land(*uses, event(7, time(4, 2), "ac-entry-posted", product=3), event(1, time(4, 9), "ac-logout"))
    root = land(*(event(c, time(3, 2), "ac-entry-posted") for c in range(200, 210)))
    found = {(r.activity_date.isoformat()[5:], r.id_product): (r.active_7, r.active_28) for r in summaries.read_rolling_active(spark, root).collect()}
    close = lambda *counts: tuple(pytest.approx(n, rel=0.05) for n in counts)
    assert found["03-01", 2] == close(100, 100) and found["03-05", 2] == found["03-07", 2] == close(160, 160)
    assert found["03-08", 2] == close(110, 160) and found["03-12", 2] == (0, pytest.approx(160, rel=0.05)) and found["04-01", 2] == (0, pytest.approx(100, rel=0.05))
    assert found["04-02", 3] == (1, 1) and max(found) == ("04-02", 3) and len(found) == 33


def test_late_rows_change_who_is_unanswered(spark, land):
    root = land(*(event(c, time(3, 10), "ac-entry-posted") for c in (1, 2, 3, 4)), event(5, time(3, 10), "ac-logout"), event(6, time(3, 28), "ac-entry-posted"))
    landing = tempfile.mkdtemp(prefix="contacts-")

    def contacts(*rows):
        made = [{"id_company": c, "fecha": at, "gestion": kind} for c, at, kind in rows]
        tables(spark, sales_touches=made).sales_touches.write.mode("append").parquet(landing)
        summaries.run_contact_stream(spark, landing, root)
        return {r.id_company: (r.qualified_at, r.event_name, r.due_at) for r in summaries.read_unanswered(spark, root).collect()}

    row = (time(3, 10), "ac-entry-posted", time(3, 13))
    assert contacts((1, time(3, 13), "Correo"), (2, time(3, 11), "Visita"), (3, time(3, 14), "Llamada"), (4, None, "Llamada"), (9, time(3, 30), "Visita")) == {
        2: row, 3: row, 4: row}
    land(event(1, time(3, 8), "ac-report-built"), event(3, time(3, 11), "ac-report-built"))
    assert contacts((4, time(3, 10), "WhatsApp")) == {1: (time(3, 8), "ac-report-built", time(3, 11)), 2: row, 3: row}
