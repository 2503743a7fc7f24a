"""Outcome and monitoring jobs on small made-up tables, with results worked out by hand."""

from __future__ import annotations

from small_tables import DEMO, day, demo, event, paid, tables, time
from trialscope.plans import attribution, monitoring, outcomes
from trialscope.sources.tables import SCHEMAS


def test_only_demos_up_to_the_payment_count(spark):
    signed = [{"id_company": c, "id_product": 2, "app_version": "peru", "event_type": "LOGO"} for c in (1, 1, 2, 3)]
    demos = [demo(1, 1, time(1, 1)), demo(2, 1, time(1, 1, 5)), demo(3, 1, time(2, 1)), demo(4, 1, time(4, 1)),
             *(demo(10 + n, 2, time(n, 1)) for n in range(1, 6))]
    t = tables(spark, sign_ups=signed, plans=[DEMO], subscriptions=demos, revenue_facts=[paid(1, day(3, 1), event_product="NEW")])
    assert sorted(map(tuple, outcomes.repeat_demo_outcome(spark, t).collect())) == [("peru", 2, 2, 1, 1, 1.0), ("peru", 2, 3, 1, 0, 0.0)]


def test_events_are_compared_by_who_pays_after_the_demo(spark):
    demos = [demo(c, c, time(1, 10), time(1, 20)) for c in (1, 2, 3, 4)]
    facts = [paid(1, day(2, 1), event_product="NEW"), paid(4, day(1, 1), event_product="NEW")]  # 4 paid before its demo
    events = [event(1, time(1, 10), "ac-entry-posted"), event(2, time(1, 20, 9), "ac-entry-posted"), event(3, time(1, 21), "ac-entry-posted"),
              event(4, time(1, 11), "ac-logout")]
    t = tables(spark, plans=[DEMO], subscriptions=demos, revenue_facts=facts, product_events=events, cohort_ids=[{"id_company": 1}] * 2,
                companies=[{"id_company": c, "appversion": "peru", "registration_date": time(1, 1)} for c in (1, 2, 3, 4)])
    assert [tuple(r) for r in outcomes.pql_event_lift(spark, t).collect()] == [("ac-entry-posted", True, 2, 1, 1, 0, 0.5, 0.0, None)]
    found = {r.arm: tuple(r)[2:] for r in outcomes.experiment_outcome(spark, t).collect()}
    assert found == {"listed": (1, 0, 0, 1, 0, 0.0, 22.0), "rest": (2, 0, 0, 0, 0, 0.0, None)}


def test_companies_that_stop_and_resume_paying(spark):
    facts = [paid(1, day(m, 5)) for m in (1, 2, 4)] * 2 + [paid(2, day(3, 1))]
    report = monitoring.monthly_growth_report(spark, tables(spark, revenue_facts=facts)).collect()
    found = {r.month.month: (r.new_paying, r.returned, r.lost, r.paying) for r in report}
    assert found == {1: (1, 0, 0, 1), 2: (0, 0, 0, 1), 3: (1, 0, 1, 1), 4: (0, 1, 1, 1)}


def test_silent_events_keep_their_rows_for_four_weeks(spark):
    events = [event(c, time(1, 1, c), "ac-entry-posted") for c in (1, 2)] + [event(1, time(3, 1), "ac-logout")]
    rows = {(r.event_name, r.event_date): tuple(r)[2:] for r in monitoring.event_volume_watch(spark, tables(spark, product_events=events)).collect()}
    assert len(rows) == 30
    assert rows["ac-entry-posted", day(1, 1)] == (2, 2, 0.0, None)
    assert rows["ac-entry-posted", day(1, 29)] == (0, 0, 2 / 28, 0.0)


def test_profile_covers_every_column(spark, odd):
    rows = monitoring.raw_table_profile(spark, odd).collect()
    assert {(r.table_name, r.column_name) for r in rows} == {(name, f.name) for name, schema in SCHEMAS.items() for f in schema}
    assert all(r.distinct_count <= 1.1 * (r.row_count - r.null_count) + 1 for r in rows)


def test_qualified_companies_carry_their_last_finish_by_server_time(spark):
    def finish(client, server, device):
        return {**event(1, client, "ac-setup-finished-backend"), "stream": "mql", "event_timestamp": server, "device_category": device}

    def front_end(when):
        return {**event(1, when, "ac-wizard-completed"), "stream": "attribution"}

    sign_up = {"id_product": 2, "app_version": "colombia", "event_type": "LOGO", "id_date_registration": 20250910}
    company = {"appversion": "colombia", "registration_date": time(9, 10)}
    t = tables(
        spark, sign_ups=[{"id_company": 1, **sign_up}, {"id_company": 2, **sign_up}],
        companies=[{"id_company": 1, "profile": "entrepreneur", **company}, {"id_company": 2, "profile": "smb", **company}],
        product_events=[finish(time(9, 12), time(9, 11), "mobile"), finish(time(9, 11), time(9, 13), "desktop"),
                        front_end(time(9, 15)), front_end(time(9, 14))])
    row, = attribution.mql_attribution(spark, t).collect()
    assert (row.id_company, row.onb_finished_time, row.onb_finished_device, row.onb_finished_frontend_date) == (1, time(9, 11), "pc", day(9, 14))
