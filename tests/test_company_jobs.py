"""Company history, ordered steps and survival on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from itertools import combinations
from statistics import NormalDist

import pytest

from small_tables import DEMO, day, demo, event, paid, tables, time
from trialscope.plans import history, journeys, outcomes, survival
from trialscope.vocab import ONBOARDING_STEPS


def _record(company, registered, profile, **more):
    return {"id_company": company, "registration_date": registered, "profile": profile, **more}


def _signed(company, key, segment, product=2):
    return {"id_company": company, "id_product": product, "event_type": "LOGO", "id_date_registration": key, "segment_type_def": segment}


def test_payments_carry_what_was_known_on_their_day(spark):
    t = tables(
        spark,
        companies=[_record(1, time(1, 10), "smb"), _record(1, time(3, 5, 9), "accountant"), _record(1, time(3, 5, 9), "smb", sector="x"),
                   _record(1, time(5, 1), None), _record(2, time(6, 1), "smb")] * 2,
        sign_ups=[_signed(1, 20250110, "b"), _signed(1, 20250110, "a"), _signed(1, 20250201, "a", 3), _signed(1, 20250301, None), _signed(1, 20250310, "b"),
                  _signed(1, 20250401, "a"), _signed(1, 20250432, "z"), _signed(1, 0, "z")],
        revenue_facts=[paid(1, day(1, 9)), paid(1, day(1, 10)), paid(1, day(2, 15)), paid(1, day(2, 15)), paid(1, day(3, 10), 3), paid(1, day(5, 1)),
                       paid(2, day(5, 31)), {**paid(1, day(6, 1)), "is_paying_product": "no"}])
    root = tempfile.mkdtemp(prefix="history-")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in history.company_history(spark, t, root).collect()}
    assert found == {
        (1, 2, day(1, 9)): (None, None, None), (1, 2, day(1, 10)): ("smb", "a", day(1, 10)), (1, 2, day(2, 15)): ("smb", "a", day(1, 10)),
        (1, 3, day(3, 10)): ("smb", "b", day(3, 10)), (1, 2, day(5, 1)): (None, "a", day(4, 1)), (2, 2, day(5, 31)): (None, None, None)}
    periods = (tuple(r) for r in spark.read.parquet(f"{root}/company_periods").collect() if r.id_company == 1)
    assert [p[4:] for p in sorted(periods, key=lambda p: p[4])] == [
        (day(1, 10), day(3, 9)), (day(3, 10), day(3, 31)), (day(4, 1), day(4, 30)), (day(5, 1), None)]


def test_any_choice_of_events_in_order_counts(spark):
    week = dt.timedelta(days=7)

    def steps(company, *when):
        return [event(company, at, name) for at, name in zip(when, ONBOARDING_STEPS) if at]

    start = time(3, 3, 5)
    rows = [
        *steps(1, start, start + week, start + 2 * week, start + 3 * week, start + 4 * week),  # always just in time
        *steps(2, start, start + week + dt.timedelta(microseconds=1)),                        # just too late
        *steps(3, start, start),                                                              # not later
        *steps(4, time(1, 1), time(3, 4)), *steps(4, time(3, 1), time(3, 2), time(3, 12)), *steps(4, None, time(3, 6)),  # only a later choice reaches
        *steps(5, None, time(3, 4), time(3, 5)), event(6, start, "ac-logout"), event(7, start, ONBOARDING_STEPS[0], product=3)]
    t = tables(spark, product_events=rows * 2, companies=[_record(c, time(1, 1), "smb", appversion="peru") for c in (1, 2, 3)])
    found = {(r.country, r.step): tuple(r)[2:] for r in journeys.ordered_onboarding(spark, t).collect()}
    counts = {"peru": (3, 1, 1, 1, 1), None: (1, 1, 1, 0, 0)}
    assert found == {(country, k + 1): (ONBOARDING_STEPS[k], n, n / reached[0], None if not k or not reached[k - 1] else n / reached[k - 1])
                     for country, reached in counts.items() for k, n in enumerate(reached)}


def _survival_tables(spark, listed):
    demos = [demo(c, c, time(1, 10, 8)) for c in (1, 2, 3, 4)] + [demo(5, 5, time(3, 1)), demo(6, 6, time(1, 10))]
    first = {1: day(1, 15), 2: day(1, 20), 3: day(1, 20), 6: day(1, 9)}  # 5 starts after the last fact, 6 had paid before
    facts = [paid(c, d, event_product="NEW") for c, d in first.items()] + [paid(9, day(2, 28))]
    return tables(spark, plans=[DEMO], subscriptions=demos, revenue_facts=facts * 2, cohort_ids=[{"id_company": c} for c in listed])


def test_unpaid_share_and_log_rank(spark):
    found = {(r.arm, r.day): tuple(r)[2:5] for r in survival.payment_survival(spark, _survival_tables(spark, (1, 2, 2, 77))).collect()}
    assert found == {("listed", 5): (2, 1, 0.5), ("listed", 10): (1, 1, 0.0), ("rest", 10): (2, 1, 0.5)}
    row = survival.payment_survival(spark, _survival_tables(spark, (1, 2))).first()
    chi_square = (2 - (1 / 2 + 2 / 3)) ** 2 / (1 / 4 + 2 / 9)
    assert row.chi_square == pytest.approx(chi_square) and row.p_value == pytest.approx(2 * (1 - NormalDist().cdf(chi_square ** 0.5)))


def test_survival_of_one_arm_has_no_test(spark):
    rows = survival.payment_survival(spark, _survival_tables(spark, ())).collect()
    assert [(r.arm, r.day, r.at_risk, r.paid, r.chi_square, r.p_value) for r in sorted(rows, key=lambda r: r.day)] == [
        ("rest", 5, 4, 1, None, None), ("rest", 10, 3, 2, None, None)]


def test_contacted_companies_are_compared_with_peers_of_the_same_day(spark):
    companies = range(1, 9)
    demos = [demo(c, c, time(1, 10, 8)) for c in companies]
    # 1 is called on day 2 and pays on day 5. Then 2 to 4 are its peers: 2 pays on day 32, 3 on day 33 (too late), 4 never.
    # 5 had paid on day 1. 6 was called on day 0 and never pays: then 1 to 5 are its peers, of which 1 and 5 pay within 30 days.
    # 7 is alone in its group, 8 is never called.
    first = {1: day(1, 15), 2: day(2, 11), 3: day(2, 12), 5: day(1, 11), 7: day(1, 20)}
    calls = [{"id_company": c, "fecha": at, "gestion": "Llamada"} for c, at in ((1, time(1, 12)), (1, time(1, 14)), (6, time(1, 10)), (7, time(1, 11)), (2, time(1, 9)))]
    t = tables(spark, plans=[DEMO], subscriptions=demos, revenue_facts=[paid(c, d, event_product="NEW") for c, d in first.items()] * 2, sales_touches=calls * 2,
               companies=[_record(c, time(1, 1), "smb" if c < 7 else None, appversion="peru" if c != 8 else None) for c in companies])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in outcomes.sales_touch_effect(spark, t).collect()}
    peer_rate = (1 / 3 + 2 / 5) / 2
    assert found.keys() == {("smb", "Otros"), (None, "Otros")} and found[None, "Otros"] == (1, 0, None, None, None)
    assert found["smb", "Otros"] == (2, 2, 0.5, pytest.approx(peer_rate), pytest.approx(0.5 / peer_rate))


def test_removed_events_cost_payments(spark):
    posted, built, issued = "ac-entry-posted", "ac-report-built", "ac-sale-invoice-issued"
    paths = {1: (posted, posted, built), 2: (posted,), 3: (built, issued), 4: (), 5: ("ac-wizard-started", "ac-logout")}
    events = [event(c, time(1, 11, hour), name) for c, names in paths.items() for hour, name in enumerate(names)] + [event(1, time(3, 1), issued)]
    t = tables(spark, plans=[DEMO], subscriptions=[demo(c, c, time(1, 10), time(1, 20)) for c in paths], product_events=events * 2,
               revenue_facts=[paid(c, day(2, 1), event_product="NEW") for c in (1, 4)])
    # From start: 2 of 5 to posted, 1 to built, 1 to paid, 1 to lost. From posted, repeats aside: half to built, half to lost.
    # From built: half to paid, half to issued, which is always lost. So the chance is 1/5 + (1/5 + 2/5 * 1/2) / 2 = 2/5.
    found = {r.event_name: tuple(r)[1:] for r in journeys.event_removal_effect(spark, t).collect()}
    assert found == {posted: (2, 0.25, pytest.approx(2 * 0.25 / 0.75)), built: (2, 0.5, pytest.approx(2 * 0.5 / 0.75)), issued: (1, 0.0, pytest.approx(0.0))}
    assert journeys.event_removal_effect(spark, tables(spark)).count() == 0


def test_forecast_uses_the_days_that_earlier_companies_reached(spark):
    starts = {1: time(11, 20), 2: time(11, 20), 3: time(11, 29), 4: time(11, 20, 23), 5: time(12, 1)}
    first = {1: day(11, 22), 4: day(12, 3)}
    t = tables(spark, plans=[DEMO], subscriptions=[demo(c, c, at) for c, at in starts.items()], companies=[_record(2, time(1, 1), "smb", appversion="peru")] * 2,
               revenue_facts=[paid(c, d, event_product="NEW") for c, d in first.items()] * 2)
    # Day 2 was reached unpaid by 1, 2 and 4, of which 1 paid. Only company 3 has it ahead, on 1 December.
    found = {(r.country, r.week): tuple(r)[2:] for r in survival.payment_forecast(spark, t).collect()}
    assert found == {(country, week): (n, pytest.approx(1 / 3 if (country, week) == (None, 1) else 0), int((country, week) == (None, 1)))
                     for country, n in (("peru", 1), (None, 2)) for week in range(1, 9)}


def test_every_combination_of_up_to_three_attributes(spark):
    profiles = {1: "smb", 2: "smb", 3: None, 4: "accountant"}
    t = tables(spark, plans=[DEMO], subscriptions=[demo(c, c, time(1, 10)) for c in profiles], revenue_facts=[paid(1, day(2, 1), event_product="NEW")] * 2,
               companies=[_record(c, time(1, 1), profile, appversion="peru", employeesnumber="1") for c, profile in profiles.items()] * 2)
    rows = [tuple(r) for r in outcomes.icp_search(spark, t).collect()]
    values = [("peru", profile or "sin dato", "sin dato", "1", "Otros", "sin dato", "sin dato") for profile in profiles.values()]
    chosen = [set(c) for size in (1, 2, 3) for c in combinations(range(7), size)]
    keys = [tuple(v if k in c else None for k, v in enumerate(company)) for c in chosen for company in values]
    assert {r[:7]: r[7] for r in rows} == Counter(keys) and len(rows) == len(set(keys))
    found = {r[:7]: r[7:] for r in rows}
    low = (0.5 + 1.9208 / 2 - 1.96 * (0.25 / 2 + 3.8416 / 16) ** 0.5) / (1 + 3.8416 / 2)
    assert found[None, "smb", None, None, None, None, None] == (2, 1, 0.5, pytest.approx(low), 2.0)
    assert found[None, "sin dato", None, None, None, None, None] == (1, 0, 0.0, 0.0, 0.0)
