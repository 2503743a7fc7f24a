"""The wide company tables on a few made-up companies, with rows worked out by hand.

All signed up for the accounting product in Colombia on 5 September 2025.

1. An entrepreneur who came by an organic search on a computer, chose a role and finished
   onboarding, was called and then paid during the demo.
2. An entrepreneur who came by a paid search on a phone, never finished onboarding, but issued an invoice in the demo.
3. A small business that did the same as 1.
4. An entrepreneur who finished onboarding in the back end, on a device that is neither, and did nothing else.
"""

from __future__ import annotations

from small_tables import day, demo, event, paid, tables, time
from trialscope.plans import attribution, cohorts, outcomes

FINISHED = "ac-setup-finished-backend"


def story(spark):
    companies = (1, 2, 3, 4)
    profile = {1: "entrepreneur", 2: "entrepreneur", 3: "smb", 4: "entrepreneur"}
    record = {"appversion": "colombia", "employeesnumber": "2-5", "phone": "555", "segment_type_sales": "sales", "segment_type_onb": "first"}
    steps = [{**event(c, time(9, 6, n), name), "stream": "attribution"} for c in (1, 3)
             for n, name in enumerate(("ac-wizard-started", "ac-role-chosen", "ac-profile-completed", "ac-tax-info-saved", "ac-wizard-completed"), 1)]
    steps += [{**event(2, time(9, 6, 1), "ac-role-chosen"), "stream": "attribution"}]
    uses = [event(c, time(9, d, 12), "ac-entry-posted") for c in (1, 3) for d in (5, 6, 10, 19)] + [event(c, time(9, 8, 9), "ac-sale-invoice-issued") for c in (1, 2, 3)]
    finish = {**event(4, time(9, 7, 9), FINISHED), "stream": "mql", "event_timestamp": time(9, 7, 9), "device_category": "tablet"}
    return tables(
        spark,
        sign_ups=[{"id_company": c, "id_product": 2, "product_name": "Contabilidad", "app_version": "colombia", "event_type": "LOGO",
                   "id_date_registration": 20250905, "segment_type_onb": "signed"} for c in companies] * 2,
        companies=[{"id_company": c, "profile": profile[c], "registration_date": time(9, 5, 1), **record} for c in companies]
        + [{"id_company": 1, "profile": "entrepreneur", "registration_date": time(9, 4), **record, "sector": "old"}],
        channels=[{"id_company": c, "id_product": 2, "app_version": "colombia", "initial_utm_channel": name}
                  for c, name in ((1, "Búsqueda orgánica"), (2, "Búsqueda pagada"), (3, "Búsqueda orgánica"), (4, "Referidos"))] * 2,
        app_users=[{"id": c, "idcompany": c, "idlocal": 1, "metadata": '{"position": "CEO"}', "dateregistry": time(9, 5, 1), "device_type": device}
                   for c, device in ((1, "pc"), (2, "mobile"), (3, "pc"), (4, "pc"))],
        crm_leads=[{"lead_id": c, "company_id": c, "mql_tier": "Core 2", "last_modified": time(9, 6)} for c in companies],
        plans=[{"id_plan": 1, "id_product": 2, "plan_name": "DEMO", "internal_name": "trial"}],
        subscriptions=[demo(c, c, time(9, 5, 8), time(9, 20)) for c in companies],
        revenue_facts=[paid(c, day(9, 18), event_product="NEW", event_logo="NEW", app_version="colombia", segment_type_def="paid", amount_discount=3.0)
                       for c in (1, 3)],
        sales_touches=[{"id_company": 1, "fecha": time(9, 10, 15), "gestion": "Llamada", "detalle_gestion": "bien"},
                       {"id_company": 1, "fecha": time(9, 19), "gestion": "Correo", "detalle_gestion": "after the payment"}],
        cohort_ids=[{"id_company": c} for c in (1, 1, 2, 3, 99)],
        activity_log=[{"idcompany": 1, "resource": "user", "operation": "login", "datetime": time(9, 30)}],
        product_events=(steps + uses + [finish]) * 2)


def _by_company(rows, *columns):
    return {r.id_company: tuple(r[c] for c in columns) for r in rows.collect()}


def test_attribution_rows(spark):
    t = story(spark)
    row, = attribution.user_attribution(spark, t).collect()
    assert tuple(row) == (
        "New User", day(9, 5), 1, "colombia", "Contabilidad", 2, "Búsqueda orgánica", "pc", day(9, 6), day(9, 6), "entrepreneur", day(9, 6), "CEO",
        day(9, 6), None, "2-10", "555", "15M-50M COP", day(9, 6), "signed", "trial", time(9, 5, 8), time(9, 20), time(9, 18), 13, day(9, 18),
        time(9, 10, 15), "Llamada", "bien", "Contactable", "sales", "sales", day(9, 8))
    columns = ("onb_finished_date", "first_pql_date", "purchase_date", "contactability", "segment_first_12_months", "channel_category", "icp_profile")
    assert _by_company(attribution.user_attribution_icp(spark, t), *columns) == {
        1: (day(9, 6), day(9, 8), day(9, 18), "Contactable", "sales", "Orgánico", "Orgánico + PC"),
        2: (day(9, 5), day(9, 8), None, "Incontactable", "signed", "Paid", "Paid + Mobile")}


def test_listed_companies(spark):
    row, = attribution.cohort_attribution(spark, story(spark)).collect()
    assert tuple(row) == (
        1, "colombia", day(9, 5), "Búsqueda orgánica", "Orgánico", "pc", *[day(9, 6)] * 5, "CEO", None, "sales", "2-10", "555", "15M-50M COP", 1, "DEMO",
        day(9, 5), day(9, 20), day(9, 18), 13, day(9, 18), "NEW", day(9, 8), day(9, 10), "Llamada", "Contactable")


def test_cohorts_have_one_row_for_each_company(spark):
    t = story(spark)
    columns = ("onb_finish_date_adj", "first_pql_date", "purchase_date", "demo_start_date", "demo_end_adj")
    dates = {1: (day(9, 8), day(9, 8), day(9, 18), day(9, 5), day(9, 18)), 2: (day(9, 8), day(9, 8), None, day(9, 5), day(9, 20)),
             4: (day(9, 7), None, None, day(9, 5), day(9, 20))}
    rows = cohorts.icp0_cohort(spark, t)
    assert rows.count() == 3 and _by_company(rows, *columns) == dates
    assert _by_company(rows, "company_sector", "onb_finish_device", "contact_date", "contact_status") == {
        1: (None, None, day(9, 10), "Contactable"), 2: (None, None, None, "Incontactable"), 4: (None, "other", None, "Incontactable")}
    first = {1: ("Orgánico + pc", day(9, 6), *dates[1][1:]), 2: ("Paid + mobile", *dates[2])}
    assert _by_company(cohorts.icp1_cohort(spark, t), "icp_profile", *columns) == first
    assert _by_company(cohorts.icp2_cohort(spark, t), "icp_profile", *columns, "onb_finish_device") == {4: ("Orgánico + pc", *dates[4], "other")}


def test_outcomes_by_contact_and_time(spark):
    t = story(spark)
    assert {tuple(r) for r in outcomes.sales_touch_lift(spark, t).collect()} == {
        ("smb", "Orgánico", 0, 0, 1, 1, None, 1.0, None), ("entrepreneur", "Orgánico", 1, 1, 1, 0, 1.0, 0.0, None),
        ("entrepreneur", "Paid", 0, 0, 1, 0, None, 0.0, None)}
    # From the first record of each company: 4 September 0:00 and 5 September 1:00, to 6 September 5:00.
    assert [tuple(r) for r in outcomes.time_to_onboard(spark, t).collect()] == [("Orgánico", "pc", 2, 28.0, 28.0, 53.0)]


def test_sign_up_attributes(spark):
    row, = (r for r in attribution.user_attributes(spark, story(spark), start=day(9, 1), end=day(9, 30)).collect() if r.id_company == 2)
    found = row.asDict()
    expected = {"sign_up_date": day(9, 5), "sign_up_device_type": "mobile", "company_profile": "entrepreneur", "company_phone": "555",
                "company_employees": "2-5", "user_company_position": "CEO", "company_onb_revenue_tiers": "15M-50M COP"}
    assert {name: found[name] for name in expected} == expected
