"""Identity clusters against a brute-force union-find; quartiles against exact ranks."""

from __future__ import annotations

from collections import defaultdict

import pytest

from sql_checks import duck
from trialscope.plans import accounts
from trialscope.sources.tables import Tables


def _union_find_clusters(con):
    users = con.sql("SELECT idcompany, lower(trim(email)) FROM app_users WHERE idcompany IS NOT NULL").fetchall()
    invs = con.sql("SELECT company_id, company_id_invited, status FROM invitations").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_mail = defaultdict(list)
    for company, email in users:
        find(company)
        if email:
            by_mail[email].append(company)
    for companies in by_mail.values():
        for c in companies[1:]:
            union(companies[0], c)
    for a, b, status in invs:
        for c in (a, b):
            if c is not None:
                find(c)
        if status == "accepted" and a is not None and b is not None:
            union(a, b)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        for n in nodes:
            out[n] = (min(nodes), len(nodes))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identity_clusters_match_union_find(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = _union_find_clusters(duck(root))
    got = {r.id_company: (r.cluster_id, r.cluster_size)
           for r in accounts.company_identity_clusters(spark, root).collect()}
    assert got == expected


def test_identity_clusters_chain(spark):
    # Made-up users for the test: a chain a-b (shared e-mail), b-c (accepted invitation), d alone.
    users = spark.createDataFrame(
        [(1, 30, 1, " X@Mail.test", None, None, "pc"), (2, 20, 1, "x@mail.test", None, None, "pc"),
         (3, 40, 1, "", None, None, "pc"), (4, 50, 1, "", None, None, "pc")],
        "id long, idcompany long, idlocal int, email string, metadata string, dateregistry timestamp_ntz, device_type string")
    invs = spark.createDataFrame(
        [(1, 20, 10, "a@b", "accepted"), (2, 40, 60, "c@d", "pending")],
        "id long, company_id long, company_id_invited long, sent_to_email string, status string")
    t = Tables.from_frames(spark, {"app_users": users, "invitations": invs})
    got = {r.id_company: (r.cluster_id, r.cluster_size)
           for r in accounts.company_identity_clusters(spark, t).collect()}
    assert got == {10: (10, 3), 20: (10, 3), 30: (10, 3), 40: (40, 1), 50: (50, 1), 60: (60, 1)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_event_reach_within_error(spark, request, folder):
    from trialscope.plans import funnel
    root = request.getfixturevalue(folder)
    exact = {(m, n): (e, c) for m, n, e, c in duck(root).sql(funnel.EVENT_REACH_EXACT_SQL).fetchall()}
    got = {(r.event_month, r.event_name): (r.events, r.companies)
           for r in funnel.event_reach_approx(spark, root).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k][1] - exact[k][1]) <= 0.05 * exact[k][1] for k in exact)
    assert all(got[k][0] == exact[k][0] for k in exact)
    assert close >= 0.95 * len(exact)
