"""Properties of the wide attribution tables, cohort studies and propensity model."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from trialscope.plans import accounts, attribution, cohorts, propensity


def _unique(df, keys):
    return df.count() == df.select(*keys).distinct().count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_attribution_rows(spark, request, folder):
    root = request.getfixturevalue(folder)
    att = attribution.user_attribution(spark, root, start=dt.date(2024, 1, 1))
    assert att.count() > 0
    assert _unique(att, ["id_company", "id_product"])
    assert att.filter(F.col("onb_finished_date").isNull() | (F.col("company_profile") != "entrepreneur")).count() == 0
    assert att.filter(F.col("demo_end_adj") > F.col("demo_end")).count() == 0
    assert att.filter(~F.col("contactability").isin("Contactable", "Incontactable", "No Perfil (Junk)")).count() == 0
    beh = attribution.user_behaviour(spark, root, start=dt.date(2024, 1, 1))
    assert beh.select("id_company", "id_product").distinct().count() == att.count()
    outside = beh.filter(F.col("event_date").isNotNull()
                         & ((F.col("event_date") < F.col("onb_finished_date"))
                            | (F.col("event_date") > F.to_date("demo_end_adj"))))
    assert outside.count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_icp_attribution_profiles(spark, request, folder):
    root = request.getfixturevalue(folder)
    icp = attribution.user_attribution_icp(spark, root, start=dt.date(2024, 1, 1))
    assert icp.filter(~F.col("icp_profile").isin(list(attribution.ICP_PROFILES))).count() == 0
    assert _unique(icp, ["id_company", "id_product"])
    beh = attribution.user_behaviour_icp(spark, root, start=dt.date(2024, 1, 1))
    assert beh.filter(F.col("event_date") < F.to_date("demo_start")).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_user_attributes_remove_invited(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = attribution.user_attributes(spark, root, start=dt.date(2024, 1, 1), end=dt.date(2025, 12, 31))
    assert rows.count() > 0
    assert _unique(rows, ["id_company", "id_product"])
    invited = accounts.invited_companies(accounts.as_tables(spark, root))
    assert rows.join(invited, "id_company", "left_semi").count() == 0
    assert rows.filter(F.col("acquisition_channel_name").isNull() | F.col("sign_up_platform_type").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cohorts(spark, request, folder):
    root = request.getfixturevalue(folder)
    start = dt.date(2024, 1, 1)
    c0 = cohorts.icp0_cohort(spark, root, start=start)
    assert c0.count() > 0 and c0.filter(F.col("onb_finish_date_adj").isNull()).count() == 0
    c1 = cohorts.icp1_cohort(spark, root, start=start)
    assert c1.count() > 0
    assert c1.filter(~F.col("acquisition_channel_group").isin("Paid", "Orgánico")
                     | ~F.col("sign_up_device_category").isin("pc", "mobile")).count() == 0
    c2 = cohorts.icp2_cohort(spark, root, start=start)
    assert c2.filter(F.col("onb_finish_device") != "other").count() == 0
    mql = attribution.mql_attribution(spark, root, start=start)
    assert mql.count() > 0 and _unique(mql, ["id_company", "id_product"] if "id_product" in mql.columns
                                       else ["id_company"])


def test_propensity_learns_held_out(spark):
    # Made-up companies for the test: payers are more active in their demo.
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        paid = rnd.random() < 0.3
        days = min(14, max(0, int(rnd.gauss(9 if paid else 3, 2.5))))
        rows.append((i, dt.date(2025, 1, 1), rnd.choice(["Paid", "Orgánico", "Otros"]),
                     rnd.choice(["pc", "mobile"]), "entrepreneur", float(days * 3), float(days),
                     float(paid and rnd.random() < 0.7), float(rnd.random() < 0.5), 1.0 if paid else 0.0))
    feats = spark.createDataFrame(rows, "id_company long, sign_up_date date, channel_group string, device string, "
                                        "profile string, log_events double, active_days double, pql_used double, "
                                        "finished double, label double")
    train, test = feats.randomSplit([0.7, 0.3], seed=11)
    model = propensity.fit_propensity(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.8
    scored = propensity.score(model, test)
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_propensity_scores_new_companies(spark, sf001):
    out = propensity.conversion_propensity(spark, sf001)
    assert out.count() > 0
    assert out.filter(F.col("sign_up_date") < F.lit(dt.date(2025, 7, 1))).count() == 0
    assert _unique(out, ["id_company"])


def test_behaviour_restricted_to_a_company_table(spark, odd):
    full = attribution.user_behaviour_icp(spark, odd, start=dt.date(2024, 1, 1))
    ids = full.select("id_company").distinct().orderBy("id_company").limit(3)
    cohort = attribution.user_behaviour_icp(spark, odd, start=dt.date(2024, 1, 1), company_ids=ids)
    expected = full.join(ids, "id_company", "left_semi")
    assert sorted(map(tuple, cohort.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
