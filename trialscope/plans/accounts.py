"""Accountant network and company identity: who invited whom, which sign-ups
came through an accountant, and which company ids are one real customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import vocab
from trialscope.functions import parse_date_key, safe_ratio
from trialscope.operators.graph import connected_components
from trialscope.sources.tables import Tables, as_tables


def _email_key(c: str):
    return F.lower(F.trim(F.col(c)))


def resolved_invitations(t: Tables) -> DataFrame:
    """Invitations with their client company: the recorded invited id, else the
    company of every user whose e-mail (trimmed, lower-case) equals the address
    the invitation was sent to; no match leaves the client null."""
    inv = t.invitations
    direct = (inv.filter(inv.company_id_invited.isNotNull())
              .select("id", "company_id", "status", F.col("company_id_invited").alias("client_id")))
    users = t.app_users.select(_email_key("email").alias("_email"), F.col("idcompany").alias("client_id"))
    by_mail = inv.filter(inv.company_id_invited.isNull()).withColumn("_email", _email_key("sent_to_email"))
    matched = (by_mail.join(users, "_email", "left")
               .select("id", "company_id", "status", "client_id"))
    return direct.unionByName(matched)


def accountant_network(spark: SparkSession, source: "str | Tables", *, country: str = "colombia",
                       key_from: int = 20250101, key_to: int = 20251231,
                       profile: str = "accountant") -> DataFrame:
    """Accountant companies with the clients they invited, status, client profile and payment.

    The experiment arm is the parity of the accountant id. The client's
    profile is the smallest profile among its company records.
    """
    t = as_tables(spark, source)
    su = t.sign_ups
    co = t.companies
    accountants = (su.filter((su.event_type == "LOGO") & (su.app_version == country)
                             & su.id_date_registration.between(key_from, key_to))
                   .select("id_company")
                   .join(co.filter(co.profile == profile).select("id_company"), "id_company", "left_semi")
                   .distinct())
    invs = resolved_invitations(t).join(
        accountants.withColumnRenamed("id_company", "company_id"), "company_id", "left_semi")
    profiles = co.groupBy(F.col("id_company").alias("client_id")).agg(F.min("profile").alias("client_profile"))
    rf = t.revenue_facts
    paying = (rf.filter(rf.is_paying_logo == "yes").select(F.col("id_company").alias("client_id"))
              .distinct().withColumn("_paying", F.lit(True)))
    out = invs.join(profiles, "client_id", "left").join(paying, "client_id", "left")
    return out.select(
        F.col("company_id").alias("accountant_id"),
        F.when(F.col("company_id") % 2 == 0, F.lit("even")).otherwise(F.lit("odd")).alias("arm"),
        F.col("id").alias("invitation_id"), "status", "client_id", "client_profile",
        F.when(F.col("_paying"), F.lit("Yes")).otherwise(F.lit("No")).alias("client_paying"))


ACCOUNTANT_NETWORK_SQL = """
WITH acc AS (
  SELECT DISTINCT s.id_company FROM sign_ups s
  WHERE s.event_type = 'LOGO' AND s.app_version = 'colombia'
    AND s.id_date_registration BETWEEN 20250101 AND 20251231
    AND EXISTS (SELECT 1 FROM companies c WHERE c.id_company = s.id_company AND c.profile = 'accountant')),
inv AS (
  SELECT id, company_id, status, company_id_invited AS client_id FROM invitations
  WHERE company_id_invited IS NOT NULL
  UNION ALL
  SELECT i.id, i.company_id, i.status, u.idcompany AS client_id
  FROM invitations i LEFT JOIN app_users u ON lower(trim(i.sent_to_email)) = lower(trim(u.email))
  WHERE i.company_id_invited IS NULL),
prof AS (SELECT id_company, MIN(profile) AS client_profile FROM companies GROUP BY id_company),
pay AS (SELECT DISTINCT id_company FROM revenue_facts WHERE is_paying_logo = 'yes')
SELECT inv.company_id AS accountant_id,
  CASE WHEN inv.company_id % 2 = 0 THEN 'even' ELSE 'odd' END AS arm,
  inv.id AS invitation_id, inv.status, inv.client_id, prof.client_profile,
  CASE WHEN pay.id_company IS NOT NULL THEN 'Yes' ELSE 'No' END AS client_paying
FROM inv JOIN acc ON inv.company_id = acc.id_company
LEFT JOIN prof ON inv.client_id = prof.id_company
LEFT JOIN pay ON inv.client_id = pay.id_company
"""


def accountant_arm_conversion(spark: SparkSession, source: "str | Tables", **params) -> DataFrame:
    """Per experiment arm: accountants, invitations, clients and the share of clients who pay."""
    net = accountant_network(spark, source, **params)
    out = net.groupBy("arm").agg(
        F.count_distinct("accountant_id").alias("accountants"),
        F.count_distinct("invitation_id").alias("invitations"),
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct(F.when(F.col("client_paying") == "Yes", F.col("client_id"))).alias("paying_clients"))
    return out.withColumn("share", safe_ratio("paying_clients", "clients"))


ACCOUNTANT_ARM_CONVERSION_SQL = f"""
WITH net AS ({ACCOUNTANT_NETWORK_SQL})
SELECT arm, COUNT(DISTINCT accountant_id) AS accountants, COUNT(DISTINCT invitation_id) AS invitations,
  COUNT(DISTINCT client_id) AS clients,
  COUNT(DISTINCT CASE WHEN client_paying = 'Yes' THEN client_id END) AS paying_clients,
  CAST(COUNT(DISTINCT CASE WHEN client_paying = 'Yes' THEN client_id END) AS DOUBLE)
    / NULLIF(COUNT(DISTINCT client_id), 0) AS share
FROM net GROUP BY arm
"""


def invited_companies(t: Tables) -> DataFrame:
    """Companies invited by an accountant: recorded invited ids plus users reached by e-mail."""
    inv = t.invitations
    recorded = inv.filter(inv.company_id_invited.isNotNull()).select(F.col("company_id_invited").alias("id_company"))
    emails = inv.select(_email_key("sent_to_email").alias("_email")).filter(F.col("_email").isNotNull()).distinct()
    users = t.app_users.select(_email_key("email").alias("_email"), F.col("idcompany").alias("id_company"))
    by_mail = users.join(emails, "_email", "left_semi").select("id_company")
    return recorded.unionByName(by_mail).filter(F.col("id_company").isNotNull()).distinct()


def uninvited_sign_ups(spark: SparkSession, source: "str | Tables", *,
                       product_id: int = vocab.ACCOUNTING_PRODUCT, country: str = "colombia",
                       event_type: str = "LOGO", key_from: int = 20250701,
                       key_to: int = 20251231) -> DataFrame:
    """New sign-ups of one product and country, minus companies invited by an accountant (anti join)."""
    t = as_tables(spark, source)
    su = t.sign_ups
    kept = (su.filter((su.id_product == product_id) & (su.app_version == country)
                      & (su.event_type == event_type) & su.id_date_registration.between(key_from, key_to))
            .select("id_company", parse_date_key("id_date_registration").alias("sign_up_date")))
    return kept.join(invited_companies(t), "id_company", "left_anti").distinct()


UNINVITED_SIGN_UPS_SQL = """
WITH invited AS (
  SELECT company_id_invited AS id_company FROM invitations WHERE company_id_invited IS NOT NULL
  UNION
  SELECT u.idcompany FROM app_users u
  WHERE u.idcompany IS NOT NULL
    AND lower(trim(u.email)) IN (SELECT lower(trim(sent_to_email)) FROM invitations WHERE sent_to_email IS NOT NULL))
SELECT DISTINCT s.id_company, try_strptime(CAST(s.id_date_registration AS VARCHAR), '%Y%m%d')::DATE AS sign_up_date
FROM sign_ups s
WHERE s.id_product = 2 AND s.app_version = 'colombia' AND s.event_type = 'LOGO'
  AND s.id_date_registration BETWEEN 20250701 AND 20251231
  AND NOT EXISTS (SELECT 1 FROM invited i WHERE i.id_company = s.id_company)
"""


def company_identity_clusters(spark: SparkSession, source: "str | Tables", *,
                              link_status: Sequence[str] = ("accepted",)) -> DataFrame:
    """Group company ids that are one real customer.

    Links: companies whose users share an e-mail (trimmed, lower-case; null
    and empty never link) and invitations with an accepted status. Each
    e-mail links its companies to the smallest of them (a star, never all
    pairs). Clusters are the connected components; ``cluster_id`` is the
    smallest id and ``cluster_size`` the component's company count.
    """
    t = as_tables(spark, source)
    users = (t.app_users.select(F.col("idcompany").alias("node"), _email_key("email").alias("_email"))
             .filter(F.col("node").isNotNull()))
    mail = users.filter(F.col("_email").isNotNull() & (F.col("_email") != ""))
    centre = mail.groupBy("_email").agg(F.min("node").alias("dst"))
    mail_edges = mail.join(centre, "_email").select(F.col("node").alias("src"), "dst")
    inv = t.invitations
    inv_edges = (inv.filter(inv.status.isin(list(link_status)) & inv.company_id.isNotNull()
                            & inv.company_id_invited.isNotNull())
                 .select(F.col("company_id").alias("src"), F.col("company_id_invited").alias("dst")))
    nodes = (users.select("node")
             .union(inv.select(F.col("company_id").alias("node")))
             .union(inv.select(F.col("company_id_invited").alias("node")))
             .filter(F.col("node").isNotNull()))
    labels = connected_components(nodes, mail_edges.union(inv_edges))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("id_company"), F.col("component").alias("cluster_id"), "cluster_size"))
