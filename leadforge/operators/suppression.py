"""Suppression: drop contacts whose latest address is a known customer's or prospect's.

Two addresses match when their normalized ZIPs are equal, the first street tokens are equal
(case-sensitive) and the token-set score of the streets is at least the threshold. ZIP and first
token are both equality tests, so they form the join key (blocking); the fuzzy score is a
residual computed once per distinct street pair. Suppression only asks whether an address is
listed, so it goes through ``address_index`` and stops at the first match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions.text import first_token, score_tokens
from leadforge.functions.sqltext import first_token_sql, scored_pairs_sql, zip_sql
from leadforge.functions.zips import normalize_zip
from leadforge.operators.address_index import address_index, listed_addresses
from leadforge.operators.details import latest_details
from leadforge.operators.geo import branch_nearby_zips
from leadforge.operators.titles import score_pairs
from leadforge.params import DEFAULT
from leadforge.session import materialize


def list_addresses(customers: DataFrame | None, prospects: DataFrame | None) -> DataFrame:
    """(list, list_id, street, zip) for prospect, customer service and customer billing addresses,
    street as stored and zip normalized. Each street is paired with its own ZIP."""
    parts = []
    if prospects is not None:
        parts.append(prospects.select(F.lit("prospect").alias("list"), F.col("prospect_id").alias("list_id"), "street", "zip"))
    if customers is not None:
        for kind in ("service", "billing"):
            parts.append(
                customers.select(
                    F.lit(kind).alias("list"),
                    F.col("account_id").alias("list_id"),
                    F.col(f"{kind}_street").alias("street"),
                    F.col(f"{kind}_zip").alias("zip"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("list", F.col("list_id").cast("long").alias("list_id"), "street", normalize_zip("zip").alias("zip"))


def suppression_addresses(customers: DataFrame, prospects: DataFrame) -> DataFrame:
    """One clean row per prospect, customer service and customer billing address.

    Streets are trimmed and ZIPs normalized; addresses with an empty street or no ZIP are left
    out because they can never match. ``first_token`` is the street's first token, case kept.
    """
    return (
        list_addresses(customers, prospects)
        .select(F.col("list").alias("source"), F.col("list_id").alias("source_id"), F.trim("street").alias("street"), "zip")
        .where((F.col("street") != "") & F.col("zip").isNotNull())
        .withColumn("first_token", first_token("street"))
    )


def contact_addresses(details: DataFrame) -> DataFrame:
    """Each contact's latest enrichment address: street as stored, normalized zip, fetched_at."""
    cur = latest_details(details, ["street", "zip"])
    return cur.select(
        "contact_id", "street", normalize_zip("zip").alias("zip"), "fetched_at"
    )


def match_addresses(
    left: DataFrame, right: DataFrame, threshold: int = DEFAULT.address_threshold, prune: bool = False
) -> DataFrame:
    """Matching pairs between two address lists.

    ``left``/``right`` carry ``l_street, l_zip`` / ``r_street, r_zip`` plus any id columns.
    Returns those columns plus ``score``. With ``prune``, pairs whose token sets make the
    threshold unreachable are skipped before scoring (an exact bound, no match is lost).
    """
    # Each distinct address is paired once, however many contacts or accounts share it.
    l_places = left.select("l_street", "l_zip").distinct().withColumn("token", first_token("l_street"))
    r_places = right.select("r_street", "r_zip").distinct().withColumn("token", first_token("r_street"))
    pairs = l_places.join(r_places.withColumnRenamed("r_zip", "l_zip"), ["l_zip", "token"]).drop("token")
    streets = pairs.select("l_street", "r_street").distinct()
    if prune:
        streets = _prune_unreachable(streets, threshold)
    scored = score_pairs(streets, "l_street", "r_street", "score").where(F.col("score") >= threshold)
    matches = pairs.join(scored, ["l_street", "r_street"]).withColumn("r_zip", F.col("l_zip"))
    return left.join(matches, ["l_street", "l_zip"]).join(right, ["r_street", "r_zip"])


def _prune_unreachable(streets: DataFrame, threshold: int) -> DataFrame:
    """Drop street pairs whose score provably stays below ``threshold``.

    With ``li``, ``la``, ``lb`` the lengths of the shared-token text and the two full token
    texts, r(I, A) and r(I, B) are exact from lengths alone and r(A, B) is at most
    ``200 * min(la, lb) / (la + lb)``. A pair is scored only when one of these reaches the
    threshold, so pruning never loses a match.
    """
    ta, tb = score_tokens("l_street"), score_tokens("r_street")
    li = F.length(F.array_join(F.array_sort(F.array_intersect(ta, tb)), " "))
    la = F.length(F.array_join(F.array_sort(ta), " "))
    lb = F.length(F.array_join(F.array_sort(tb), " "))

    def reach(num, den):
        return F.lit(200) * num >= F.lit(threshold) * den - F.lit(0.5) * den

    ok = reach(li, li + la) | reach(li, li + lb) | reach(F.least(la, lb), la + lb)
    return streets.where(F.coalesce(ok, F.lit(True)))


def address_match_pairs(
    details: DataFrame, customers: DataFrame, prospects: DataFrame, threshold: int = DEFAULT.address_threshold,
    prune: bool = False,
) -> DataFrame:
    """Every (contact, list, list_id) pair whose addresses count as the same place."""
    contacts = contact_addresses(details).select(
        "contact_id", F.col("street").alias("l_street"), F.col("zip").alias("l_zip")
    )
    lists = list_addresses(customers, prospects).select(
        "list", "list_id", F.col("street").alias("r_street"), F.col("zip").alias("r_zip")
    )
    m = match_addresses(contacts, lists, threshold, prune)
    return m.select(
        "contact_id",
        "list",
        "list_id",
        F.col("l_street").alias("contact_street"),
        F.col("r_street").alias("list_street"),
        F.col("l_zip").alias("zip"),
        "score",
    )


def contact_suppression(
    details: DataFrame,
    customers: DataFrame | None,
    prospects: DataFrame | None,
    threshold: int = DEFAULT.address_threshold,
    lists: DataFrame | None = None,
) -> DataFrame:
    """Enriched contacts (latest record) whose address matches no customer or prospect address.

    The prospect pass and both customer passes always run: they are one union of address lists.
    ``lists`` may instead be a written ``suppression_addresses`` table (source, source_id,
    street, zip), so the cleaned list is built once and shared by every suppression run.
    """
    addresses = materialize(contact_addresses(details))
    index = address_index(list_addresses(customers, prospects) if lists is None else lists)
    hit = listed_addresses(addresses, index, threshold).select("contact_id")
    return addresses.join(hit, "contact_id", "left_anti").select("contact_id", "street", "zip", "fetched_at")


def write_suppression_addresses(customers: DataFrame, prospects: DataFrame, path: str) -> DataFrame:
    """Write the clean address list as a Parquet table and return it read back from there."""
    spark = customers.sparkSession
    suppression_addresses(customers, prospects).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def suppression_lists_for_zips(details: DataFrame, customers: DataFrame, prospects: DataFrame) -> DataFrame:
    """Only the customer and prospect rows whose ZIPs occur among the enriched contacts' ZIPs."""
    zips = details.select(normalize_zip("zip").alias("z")).where(F.col("z").isNotNull()).distinct()
    p = prospects.select(F.lit("prospect").alias("source"), F.col("prospect_id").alias("source_id"), normalize_zip("zip").alias("z"))
    c = customers.select(
        F.lit("customer").alias("source"),
        F.col("account_id").alias("source_id"),
        F.explode(F.array(normalize_zip("service_zip"), normalize_zip("billing_zip"))).alias("z"),
    )
    return p.unionByName(c).join(zips, "z", "left_semi").select("source", "source_id").distinct()


def prospect_customer_overlap(
    prospects: DataFrame, customers: DataFrame, threshold: int = DEFAULT.address_threshold
) -> DataFrame:
    """Prospects whose address matches a customer's service or billing address."""
    p = prospects.select(
        "prospect_id", F.col("street").alias("l_street"), normalize_zip("zip").alias("l_zip")
    )
    c = list_addresses(customers, None).select(
        F.col("list_id").alias("account_id"),
        F.col("list").alias("address"),
        F.col("street").alias("r_street"),
        F.col("zip").alias("r_zip"),
    )
    return match_addresses(p, c, threshold).select("prospect_id", "account_id", "address", "score")


def customer_penetration_by_branch(
    branches: DataFrame,
    centroids: DataFrame,
    companies: DataFrame,
    customers: DataFrame,
    radius: float = DEFAULT.radius_miles,
    threshold: int = DEFAULT.address_threshold,
) -> DataFrame:
    """Per branch: nearby active US companies, how many are customers by HQ address, and the share."""
    active = companies.where(~F.col("is_defunct") & (F.col("country") == "US")).select(
        "company_id", F.col("hq_street").alias("street"), normalize_zip("hq_zip").alias("zip")
    )
    service = customers.select(F.col("service_street").alias("street"), normalize_zip("service_zip").alias("zip"))
    customer_ids = listed_addresses(active, address_index(service), threshold).select("company_id", F.lit(1).alias("is_customer"))
    near = branch_nearby_zips(branches, centroids, radius).select("branch_id", "zip")
    counted = active.join(near, "zip").join(customer_ids, "company_id", "left")
    per = counted.groupBy("branch_id").agg(
        F.countDistinct("company_id").alias("companies"),
        F.countDistinct(F.when(F.col("is_customer") == 1, F.col("company_id"))).alias("customers"),
    )
    return per.select(
        "branch_id",
        F.col("companies").cast("long").alias("companies"),
        F.col("customers").cast("long").alias("customers"),
        (F.col("customers") / F.col("companies")).cast("double").alias("share"),
    )

SUPPRESSION_LISTS_FOR_ZIPS_SQL = f"""
WITH z AS (SELECT DISTINCT {zip_sql('zip')} AS z FROM contact_details WHERE {zip_sql('zip')} IS NOT NULL)
SELECT 'prospect' AS source, prospect_id AS source_id FROM prospects WHERE {zip_sql('zip')} IN (SELECT z FROM z)
UNION
SELECT 'customer', account_id FROM customer_accounts
WHERE {zip_sql('service_zip')} IN (SELECT z FROM z) OR {zip_sql('billing_zip')} IN (SELECT z FROM z)
"""

SUPPRESSION_ADDRESSES_SQL = f"""
WITH a AS (
  SELECT 'prospect' AS source, prospect_id AS source_id, trim(street) AS street, {zip_sql('zip')} AS zip FROM prospects
  UNION ALL SELECT 'service', account_id, trim(service_street), {zip_sql('service_zip')} FROM customer_accounts
  UNION ALL SELECT 'billing', account_id, trim(billing_street), {zip_sql('billing_zip')} FROM customer_accounts
)
SELECT source, source_id, street, zip, regexp_extract(street, '^(\\S+)', 1) AS first_token
FROM a WHERE street <> '' AND zip IS NOT NULL
"""

_LATEST_ADDRESSES_SQL = f"""
SELECT contact_id, street, {zip_sql('zip')} AS zip, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY fetched_at DESC) AS rn FROM contact_details
) WHERE rn = 1
"""

_LIST_ADDRESSES_SQL = f"""
SELECT 'prospect' AS list, prospect_id AS list_id, street, {zip_sql('zip')} AS zip FROM prospects
UNION ALL SELECT 'service', account_id, service_street, {zip_sql('service_zip')} FROM customer_accounts
UNION ALL SELECT 'billing', account_id, billing_street, {zip_sql('billing_zip')} FROM customer_accounts
"""


def matched_pairs_sql(left: str, right: str, left_cols: str, right_cols: str) -> str:
    return f"""
WITH l AS ({left}), r AS ({right}),
pairs AS (
  SELECT {left_cols}, {right_cols}, l.street AS a, r.street AS b, l.zip AS zip
  FROM l JOIN r ON l.zip = r.zip AND {first_token_sql('l.street')} = {first_token_sql('r.street')}
  WHERE l.zip IS NOT NULL
),
sc AS ({scored_pairs_sql("SELECT a, b FROM pairs")})
SELECT pairs.*, sc.score FROM pairs JOIN sc ON sc.a = pairs.a AND sc.b = pairs.b WHERE sc.score >= 75
"""


ADDRESS_MATCH_PAIRS_SQL = f"""
SELECT contact_id, list, list_id, a AS contact_street, b AS list_street, zip, score
FROM ({matched_pairs_sql(_LATEST_ADDRESSES_SQL, _LIST_ADDRESSES_SQL, 'l.contact_id', 'r.list, r.list_id')})
"""

APPROXIMATE_ADDRESS_MATCHES_SQL = f"SELECT contact_id, list, list_id, score FROM ({ADDRESS_MATCH_PAIRS_SQL})"

CONTACT_SUPPRESSION_SQL = f"""
SELECT contact_id, street, zip, fetched_at FROM ({_LATEST_ADDRESSES_SQL})
WHERE contact_id NOT IN (SELECT contact_id FROM ({ADDRESS_MATCH_PAIRS_SQL}))
"""

PROSPECT_CUSTOMER_OVERLAP_SQL = f"""
SELECT prospect_id, account_id, address, score FROM ({matched_pairs_sql(
    f"SELECT prospect_id, street, {zip_sql('zip')} AS zip FROM prospects",
    "SELECT list_id AS account_id, list AS address, street, zip FROM (" + _LIST_ADDRESSES_SQL + ") WHERE list <> 'prospect'",
    'l.prospect_id', 'r.account_id, r.address')})
"""


def customer_penetration_by_branch_sql() -> str:
    from leadforge.operators.geo import BRANCH_NEARBY_ZIPS_SQL

    active = f"SELECT company_id, hq_street AS street, {zip_sql('hq_zip')} AS zip FROM companies WHERE NOT is_defunct AND country = 'US'"
    service = f"SELECT DISTINCT service_street AS street, {zip_sql('service_zip')} AS zip FROM customer_accounts"
    return f"""
WITH a AS ({active}),
cust AS (SELECT DISTINCT company_id FROM ({matched_pairs_sql(active, service, 'l.company_id', 'r.street AS r_street')})),
n AS (SELECT nb.branch_id, a.company_id FROM a JOIN ({BRANCH_NEARBY_ZIPS_SQL}) nb ON nb.zip = a.zip)
SELECT branch_id, count(DISTINCT company_id) AS companies,
       count(DISTINCT company_id) FILTER (WHERE company_id IN (SELECT company_id FROM cust)) AS customers,
       CAST(count(DISTINCT company_id) FILTER (WHERE company_id IN (SELECT company_id FROM cust)) AS DOUBLE)
         / count(DISTINCT company_id) AS share
FROM n GROUP BY 1
"""
