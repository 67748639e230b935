"""Search predicates re-aimed at tables: eligible contacts, qualified signals, radius candidates.

Filters are plain column predicates on the scans, so Catalyst pushes them into the Parquet
reader; repeated rows (exact copies sharing an id) are removed only after the filters, so the
de-duplicating shuffle moves just the surviving, pruned rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.functions.sqltext import zip_sql
from leadforge.functions.zips import normalize_zip
from leadforge.params import DEFAULT, TARGET, Criteria


def _eq_ci(c: str, value: str) -> Column:
    return F.lower(F.trim(F.col(c))) == value.strip().lower()


def contact_criteria(criteria: Criteria = DEFAULT) -> Column:
    """Department, country, management level and accuracy tests on a contact row; NULL fails."""
    levels = [lvl.strip().lower() for lvl in criteria.levels]
    cond = (
        _eq_ci("department", criteria.department)
        & _eq_ci("country", criteria.country)
        & F.lower(F.trim(F.col("management_level"))).isin(levels)
        & (F.col("accuracy") >= criteria.min_accuracy)
    )
    return F.coalesce(cond, F.lit(False))


def eligible_contacts(
    contacts: DataFrame, companies: DataFrame, criteria: Criteria = DEFAULT, revenue_floor: bool = True
) -> DataFrame:
    """Distinct contacts meeting the fixed search criteria, with the company's hq_zip and industry.

    With ``revenue_floor`` the company must report revenue of at least ``min_revenue``; without
    it the company need only exist. The company's own country and defunct flag are not tested.
    """
    c = (
        contacts.where(contact_criteria(criteria) & F.col("company_id").isNotNull())
        .select("contact_id", "company_id", "job_title", "has_email", "has_mobile", "person_zip")
        .dropDuplicates(["contact_id"])
    )
    comp = companies.select("company_id", "hq_zip", "industry_code", "revenue")
    if revenue_floor:
        comp = comp.where(F.col("revenue") >= criteria.min_revenue)
    return c.join(comp.drop("revenue"), "company_id").select(
        "contact_id", "company_id", "job_title", "has_email", "has_mobile", "person_zip", "hq_zip", "industry_code"
    )


def qualified_signals(
    signals: DataFrame, companies: DataFrame, criteria: Criteria = DEFAULT, topic_test: bool = True
) -> DataFrame:
    """Distinct signals that are on topic, strong, high-scoring, in the window and from a US company."""
    topics = [t.strip().lower() for t in criteria.topics]
    cond = (
        F.upper(F.trim("audience_strength")).isin([s.upper() for s in criteria.strengths])
        & (F.col("signal_score") >= criteria.min_signal_score)
        & F.col("signal_date").between(F.lit(criteria.signal_start), F.lit(criteria.signal_end))
    )
    if topic_test:
        cond = cond & F.lower(F.trim("topic")).isin(topics)
    s = signals.where(F.coalesce(cond, F.lit(False))).select(
        "signal_id", "company_id", "topic", "signal_score", "audience_strength", "signal_date"
    ).dropDuplicates(["signal_id"])
    us = companies.where(F.col("country") == criteria.country).select("company_id", "hq_zip", "industry_code")
    return s.join(us, "company_id").select(
        "signal_id", "company_id", "topic", "signal_score", "audience_strength", "signal_date", "hq_zip", "industry_code"
    )


def target_zip_codes(targets: DataFrame, nearby: DataFrame) -> DataFrame:
    """(target, zip, code): each ZIP within the target's branch radius crossed with its industry
    codes, lower-cased. Its size is branches x plan rows x nearby ZIPs x codes."""
    return (
        targets.select(*TARGET, F.explode(F.array_distinct(F.transform("industry_codes", F.lower))).alias("code"))
        .join(nearby.select("branch_id", "zip"), "branch_id")
    )


def radius_industry_matches(
    people: DataFrame, targets: DataFrame, nearby: DataFrame, carry: list[str] | None = None
) -> DataFrame:
    """Pair each target with the people whose industry code is one of the target's codes and whose
    person or headquarters ZIP lies within the target's radius.

    ``people`` needs contact_id, company_id, person_zip, hq_zip and industry_code. The two ZIPs
    are exploded into rows and equi-joined (an OR of two range conditions would force a nested
    loop), then folded back to one row per (target, contact) with ``in_range_by``. Columns
    named in ``carry`` (one value per contact) are passed through.
    """
    carry = carry or []
    tz = target_zip_codes(targets, nearby)
    sides = people.select(
        "contact_id",
        "company_id",
        *carry,
        F.lower(F.trim("industry_code")).alias("code"),
        F.explode(
            F.array(
                F.struct(F.lit("person").alias("side"), normalize_zip("person_zip").alias("zip")),
                F.struct(F.lit("hq").alias("side"), normalize_zip("hq_zip").alias("zip")),
            )
        ).alias("s"),
    ).select("contact_id", "company_id", *carry, "code", "s.side", "s.zip").where(F.col("zip").isNotNull() & F.col("code").isNotNull())
    # No broadcast hint: this table grows with branches x plan rows x nearby ZIPs. AQE
    # broadcasts it from its measured size when small and splits hot (zip, code) keys otherwise.
    hits = sides.join(tz, ["zip", "code"])
    by = hits.groupBy(*TARGET, "contact_id").agg(
        F.first("company_id").alias("company_id"),
        *[F.first(c).alias(c) for c in carry],
        F.max((F.col("side") == "person").cast("int")).alias("p"),
        F.max((F.col("side") == "hq").cast("int")).alias("h"),
    )
    return by.select(
        *TARGET,
        "contact_id",
        "company_id",
        *carry,
        F.when((F.col("p") == 1) & (F.col("h") == 1), "both").when(F.col("p") == 1, "person").otherwise("hq").alias(
            "in_range_by"
        ),
    )


def territory_candidates(
    targets: DataFrame, nearby: DataFrame, eligible: DataFrame
) -> DataFrame:
    """Every eligible contact in a target's industries and radius, before title and reach tests."""
    return radius_industry_matches(eligible, targets, nearby)


# Plain-SQL statements of the search filters (DuckDB dialect, input tables as views).
def eligible_contacts_sql(revenue_floor: bool = True) -> str:
    floor = "WHERE co.revenue >= 1000000" if revenue_floor else ""
    return f"""
WITH c AS (
  SELECT DISTINCT contact_id, company_id, job_title, has_email, has_mobile, person_zip FROM contacts
  WHERE lower(trim(department)) = 'operations' AND lower(trim(country)) = 'us'
    AND lower(trim(management_level)) IN ('manager', 'director', 'vp level exec') AND accuracy >= 85
)
SELECT c.contact_id, c.company_id, c.job_title, c.has_email, c.has_mobile, c.person_zip, co.hq_zip, co.industry_code
FROM c JOIN companies co USING (company_id) {floor}
"""


ELIGIBLE_CONTACTS_SQL = eligible_contacts_sql(True)

QUALIFIED_SIGNALS_SQL = """
WITH s AS (
  SELECT DISTINCT signal_id, company_id, topic, signal_score, audience_strength, signal_date FROM intent_signals
  WHERE lower(trim(topic)) IN ('integrated pest management', 'rodent exclusion services')
    AND upper(trim(audience_strength)) IN ('A', 'B') AND signal_score >= 80
    AND signal_date BETWEEN DATE '2022-08-21' AND DATE '2022-10-31'
)
SELECT s.*, co.hq_zip, co.industry_code FROM s JOIN companies co USING (company_id) WHERE co.country = 'US'
"""


def _target_zip_codes_sql(targets: str, nearby: str) -> str:
    return f"""
SELECT DISTINCT t.region_id, t.branch_id, t.plan_row, lower(t.code) AS code, n.zip
FROM (SELECT region_id, branch_id, plan_row, pull, unnest(industry_codes) AS code FROM {targets}) t
JOIN {nearby} n ON n.branch_id = t.branch_id"""


def territory_candidates_sql(targets_sql: str, nearby_sql: str, people_sql: str | None = None) -> str:
    """Plain-SQL statement of ``territory_candidates`` given the targets and radius statements
    (``people_sql`` replaces the eligible contacts, e.g. without the revenue floor)."""
    return f"""
WITH targets AS ({targets_sql}), near AS ({nearby_sql}), el AS ({people_sql or ELIGIBLE_CONTACTS_SQL}),
tz AS ({_target_zip_codes_sql('targets', 'near')}),
sides AS (
  SELECT contact_id, company_id, lower(trim(industry_code)) AS code, {zip_sql('person_zip')} AS zip, 'person' AS side FROM el
  UNION ALL
  SELECT contact_id, company_id, lower(trim(industry_code)) AS code, {zip_sql('hq_zip')} AS zip, 'hq' AS side FROM el
)
SELECT tz.region_id, tz.branch_id, tz.plan_row, s.contact_id, any_value(s.company_id) AS company_id,
       CASE WHEN bool_or(s.side = 'person') AND bool_or(s.side = 'hq') THEN 'both'
            WHEN bool_or(s.side = 'person') THEN 'person' ELSE 'hq' END AS in_range_by
FROM sides s JOIN tz ON tz.zip = s.zip AND tz.code = s.code
GROUP BY 1, 2, 3, 4
"""


def intent_companies_sql(targets_sql: str, nearby_sql: str, max_signals: int = 250) -> str:
    """Plain-SQL statement of ``intent_companies`` given the targets and radius statements."""
    return f"""
WITH targets AS ({targets_sql}), near AS ({nearby_sql}), q AS ({QUALIFIED_SIGNALS_SQL}),
tz AS ({_target_zip_codes_sql("(SELECT * FROM targets WHERE pull = 'intent')", 'near')}),
located AS (
  SELECT tz.region_id, tz.branch_id, tz.plan_row, q.signal_id, q.company_id, q.signal_score
  FROM q JOIN tz ON tz.zip = {zip_sql('q.hq_zip')} AND tz.code = lower(trim(q.industry_code))
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region_id, branch_id, plan_row ORDER BY signal_score DESC, signal_id) AS rn
  FROM located
)
SELECT region_id, branch_id, plan_row, company_id, count(*) AS signals, max(signal_score) AS best_score
FROM ranked WHERE rn <= {max_signals} GROUP BY 1, 2, 3, 4
"""
