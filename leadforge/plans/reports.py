"""Planning and data-quality reports over the directory, signal and enrichment tables.

Each report is one aggregation plan. Distinct counts are exact unless the report says it is an
estimate; "repeated rows count once" is honoured by counting distinct ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions.sqltext import zip_sql
from leadforge.functions.text import list_item, name_key
from leadforge.functions.zips import normalize_zip
from leadforge.operators.details import latest_details
from leadforge.operators.geo import branch_centroids, branch_nearby_zips
from leadforge.operators.search import eligible_contacts, qualified_signals
from leadforge.operators.titles import plan_titles, score_pairs, title_match_scores
from leadforge.params import DEFAULT, Criteria

ZIP_SOURCES = [
    ("branches", "zip"),
    ("companies", "hq_zip"),
    ("contacts", "person_zip"),
    ("contact_details", "zip"),
    ("customer_accounts", "service_zip"),
    ("customer_accounts", "billing_zip"),
    ("prospects", "zip"),
    ("request_list", "zip"),
]


def zip_normalization(tables) -> DataFrame:
    """Every distinct ZIP text of the source tables, its join form and whether it has a centroid."""
    raw = None
    for table, col in ZIP_SOURCES:
        part = getattr(tables, table).select(F.col(col).alias("raw")).where(F.col("raw").isNotNull())
        raw = part if raw is None else raw.unionByName(part)
    raw = raw.distinct()
    cents = tables.zip_centroids.select(F.col("zip").alias("z")).distinct().withColumn("has", F.lit(True))
    norm = raw.withColumn("zip", normalize_zip("raw"))
    return norm.join(F.broadcast(cents), norm["zip"] == cents["z"], "left").select(
        "raw", "zip", F.coalesce("has", F.lit(False)).alias("has_centroid")
    )


def job_title_counts(contacts: DataFrame, plan: DataFrame) -> DataFrame:
    """Directory job titles after light cleanup, with contact counts and their best plan score."""
    clean = name_key("job_title")
    c = contacts.select("contact_id", "job_title", F.when(clean != "", clean).alias("clean_title"))
    counts = c.select("clean_title", "contact_id").distinct().groupBy("clean_title").agg(
        F.count(F.lit(1)).alias("contacts")
    )
    best_raw = title_match_scores(contacts, plan).groupBy("job_title").agg(F.max("score").alias("s"))
    best = (
        c.select("job_title", "clean_title").distinct()
        .join(best_raw, "job_title", "left")
        .groupBy("clean_title")
        .agg(F.max("s").alias("best_score"))
    )
    return counts.join(best, "clean_title", "left").select(
        "clean_title",
        F.col("contacts").cast("long").alias("contacts"),
        F.coalesce("best_score", F.lit(0)).cast("int").alias("best_score"),
    )


def duplicate_contact_emails(contacts: DataFrame) -> DataFrame:
    """E-mail addresses (trimmed, lower-cased) carried by two or more contact ids."""
    key = F.lower(F.trim("email"))
    e = contacts.select(key.alias("email"), "contact_id").where(F.col("email").isNotNull() & (F.col("email") != ""))
    per = e.groupBy("email").agg(F.array_sort(F.collect_set("contact_id")).alias("ids"))
    return per.where(F.size("ids") >= 2).select("email", F.size("ids").cast("long").alias("contacts"), "ids")


def company_name_collisions(companies: DataFrame) -> DataFrame:
    """Names (trimmed, lower-cased) shared by several active US companies."""
    active = companies.where(~F.col("is_defunct") & (F.col("country") == "US"))
    per = active.groupBy(F.lower(F.trim("company_name")).alias("name")).agg(
        F.array_sort(F.collect_set("company_id")).alias("ids"),
        F.array_sort(F.collect_set("industry_code")).alias("industries"),
    )
    return per.where(F.size("ids") >= 2).select("name", F.size("ids").cast("long").alias("companies"), "ids", "industries")


def company_contact_counts(contacts: DataFrame, companies: DataFrame, criteria: Criteria = DEFAULT) -> DataFrame:
    """Per company: distinct directory contacts, the reachable ones and the campaign-eligible ones."""
    c = contacts.where(F.col("company_id").isNotNull()).select(
        "company_id",
        "contact_id",
        (F.coalesce(F.col("has_email"), F.lit(False)) | F.coalesce(F.col("has_mobile"), F.lit(False))).alias("reach"),
    ).distinct()
    per = c.groupBy("company_id").agg(
        F.countDistinct("contact_id").alias("contacts"),
        F.countDistinct(F.when(F.col("reach"), F.col("contact_id"))).alias("reachable"),
    )
    el = eligible_contacts(contacts, companies, criteria).groupBy("company_id").agg(F.count(F.lit(1)).alias("eligible"))
    names = companies.select("company_id", "company_name")
    return per.join(el, "company_id", "left").join(names, "company_id", "left").select(
        "company_id",
        "company_name",
        F.col("contacts").cast("long").alias("contacts"),
        F.col("reachable").cast("long").alias("reachable"),
        F.coalesce("eligible", F.lit(0)).cast("long").alias("eligible"),
    )


def reference_checks(contacts: DataFrame, companies: DataFrame, signals: DataFrame, details: DataFrame) -> DataFrame:
    """Counts of dangling or inconsistent ids across the directory, signal and enrichment tables."""
    comp_ids = companies.select("company_id").distinct()
    people = contacts.select("contact_id", "company_id").distinct()
    null_company = people.where(F.col("company_id").isNull()).select("contact_id").distinct()
    missing_company = (
        people.where(F.col("company_id").isNotNull()).join(comp_ids, "company_id", "left_anti").select("contact_id").distinct()
    )
    signal_missing = signals.select("signal_id", "company_id").join(comp_ids, "company_id", "left_anti").select(
        "signal_id"
    ).distinct()
    detail_missing = details.select("contact_id").distinct().join(contacts.select("contact_id"), "contact_id", "left_anti")
    latest = latest_details(details, ["company"]).select("contact_id", F.col("company.id").alias("detail_company"))
    mismatch = (
        people.where(F.col("company_id").isNotNull())
        .join(latest, "contact_id")
        .where(F.col("detail_company").isNull() | (F.col("detail_company") != F.col("company_id")))
        .select("contact_id")
        .distinct()
    )
    repeats = contacts.groupBy("contact_id").count().where("count > 1").select("contact_id")

    def n(check: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(F.lit(check).alias("check"), "failures")

    parts = [
        n("contact_company_null", null_company),
        n("contact_company_missing", missing_company),
        n("signal_company_missing", signal_missing),
        n("detail_contact_missing", detail_missing),
        n("detail_company_mismatch", mismatch),
        n("contact_repeats", repeats),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _distinct_signals(signals: DataFrame) -> DataFrame:
    return signals.dropDuplicates(["signal_id"])


def late_signal_arrivals(signals: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per signal week: signals, late arrivals (received on or after signal_date + 3 days)."""
    s = _distinct_signals(signals).select(
        F.date_trunc("week", "signal_date").cast("date").alias("week"),
        (F.col("received_at") >= F.date_add("signal_date", late_after_days).cast("timestamp")).alias("late"),
        F.datediff(F.to_date("received_at"), F.col("signal_date")).alias("delay"),
    )
    per = s.groupBy("week").agg(
        F.count(F.lit(1)).alias("signals"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.max("delay").alias("max_delay_days"),
    )
    return per.select(
        "week",
        F.col("signals").cast("long").alias("signals"),
        F.col("late").cast("long").alias("late"),
        (F.col("late") / F.col("signals")).cast("double").alias("late_share"),
        F.col("max_delay_days").cast("int").alias("max_delay_days"),
    )


def signal_topic_weekly(signals: DataFrame, criteria: Criteria = DEFAULT) -> DataFrame:
    """Weekly intent volume per topic (trimmed, lower-cased) across all companies."""
    strong = F.upper(F.trim("audience_strength")).isin(list(criteria.strengths))
    s = _distinct_signals(signals).select(
        F.date_trunc("week", "signal_date").cast("date").alias("week"),
        F.lower(F.trim("topic")).alias("topic"),
        "signal_id",
        "company_id",
        "signal_score",
        F.coalesce(strong, F.lit(False)).alias("strong"),
    )
    per = s.groupBy("week", "topic").agg(
        F.count(F.lit(1)).alias("signals"),
        F.countDistinct("company_id").alias("companies"),
        F.avg("signal_score").alias("avg_score"),
        F.count(F.when(F.col("strong"), 1)).alias("strong"),
    )
    return per.select(
        "week",
        "topic",
        F.col("signals").cast("long").alias("signals"),
        F.col("companies").cast("long").alias("companies"),
        F.col("avg_score").cast("double").alias("avg_score"),
        F.col("strong").cast("long").alias("strong"),
    )


def signal_score_quantiles(signals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic: exact number of scored signals and approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most 1/accuracy),
    so a huge topic never needs a full sort.
    """
    s = _distinct_signals(signals).where(F.col("signal_score").isNotNull()).select(
        F.lower(F.trim("topic")).alias("topic"), "signal_score"
    )
    per = s.groupBy("topic").agg(
        F.count(F.lit(1)).alias("signals"),
        F.percentile_approx("signal_score", [0.5, 0.9], accuracy).alias("q"),
    )
    return per.select(
        "topic",
        F.col("signals").cast("long").alias("signals"),
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )


def _nearby_active_companies(tables, criteria: Criteria) -> DataFrame:
    near = branch_nearby_zips(tables.branches, tables.zip_centroids, criteria.radius_miles)
    active = tables.companies.where(~F.col("is_defunct") & (F.col("country") == "US")).select(
        "company_id", "industry_code", normalize_zip("hq_zip").alias("zip")
    )
    return active.join(near.select("branch_id", "zip"), "zip")


def branch_industry_mix(tables, criteria: Criteria = DEFAULT) -> DataFrame:
    """Per branch and industry: nearby active US companies and the eligible contacts they hold."""
    comp = _nearby_active_companies(tables, criteria)
    el = eligible_contacts(tables.contacts, tables.companies, criteria).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n_eligible")
    )
    per = comp.join(el, "company_id", "left").groupBy("branch_id", "industry_code").agg(
        F.count(F.lit(1)).alias("companies"), F.sum(F.coalesce("n_eligible", F.lit(0))).alias("eligible")
    )
    return per.select(
        "branch_id",
        "industry_code",
        F.col("companies").cast("long").alias("companies"),
        F.col("eligible").cast("long").alias("eligible"),
    )


def branch_intent_heat(tables, criteria: Criteria = DEFAULT) -> DataFrame:
    """Per branch and topic: strong in-window signals of nearby US companies, on any topic."""
    near = branch_nearby_zips(tables.branches, tables.zip_centroids, criteria.radius_miles)
    s = qualified_signals(tables.intent_signals, tables.companies, criteria, topic_test=False).select(
        "signal_id", "company_id", "signal_score", F.lower(F.trim("topic")).alias("topic"), normalize_zip("hq_zip").alias("zip")
    )
    per = s.join(near.select("branch_id", "zip"), "zip").groupBy("branch_id", "topic").agg(
        F.countDistinct("signal_id").alias("signals"),
        F.countDistinct("company_id").alias("companies"),
        F.avg("signal_score").alias("avg_score"),
    )
    return per.select(
        "branch_id",
        "topic",
        F.col("signals").cast("long").alias("signals"),
        F.col("companies").cast("long").alias("companies"),
        F.col("avg_score").cast("double").alias("avg_score"),
    )


def territory_reach_estimate(tables, criteria: Criteria = DEFAULT, rsd: float = 0.01) -> DataFrame:
    """Per branch with a centroid: estimated distinct eligible contacts living or working nearby.

    A HyperLogLog++ sketch (``approx_count_distinct``, relative standard deviation ``rsd``) is
    merged map-side, so no (branch, contact) pair list is shuffled. Small counts are exact.
    """
    near = branch_nearby_zips(tables.branches, tables.zip_centroids, criteria.radius_miles)
    el = eligible_contacts(tables.contacts, tables.companies, criteria).select(
        "contact_id",
        F.explode(F.array_distinct(F.array(normalize_zip("person_zip"), normalize_zip("hq_zip")))).alias("zip"),
    ).where(F.col("zip").isNotNull())
    per = el.join(near.select("branch_id", "zip"), "zip").groupBy("branch_id").agg(
        F.approx_count_distinct("contact_id", rsd).alias("n")
    )
    branches = branch_centroids(tables.branches, tables.zip_centroids).select("branch_id").distinct()
    return branches.join(per, "branch_id", "left").select(
        "branch_id", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("reach_estimate")
    )


THRESHOLDS = [60, 65, 70, 75, 80, 85, 90, 95, 100]


def title_threshold_sensitivity(
    contacts: DataFrame, companies: DataFrame, plan: DataFrame, criteria: Criteria = DEFAULT
) -> DataFrame:
    """Per wanted title and threshold: how many eligible contacts the title would accept."""
    el = eligible_contacts(contacts, companies, criteria)
    per_title = el.where(F.col("job_title").isNotNull()).groupBy("job_title").agg(F.count(F.lit(1)).alias("n"))
    wanted = plan_titles(plan)
    scored = score_pairs(per_title.select("job_title").crossJoin(F.broadcast(wanted)), "job_title", "title", "score")
    th = F.explode(F.array(*[F.lit(t) for t in THRESHOLDS])).alias("threshold")
    grid = wanted.select("title", th)
    hits = scored.join(per_title, "job_title").select("title", "score", "n")
    counted = grid.join(hits, "title", "left").where(F.col("score").isNull() | (F.col("score") >= F.col("threshold")))
    per = counted.groupBy("title", "threshold").agg(F.sum(F.when(F.col("score").isNotNull(), F.col("n"))).alias("contacts"))
    return grid.join(per, ["title", "threshold"], "left").select(
        "title", F.col("threshold").cast("int").alias("threshold"), F.coalesce("contacts", F.lit(0)).cast("long").alias("contacts")
    )


def company_id_lookup(queries: DataFrame, companies: DataFrame) -> DataFrame:
    """Resolve each company-name query to one active US company id.

    Tier 'keyword': the lowest id among name matches whose industry_code contains the query's
    keyword (second comma item of ``industry``); else tier 'name': the lowest matching id; else
    tier 'none' with a NULL id.
    """
    q = queries.select("query_id", F.lower(F.trim("company_name")).alias("key"), list_item("industry", 1).alias("kw"))
    active = companies.where(~F.col("is_defunct") & (F.col("country") == "US")).select(
        "company_id", F.lower(F.trim("company_name")).alias("key"), "industry_code"
    )
    m = q.join(active, "key", "left")
    fits = F.col("kw").isNotNull() & F.coalesce(F.lower("industry_code").contains(F.lower("kw")), F.lit(False))
    per = m.groupBy("query_id").agg(
        F.min(F.when(fits, F.col("company_id"))).alias("kw_id"), F.min("company_id").alias("name_id")
    )
    return per.select(
        "query_id",
        F.coalesce("kw_id", "name_id").alias("company_id"),
        F.when(F.col("kw_id").isNotNull(), "keyword").when(F.col("name_id").isNotNull(), "name").otherwise("none").alias("tier"),
    )


# Plain-SQL statements of the reports (DuckDB dialect, input tables as views).
ZIP_NORMALIZATION_SQL = f"""
WITH raw AS (
  SELECT zip AS raw FROM branches UNION SELECT hq_zip FROM companies UNION SELECT person_zip FROM contacts
  UNION SELECT zip FROM contact_details UNION SELECT service_zip FROM customer_accounts
  UNION SELECT billing_zip FROM customer_accounts UNION SELECT zip FROM prospects UNION SELECT zip FROM request_list
), n AS (SELECT raw, {zip_sql('raw')} AS zip FROM raw WHERE raw IS NOT NULL)
SELECT raw, zip, zip IN (SELECT zip FROM zip_centroids) AND zip IS NOT NULL AS has_centroid FROM n
"""

DUPLICATE_CONTACT_EMAILS_SQL = """
WITH e AS (SELECT DISTINCT lower(trim(email)) AS email, contact_id FROM contacts
           WHERE email IS NOT NULL AND lower(trim(email)) <> '')
SELECT email, count(*) AS contacts, list_sort(list(contact_id)) AS ids FROM e GROUP BY email HAVING count(*) >= 2
"""

LATE_SIGNAL_ARRIVALS_SQL = """
WITH s AS (SELECT DISTINCT signal_id, signal_date, received_at FROM intent_signals)
SELECT date_trunc('week', signal_date)::DATE AS week, count(*) AS signals,
       count(*) FILTER (WHERE received_at >= CAST(signal_date + INTERVAL 3 DAY AS TIMESTAMP)) AS late,
       CAST(count(*) FILTER (WHERE received_at >= CAST(signal_date + INTERVAL 3 DAY AS TIMESTAMP)) AS DOUBLE) / count(*) AS late_share,
       CAST(max(date_diff('day', signal_date, CAST(received_at AS DATE))) AS INTEGER) AS max_delay_days
FROM s GROUP BY 1
"""

SIGNAL_TOPIC_WEEKLY_SQL = """
WITH s AS (SELECT DISTINCT signal_id, company_id, topic, signal_score, audience_strength, signal_date FROM intent_signals)
SELECT date_trunc('week', signal_date)::DATE AS week, lower(trim(topic)) AS topic, count(*) AS signals,
       count(DISTINCT company_id) AS companies, avg(signal_score)::DOUBLE AS avg_score,
       count(*) FILTER (WHERE upper(trim(audience_strength)) IN ('A', 'B')) AS strong
FROM s GROUP BY 1, 2
"""

COMPANY_ID_LOOKUP_SQL = """
WITH q AS (
  SELECT query_id, lower(trim(company_name)) AS key,
         nullif(trim(list_extract(string_split(industry, ','), 2)), '') AS kw
  FROM company_queries
), a AS (
  SELECT company_id, lower(trim(company_name)) AS key, industry_code FROM companies
  WHERE NOT is_defunct AND country = 'US'
), m AS (
  SELECT q.query_id,
         min(a.company_id) FILTER (WHERE q.kw IS NOT NULL AND contains(lower(a.industry_code), lower(q.kw))) AS kw_id,
         min(a.company_id) AS name_id
  FROM q LEFT JOIN a USING (key) GROUP BY q.query_id
)
SELECT query_id, coalesce(kw_id, name_id) AS company_id,
       CASE WHEN kw_id IS NOT NULL THEN 'keyword' WHEN name_id IS NOT NULL THEN 'name' ELSE 'none' END AS tier
FROM m
"""


def near_miss_titles(contacts: DataFrame, plan: DataFrame, low: int = 65, threshold: int = DEFAULT.title_threshold) -> DataFrame:
    """Directory job titles that score just below the acceptance threshold against a wanted
    title (``low <= score < threshold``), with how many contacts carry them: candidates for
    extending the wanted title lists."""
    scores = title_match_scores(contacts, plan).where((F.col("score") >= low) & (F.col("score") < threshold))
    counts = contacts.where(F.col("job_title").isNotNull()).groupBy("job_title").agg(
        F.countDistinct("contact_id").alias("contacts")
    )
    return scores.join(counts, "job_title").select(
        "title", "job_title", F.col("score").cast("int").alias("score"), F.col("contacts").cast("long").alias("contacts")
    )


def suppression_rate_by_branch(tables, criteria: Criteria = DEFAULT) -> DataFrame:
    """Per branch: enriched contacts whose latest address ZIP is within the radius, how many of
    them suppression removes, split by the list that caught them, and the removed share."""
    from leadforge.operators.suppression import address_match_pairs, contact_addresses

    near = branch_nearby_zips(tables.branches, tables.zip_centroids, criteria.radius_miles)
    addr = contact_addresses(tables.contact_details).select("contact_id", "zip").where(F.col("zip").isNotNull())
    pairs = address_match_pairs(
        tables.contact_details, tables.customer_accounts, tables.prospects, criteria.address_threshold
    ).groupBy("contact_id").agg(
        F.max((F.col("list") == "prospect").cast("int")).alias("p"),
        F.max((F.col("list") == "service").cast("int")).alias("s"),
        F.max((F.col("list") == "billing").cast("int")).alias("b"),
    )
    per = (
        addr.join(near.select("branch_id", "zip"), "zip")
        .join(pairs, "contact_id", "left")
        .groupBy("branch_id")
        .agg(
            F.count(F.lit(1)).alias("enriched"),
            F.count("p").alias("suppressed"),
            F.sum(F.coalesce("p", F.lit(0))).alias("by_prospect"),
            F.sum(F.coalesce("s", F.lit(0))).alias("by_service"),
            F.sum(F.coalesce("b", F.lit(0))).alias("by_billing"),
        )
    )
    return per.select(
        "branch_id",
        *[F.col(c).cast("long").alias(c) for c in ["enriched", "suppressed", "by_prospect", "by_service", "by_billing"]],
        (F.col("suppressed") / F.col("enriched")).cast("double").alias("share"),
    )

COMPANY_NAME_COLLISIONS_SQL = """
SELECT lower(trim(company_name)) AS name, count(DISTINCT company_id) AS companies,
       list_sort(list(DISTINCT company_id)) AS ids,
       list_sort(list(DISTINCT industry_code) FILTER (WHERE industry_code IS NOT NULL)) AS industries
FROM companies WHERE NOT is_defunct AND country = 'US' GROUP BY 1 HAVING count(DISTINCT company_id) >= 2
"""

REFERENCE_CHECKS_SQL = """
WITH latest AS (
  SELECT contact_id, company.id AS detail_company,
         row_number() OVER (PARTITION BY contact_id ORDER BY fetched_at DESC) AS rn FROM contact_details
)
SELECT 'contact_company_null' AS "check", count(DISTINCT contact_id) AS failures FROM contacts WHERE company_id IS NULL
UNION ALL SELECT 'contact_company_missing', count(DISTINCT contact_id) FROM contacts
  WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies)
UNION ALL SELECT 'signal_company_missing', count(DISTINCT signal_id) FROM intent_signals
  WHERE company_id NOT IN (SELECT company_id FROM companies)
UNION ALL SELECT 'detail_contact_missing', count(DISTINCT contact_id) FROM contact_details
  WHERE contact_id NOT IN (SELECT contact_id FROM contacts)
UNION ALL SELECT 'detail_company_mismatch', count(DISTINCT c.contact_id) FROM contacts c JOIN latest l
  ON l.contact_id = c.contact_id AND l.rn = 1
  WHERE c.company_id IS NOT NULL AND (l.detail_company IS NULL OR l.detail_company <> c.company_id)
UNION ALL SELECT 'contact_repeats', count(*) FROM (SELECT contact_id FROM contacts GROUP BY 1 HAVING count(*) > 1)
"""


def _nearby_active_companies_sql() -> str:
    from leadforge.operators.geo import BRANCH_NEARBY_ZIPS_SQL

    return f"""
SELECT n.branch_id, c.company_id, c.industry_code FROM companies c
JOIN ({BRANCH_NEARBY_ZIPS_SQL}) n ON n.zip = {zip_sql('c.hq_zip')}
WHERE NOT c.is_defunct AND c.country = 'US'
"""


def job_title_counts_sql() -> str:
    from leadforge.operators.titles import TITLE_MATCH_SCORES_SQL

    clean = "nullif(lower(trim(regexp_replace(job_title, '\\s+', ' ', 'g'))), '')"
    return f"""
WITH c AS (SELECT DISTINCT contact_id, job_title, {clean} AS clean_title FROM contacts),
s AS (SELECT job_title, max(score) AS s FROM ({TITLE_MATCH_SCORES_SQL}) GROUP BY 1),
n AS (SELECT clean_title, count(DISTINCT contact_id) AS contacts FROM c GROUP BY 1),
b AS (SELECT c.clean_title, max(s.s) AS best FROM (SELECT DISTINCT job_title, clean_title FROM c) c
      LEFT JOIN s USING (job_title) GROUP BY 1)
SELECT n.clean_title, n.contacts, CAST(coalesce(b.best, 0) AS INTEGER) AS best_score
FROM n LEFT JOIN b ON b.clean_title IS NOT DISTINCT FROM n.clean_title
"""


def company_contact_counts_sql() -> str:
    from leadforge.operators.search import ELIGIBLE_CONTACTS_SQL

    return f"""
WITH c AS (SELECT DISTINCT company_id, contact_id, coalesce(has_email, false) OR coalesce(has_mobile, false) AS reach
           FROM contacts WHERE company_id IS NOT NULL),
per AS (SELECT company_id, count(DISTINCT contact_id) AS contacts, count(DISTINCT contact_id) FILTER (WHERE reach) AS reachable
        FROM c GROUP BY 1),
el AS (SELECT company_id, count(*) AS eligible FROM ({ELIGIBLE_CONTACTS_SQL}) GROUP BY 1)
SELECT per.company_id, co.company_name, per.contacts, per.reachable, coalesce(el.eligible, 0) AS eligible
FROM per LEFT JOIN el USING (company_id) LEFT JOIN companies co USING (company_id)
"""


def branch_industry_mix_sql() -> str:
    from leadforge.operators.search import ELIGIBLE_CONTACTS_SQL

    return f"""
WITH comp AS ({_nearby_active_companies_sql()}),
el AS (SELECT company_id, count(*) AS n FROM ({ELIGIBLE_CONTACTS_SQL}) GROUP BY 1)
SELECT branch_id, industry_code, count(*) AS companies, sum(coalesce(el.n, 0))::BIGINT AS eligible
FROM comp LEFT JOIN el USING (company_id) GROUP BY 1, 2
"""


def branch_intent_heat_sql() -> str:
    from leadforge.operators.geo import BRANCH_NEARBY_ZIPS_SQL

    return f"""
WITH s AS (
  SELECT DISTINCT s.signal_id, s.company_id, s.signal_score, lower(trim(s.topic)) AS topic, co.hq_zip
  FROM intent_signals s JOIN companies co USING (company_id)
  WHERE upper(trim(s.audience_strength)) IN ('A', 'B') AND s.signal_score >= 80
    AND s.signal_date BETWEEN DATE '2022-08-21' AND DATE '2022-10-31' AND co.country = 'US'
)
SELECT n.branch_id, s.topic, count(DISTINCT s.signal_id) AS signals, count(DISTINCT s.company_id) AS companies,
       avg(s.signal_score)::DOUBLE AS avg_score
FROM s JOIN ({BRANCH_NEARBY_ZIPS_SQL}) n ON n.zip = {zip_sql('s.hq_zip')} GROUP BY 1, 2
"""


def title_threshold_sensitivity_sql() -> str:
    from leadforge.functions.sqltext import scored_pairs_sql, split_sql
    from leadforge.operators.search import ELIGIBLE_CONTACTS_SQL

    return f"""
WITH el AS ({ELIGIBLE_CONTACTS_SQL}),
jt AS (SELECT job_title, count(*) AS n FROM el WHERE job_title IS NOT NULL GROUP BY 1),
wt AS (SELECT DISTINCT unnest({split_sql('titles')}) AS title FROM region_plan),
sc AS ({scored_pairs_sql("SELECT job_title AS a, title AS b FROM jt, wt")}),
th AS (SELECT unnest([{", ".join(str(t) for t in THRESHOLDS)}]) AS threshold)
SELECT wt.title, th.threshold, coalesce(sum(jt.n) FILTER (WHERE sc.score >= th.threshold), 0)::BIGINT AS contacts
FROM wt CROSS JOIN th LEFT JOIN sc ON sc.b = wt.title LEFT JOIN jt ON jt.job_title = sc.a
GROUP BY 1, 2
"""


def near_miss_titles_sql(low: int = 65, threshold: int = DEFAULT.title_threshold) -> str:
    from leadforge.operators.titles import TITLE_MATCH_SCORES_SQL

    return f"""
WITH s AS (SELECT * FROM ({TITLE_MATCH_SCORES_SQL}) WHERE score >= {low} AND score < {threshold}),
n AS (SELECT job_title, count(DISTINCT contact_id) AS contacts FROM contacts WHERE job_title IS NOT NULL GROUP BY 1)
SELECT s.title, s.job_title, s.score, n.contacts FROM s JOIN n USING (job_title)
"""


def suppression_rate_by_branch_sql() -> str:
    from leadforge.operators.geo import BRANCH_NEARBY_ZIPS_SQL
    from leadforge.operators.suppression import ADDRESS_MATCH_PAIRS_SQL, _LATEST_ADDRESSES_SQL

    return f"""
WITH a AS (SELECT contact_id, zip FROM ({_LATEST_ADDRESSES_SQL}) WHERE zip IS NOT NULL),
m AS (SELECT contact_id, max((list = 'prospect')::INT) AS p, max((list = 'service')::INT) AS s,
             max((list = 'billing')::INT) AS b FROM ({ADDRESS_MATCH_PAIRS_SQL}) GROUP BY 1),
j AS (SELECT n.branch_id, a.contact_id, m.p, m.s, m.b FROM a JOIN ({BRANCH_NEARBY_ZIPS_SQL}) n USING (zip)
      LEFT JOIN m USING (contact_id))
SELECT branch_id, count(*) AS enriched, count(p) AS suppressed, sum(coalesce(p, 0))::BIGINT AS by_prospect,
       sum(coalesce(s, 0))::BIGINT AS by_service, sum(coalesce(b, 0))::BIGINT AS by_billing,
       CAST(count(p) AS DOUBLE) / count(*) AS share
FROM j GROUP BY 1
"""
