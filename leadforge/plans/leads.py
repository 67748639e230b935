"""Lead pipelines: territory pull, intent pull and the monthly campaign that combines them.

Every pipeline handles all targets in one lazy plan. The per-target loop of a hand-written
script becomes joins keyed by (region_id, branch_id, plan_row); the page-by-page refill becomes
"enrich and suppress first, then rank", which yields the refilled result in one pass.

Data flow of one pull::

    contacts --filter--> eligible --radius/industry join--> candidates (target, contact)
        --reachable, title score >= threshold--> --inner join kept enriched addresses-->
        --best per_site per company--> --first quota per target--> leads
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.operators.allocation import campaign_targets, targets_for
from leadforge.operators.geo import branch_nearby_zips
from leadforge.operators.search import eligible_contacts, qualified_signals, radius_industry_matches, target_zip_codes
from leadforge.operators.selection import cap_to_quota, pick_per_company, top_n_per_group
from leadforge.operators.suppression import contact_addresses, contact_suppression, suppression_addresses
from leadforge.operators.titles import with_best_title_score
from leadforge.functions.zips import normalize_zip
from leadforge.params import DEFAULT, TARGET, Criteria
from leadforge.session import materialize

#: What the title and reachability tests need to know of a candidate.
TESTED = ["job_title", "has_email", "has_mobile"]
LEAD_COLUMNS = [*TARGET, "company_id", "contact_id", "title_score", "pick_rank", "street", "zip"]


class CampaignInputs:
    """The shared intermediate tables of one campaign run.

    Each is read by many branches of the downstream plans, so it is written once to the
    checkpoint folder instead of being re-planned per use.
    """

    def __init__(self, targets: DataFrame, nearby: DataFrame, criteria: Criteria):
        self.targets = targets
        self.nearby = nearby
        self.criteria = criteria

    @classmethod
    def build(cls, tables, criteria: Criteria = DEFAULT) -> "CampaignInputs":
        return cls(
            targets=materialize(campaign_targets(tables.region_plan, tables.branches, criteria.budget)),
            nearby=materialize(branch_nearby_zips(tables.branches, tables.zip_centroids, criteria.radius_miles)),
            criteria=criteria,
        )


def unsuppressed(tables, criteria: Criteria, candidates: DataFrame) -> DataFrame:
    """The latest enriched address of each candidate that has one and that no suppression list names.

    Only the candidates' enrichment records are compared with the lists that ``criteria.suppress`` names.
    """
    records = tables.contact_details.select("contact_id", "street", "zip", "fetched_at")
    records = materialize(records.join(candidates.select("contact_id").distinct(), "contact_id", "left_semi"))
    if not criteria.suppress:
        return contact_addresses(records)
    lists = suppression_addresses(tables.customer_accounts, tables.prospects).where(F.col("source").isin(*criteria.suppress))
    return contact_suppression(records, None, None, criteria.address_threshold, lists)


def _reachable(df: DataFrame) -> DataFrame:
    return df.where(F.coalesce(F.col("has_email"), F.lit(False)) | F.coalesce(F.col("has_mobile"), F.lit(False)))


def _titled(cands: DataFrame, targets: DataFrame, criteria: Criteria) -> DataFrame:
    """Attach the target's titles, per_site and quota and keep title_score >= threshold.

    The candidates are written once before scoring: the score is computed on their distinct
    (job title, title list) keys and joined back, so they are read twice.
    """
    t = F.broadcast(targets.select(*TARGET, "pull", "titles", "per_site", "quota"))
    with_t = materialize(cands.join(t, TARGET))
    return with_best_title_score(with_t, "job_title", "titles", "title_score").where(
        F.col("title_score") >= criteria.title_threshold
    )


def with_kept_address(tables, inputs: CampaignInputs, titled: DataFrame) -> DataFrame:
    """Candidates with an enrichment record whose latest address survives suppression, with its street and zip."""
    titled = materialize(titled)
    return titled.join(unsuppressed(tables, inputs.criteria, titled).select("contact_id", "street", "zip"), "contact_id")


def select_leads(qualified: DataFrame) -> DataFrame:
    """Best ``per_site`` per company, then the first ``quota`` per target."""
    return cap_to_quota(pick_per_company(qualified))


# -- territory pull ---------------------------------------------------------------------------


def _territory_candidates(tables, inputs: CampaignInputs, also: tuple[str, ...] = ()) -> DataFrame:
    """Reachable contacts near the territory targets' branches and in their industries."""
    eligible = _reachable(eligible_contacts(tables.contacts, tables.companies, inputs.criteria))
    targets = targets_for(inputs.targets, "territory")
    return radius_industry_matches(eligible, targets, inputs.nearby, carry=[*TESTED, *also])


def territory_leads(tables, inputs: CampaignInputs) -> DataFrame:
    """Reachable, well-titled, enriched, unsuppressed contacts near each territory target's branch."""
    titled = _titled(_territory_candidates(tables, inputs), inputs.targets, inputs.criteria)
    return select_leads(with_kept_address(tables, inputs, titled)).select(*LEAD_COLUMNS)


# -- intent pull ------------------------------------------------------------------------------


def intent_companies(tables, inputs: CampaignInputs) -> DataFrame:
    """Per intent target, the companies behind its ``max_signals`` strongest qualified signals
    located (by headquarters) within the radius and in the target's industries."""
    c = inputs.criteria
    targets = targets_for(inputs.targets, "intent")
    sig = qualified_signals(tables.intent_signals, tables.companies, c).select(
        "signal_id",
        "company_id",
        "signal_score",
        normalize_zip("hq_zip").alias("zip"),
        F.lower(F.trim("industry_code")).alias("code"),
    )
    located = sig.join(target_zip_codes(targets, inputs.nearby), ["zip", "code"])
    top = top_n_per_group(
        located,
        TARGET,
        [F.col("signal_score").desc(), F.col("signal_id").asc()],
        c.max_signals,
        "signal_rank",
        "signal_id",
    )
    return top.groupBy(*TARGET, "company_id").agg(
        F.count(F.lit(1)).alias("signals"), F.max("signal_score").alias("best_score")
    )


def intent_company_contacts(tables, inputs: CampaignInputs, also: tuple[str, ...] = ()) -> DataFrame:
    """Per intent target, contacts at its intent companies meeting the search criteria (no
    revenue floor) whose person or headquarters ZIP is within the radius."""
    c = inputs.criteria
    targets = targets_for(inputs.targets, "intent")
    ic = intent_companies(tables, inputs)
    people = eligible_contacts(tables.contacts, tables.companies, c, revenue_floor=False).join(
        ic.select("company_id").distinct(), "company_id", "left_semi"
    )
    cands = radius_industry_matches(people, targets, inputs.nearby, carry=[*TESTED, *also])
    return cands.join(ic.select(*TARGET, "company_id"), [*TARGET, "company_id"], "left_semi")


def intent_leads(tables, inputs: CampaignInputs) -> DataFrame:
    """Contacts at nearby companies with strong recent buying intent, best per company, to quota."""
    titled = _titled(_reachable(intent_company_contacts(tables, inputs)), inputs.targets, inputs.criteria)
    return select_leads(with_kept_address(tables, inputs, titled)).select(*LEAD_COLUMNS)


# -- campaign ---------------------------------------------------------------------------------


def titled_candidates(tables, inputs: CampaignInputs, also: tuple[str, ...] = ()) -> DataFrame:
    """Reachable, well-titled candidates of all targets, enriched or not, each found by its target's own pull.

    ``also`` names further columns of eligible contacts to keep.
    """
    both = _territory_candidates(tables, inputs, also).unionByName(_reachable(intent_company_contacts(tables, inputs, also)))
    return _titled(both, inputs.targets, inputs.criteria)


def monthly_lead_campaign(tables, inputs: CampaignInputs) -> DataFrame:
    """The leads of the territory and intent pulls, scored, suppressed and ranked together."""
    return campaign_columns(select_leads(with_kept_address(tables, inputs, titled_candidates(tables, inputs))))


def campaign_columns(leads: DataFrame) -> DataFrame:
    return leads.select(*TARGET, "pull", *LEAD_COLUMNS[len(TARGET) :])


def fill_report(targets: DataFrame, leads: DataFrame) -> DataFrame:
    """Requested (quota) against delivered leads for every target."""
    delivered = leads.groupBy(*TARGET).agg(F.count(F.lit(1)).alias("delivered"))
    return (
        targets.select(*TARGET, "pull", F.col("quota").alias("requested"))
        .join(delivered, TARGET, "left")
        .select(
            *TARGET,
            "pull",
            F.col("requested").cast("long").alias("requested"),
            F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
        )
        .withColumn("shortfall", F.col("requested") - F.col("delivered"))
    )


def cross_target_leads(leads: DataFrame) -> DataFrame:
    """People delivered to two or more targets of the same campaign."""
    per = leads.groupBy("contact_id").agg(
        F.countDistinct("branch_id", "plan_row").alias("targets"),
        F.array_sort(F.collect_set("branch_id")).alias("branches"),
    )
    return per.where("targets >= 2").select("contact_id", F.col("targets").cast("long").alias("targets"), "branches")


def territory_supply(tables, inputs: CampaignInputs) -> DataFrame:
    """Per target: qualified candidates, their companies and the fillable capacity vs the quota."""
    q = with_kept_address(tables, inputs, titled_candidates(tables, inputs))
    per_company = q.groupBy(*TARGET, "company_id").agg(
        F.countDistinct("contact_id").alias("n"), F.first("per_site").alias("per_site")
    )
    per_target = per_company.groupBy(*TARGET).agg(
        F.sum("n").alias("candidates"),
        F.count(F.lit(1)).alias("companies"),
        F.sum(F.least(F.col("n"), F.col("per_site").cast("long"))).alias("capacity"),
    )
    out = inputs.targets.select(*TARGET, "pull", "quota").join(per_target, TARGET, "left")
    return out.select(
        *TARGET,
        "pull",
        F.col("quota").cast("long").alias("quota"),
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.coalesce("companies", F.lit(0)).cast("long").alias("companies"),
        F.coalesce("capacity", F.lit(0)).cast("long").alias("capacity"),
    ).withColumn("feasible", F.col("capacity") >= F.col("quota"))


def best_contacts_per_company(tables, inputs: CampaignInputs) -> DataFrame:
    """Per target and company, the best ``per_site`` reachable, well-titled radius candidates
    (no enrichment, suppression or quota cut)."""
    c = inputs.criteria
    eligible = _reachable(eligible_contacts(tables.contacts, tables.companies, c))
    cands = radius_industry_matches(eligible, inputs.targets, inputs.nearby, carry=TESTED)
    ranked = pick_per_company(_titled(cands, inputs.targets, c))
    return ranked.select(*TARGET, "company_id", "contact_id", "title_score", "company_rank")


def lead_details(leads: DataFrame, details: DataFrame) -> DataFrame:
    """Leads extended with the requested fields of each contact's latest enrichment record;
    nested values become JSON text so the result is one flat table."""
    from leadforge.operators.details import latest_details

    fields = [
        "first_name", "last_name", "email", "phone", "mobile_phone", "job_title", "city", "state",
        "contact_accuracy_score", "company", "external_urls",
    ]
    wanted = details.join(leads.select("contact_id").distinct(), "contact_id", "left_semi")
    d = latest_details(wanted, fields).select(
        "contact_id",
        *fields[:-2],
        F.col("company.name").alias("company_name"),
        # Nested values travel as JSON text, exactly as the CSV delivery writes them.
        F.when(F.col("external_urls").isNotNull(), F.to_json("external_urls")).alias("external_urls"),
    )
    cols = [*TARGET, "pull", "company_id", "contact_id", "title_score", "pick_rank", "street", "zip"]
    return leads.select(*cols).join(d, "contact_id", "left").select(*cols, *fields[:-2], "company_name", "external_urls")


def _scored_candidates_sql(candidates: str, suppressed: bool = True) -> str:
    """SQL of the candidate tests shared by the pulls, over a candidate query with target keys,
    contact_id, company_id, job_title, has_email and has_mobile: reachable, title_score at least
    75 and, with ``suppressed``, a surviving enrichment record (street and zip from it).
    Returns target keys, company_id, contact_id, title_score, street, zip, per_site, quota."""
    from leadforge.functions.sqltext import scored_pairs_sql
    from leadforge.operators.allocation import CAMPAIGN_TARGETS_SQL
    from leadforge.operators.suppression import CONTACT_SUPPRESSION_SQL

    key = "region_id, branch_id, plan_row"
    kept_join = "JOIN kept k USING (contact_id)" if suppressed else ""
    kept_cols = "k.street, k.zip" if suppressed else "NULL AS street, NULL AS zip"
    return f"""
WITH targets AS ({CAMPAIGN_TARGETS_SQL}), kept AS ({CONTACT_SUPPRESSION_SQL}),
c AS (SELECT * FROM ({candidates}) WHERE coalesce(has_email, false) OR coalesce(has_mobile, false)),
tt AS (SELECT {key}, unnest(titles) AS title FROM targets),
pairs AS (SELECT DISTINCT c.job_title AS a, tt.title AS b FROM c JOIN tt USING ({key}) WHERE c.job_title IS NOT NULL),
sc AS ({scored_pairs_sql("SELECT a, b FROM pairs")}),
best AS (
  SELECT c.region_id, c.branch_id, c.plan_row, c.contact_id, max(sc.score) AS title_score
  FROM c JOIN tt USING ({key}) JOIN sc ON sc.a = c.job_title AND sc.b = tt.title GROUP BY 1, 2, 3, 4
)
SELECT c.region_id, c.branch_id, c.plan_row, c.company_id, c.contact_id, best.title_score, {kept_cols},
       t.per_site, t.quota
FROM c JOIN best USING ({key}, contact_id) {kept_join} JOIN targets t USING ({key})
WHERE best.title_score >= 75
"""


def _selected_leads_sql(candidates: str) -> str:
    """SQL of the shared lead selection: best per_site per company, first quota per target."""
    key = "region_id, branch_id, plan_row"
    return f"""
WITH q AS ({_scored_candidates_sql(candidates)}),
r1 AS (SELECT *, row_number() OVER (PARTITION BY {key}, company_id ORDER BY title_score DESC, contact_id) AS company_rank FROM q),
r2 AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY company_rank, title_score DESC, contact_id) AS pick_rank
  FROM r1 WHERE company_rank <= per_site
)
SELECT region_id, branch_id, plan_row, company_id, contact_id, title_score, pick_rank, street, zip
FROM r2 WHERE pick_rank <= quota
"""


def _territory_candidates_rows_sql(pull: str | None) -> str:
    from leadforge.operators.allocation import CAMPAIGN_TARGETS_SQL
    from leadforge.operators.geo import BRANCH_NEARBY_ZIPS_SQL
    from leadforge.operators.search import ELIGIBLE_CONTACTS_SQL, territory_candidates_sql

    where = f"WHERE t.pull = '{pull}'" if pull else ""
    return f"""
WITH tc AS ({territory_candidates_sql(CAMPAIGN_TARGETS_SQL, BRANCH_NEARBY_ZIPS_SQL)}),
t AS ({CAMPAIGN_TARGETS_SQL}), el AS ({ELIGIBLE_CONTACTS_SQL})
SELECT tc.region_id, tc.branch_id, tc.plan_row, tc.contact_id, tc.company_id, el.job_title, el.has_email, el.has_mobile
FROM tc JOIN t USING (region_id, branch_id, plan_row) JOIN el USING (contact_id) {where}
"""


def _intent_candidates_rows_sql() -> str:
    from leadforge.operators.allocation import CAMPAIGN_TARGETS_SQL
    from leadforge.operators.geo import BRANCH_NEARBY_ZIPS_SQL
    from leadforge.operators.search import eligible_contacts_sql, intent_companies_sql, territory_candidates_sql

    people = eligible_contacts_sql(revenue_floor=False)
    return f"""
WITH tc AS ({territory_candidates_sql(CAMPAIGN_TARGETS_SQL, BRANCH_NEARBY_ZIPS_SQL, people)}),
t AS ({CAMPAIGN_TARGETS_SQL}), el AS ({people}),
ic AS ({intent_companies_sql(CAMPAIGN_TARGETS_SQL, BRANCH_NEARBY_ZIPS_SQL)})
SELECT tc.region_id, tc.branch_id, tc.plan_row, tc.contact_id, tc.company_id, el.job_title, el.has_email, el.has_mobile
FROM tc JOIN t USING (region_id, branch_id, plan_row) JOIN el USING (contact_id)
JOIN ic ON ic.region_id = tc.region_id AND ic.branch_id = tc.branch_id AND ic.plan_row = tc.plan_row
       AND ic.company_id = tc.company_id
WHERE t.pull = 'intent'
"""


def territory_leads_sql() -> str:
    """Plain-SQL statement of ``territory_leads`` (DuckDB dialect, input tables as views)."""
    return _selected_leads_sql(_territory_candidates_rows_sql("territory"))


def intent_leads_sql() -> str:
    """Plain-SQL statement of ``intent_leads`` (DuckDB dialect, input tables as views)."""
    return _selected_leads_sql(_intent_candidates_rows_sql())


def intent_company_contacts_sql() -> str:
    return f"SELECT region_id, branch_id, plan_row, company_id, contact_id FROM ({_intent_candidates_rows_sql()})"


def best_contacts_per_company_sql() -> str:
    key = "region_id, branch_id, plan_row"
    return f"""
WITH q AS ({_scored_candidates_sql(_territory_candidates_rows_sql(None), suppressed=False)}),
r AS (SELECT *, row_number() OVER (PARTITION BY {key}, company_id ORDER BY title_score DESC, contact_id) AS company_rank FROM q)
SELECT region_id, branch_id, plan_row, company_id, contact_id, title_score, company_rank FROM r WHERE company_rank <= per_site
"""


def territory_supply_sql() -> str:
    from leadforge.operators.allocation import CAMPAIGN_TARGETS_SQL

    return f"""
WITH q AS (
  SELECT * FROM ({_scored_candidates_sql(_territory_candidates_rows_sql("territory"))})
  UNION ALL
  SELECT * FROM ({_scored_candidates_sql(_intent_candidates_rows_sql())})
),
pc AS (SELECT region_id, branch_id, plan_row, company_id, count(DISTINCT contact_id) AS n, any_value(per_site) AS per_site
       FROM q GROUP BY 1, 2, 3, 4),
pt AS (SELECT region_id, branch_id, plan_row, sum(n) AS candidates, count(*) AS companies,
              sum(least(n, per_site)) AS capacity FROM pc GROUP BY 1, 2, 3),
t AS ({CAMPAIGN_TARGETS_SQL})
SELECT t.region_id, t.branch_id, t.plan_row, t.pull, t.quota, coalesce(candidates, 0)::BIGINT AS candidates,
       coalesce(companies, 0)::BIGINT AS companies, coalesce(capacity, 0)::BIGINT AS capacity,
       coalesce(capacity, 0) >= t.quota AS feasible
FROM t LEFT JOIN pt USING (region_id, branch_id, plan_row)
"""


def monthly_lead_campaign_sql() -> str:
    cols = "region_id, branch_id, plan_row, pull, company_id, contact_id, title_score, pick_rank, street, zip"
    return f"""
SELECT {cols} FROM (SELECT *, 'territory' AS pull FROM ({territory_leads_sql()}))
UNION ALL
SELECT {cols} FROM (SELECT *, 'intent' AS pull FROM ({intent_leads_sql()}))
"""


def fill_report_sql() -> str:
    from leadforge.operators.allocation import CAMPAIGN_TARGETS_SQL

    return f"""
WITH t AS ({CAMPAIGN_TARGETS_SQL}), l AS ({monthly_lead_campaign_sql()}),
d AS (SELECT region_id, branch_id, plan_row, count(*) AS delivered FROM l GROUP BY 1, 2, 3)
SELECT t.region_id, t.branch_id, t.plan_row, t.pull, t.quota AS requested, coalesce(d.delivered, 0) AS delivered,
       t.quota - coalesce(d.delivered, 0) AS shortfall
FROM t LEFT JOIN d USING (region_id, branch_id, plan_row)
"""


def cross_target_leads_sql() -> str:
    return f"""
SELECT contact_id, count(DISTINCT (branch_id, plan_row)) AS targets, list_sort(list(DISTINCT branch_id)) AS branches
FROM ({monthly_lead_campaign_sql()}) GROUP BY contact_id HAVING count(DISTINCT (branch_id, plan_row)) >= 2
"""


def lead_file_export_sql() -> str:
    return f"""
WITH l AS ({monthly_lead_campaign_sql()}),
d AS (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY fetched_at DESC) AS rn FROM contact_details)
SELECT l.region_id, l.branch_id, l.plan_row, l.pull, l.company_id, l.contact_id, l.title_score, l.pick_rank, l.street,
       l.zip, d.first_name, d.last_name, d.email, d.phone, d.mobile_phone, d.job_title, d.city, d.state,
       d.contact_accuracy_score, d.company.name AS company_name, CAST(to_json(d.external_urls) AS VARCHAR) AS external_urls
FROM l LEFT JOIN d ON d.contact_id = l.contact_id AND d.rn = 1
"""
