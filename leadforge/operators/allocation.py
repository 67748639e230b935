"""Budget allocation: branch budgets, campaign targets and plan validation.

The plan and branch tables are small reference tables (one row per plan line and per branch),
so the target table they produce is bounded by their product and is broadcast into the large
joins downstream. Quotas are computed in exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions.sqltext import split_sql, zip_sql
from leadforge.functions.text import split_list
from leadforge.functions.zips import normalize_zip
from leadforge.params import DEFAULT, TARGET, Criteria


class DuplicateKeyError(ValueError):
    pass


def require_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise ``DuplicateKeyError`` when ``keys`` repeat in ``df`` (one small aggregate job)."""
    dup = df.groupBy(*keys).count().where("count > 1").limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what}: key {keys} repeats, e.g. {dup[0].asDict()}")


def total_headcount(branches: DataFrame) -> DataFrame:
    """One row: the headcount of all branches, NULL counted as 0 (regions without plan included)."""
    return branches.agg(F.coalesce(F.sum("headcount"), F.lit(0)).cast("long").alias("total"))


def branch_budgets(branches: DataFrame, budget: int = DEFAULT.budget) -> DataFrame:
    """Each branch's share of the budget, proportional to headcount and unrounded."""
    b = branches.select("branch_id", "region_id", "headcount")
    total = F.col("total")
    return b.crossJoin(F.broadcast(total_headcount(branches))).select(
        "branch_id",
        "region_id",
        "headcount",
        F.when(total > 0, F.col("headcount").cast("double") / total).alias("share"),
        F.when(total > 0, F.col("headcount").cast("double") * budget / total).alias("budget"),
    )


def region_pulls(plan: DataFrame) -> DataFrame:
    """Pull of each region, decided by its lowest plan_row: exactly 'MHA' is the territory pull."""
    return plan.groupBy("region_id").agg(
        F.when(F.min_by("pull_type", "plan_row") == "MHA", "territory").otherwise("intent").alias("pull")
    )


def campaign_targets(
    plan: DataFrame, branches: DataFrame, budget: int = DEFAULT.budget, validate: bool = True
) -> DataFrame:
    """One row per branch and plan row of its region with a positive quota.

    ``quota = floor(pct * headcount * budget / (100 * total))`` with ``pct`` a DECIMAL(7,4)
    percentage, evaluated on integers so no float truncation can lose a contact.
    """
    if validate:
        require_unique(branches, ["branch_id"], "branches")
        require_unique(plan, ["region_id", "plan_row"], "region_plan")
    rows = (
        plan.join(F.broadcast(region_pulls(plan)), "region_id")
        .join(branches.select("branch_id", "region_id", "zip", "headcount"), "region_id")
        .crossJoin(F.broadcast(total_headcount(branches)))
        .where("total > 0")
        .withColumn("pct_units", (F.col("pct") * 10000).cast("long"))
        .withColumn("hc", F.coalesce(F.col("headcount"), F.lit(0)))
        .withColumn(
            "quota",
            F.expr(f"(pct_units * hc * {int(budget)}) div (1000000 * total)").cast("long"),
        )
        .where("quota > 0")
    )
    return rows.select(
        *TARGET,
        "pull",
        normalize_zip("zip").alias("zip"),
        "industry",
        split_list("industry_codes").alias("industry_codes"),
        split_list("titles").alias("titles"),
        "per_site",
        "quota",
    )


def region_quota_summary(targets: DataFrame) -> DataFrame:
    """Targets, branches and requested contacts per region and industry."""
    return targets.groupBy("region_id", "industry").agg(
        F.first("pull").alias("pull"),
        F.count(F.lit(1)).alias("targets"),
        F.countDistinct("branch_id").alias("branches"),
        F.sum("quota").cast("long").alias("quota"),
    )


def plan_checks(plan: DataFrame, branches: DataFrame, centroids: DataFrame, companies: DataFrame) -> DataFrame:
    """Every problem of the plan and branch files, one row each (see the check names below)."""
    nul_l, nul_i = F.lit(None).cast("long"), F.lit(None).cast("int")

    def row(check: str, region, branch, plan_row, detail) -> list:
        return [
            F.lit(check).alias("check"),
            region.cast("long").alias("region_id"),
            branch.cast("long").alias("branch_id"),
            plan_row.cast("int").alias("plan_row"),
            detail.alias("detail"),
        ]

    b = branches.withColumn("nzip", normalize_zip("zip"))
    no_centroid = b.join(centroids.select(F.col("zip").alias("nzip")), "nzip", "left_anti").select(
        *row("zip_no_centroid", F.col("region_id"), F.col("branch_id"), nul_i, F.concat(F.lit("zip "), F.coalesce("zip", F.lit("NULL"))))
    )
    zero_hc = b.where(F.coalesce("headcount", F.lit(0)) == 0).select(
        *row("zero_headcount", F.col("region_id"), F.col("branch_id"), nul_i, F.lit("headcount is 0 or missing"))
    )
    plan_regions = plan.select("region_id").distinct()
    branch_regions = branches.select("region_id").distinct()
    no_plan = branch_regions.join(plan_regions, "region_id", "left_anti").select(
        *row("region_without_plan", F.col("region_id"), nul_l, nul_i, F.lit("branches but no plan rows"))
    )
    no_branch = plan_regions.join(branch_regions, "region_id", "left_anti").select(
        *row("plan_without_branches", F.col("region_id"), nul_l, nul_i, F.lit("plan rows but no branches"))
    )
    per_region = plan.groupBy("region_id").agg(
        F.sum("pct").alias("pct_sum"), F.countDistinct("pull_type").alias("pulls"), F.count("pull_type").alias("n_pull"), F.count(F.lit(1)).alias("n")
    )
    shares = per_region.where(F.col("pct_sum") != 100).select(
        *row("shares_not_100", F.col("region_id"), nul_l, nul_i, F.concat(F.lit("shares sum to "), F.col("pct_sum").cast("string")))
    )
    # A NULL pull_type next to a set one also makes the rows differ.
    mixed = per_region.where((F.col("pulls") > 1) | ((F.col("n_pull") < F.col("n")) & (F.col("n_pull") > 0))).select(
        *row("mixed_pull_type", F.col("region_id"), nul_l, nul_i, F.lit("plan rows differ in pull_type"))
    )
    known = companies.where(F.col("industry_code").isNotNull()).select(
        F.lower("industry_code").alias("code")
    ).distinct()
    codes = plan.select("region_id", "plan_row", F.explode(split_list("industry_codes")).alias("raw")).withColumn(
        "code", F.lower("raw")
    )
    unknown = (
        codes.join(known, "code", "left_anti")
        .groupBy("region_id", "plan_row")
        .agg(F.array_join(F.array_sort(F.collect_set("raw")), ",").alias("codes"))
        .select(*row("unknown_industry_code", F.col("region_id"), nul_l, F.col("plan_row"), F.concat(F.lit("unknown codes "), F.col("codes"))))
    )
    return no_centroid.unionByName(zero_hc).unionByName(no_plan).unionByName(no_branch).unionByName(shares).unionByName(
        mixed
    ).unionByName(unknown)


def targets_for(targets: DataFrame, pull: str | None) -> DataFrame:
    """The targets of one pull ('territory' or 'intent'), or all when ``pull`` is None."""
    return targets if pull is None else targets.where(F.col("pull") == pull)


def default_targets(tables, criteria: Criteria = DEFAULT) -> DataFrame:
    return campaign_targets(tables.region_plan, tables.branches, criteria.budget)


# Plain-SQL statements of the allocation queries (DuckDB dialect, input tables as views).
BRANCH_BUDGETS_SQL = """
WITH t AS (SELECT coalesce(sum(headcount), 0) AS total FROM branches)
SELECT branch_id, region_id, headcount,
       CASE WHEN total > 0 THEN CAST(headcount AS DOUBLE) / total END AS share,
       CASE WHEN total > 0 THEN CAST(headcount AS DOUBLE) * 2000 / total END AS budget
FROM branches, t
"""

CAMPAIGN_TARGETS_SQL = f"""
WITH t AS (SELECT coalesce(sum(headcount), 0) AS total FROM branches),
pulls AS (
  SELECT region_id, CASE WHEN arg_min(pull_type, plan_row) = 'MHA' THEN 'territory' ELSE 'intent' END AS pull
  FROM region_plan GROUP BY region_id
),
rows AS (
  SELECT p.region_id, b.branch_id, p.plan_row, pulls.pull, {zip_sql('b.zip')} AS zip, p.industry,
         {split_sql('p.industry_codes')} AS industry_codes, {split_sql('p.titles')} AS titles, p.per_site,
         (CAST(p.pct * 10000 AS BIGINT) * coalesce(b.headcount, 0) * 2000) // (1000000 * t.total) AS quota
  FROM region_plan p JOIN pulls USING (region_id) JOIN branches b ON b.region_id = p.region_id, t
  WHERE t.total > 0
)
SELECT * FROM rows WHERE quota > 0
"""

REGION_QUOTA_SUMMARY_SQL = f"""
WITH targets AS ({CAMPAIGN_TARGETS_SQL})
SELECT region_id, industry, any_value(pull) AS pull, count(*) AS targets,
       count(DISTINCT branch_id) AS branches, sum(quota)::BIGINT AS quota
FROM targets GROUP BY region_id, industry
"""

PLAN_CHECKS_SQL = f"""
WITH b AS (SELECT *, {zip_sql('zip')} AS nzip FROM branches),
pr AS (SELECT region_id, sum(pct) AS pct_sum, count(DISTINCT pull_type) AS pulls, count(pull_type) AS n_pull,
              count(*) AS n FROM region_plan GROUP BY 1),
known AS (SELECT DISTINCT lower(industry_code) AS code FROM companies WHERE industry_code IS NOT NULL),
codes AS (SELECT region_id, plan_row, unnest({split_sql('industry_codes')}) AS raw FROM region_plan)
SELECT 'zip_no_centroid' AS "check", region_id, branch_id, NULL::INTEGER AS plan_row, 'zip ' || coalesce(zip, 'NULL') AS detail
FROM b WHERE nzip IS NULL OR nzip NOT IN (SELECT zip FROM zip_centroids)
UNION ALL SELECT 'zero_headcount', region_id, branch_id, NULL, 'headcount is 0 or missing' FROM b WHERE coalesce(headcount, 0) = 0
UNION ALL SELECT 'region_without_plan', region_id, NULL, NULL, 'branches but no plan rows'
  FROM (SELECT DISTINCT region_id FROM branches) WHERE region_id NOT IN (SELECT region_id FROM region_plan)
UNION ALL SELECT 'plan_without_branches', region_id, NULL, NULL, 'plan rows but no branches'
  FROM (SELECT DISTINCT region_id FROM region_plan) WHERE region_id NOT IN (SELECT region_id FROM branches)
UNION ALL SELECT 'shares_not_100', region_id, NULL, NULL, 'shares sum to ' || CAST(pct_sum AS VARCHAR) FROM pr WHERE pct_sum <> 100
UNION ALL SELECT 'mixed_pull_type', region_id, NULL, NULL, 'plan rows differ in pull_type' FROM pr
  WHERE pulls > 1 OR (n_pull < n AND n_pull > 0)
UNION ALL SELECT 'unknown_industry_code', region_id, NULL, plan_row,
  'unknown codes ' || array_to_string(list_sort(list(DISTINCT raw)), ',')
  FROM codes WHERE lower(raw) NOT IN (SELECT code FROM known) GROUP BY region_id, plan_row
"""
