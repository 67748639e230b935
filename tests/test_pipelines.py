"""Lead pipelines against independent brute-force versions, plus their laws."""

import pytest
from pyspark.sql import functions as F

import brute
from leadforge import jobs
from leadforge.operators.allocation import DuplicateKeyError, campaign_targets

LEAD_COLS = ["region_id", "branch_id", "plan_row", "company_id", "contact_id", "title_score", "pick_rank", "street", "zip"]


def _set(pdf, cols):
    return set(map(tuple, pdf[cols].itertuples(index=False))) if len(pdf) else set()


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", ["territory_leads", "intent_leads"])
def test_pull_matches_brute_force(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    got = _set(getattr(jobs, name)(spark, path).toPandas(), LEAD_COLS)
    want = _set(getattr(brute, name)(path), LEAD_COLS)
    assert got == want


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_request_pipeline_matches_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    pairs = set(map(tuple, jobs.request_matches(spark, path).select("request_id", "contact_id").toPandas().itertuples(index=False)))
    assert pairs == brute.request_matches(path)
    cols = ["request_id", "contact_id", "company_id", "title_score", "street", "zip"]
    assert _set(jobs.request_leads(spark, path).toPandas(), cols) == _set(brute.request_leads(path), cols)


def test_campaign_laws(spark, small):
    leads = jobs.monthly_lead_campaign(spark, small)
    targets = jobs.campaign_targets(spark, small)
    key = ["region_id", "branch_id", "plan_row"]
    per = leads.groupBy(*key).agg(F.count("*").alias("n"), F.max("pick_rank").alias("m")).join(targets, key)
    assert per.where("n > quota OR m <> n").count() == 0
    per_co = leads.groupBy(*key, "company_id").count().join(targets, key)
    assert per_co.where("count > per_site").count() == 0
    assert leads.groupBy(*key, "contact_id").count().where("count > 1").count() == 0
    fill = jobs.fill_report(spark, small)
    assert fill.where("delivered < 0 OR delivered > requested").count() == 0
    supply = jobs.territory_supply(spark, small).join(fill.select(*key, "delivered"), key)
    assert supply.where("delivered <> least(quota, capacity)").count() == 0


def test_quota_arithmetic(spark):
    plan = spark.createDataFrame(
        [(1, 1, "MHA", "x", "a", "t", 30.0, 1), (2, 1, "Intent", "x", "a", "t", 1.0, 1), (3, 1, "MHA", "x", "a", "t", 45.0, 1)],
        "region_id bigint, plan_row int, pull_type string, industry string, industry_codes string, titles string, pct_d double, per_site int",
    ).selectExpr("*", "CAST(pct_d AS DECIMAL(7,4)) AS pct").drop("pct_d")
    def quota(region, region_hc, total):
        rows = [(10, region, "1", region_hc), (11, 99, "1", total - region_hc)]
        br = spark.createDataFrame(rows, "branch_id bigint, region_id bigint, zip string, headcount bigint")
        return {r.region_id: r.quota for r in campaign_targets(plan, br).collect()}
    assert quota(1, 1, 4).get(1) == 150
    assert 2 not in quota(2, 1, 61)
    # 45% of 1/9 of 2000 is exactly 100; float arithmetic would truncate it to 99
    assert quota(3, 1, 9).get(3) == 100


def test_repeated_branch_fails(spark):
    plan = spark.createDataFrame([(1, 1, "MHA", "x", "a", "t", 1, 1)], "region_id bigint, plan_row int, pull_type string, industry string, industry_codes string, titles string, pct int, per_site int")
    br = spark.createDataFrame([(10, 1, "1", 1), (10, 1, "2", 1)], "branch_id bigint, region_id bigint, zip string, headcount bigint")
    with pytest.raises(DuplicateKeyError):
        campaign_targets(plan, br)
