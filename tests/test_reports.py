"""Reports checked against plain Python versions or against their own laws."""

import math

from pyspark.sql import functions as F

import brute
from leadforge import jobs
from plain_score import token_set_score


def test_near_miss_titles_match_plain_scores(spark, small):
    got = {(r.title, r.job_title): (r.score, r.contacts) for r in jobs.near_miss_titles(spark, small).collect()}
    contacts = brute.load(small, "contacts")
    plan = brute.load(small, "region_plan")
    wanted = {t for s in plan.titles for t in brute.split_items(s)}
    titles = contacts.dropna(subset=["job_title"]).groupby("job_title").contact_id.nunique()
    want = {}
    for jt, n in titles.items():
        for w in wanted:
            s = token_set_score(jt, w)
            if 65 <= s < 75:
                want[(w, jt)] = (s, n)
    assert got == want


def test_suppression_rate_laws(spark, small):
    df = jobs.suppression_rate_by_branch(spark, small).toPandas()
    assert (df.suppressed <= df.enriched).all()
    assert (df[["by_prospect", "by_service", "by_billing"]].max(axis=1) <= df.suppressed).all()
    assert ((df.share - df.suppressed / df.enriched).abs() < 1e-12).all()


def test_title_threshold_sensitivity_never_grows(spark, small):
    df = jobs.title_threshold_sensitivity(spark, small).toPandas().sort_values(["title", "threshold"])
    assert (df.groupby("title").contacts.diff().fillna(0) <= 0).all()


def test_quantiles_within_rank_tolerance(spark, small):
    got = {r.topic: r for r in jobs.signal_score_quantiles(spark, small).collect()}
    s = brute.load(small, "intent_signals").drop_duplicates("signal_id").dropna(subset=["signal_score"])
    s["topic"] = s.topic.str.strip(" ").str.lower()
    for topic, grp in s.groupby("topic"):
        scores = sorted(grp.signal_score)
        n = len(scores)
        r = got[topic]
        assert r.signals == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(scores) if x == v]
            # rank error of the sketch is at most n / 10000, so small groups get the exact
            # nearest-rank value and larger ones a value within 1% of the wanted rank
            assert v == scores[max(0, math.ceil(q * n) - 1)] or any(abs(k / n - q) <= 0.01 for k in ranks)


def test_building_blocks(spark, small):
    from leadforge.operators import building_blocks as B
    from leadforge.operators.suppression import contact_suppression
    from leadforge.sources.tables import Tables

    t = Tables(spark, small)
    both = {r.contact_id for r in contact_suppression(t.contact_details, t.customer_accounts, t.prospects).collect()}
    only_p = {r.contact_id for r in B.suppress_prospects(t.contact_details, t.prospects).collect()}
    only_c = {r.contact_id for r in B.suppress_customers(t.contact_details, t.customer_accounts).collect()}
    assert both == only_p & only_c
    c = t.contacts.dropDuplicates(["contact_id"])
    row = c.where("email IS NOT NULL").first()
    assert row.contact_id in {r.contact_id for r in B.search_contacts(c, email=" " + row.email.upper()).collect()}
    assert B.combine(c.select("contact_id"), c.select("contact_id", "email")).count() == 2 * c.count()
    tried = c.select(F.lit(1).alias("k"), "contact_id", "company_id").limit(3)
    cands = c.select(F.lit(1).alias("k"), "contact_id", "company_id")
    left = B.runners_up(cands, tried, tried.limit(1), ["k"])
    assert left.join(tried, "contact_id").count() == 0
    df = spark.createDataFrame([('{"id": 12, "name": "x"}',), ("not json",)], "c string")
    assert [r.i for r in df.select(B.company_id_of("c").alias("i")).collect()] == [12, None]
    nested = spark.createDataFrame([((12, "x"),), (None,)], "company struct<id: long, name: string>")
    assert [r.i for r in nested.select(B.company_id_of("company").alias("i")).collect()] == [12, None]


def test_search_by_title_and_name(spark):
    from leadforge.operators.building_blocks import search_contacts

    rows = [(1, "Ann Lee", "Plant Manager"), (2, "Ann Lee", "Chef"), (3, "Bo", "plant mgr"), (4, "Ann Lee", None)]
    people = spark.createDataFrame(rows, "contact_id long, full_name string, job_title string")
    found = lambda **fields: sorted(r.contact_id for r in search_contacts(people, **fields).collect())
    assert found(titles=["Manager Plant", "Buyer"]) == [1, 3]
    assert found(titles=["Manager Plant", "Buyer"], name="ann  LEE") == [1]
    assert found(titles=[]) == []
