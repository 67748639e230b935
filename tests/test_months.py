"""Months in turn, scenarios, the enrichment worklist, the directory table and the planners' files."""

import os

import pytest

from leadforge import jobs
from leadforge.operators.directory import refreshed_directory
from leadforge.sources import files
from leadforge.sources.tables import SCHEMAS, Tables


def test_nobody_is_delivered_in_two_months(spark, small, tmp_path):
    found = jobs.quarter_campaign(spark, small, f"{tmp_path}/out").collect()
    months = {}
    for row in found:
        months.setdefault(row.contact_id, set()).add(row.month)
    before = {r.contact_id for r in Tables(spark, small).delivered_leads.where("delivery_month < '2022-11'").collect()}
    assert found and all(len(m) == 1 for m in months.values()) and not before & set(months)
    assert sorted(os.listdir(f"{tmp_path}/out")) == ["month=2022-11", "month=2022-12", "month=2023-01"]


def test_scenarios_account_for_every_lead(spark, small):
    rows = jobs.campaign_scenarios(spark, small).collect()
    found = {(r.scenario, r.branch_id, r.plan_row): r for r in rows}
    base = {key[1:]: r.delivered for key, r in found.items() if key[0] == "base"}
    assert len(found) == len(rows) and sum(base.values()) == jobs.monthly_lead_campaign(spark, small).count()
    for (_, *target), r in found.items():
        assert r.delivered <= r.quota and r.delivered - r.gained + r.lost == base.get(tuple(target), 0)
    for target, delivered in base.items():
        assert delivered <= found["no_billing", *target].delivered <= found["no_suppression", *target].delivered


def test_worklist_holds_only_contacts_without_details_for_short_targets(spark, small):
    found = jobs.enrichment_worklist(spark, small)
    ids = [r.contact_id for r in found.collect()]
    assert ids and len(set(ids)) == len(ids)
    assert found.join(Tables(spark, small).contact_details, "contact_id").isEmpty()
    short = jobs.fill_report(spark, small).selectExpr("sum(shortfall)").first()[0]
    assert found.selectExpr("sum(targets)").first()[0] <= short


def test_directory_takes_later_hits_and_a_second_run_writes_nothing(spark, small, tmp_path):
    people = "contact_id long, company_id long, job_title string, has_email boolean, has_mobile boolean, accuracy int, updated_at timestamp"
    contacts = spark.sql(
        "SELECT * FROM VALUES (1L, 7L, 'old', true, false, 80, timestamp'2022-01-02'), (2L, 7L, 'old', true, false, 80, timestamp'2022-01-09')"
    ).toDF(*(c.split()[0] for c in people.split(", ")))
    hits = spark.sql(
        "SELECT * FROM VALUES (1L, 0, 1L, 8L, 'new', false, null, 90, timestamp'2022-01-05'), (2L, 0, 1L, 9L, 'newer', false, null, 90, timestamp'2022-01-05'),"
        " (3L, 0, 2L, 8L, 'late', true, true, 90, timestamp'2022-01-05'), (4L, 1, 3L, null, 'added', true, true, 90, timestamp'2022-01-05')"
    ).toDF("response_id", "position", "contact_id", "company_id", "job_title", "has_email", "has_mobile", "accuracy", "fetched_at")
    found = {r.contact_id: (r.company_id, r.job_title, r.has_mobile, r.source) for r in refreshed_directory(contacts, hits).collect()}
    assert found == {1: (9, "newer", False, "response"), 2: (7, "old", False, "directory"), 3: (None, "added", True, "response")}

    table = f"{tmp_path}/directory"
    first = jobs.directory_refresh(spark, small, table)
    again = jobs.directory_refresh(spark, small, table)
    assert first.drop("source").exceptAll(again.drop("source")).isEmpty()
    assert os.listdir(table) == ["version=1"] and again.where("source = 'response'").isEmpty()


def test_plan_file_is_read_by_header_and_numbered_in_file_order(spark, tmp_path):
    # A made-up plan file.
    lines = [
        "per_site,pct,titles,industry_codes,industry,pull_type,region_id",
        '1,10.5," a, ""b"" ","x,y",Food,MHA,2',
        '2,0.25,"two\nlines",x,"",mha,1',
        "3,7,t,x,Retail,MHA,2",
    ]
    (tmp_path / "plan.csv").write_text("\n".join(lines))
    rows = files.read_region_plan(spark, f"{tmp_path}/plan.csv")
    assert rows.columns == SCHEMAS["region_plan"].names
    found = {(r.region_id, r.plan_row): (r.titles, r.industry, float(r.pct), r.per_site) for r in rows.collect()}
    assert found == {(2, 1): (' a, "b" ', "Food", 10.5, 1), (1, 1): ("two\nlines", "", 0.25, 2), (2, 2): ("t", "Retail", 7.0, 3)}

    (tmp_path / "wrong.csv").write_text("\n".join([lines[0], "many,7,t,x,Retail,MHA,2"]))
    with pytest.raises(Exception, match="per_site does not fit int"):
        files.read_region_plan(spark, f"{tmp_path}/wrong.csv").collect()
    (tmp_path / "short.csv").write_text("region_id,pct\n1,2")
    with pytest.raises(ValueError, match="no column pull_type"):
        files.read_region_plan(spark, f"{tmp_path}/short.csv")
