"""Making up a month's shortfall, and deliveries to several recipients."""

import csv
import glob
import os

import pytest

from leadforge import jobs
from leadforge.params import TARGET


def delivered(folder):
    (part,) = glob.glob(f"{folder}/part-*.csv")
    with open(part, newline="") as lines:
        return list(csv.reader(lines))


def test_second_pull_fills_short_targets_with_new_people(spark, small, tmp_path):
    first = jobs.monthly_lead_campaign(spark, small, str(tmp_path))
    before = delivered(f"{tmp_path}/month=2022-11/leads")
    found = jobs.shortfall_campaign(spark, small, str(tmp_path))
    assert found.columns == first.columns and not found.isEmpty()
    assert found.join(first, "contact_id").isEmpty()
    short = {tuple(r[k] for k in TARGET): r.shortfall for r in jobs.fill_report(spark, small).collect()}
    per_target = {tuple(r[k] for k in TARGET): r["count"] for r in found.groupBy(*TARGET).count().collect()}
    assert all(n <= short[target] for target, n in per_target.items())
    plan = {(r.region_id, r.plan_row): r.per_site for r in jobs._t(spark, small).region_plan.collect()}
    both = found.unionByName(first).groupBy(*TARGET, "company_id").count().collect()
    assert all(r["count"] <= plan[r.region_id, r.plan_row] for r in both)
    assert delivered(f"{tmp_path}/month=2022-11/leads") == before
    added = f"{tmp_path}/month=2022-11/second_pull"
    assert len(delivered(f"{added}/leads")) == found.count() + 1 and os.path.isdir(f"{added}/upload")
    assert sum(int(row[5]) for row in delivered(f"{added}/fill_report")[1:]) == found.count()


def test_each_recipient_gets_its_fields_in_its_order(spark, small, tmp_path):
    fields = {"one": ("zipCode", "id"), "two": ("companyName", "externalUrls", "withinEu")}
    rows = jobs.recipient_lead_files(spark, small, str(tmp_path), fields=fields)
    files = {name: delivered(f"{tmp_path}/month=2022-11/recipient={name}") for name in fields}
    assert {name: tuple(lines[0]) for name, lines in files.items()} == fields
    leads = rows.count() // 2
    assert leads and all(len(lines) == leads + 1 for lines in files.values())
    alone = jobs.recipient_lead_files(spark, small, fields={"one": fields["one"]})
    assert alone.exceptAll(rows.where("recipient = 'one'")).isEmpty()


def test_an_unknown_field_stops_the_delivery_before_it_writes(spark, small, tmp_path):
    for wrong in (("id", "shoeSize"), ("id", "id"), ()):
        with pytest.raises(ValueError, match="one"):
            jobs.recipient_lead_files(spark, small, str(tmp_path), fields={"one": wrong})
    assert not os.listdir(tmp_path)
