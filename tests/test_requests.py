"""Requests that fill one field are answered from a rollup, not from one row per contact."""

import datetime as dt

from pyspark.sql import functions as F

from leadforge import session
from leadforge.operators.titles import with_best_title_score
from leadforge.plans import requests as plan
from leadforge.sources.tables import SCHEMAS, Tables


def test_rollup_gives_the_leads_of_the_full_search(spark, small):
    tables = Tables(spark, small)
    people = plan.lead_directory(tables).cache()
    codes = [r.c_code for r in people.where("c_code IS NOT NULL").groupBy("c_code").count().orderBy("count", ascending=False).limit(3).collect()]
    zips = [r.c_hq_zip for r in people.where("c_hq_zip IS NOT NULL").limit(3).collect()]
    blank = dict.fromkeys(tables.request_list.columns)
    asked = [{"industry_codes": c} for c in codes] + [{"zip": z, "radius": 60} for z in zips] + [{"industry_codes": ",".join(codes)}]
    rows = [tuple((blank | {"request_id": k, "titles": "Plant Manager, Operations Director"} | a).values()) for k, a in enumerate(asked)]
    reqs = plan.normalized_requests(spark.createDataFrame(rows, tables.request_list.schema), 50.0)
    rollup = plan.single_field_matches(reqs, people, tables.zip_centroids)
    pairs = plan.keyed_matches(reqs, people, tables.zip_centroids)

    def best(found):
        scored = with_best_title_score(found, "job_title", "titles").where("title_score >= 75").collect()
        return {k: min((-r.title_score, r.contact_id) for r in scored if r.request_id == k) for k in {r.request_id for r in scored}}

    assert best(rollup) == best(pairs.withColumnRenamed("r_titles", "titles")) != {}
    assert rollup.groupBy("request_id", "job_title").count().where("count > 1").isEmpty()


def crowd(spark, n):
    """``n`` contacts of one company and ``n`` requests that all of them match, by company name and ZIP."""
    def rows(table, base, key):
        fields = dict.fromkeys(SCHEMAS[table].names) | base
        return spark.createDataFrame([tuple((fields | {key: k}).values()) for k in range(n if table != "companies" else 1)], SCHEMAS[table])

    day = dt.datetime(2022, 9, 1)
    fit = {"department": "Operations", "country": "US", "management_level": "Manager", "accuracy": 90, "has_email": True}
    contacts = rows("contacts", fit | {"company_id": 0, "job_title": "Plant Manager", "person_zip": "00002", "updated_at": day}, "contact_id")
    companies = rows("companies", {"company_name": "Acme", "hq_zip": "00003", "revenue": 5_000_000}, "company_id")
    asked = {"company_name": "acme", "zip": "00001", "radius": 10, "titles": "Plant Manager", "submitted_at": day}
    zips = spark.createDataFrame([("00001", 40.0, -90.0), ("00002", 40.1, -90.0), ("00003", 40.0, -90.1)], "zip string, lat double, lon double")
    return rows("request_list", asked, "request_id"), contacts, companies, zips


def test_matches_are_not_shuffled(spark):
    requests, contacts, companies, zips = crowd(spark, 30)
    people = plan.materialize(plan.directory(contacts, companies))
    by_zip = requests.withColumn("company_name", F.lit(None).cast("string"))
    for asked in (requests, by_zip):
        pairs = plan.keyed_matches(plan.materialize(plan.normalized_requests(asked)), people, zips).select("request_id", "contact_id")
        assert pairs.count() == pairs.distinct().count() == 900
        shuffles = pairs._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(request_id" not in shuffles and "hashpartitioning(contact_id" not in shuffles


def test_a_zip_counts_by_either_side(spark):
    requests, contacts, companies, zips = crowd(spark, 3)
    sides = F.when(F.col("contact_id") == 0, "00002").when(F.col("contact_id") == 1, "00009")
    people = plan.directory(contacts.withColumn("person_zip", sides), companies)
    # The headquarters are 5.3 miles away, the first contact's own ZIP 6.9; the others' are unknown.
    for radius, found in ((10, [0, 1, 2]), (6, [0, 1, 2]), (5, [])):
        asked = requests.where("request_id = 0").withColumns({"radius": F.lit(radius), "company_name": F.lit(None).cast("string")})
        pairs = plan.keyed_matches(plan.normalized_requests(asked), people, zips)
        assert sorted(r.contact_id for r in pairs.collect()) == found


def test_only_possible_leads_get_their_search_fields(spark, small, monkeypatch):
    given, build = [], plan.directory

    def seen(contacts, companies):
        given.append({r.contact_id for r in contacts.select("contact_id").collect()})
        return build(contacts, companies)

    monkeypatch.setattr(plan, "directory", seen)
    people = plan.lead_directory(Tables(spark, small))
    assert given == [{r.contact_id for r in people.collect()}] != [set()]


def stored_rows(monkeypatch):
    """The sizes of the tables that requests are answered through."""
    sizes, write = [], session.materialize

    def counted(df):
        written = write(df)
        sizes.append(written.count())
        return written

    monkeypatch.setattr(session, "materialize", counted)
    monkeypatch.setattr(plan, "materialize", counted)
    return sizes


def test_leads_are_found_without_storing_all_matches(spark, monkeypatch):
    requests, contacts, companies, zips = crowd(spark, 30)
    people = plan.directory(contacts, companies).withColumns({"job_title": F.lit("Plant Manager"), "d_street": F.lit("1 Main St"), "d_zip": F.lit("00002")})
    sizes = stored_rows(monkeypatch)
    leads = plan.request_leads(requests, people, zips).collect()
    assert sorted((r.request_id, r.contact_id, r.title_score, r.street) for r in leads) == [(k, 0, 100, "1 Main St") for k in range(30)]
    assert max(sizes) <= 90


def test_saved_searches_store_no_match_that_is_not_reported(spark, monkeypatch):
    requests, contacts, companies, zips = crowd(spark, 30)
    later = F.when(F.col("contact_id") == 7, F.col("updated_at") + F.expr("interval 1 day")).otherwise(F.col("updated_at"))
    sizes = stored_rows(monkeypatch)
    found = plan.saved_search_matches(requests, contacts.withColumn("updated_at", later), companies, zips).collect()
    assert sorted((r.request_id, r.contact_id, r.title_score) for r in found) == [(k, 7, 100) for k in range(30)]
    assert max(sizes) <= 90
