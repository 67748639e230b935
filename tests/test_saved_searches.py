"""Saved searches: each match is reported once, whatever the order of arrival and after a restart."""

import os
import shutil

import duckdb

from leadforge.statements import STATEMENTS
from leadforge.streaming.jobs import run_saved_searches
from helpers import duck_rows, spark_rows

COLUMNS = ["request_id", "contact_id", "requested_by", "title_score", "updated_at"]


def rows(df):
    return spark_rows(df.select("pair.*", *COLUMNS[2:]))


def copy(source, target, change="*", where="true"):
    duckdb.sql(f"COPY (SELECT {change} FROM '{source}' WHERE {where}) TO '{target}'")


def replaced(**changes):
    return f"* REPLACE ({', '.join(f'{value} AS {name}' for name, value in changes.items())})"


def test_matches_are_reported_once_as_contacts_arrive(spark, small, tmp_path):
    whole, arriving, out = tmp_path / "whole", tmp_path / "arriving", str(tmp_path / "out")
    (arriving / "contacts.parquet").mkdir(parents=True)
    whole.mkdir()
    # For the test, requests fill titles only, or titles and all industries; all contacts meet the search
    # criteria, and every other one is updated after all requests were made.
    codes = f"(SELECT string_agg(DISTINCT industry_code, ',') FROM '{small}/companies.parquet')"
    wide = dict.fromkeys(("email", "phone", "full_name", "company_name", "zip"), "CAST(NULL AS VARCHAR)")
    copy(f"{small}/request_list.parquet", whole / "request_list.parquet", replaced(**wide, industry_codes=f"CASE WHEN request_id % 2 = 0 THEN {codes} END"))
    later = "updated_at + to_years(CAST(5 * (contact_id % 2) AS INTEGER))"
    fit = {"accuracy": "90", "has_email": "true", "department": "'Operations'", "country": "'US'", "management_level": "'Manager'"}
    copy(f"{small}/contacts.parquet", whole / "contacts.parquet", replaced(**fit, updated_at=later))
    for name in ("companies", "zip_centroids"):
        shutil.copyfile(os.path.join(small, f"{name}.parquet"), whole / f"{name}.parquet")
    for name in ("request_list", "companies", "zip_centroids"):
        shutil.copyfile(whole / f"{name}.parquet", arriving / f"{name}.parquet")

    def arrive(part, name):
        copy(whole / "contacts.parquet", arriving / "contacts.parquet" / f"{name}.parquet", where=f"contact_id % 3 = {part}")

    arrive(2, "first")
    run_saved_searches(spark, str(arriving), out)
    for part, name in ((0, "second"), (1, "third"), (2, "repeated")):
        arrive(part, name)
    table, log = run_saved_searches(spark, str(arriving), out, files_per_trigger=1)
    expected = duck_rows(str(whole), STATEMENTS["saved_search_alerts"], COLUMNS)
    assert expected and rows(table.read()) == expected
    alerts = log.read(spark, "alerts", table.read().schema)
    assert rows(alerts) == expected and alerts.select("batch_id").distinct().count() > 1
