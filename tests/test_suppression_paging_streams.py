"""Suppression rules, the paged refill, stored responses and the streaming jobs."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from leadforge import jobs
from leadforge.operators.suppression import address_match_pairs, contact_suppression
from leadforge.plans.paged import fill_by_pages
from leadforge.sources import responses as resp
from leadforge.sources.files import CSV, write_csv
from leadforge.streaming import jobs as streams
from helpers import spark_rows

DETAIL = "contact_id bigint, street string, zip string, fetched_at timestamp"
CUST = "account_id bigint, service_street string, service_zip string, billing_street string, billing_zip string"
PROS = "prospect_id bigint, street string, zip string"


def _suppress(spark, details, customers, prospects=()):
    d = spark.createDataFrame(details, DETAIL)
    c = spark.createDataFrame(list(customers), CUST)
    p = spark.createDataFrame(list(prospects), PROS)
    return {r.contact_id for r in contact_suppression(d, c, p).collect()}


def test_suppression_cases(spark):
    import datetime as dt

    t = dt.datetime(2022, 1, 1)
    one = [(1, "100 Main Street", "02134", t)]
    assert _suppress(spark, one, [(7, "100 Main St", "2134", "PO Box 12", "2134")]) == set()
    assert _suppress(spark, one, [(7, "1 Depot Road", "2134", "100 Main St", "2134")]) == set()
    # the billing street is compared under the billing ZIP, not the service ZIP
    assert _suppress(spark, one, [(7, "1 Depot Road", "99999", "100 Main St", "2134")]) == set()
    assert _suppress(spark, one, [(7, "102 Main St", "2134", None, None)]) == {1}
    # a contact without street or ZIP is never suppressed; only the latest record counts
    later = t + dt.timedelta(days=1)
    two = [(2, None, "02134", t), (3, "100 Main Street", "02134", t), (3, "9 Elm Road", "02134", later)]
    assert _suppress(spark, two, [(7, "100 Main St", "02134", None, None)], [(8, "", "02134")]) == {2, 3}


def test_audit_pairs_are_exactly_the_dropped_contacts(spark, small):
    from leadforge.sources.tables import Tables

    t = Tables(spark, small)
    pairs = address_match_pairs(t.contact_details, t.customer_accounts, t.prospects).select("contact_id").distinct()
    kept = contact_suppression(t.contact_details, t.customer_accounts, t.prospects).select("contact_id")
    all_ids = t.contact_details.select("contact_id").distinct()
    assert pairs.join(kept, "contact_id").count() == 0
    assert pairs.count() + kept.count() == all_ids.count()
    approx = jobs.approximate_address_matches(spark, small)
    exact = jobs.address_match_pairs(spark, small).select("contact_id", "list", "list_id", "score")
    assert spark_rows(approx) == spark_rows(exact)


def _hits(rows):
    cols = ["region_id", "branch_id", "plan_row", "quota", "contact_id", "company_id", "title_score", "reachable", "usable"]
    return pd.DataFrame([(1, 2, 3, *r) for r in rows], columns=cols)


def test_paging_refills_from_runners_up():
    # quota 2, page size 2: page 1 has two hits of company 10; the better one is unusable (no
    # record), so round 1 accepts nothing; round 2 takes company 20 and the runner-up of 10.
    hits = _hits([(2, 1, 10, 90, True, False), (1, 2, 10, 80, True, True), (2, 3, 20, 95, True, True)])
    out = fill_by_pages(hits, page_size=2, max_pages=31, threshold=75)
    assert sorted(zip(out.contact_id, out["round"])) == [(2, 2), (3, 2)]


def test_paging_stops_at_empty_page_and_page_limit():
    hits = _hits([(5, i, 100 + i, 80, True, True) for i in range(1, 8)])
    out = fill_by_pages(hits, page_size=2, max_pages=2, threshold=75)
    assert list(out.contact_id) == [1, 2, 3, 4]
    low = _hits([(5, 1, 100, 60, True, True), (5, 2, 101, 90, False, True)])
    assert fill_by_pages(low, page_size=1, max_pages=31, threshold=75).empty


def test_responses_quarantine_and_failures(spark):
    # made-up response bodies for the test, including a deliberately broken one
    rows = [
        (1, "search/contact", 200, "{}", '{"data": [{"id": 5, "jobTitle": "Plant Manager", "company": null}, {"id": 6}]}', None),
        (2, "search/contact", 200, "{}", '{"data": [', None),
        (3, "search/contact", 400, "{}", '{"success": false, "error": "past", "statusCode": 400}', None),
        (4, "enrich/contact", 200, "{}", '{"success": true, "data": {"result": [{"input": {"personid": "x9"}, "data": [{"id": 7, "zipCode": "2134"}]}]}}', None),
        (5, "search/intent", 200, "{}", '{"data": [{"company": {"id": 3}, "signalDate": "2022-13-45"}]}', None),
    ]
    df = spark.createDataFrame(rows, "response_id bigint, endpoint string, status_code int, request_body string, body string, fetched_at timestamp")
    hits = resp.search_page_hits(df).collect()
    assert [(h.response_id, h.position, h.contact_id, h.company_id) for h in hits] == [(1, 0, 5, None), (1, 1, 6, None)]
    assert [r.response_id for r in resp.quarantined_responses(df).collect()] == [2]
    failed = {r.response_id: (r.reason, r.error) for r in resp.failed_responses(df).collect()}
    assert failed == {2: ("invalid_json", None), 3: ("past_last_page", "past")}
    enr = resp.enrichment_records(df).first()
    assert enr.requested_id is None and enr.contact_id == 7 and enr.zip == "2134"
    assert resp.intent_page_signals(df).first().signal_date is None


def test_streams_equal_batch_results(spark, small):
    cur = jobs.current_contact_details(spark, small).select(
        "contact_id", "fetched_at", "versions", "street", "zip", "job_title", "email"
    )
    assert spark_rows(streams.contact_details_stream_merge(spark, small)) == spark_rows(cur)
    assert spark_rows(streams.response_stream_ingest(spark, small)) == spark_rows(jobs.search_page_hits(spark, small))
    assert spark_rows(streams.request_stream_leads(spark, small)) == spark_rows(jobs.request_leads(spark, small))


def test_stream_restart_does_not_repeat(spark, small):
    out = tempfile.mkdtemp(prefix="leadforge-stream-test-")
    log = streams.run_intent_alerts(spark, small, out)
    first = spark_rows(log.read(spark, "alerts", streams_schema()).drop("batch_id"))
    log = streams.run_intent_alerts(spark, small, out)
    again = spark_rows(log.read(spark, "alerts", streams_schema()).drop("batch_id"))
    assert first == again
    assert len({(r[0], r[1]) for r in again}) == len(again)


def streams_schema():
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(
        "company_id bigint, topic string, first_signal_id bigint, first_received_at timestamp, signals bigint"
    )


def test_csv_delivery_round_trip(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="leadforge-csv-test-"), "leads")
    df = jobs.lead_file_export(spark, small)
    wrote = write_csv(df, out)
    if not wrote:
        assert df.count() == 0
        return
    back = spark.read.csv(out, header=True, **CSV)
    assert back.columns == df.columns
    as_text = df.select(*[F.col(c).cast("string") for c in df.columns])
    assert spark_rows(back) == spark_rows(as_text)
    empty = os.path.join(os.path.dirname(out), "none")
    assert not write_csv(df.limit(0), empty) and not os.path.exists(empty)


def test_written_address_list_gives_same_suppression(spark, small):
    from leadforge.operators.suppression import write_suppression_addresses
    from leadforge.sources.tables import Tables

    t = Tables(spark, small)
    path = os.path.join(tempfile.mkdtemp(prefix="leadforge-list-test-"), "addresses")
    lists = write_suppression_addresses(t.customer_accounts, t.prospects, path)
    via_table = contact_suppression(t.contact_details, None, None, lists=lists)
    direct = contact_suppression(t.contact_details, t.customer_accounts, t.prospects)
    assert spark_rows(via_table) == spark_rows(direct)


def test_month_delivery_is_replaced_on_rerun(spark, small):
    from leadforge.plans import leads as L
    from leadforge.sources.files import deliver_campaign
    from leadforge.sources.tables import Tables

    t = Tables(spark, small)
    inputs = L.CampaignInputs.build(t)
    campaign = L.monthly_lead_campaign(t, inputs)
    root = tempfile.mkdtemp(prefix="leadforge-delivery-test-")
    for _ in range(2):
        folder = deliver_campaign(L.lead_details(campaign, t.contact_details), L.fill_report(inputs.targets, campaign), root, "2022-11")
    n = campaign.count()
    fill = spark.read.csv(os.path.join(folder, "fill_report"), header=True)
    assert fill.count() == inputs.targets.count()
    if n:
        assert spark.read.csv(os.path.join(folder, "leads"), header=True).count() == n


def test_alerts_once_across_batches(spark, small):
    from leadforge.sources.tables import Tables

    t = Tables(spark, small)
    base = tempfile.mkdtemp(prefix="leadforge-alert-batches-")
    t.companies.write.parquet(os.path.join(base, "companies.parquet"))
    signals = t.intent_signals
    cut = signals.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    folder = os.path.join(base, "intent_signals.parquet")
    signals.where(F.col("received_at") <= cut).coalesce(1).write.parquet(folder)
    signals.where(F.col("received_at") > cut).coalesce(1).write.mode("append").parquet(folder)
    log = streams.run_intent_alerts(spark, base, os.path.join(base, "out"), files_per_trigger=1)
    alerts = log.read(spark, "alerts", streams_schema())
    assert alerts.select("batch_id").distinct().count() == 2
    keys = [(r.company_id, r.topic) for r in alerts.collect()]
    assert len(keys) == len(set(keys))
    final = log.latest(spark, "state", streams_schema(), ["company_id", "topic"])
    assert set(keys) == {(r.company_id, r.topic) for r in final.collect()}
    assert spark_rows(final) == spark_rows(streams.intent_alert_stream(spark, small))
