"""Deliveries read back as written, odd response bodies, and late signals."""

import datetime as dt
import os
import shutil
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadforge import jobs
from leadforge.__main__ import campaign_settings
from leadforge.operators.suppression import match_addresses
from leadforge.sources import files, responses
from leadforge.streaming import jobs as streaming

DAY = dt.datetime(2022, 9, 1)


def test_csv_keeps_blanks_quotes_and_line_breaks(spark, tmp_path):
    rows = [(1, '  a "quoted" name '), (2, "two\nlines, one, comma"), (3, None)]
    leads = spark.createDataFrame(rows, "id int, name string")
    assert files.write_csv(leads, f"{tmp_path}/leads")
    back = spark.read.csv(f"{tmp_path}/leads", header=True, schema="id int, name string", **files.CSV)
    assert sorted(tuple(r) for r in back.collect()) == rows
    assert not files.write_csv(leads.limit(0), f"{tmp_path}/leads")
    assert spark.read.csv(f"{tmp_path}/leads", header=True).count() == 0  # the earlier leads are gone
    assert not files.write_csv(leads.limit(0), f"{tmp_path}/none") and not os.path.exists(f"{tmp_path}/none")


def test_rows_of_a_single_csv_file_are_computed_by_many_tasks(spark, tmp_path):
    rows = spark.range(0, 40, 1, 4).select("id", F.spark_partition_id().alias("task"))
    files.write_csv(rows, f"{tmp_path}/rows")
    (part,) = tmp_path.glob("rows/part-*.csv")
    assert {line.split(",")[1] for line in part.read_text().splitlines()[1:]} == {"0", "1", "2", "3"}


def test_an_odd_field_or_body_loses_nothing_else(spark):
    bodies = [
        '{"data":[{"id":"22","contactAccuracyScore":"n/a","company":null},{"id":5,"company":{"id":7,"name":"x"}}]}',
        '{"data":[{"id":1}]} trailing',
        "[]",
        '"text"',
        '{"success":false,"error":"gone"}',
        "{broken",
    ]
    rows = [(k, "search/contact", 200, b, DAY) for k, b in enumerate(bodies)]
    table = spark.createDataFrame(rows, "response_id long, endpoint string, status_code int, body string, fetched_at timestamp")
    hits = [(r.response_id, r.contact_id, r.accuracy, r.company_id) for r in responses.search_page_hits(table).collect()]
    assert sorted(hits, key=str) == [(0, 22, None, None), (0, 5, None, 7)]
    assert {r.response_id for r in responses.quarantined_responses(table).collect()} == {1, 5}
    failed = {r.response_id: (r.reason, r.error) for r in responses.failed_responses(table).collect()}
    assert failed == {1: ("invalid_json", None), 4: ("other", "gone"), 5: ("invalid_json", None)}


def test_repeated_keys_keep_their_last_value(spark, tmp_path):
    body = '{"success":true,"success":true,"data":[{"id":3,"id":4,"company":{"id":7,"id":8}},{"id":5}]}'
    rows = [(0, "search/contact", 200, "{}", body, DAY), (1, "search/contact", 200, "{}", "{broken", DAY)]
    schema = "response_id long, endpoint string, status_code int, request_body string, body string, fetched_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/api_responses.parquet")
    hits = jobs.search_page_hits(spark, str(tmp_path), f"{tmp_path}/quarantine").collect()
    assert sorted((r.contact_id, r.company_id) for r in hits) == [(4, 8), (5, None)]
    assert [r.response_id for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()] == [1]
    assert [r.response_id for r in jobs.failed_responses(spark, str(tmp_path)).collect()] == [1]


def test_a_share_with_too_many_decimals_fails(spark, tmp_path):
    header = "region_id,pull_type,industry,industry_codes,titles,pct,per_site\n"
    for share, fits in (("33.3333", True), ("33.33330", True), ("33.33335", False)):
        (tmp_path / "plan.csv").write_text(f"{header}101,MHA,Food,F1,Manager,{share},1\n")
        plan = files.read_region_plan(spark, f"{tmp_path}/plan.csv")
        if fits:
            assert str(plan.first().pct) == "33.3333"
        else:
            with pytest.raises(Exception, match="does not fit"):
                plan.collect()


def test_a_signal_that_arrives_months_late_raises_its_alert(spark, small, tmp_path):
    base = f"{tmp_path}/tables"
    os.makedirs(f"{base}/intent_signals.parquet")
    shutil.copy(f"{small}/companies.parquet", f"{base}/companies.parquet")
    ids = [r.company_id for r in spark.read.parquet(f"{base}/companies.parquet").where("country = 'US'").limit(2).collect()]
    columns = spark.read.parquet(f"{small}/intent_signals.parquet").schema

    def land(signal_id, company_id, received_at):
        row = (signal_id, company_id, "Integrated Pest Management", None, 99, "A", DAY.date(), received_at)
        spark.createDataFrame([row, row], columns).coalesce(1).write.mode("append").parquet(f"{base}/intent_signals.parquet")
        log = streaming.run_intent_alerts(spark, base, f"{tmp_path}/out")
        return log.read(spark, "alerts", StructType.fromDDL("company_id long, topic string, first_signal_id long, signals long"))

    land(1, ids[0], DAY + dt.timedelta(days=90))
    alerts = land(2, ids[1], DAY + dt.timedelta(days=13))
    assert sorted((r.company_id, r.signals) for r in alerts.collect()) == sorted((i, 1) for i in ids)


def test_a_street_that_thousands_share_is_paired_once(spark):
    boxes = spark.range(4000).selectExpr("id", "'PO Box 12' AS l_street", "'30301' AS l_zip")
    known = spark.createDataFrame([(1, "P.O. Box 12", "30301"), (2, "PO Box 12", "30301"), (3, "PO Box 12", "30302")], "n int, r_street string, r_zip string")
    found = match_addresses(boxes, known)
    assert found.where("n = 2").count() == 4000 and found.where("n = 3").count() == 0


def test_checkpoints_work_without_the_setting(tmp_path):
    code = (
        "from pyspark.sql import SparkSession; from leadforge.session import materialize, run_folder\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert materialize(s.range(3)).count() == 3 and run_folder(s, 'x')"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120, env=os.environ | {"PYTHONPATH": root, "SPARK_CONF_DIR": str(tmp_path)})


def test_campaign_settings_from_the_command_line():
    changed = campaign_settings(["month=2022-12", "budget=2500", "topics=Waste Hauling, Termite Inspection", "signal_end=2022-11-30"])
    assert (changed.month, changed.budget, changed.signal_end) == ("2022-12", 2500, dt.date(2022, 11, 30))
    assert changed.topics == ("Waste Hauling", "Termite Inspection") and changed.radius_miles == 50
    with pytest.raises(ValueError):
        campaign_settings(["month_=2022-12"])
