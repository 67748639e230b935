"""Erasing people from every table, and from the JSON text of stored responses."""

import json

from leadforge import jobs
from leadforge.operators.erasure import erased_responses
from leadforge.sources.tables import SCHEMAS, Tables

# Responses made up for the test.
HITS = '{"n": 1.50, "data": [{"id": 1, "x": "a\\u00e9]"}, {"id": "2"},{"id": 3.0, "company": null}, {"id": 1}], "n": [ ]}'
RECORD = (
    '{"success": true, "data": {"result": [{"input": {"personid": "1"}, "data": [{"id": 1}, {"id": 5}]},'
    ' {"input": {"personid": "5"}, "data": []}, {"input": {"personid": 1}}]}}'
)


def test_only_erased_people_leave_a_response(spark):
    rows = [
        (1, "search/contact", 200, '{"page": 1}', HITS),
        (2, "enrich/contact", 200, '{"matchPersonInput": [{"personId": "5"}, {"personId": "1"}]}', RECORD),
        (3, "search/contact", 200, "{}", '{"data":   [{"id": 7}]}'),
        (4, "search/contact", 200, "not json", '{"data": [{"id": 1}'),
        (5, "search/contact", 200, "{}", '{"data": [{"id": 1}]}'),
        (6, "search/contact", 400, "{}", '{"success": false}'),
    ]
    table = spark.createDataFrame([(*row, None) for row in rows], SCHEMAS["api_responses"])
    erased = spark.createDataFrame([(1,)], "contact_id long")
    found = {r.response_id: r for r in erased_responses(table, erased).collect()}
    assert len(found) == 6 and found[1].request_body == '{"page": 1}'
    assert found[1].body == '{"n": 1.50, "data": [{"id": "2"}, {"id": 3.0, "company": null}], "n": [ ]}'
    people = [r["input"]["personid"] for r in json.loads(found[2].body)["data"]["result"]]
    assert people == [None, "5", None] and json.loads(found[2].body)["data"]["result"][0]["data"] == [{"id": 5}]
    assert found[2].request_body == '{"matchPersonInput": [{"personId": "5"}, {"personId": null}]}'
    assert all((found[i].request_body, found[i].body) == rows[i - 1][3:] for i in (3, 4, 6)) and found[5].body == '{"data": []}'


def test_erasing_again_removes_nothing(spark, small, tmp_path):
    people = Tables(spark, small).contacts.select("contact_id").where("contact_id % 3 = 0")
    first = {r.store: r for r in jobs.personal_data_erasure(spark, small, f"{tmp_path}/once", people).collect()}
    assert len(first) == 5 and all(r.rows_before == r.removed + r.rows_after for r in first.values())
    assert first["contacts"].removed > 0 and first["search_hits"].removed > 0
    again = jobs.personal_data_erasure(spark, f"{tmp_path}/once", f"{tmp_path}/twice", people).collect()
    assert {r.store: (r.removed, r.rows_after) for r in again} == {s: (0, r.rows_after) for s, r in first.items()}
