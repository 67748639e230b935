"""Erasing people from the directory, enrichment records, past deliveries and stored provider responses.

Spark finds where erased people stand in stored responses, by the same rules that turn responses into rows.
Only those responses are edited, and their JSON text is cut in place, so that all else in it stays as it was.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.operators.details import latest_details
from leadforge.sources.responses import ENRICHMENT_RECORDS_SQL, SEARCH_PAGE_HITS_SQL, elements, enrichment_records, search_page_hits

_JSON = json.JSONDecoder(strict=False)
_BLANK = re.compile(r"\s*")


def barred_contacts(details: DataFrame) -> DataFrame:
    """The ``contact_id`` of everyone whose latest record bars calls to the direct or the mobile phone."""
    latest = latest_details(details, ["direct_phone_do_not_call", "mobile_phone_do_not_call"])
    return latest.where("direct_phone_do_not_call OR mobile_phone_do_not_call").select("contact_id")


def _members(text: str, at: int) -> Iterator[tuple[str | int, int, int]]:
    """The members of the JSON object or array at ``at``: name or index, start and end of the value."""

    def skip(place: int) -> int:
        return _BLANK.match(text, place).end()

    named, index, at = text[at] == "{", 0, skip(at + 1)
    while text[at] not in "]}":
        name = index
        if named:
            name, at = _JSON.raw_decode(text, at)
            at = skip(skip(at) + 1)
        end = _JSON.raw_decode(text, at)[1]
        yield name, at, end
        index, at = index + 1, skip(end)
        if text[at] == ",":
            at = skip(at + 1)


def _find(text: str, path: tuple[str | int, ...]) -> tuple[int, int]:
    """Start and end of the value at ``path``; of a repeated name, the last value counts."""
    start, end = _BLANK.match(text).end(), len(text)
    for step in path:
        start, end = {name: (a, b) for name, a, b in _members(text, start)}[step]
    return start, end


def without_elements(text: str, path: tuple[str | int, ...], positions: set[int]) -> str:
    """JSON ``text`` without the elements at ``positions`` of its array at ``path``."""
    start, end = _find(text, path)
    kept = ", ".join(text[a:b] for index, a, b in _members(text, start) if index not in positions)
    return f"{text[:start]}[{kept}]{text[end:]}"


def with_null(text: str, path: tuple[str | int, ...]) -> str:
    """JSON ``text`` with null for the value at ``path``."""
    start, end = _find(text, path)
    return f"{text[:start]}null{text[end:]}"


@F.pandas_udf(T.StringType())
def _edited_body(body: pd.Series, endpoint: pd.Series, people: pd.Series, results: pd.Series) -> pd.Series:
    def edited(text, kind, gone, asked):
        for result in asked if asked is not None else ():
            text = with_null(text, ("data", "result", int(result), "input", "personid"))
        if gone is not None and len(gone):
            path = ("data",) if kind == "search/contact" else ("data", "result", 0, "data")
            text = without_elements(text, path, set(map(int, gone)))
        return text

    return pd.Series([edited(*row) for row in zip(body, endpoint, people, results)], dtype=object)


@F.pandas_udf(T.StringType())
def _edited_request(request: pd.Series, asked: pd.Series) -> pd.Series:
    def edited(text, places):
        for place in places if places is not None else ():
            text = with_null(text, ("matchPersonInput", int(place), "personId"))
        return text

    return pd.Series([edited(*row) for row in zip(request, asked)], dtype=object)


def _places(found: DataFrame, erased: DataFrame, name: str) -> DataFrame:
    """Per response, the positions at which ``found`` has an erased ``contact_id``."""
    return found.join(erased, "contact_id", "left_semi").groupBy("response_id").agg(F.collect_set("position").alias(name))


def erased_responses(responses: DataFrame, erased: DataFrame) -> DataFrame:
    """``responses`` without the persons in ``erased``; ids by which these were looked up become null.

    Every response stays. Those that hold no erased person keep their exact text.
    """

    def looked_up(body: Column, array: str, field: str) -> DataFrame:
        asked = elements(responses.withColumn("body", body), array)
        return asked.select("response_id", "position", F.try_variant_get("item", field, "bigint").alias("contact_id"))

    persons = search_page_hits(responses).select("response_id", "position", "contact_id")
    persons = persons.unionByName(enrichment_records(responses).select("response_id", "position", "contact_id"))
    places = _places(persons, erased, "people")
    places = places.join(_places(looked_up(F.col("body"), "$.data.result", "$.input.personid"), erased, "results"), "response_id", "full")
    places = places.join(
        _places(looked_up(F.col("request_body"), "$.matchPersonInput", "$.personId"), erased, "requests"), "response_id", "full"
    )
    touched = responses.join(places, "response_id")
    edited = touched.withColumns({
        "body": _edited_body("body", "endpoint", "people", "results"), "request_body": _edited_request("request_body", "requests"),
    })
    return responses.join(places, "response_id", "left_anti").unionByName(edited.select(responses.columns))


def removal_counts(before: dict[str, DataFrame], after: dict[str, DataFrame], erased: DataFrame) -> DataFrame:
    """Per store: its rows before, those of erased people among them, and the rows of the cleaned store."""
    rows = None
    for store, given in before.items():
        marked = given.select("contact_id").join(erased.withColumn("gone", F.lit(1)), "contact_id", "left")
        counts = marked.agg(F.count("*").alias("rows_before"), F.count("gone").alias("removed"))
        row = counts.crossJoin(after[store].agg(F.count("*").alias("rows_after"))).select(F.lit(store).alias("store"), "*")
        rows = row if rows is None else rows.unionByName(row)
    return rows


def response_rows(responses: DataFrame) -> dict[str, DataFrame]:
    """The persons in stored responses, by how they were asked for."""
    return {"search_hits": search_page_hits(responses), "enrichments": enrichment_records(responses)}


def _count_sql(store: str, source: str) -> str:
    return f"""
SELECT '{store}' AS store, count(*) AS rows_before, count(e.contact_id) AS removed, count(*) - count(e.contact_id) AS rows_after
FROM {source} s LEFT JOIN e ON e.contact_id = s.contact_id"""


PERSONAL_DATA_ERASURE_SQL = f"""
WITH latest AS (
  SELECT contact_id, direct_phone_do_not_call AS direct, mobile_phone_do_not_call AS mobile FROM contact_details
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY fetched_at DESC) = 1
), e AS (SELECT contact_id FROM latest WHERE direct OR mobile)
""" + " UNION ALL ".join(
    _count_sql(store, source)
    for store, source in {
        **{table: table for table in ("contacts", "contact_details", "delivered_leads")},
        "search_hits": f"({SEARCH_PAGE_HITS_SQL})",
        "enrichments": f"({ENRICHMENT_RECORDS_SQL})",
    }.items()
)
