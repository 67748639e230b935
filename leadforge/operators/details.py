"""Enrichment records: the current version per contact and the history around it.

"Latest row per contact" is an aggregation (``max_by`` over ``fetched_at``), not a window: the
map side keeps one row per contact before the shuffle, so a contact fetched many times costs one
shuffled row per task instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.functions.sqltext import zip_sql
from leadforge.functions.zips import normalize_zip
from leadforge.sources.tables import SCHEMAS
from leadforge.sources.versioned import VersionedTable

DETAIL_FIELDS = [
    "fetched_at",
    "last_updated_date",
    "first_name",
    "last_name",
    "email",
    "phone",
    "mobile_phone",
    "street",
    "city",
    "state",
    "zip",
    "job_title",
    "management_level",
    "contact_accuracy_score",
]


def latest_details(details: DataFrame, fields: list[str]) -> DataFrame:
    """One row per contact_id: ``fields`` of its row with the greatest fetched_at.

    Rows sharing (contact_id, fetched_at) are exact copies, so ties cannot change the result.
    """
    cols = [c for c in dict.fromkeys(["fetched_at", *fields])]
    latest = details.groupBy("contact_id").agg(F.max_by(F.struct(*cols), "fetched_at").alias("d"))
    return latest.select("contact_id", *[F.col(f"d.{c}").alias(c) for c in cols])


def _state_fields() -> list[str]:
    return [*DETAIL_FIELDS, "company_id"]


def detail_states(details: DataFrame) -> DataFrame:
    """One row per contact of ``details``: its newest ``record`` and the times of all its ``fetches``."""
    fields = [F.col("company.id").alias(f) if f == "company_id" else F.col(f) for f in _state_fields()]
    return details.groupBy("contact_id").agg(
        F.max_by(F.struct(*fields), "fetched_at").alias("record"), F.array_sort(F.collect_set("fetched_at")).alias("fetches")
    )


def combined_states(states: DataFrame) -> DataFrame:
    """One state per contact out of several: the newest record, and every fetch once."""
    return states.groupBy("contact_id").agg(
        F.max_by("record", "record.fetched_at").alias("record"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("fetches")))).alias("fetches")
    )


def current_details_table(spark: SparkSession, root: str) -> VersionedTable:
    """The table of current details under ``root``, keyed by contact; it is made by the first update."""
    types = {f.name: f.dataType.simpleString() for f in SCHEMAS["contact_details"]} | {"company_id": "bigint"}
    record = ", ".join(f"{f}: {types[f]}" for f in _state_fields())
    schema = f"contact_id bigint, record struct<{record}>, fetches array<timestamp>"
    return VersionedTable(spark, root, "contact_id", schema, combined_states)


def current_contact_details(table: VersionedTable) -> DataFrame:
    """The current enrichment record per contact, with its version count and first fetch."""
    record = {f: F.col(f"record.{f}").alias(f) for f in _state_fields()}
    return table.read().select(
        "contact_id",
        record.pop("fetched_at"),
        F.get("fetches", F.lit(0)).alias("first_fetched_at"),
        F.size("fetches").cast("long").alias("versions"),
        *(normalize_zip(F.col("record.zip")).alias("zip") if f == "zip" else column for f, column in record.items()),
    )


def contact_detail_changes(details: DataFrame) -> DataFrame:
    """Contacts fetched at two or more times: did the street or title change from first to last?"""
    agg = details.groupBy("contact_id").agg(
        F.min_by(F.struct("street", "job_title"), "fetched_at").alias("first"),
        F.max_by(F.struct("street", "job_title"), "fetched_at").alias("last"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.countDistinct("fetched_at").alias("versions"),
    )
    return agg.where("versions >= 2").select(
        "contact_id",
        "first_fetched_at",
        "last_fetched_at",
        F.col("versions").cast("long").alias("versions"),
        (~F.col("first.street").eqNullSafe(F.col("last.street"))).alias("street_changed"),
        (~F.col("first.job_title").eqNullSafe(F.col("last.job_title"))).alias("title_changed"),
    )


def stale_contact_details(details: DataFrame, max_age_days: int = 365) -> DataFrame:
    """Current records whose provider verification is more than ``max_age_days`` older than the fetch."""
    cur = latest_details(details, ["last_updated_date"])
    age_s = F.unix_micros("fetched_at") - F.unix_micros("last_updated_date")
    return cur.where(age_s > F.lit(max_age_days * 86400 * 1_000_000)).select(
        "contact_id",
        "last_updated_date",
        "fetched_at",
        F.floor(age_s / F.lit(86400 * 1_000_000)).cast("int").alias("age_days"),
    )


def enrichment_coverage(contacts: DataFrame, details: DataFrame) -> DataFrame:
    """Per company: distinct directory contacts, how many have an enrichment record, and the share."""
    people = contacts.where(F.col("company_id").isNotNull()).select("company_id", "contact_id").distinct()
    enriched = details.select("contact_id").distinct().withColumn("has_detail", F.lit(1))
    per = people.join(enriched, "contact_id", "left").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.count("has_detail").alias("enriched")
    )
    return per.select(
        "company_id",
        F.col("contacts").cast("long").alias("contacts"),
        F.col("enriched").cast("long").alias("enriched"),
        (F.col("enriched") / F.col("contacts")).cast("double").alias("coverage"),
    )


# Plain-SQL statements of the enrichment reports (DuckDB dialect, input tables as views).
STALE_CONTACT_DETAILS_SQL = """
WITH cur AS (SELECT contact_id, arg_max(last_updated_date, fetched_at) AS last_updated_date, max(fetched_at) AS fetched_at
             FROM contact_details GROUP BY contact_id)
SELECT contact_id, last_updated_date, fetched_at,
       CAST(floor((epoch_us(fetched_at) - epoch_us(last_updated_date)) / 86400000000.0) AS INTEGER) AS age_days
FROM cur WHERE epoch_us(fetched_at) - epoch_us(last_updated_date) > 365 * 86400 * 1000000::BIGINT
"""

ENRICHMENT_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT company_id, contact_id FROM contacts WHERE company_id IS NOT NULL),
d AS (SELECT DISTINCT contact_id FROM contact_details)
SELECT p.company_id, count(*) AS contacts, count(d.contact_id) AS enriched,
       CAST(count(d.contact_id) AS DOUBLE) / count(*) AS coverage
FROM p LEFT JOIN d USING (contact_id) GROUP BY p.company_id
"""

CURRENT_CONTACT_DETAILS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY fetched_at DESC) AS rn,
         min(fetched_at) OVER (PARTITION BY contact_id) AS first_fetched_at
  FROM contact_details
), v AS (SELECT contact_id, count(DISTINCT fetched_at) AS versions FROM contact_details GROUP BY contact_id)
SELECT r.contact_id, fetched_at, first_fetched_at, versions, last_updated_date, first_name, last_name, email, phone,
       mobile_phone, street, city, state, ZIPNORM AS zip, job_title, management_level, contact_accuracy_score,
       company.id AS company_id
FROM r JOIN v USING (contact_id) WHERE rn = 1
""".replace("ZIPNORM", zip_sql("r.zip"))

CONTACT_DETAIL_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT contact_id, fetched_at, street, job_title FROM contact_details),
f AS (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY fetched_at) AS a,
             row_number() OVER (PARTITION BY contact_id ORDER BY fetched_at DESC) AS z,
             count(*) OVER (PARTITION BY contact_id) AS versions FROM d)
SELECT x.contact_id, x.fetched_at AS first_fetched_at, y.fetched_at AS last_fetched_at, x.versions,
       x.street IS DISTINCT FROM y.street AS street_changed, x.job_title IS DISTINCT FROM y.job_title AS title_changed
FROM f x JOIN f y ON x.contact_id = y.contact_id AND x.a = 1 AND y.z = 1 WHERE x.versions >= 2
"""
