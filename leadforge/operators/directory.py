"""The contact directory, kept up to date from stored search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions.sqltext import latest_by_sql
from leadforge.sources.responses import SEARCH_PAGE_HITS_SQL

REFRESHED = ["company_id", "job_title", "has_email", "has_mobile", "accuracy"]


def refreshed_directory(contacts: DataFrame, hits: DataFrame) -> DataFrame:
    """``contacts`` with newer search hits merged in, one row per contact, and the ``source`` of each row.

    A contact's latest hit replaces its values if it is later than ``updated_at``; where the hit has
    null, the stored value stays. Contacts that only the hits know are added, with null in the
    columns that hits lack.
    """
    order = F.struct("fetched_at", "response_id", "position")
    latest = hits.where("contact_id IS NOT NULL").groupBy("contact_id").agg(F.max_by(F.struct("fetched_at", *REFRESHED), order).alias("hit"))
    both = contacts.dropDuplicates(["contact_id"]).join(latest, "contact_id", "full")
    wins = F.col("hit").isNotNull() & (F.col("updated_at").isNull() | (F.col("hit.fetched_at") > F.col("updated_at")))
    both = both.withColumn("source", F.when(wins, "response").otherwise("directory"))
    newer = {c: F.when(F.col("source") == "response", F.coalesce(f"hit.{c}", c)).otherwise(F.col(c)) for c in REFRESHED}
    newer["updated_at"] = F.when(F.col("source") == "response", F.col("hit.fetched_at")).otherwise(F.col("updated_at"))
    return both.withColumns(newer).select(*contacts.columns, "source")


DIRECTORY_REFRESH_SQL = f"""
WITH h AS ({latest_by_sql(f"({SEARCH_PAGE_HITS_SQL})", "contact_id", "fetched_at DESC, response_id DESC, position DESC")}),
c AS ({latest_by_sql("contacts", "contact_id", "updated_at DESC")}),
b AS (SELECT coalesce(c.contact_id, h.contact_id) AS contact_id, h.contact_id IS NOT NULL
             AND (c.contact_id IS NULL OR h.fetched_at > c.updated_at) AS wins, c, h FROM c FULL JOIN h ON c.contact_id = h.contact_id)
SELECT contact_id, {", ".join(f"CASE WHEN wins THEN coalesce(h.{c}, c.{c}) ELSE c.{c} END AS {c}" for c in REFRESHED)},
       CASE WHEN wins THEN h.fetched_at ELSE c.updated_at END AS updated_at,
       CASE WHEN wins THEN 'response' ELSE 'directory' END AS source
FROM b WHERE contact_id IS NOT NULL
"""
