"""Paged territory pull: fill targets round by round from 50-hit pages of search results.

This reproduces how a page-by-page search client fills a target: each round reads the next
page, tops the pool up with earlier runners-up, picks one contact per open company and enriches
and suppresses only those picks. The rounds of one target depend on each other, so they run
per target in ``applyInPandas``. A target's input is bounded by the page limit (at most
``max_pages * page_size`` hits, cut exactly with a per-target top-N on contact_id), so no group
can grow with the data; targets are spread over tasks by Spark's shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.operators.allocation import targets_for
from leadforge.operators.search import eligible_contacts, radius_industry_matches
from leadforge.operators.selection import top_n_per_group
from leadforge.operators.titles import with_best_title_score
from leadforge.params import TARGET
from leadforge.plans.leads import CampaignInputs, unsuppressed
from leadforge.session import materialize

OUTPUT = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("plan_row", T.IntegerType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("contact_id", T.LongType()),
        T.StructField("title_score", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
    ]
)


def fill_by_pages(hits: pd.DataFrame, page_size: int, max_pages: int, threshold: int) -> pd.DataFrame:
    """Run the rounds for one target.

    ``hits``: the target's hits (TARGET columns, quota, contact_id, company_id, title_score,
    reachable, usable) where ``usable`` means the contact has an enrichment record that survives
    suppression. Returns the accepted leads with the round of acceptance.
    """
    empty = pd.DataFrame({f.name: pd.Series(dtype="object") for f in OUTPUT.fields})
    if hits.empty:
        return empty
    hits = hits.sort_values("contact_id", kind="stable").reset_index(drop=True)
    hits["page"] = hits.index // page_size + 1
    quota = int(hits["quota"].iloc[0])
    key = {c: hits[c].iloc[0] for c in TARGET}
    closed: set = set()
    accepted: list[dict] = []
    runners = hits.iloc[0:0]
    for k in range(1, max_pages + 1):
        if len(accepted) >= quota:
            break
        page = hits[hits["page"] == k]
        if page.empty:
            break
        fresh = page[~page["company_id"].isin(closed) & page["reachable"] & (page["title_score"] >= threshold)]
        pool = pd.concat([fresh, runners[~runners["company_id"].isin(closed)]])
        pool = pool.drop_duplicates("contact_id").sort_values(["title_score", "contact_id"], ascending=[False, True])
        picks = pool.drop_duplicates("company_id", keep="first")
        take = picks.head(quota - len(accepted))
        for row in take.itertuples(index=False):
            if row.usable:
                accepted.append(
                    {**key, "company_id": row.company_id, "contact_id": row.contact_id, "title_score": row.title_score, "round": k}
                )
                closed.add(row.company_id)
        runners = pool[~pool["contact_id"].isin(take["contact_id"])]
    if not accepted:
        return empty
    return pd.DataFrame(accepted)[[f.name for f in OUTPUT.fields]]


def paged_territory_leads(tables, inputs: CampaignInputs) -> DataFrame:
    """Territory targets filled the paging way, with one contact per company."""
    c = inputs.criteria
    targets = targets_for(inputs.targets, "territory")
    eligible = eligible_contacts(tables.contacts, tables.companies, c)
    cands = radius_industry_matches(eligible, targets, inputs.nearby, carry=["job_title", "has_email", "has_mobile"])
    limit = c.page_size * c.max_pages
    hits = top_n_per_group(cands, TARGET, [F.col("contact_id").asc()], limit, "__hit", "contact_id").drop("__hit")
    hits = materialize(hits.join(F.broadcast(targets.select(*TARGET, "titles", "quota")), TARGET))
    usable = unsuppressed(tables, c, hits).select("contact_id").withColumn("usable", F.lit(True))
    hits = with_best_title_score(hits, "job_title", "titles", "title_score")
    hits = hits.join(usable, "contact_id", "left").select(
        *TARGET,
        "quota",
        "contact_id",
        "company_id",
        "title_score",
        (F.coalesce(F.col("has_email"), F.lit(False)) | F.coalesce(F.col("has_mobile"), F.lit(False))).alias("reachable"),
        F.coalesce(F.col("usable"), F.lit(False)).alias("usable"),
    )
    page_size, max_pages, threshold = c.page_size, c.max_pages, c.title_threshold

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fill_by_pages(pdf, page_size, max_pages, threshold)

    return hits.groupBy(*TARGET).applyInPandas(run, OUTPUT)
