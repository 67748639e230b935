"""Small DataFrame operators the pipelines are built from, exposed for custom pulls.

Each is one or two DataFrame calls; they exist so a custom campaign can be composed from the
same steps the built-in pipelines use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.functions.text import name_key
from leadforge.operators.details import latest_details
from leadforge.operators.selection import top_n_per_group
from leadforge.operators.titles import with_best_title_score
from leadforge.params import DEFAULT, TARGET, Criteria


def plan_for_regions(plan: DataFrame, regions: list[int]) -> DataFrame:
    """The plan rows of the given regions."""
    return plan.where(F.col("region_id").isin(regions)).select(
        "region_id", "plan_row", "industry", "industry_codes", "titles", "pct", "per_site"
    )


def branches_for_regions(branches: DataFrame, regions: list[int]) -> DataFrame:
    """The branches of the given regions with their ZIP and headcount."""
    return branches.where(F.col("region_id").isin(regions)).select("region_id", "branch_id", "zip", "headcount")


def route_targets(targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split targets with a positive quota into the territory and the intent pull."""
    live = targets.where(F.col("quota") > 0)
    return live.where(F.col("pull") == "territory"), live.where(F.col("pull") != "territory")


def reachable(df: DataFrame) -> DataFrame:
    """Contacts with an e-mail or a mobile phone."""
    return df.where(F.coalesce(F.col("has_email"), F.lit(False)) | F.coalesce(F.col("has_mobile"), F.lit(False)))


def search_contacts(
    contacts: DataFrame,
    companies: DataFrame | None = None,
    company_name: str | None = None,
    email: str | None = None,
    phone: str | None = None,
    name: str | None = None,
    titles: list[str] | None = None,
    title_threshold: int = DEFAULT.title_threshold,
) -> DataFrame:
    """Contacts matching every given field (names and e-mail compared trimmed and
    case-insensitively, phones on digits only, titles by their best token-set score); fields left as None are not tested."""
    df = contacts
    if email is not None:
        df = df.where(F.lower(F.trim("email")) == email.strip().lower())
    if phone is not None:
        df = df.where(F.regexp_replace("phone", "[^0-9]", "") == "".join(ch for ch in phone if ch.isdigit()))
    if name is not None:
        df = df.where(name_key("full_name") == " ".join(name.split()).lower())
    if company_name is not None:
        if companies is None:
            raise ValueError("company_name needs the companies table")
        ids = companies.where(name_key("company_name") == " ".join(company_name.split()).lower()).select("company_id")
        df = df.join(ids, "company_id", "left_semi")
    if titles is not None:
        wanted = F.array(*map(F.lit, titles)).cast("array<string>")
        scored = with_best_title_score(df.withColumn("_wanted", wanted), "job_title", "_wanted", "_score")
        df = scored.where(F.col("_score") >= title_threshold).drop("_wanted", "_score")
    return df


def search_companies(companies: DataFrame, name: str, keyword: str | None = None, country: str = DEFAULT.country) -> DataFrame:
    """Active companies of ``country`` with the given name, optionally in an industry containing
    ``keyword``."""
    df = companies.where(~F.col("is_defunct") & (F.col("country") == country)).where(
        F.lower(F.trim("company_name")) == name.strip().lower()
    )
    if keyword:
        df = df.where(F.lower("industry_code").contains(keyword.strip().lower()))
    return df


def select_fields(details: DataFrame, fields: list[str]) -> DataFrame:
    """The requested enrichment fields (plus the contact id)."""
    return details.select("contact_id", *[f for f in fields if f != "contact_id"])


def enrich(df: DataFrame, details: DataFrame, fields: list[str]) -> DataFrame:
    """Attach ``fields`` of each contact's latest enrichment record; contacts without a record
    drop out."""
    return df.join(latest_details(details, [f for f in fields if f != "fetched_at"]), "contact_id")


def exclude_companies(df: DataFrame, taken: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Drop rows of companies that already gave the same target a lead."""
    k = [*(keys or TARGET), "company_id"]
    return df.join(taken.select(*k).distinct(), k, "left_anti")


def runners_up(candidates: DataFrame, tried: DataFrame, taken: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Candidates not yet tried, minus companies that have since been filled."""
    k = keys or TARGET
    rest = candidates.join(tried.select(*k, "contact_id").distinct(), [*k, "contact_id"], "left_anti")
    return exclude_companies(rest, taken, k)


def limit_candidates(df: DataFrame, keys: list[str], n: int, order_by: str = "contact_id") -> DataFrame:
    """Keep the first ``n`` rows per ``keys`` group in ``order_by`` order (exact, skew-safe)."""
    return top_n_per_group(df, keys, [F.col(order_by).asc()], n, "__n", order_by).drop("__n")


def top_signals(signals: DataFrame, max_signals: int = DEFAULT.max_signals, keys: list[str] | None = None) -> DataFrame:
    """Each target's strongest signals: score descending, then signal_id."""
    return top_n_per_group(
        signals, keys or TARGET, [F.col("signal_score").desc(), F.col("signal_id").asc()], max_signals, "signal_rank", "signal_id"
    )


def combine(*dfs: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicates; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def distinct_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).distinct()


def company_id_of(c: Column | str) -> Column:
    """Company id from a nested company value: a struct's ``id`` or the ``id`` of a JSON text."""
    c = F.col(c) if isinstance(c, str) else c
    as_text = F.get_json_object(F.to_json(F.struct(c.alias("company"))), "$.company")  # the same for both
    return F.get_json_object(as_text, "$.id").try_cast("long")


def customers_in_zips(customers: DataFrame, zips: DataFrame) -> DataFrame:
    """Customer accounts whose normalized service or billing ZIP is in ``zips`` (column ``zip``)."""
    from leadforge.functions.zips import normalize_zip

    z = zips.select("zip").distinct()
    by_service = customers.join(z, normalize_zip("service_zip") == z["zip"], "left_semi")
    by_billing = customers.join(z, normalize_zip("billing_zip") == z["zip"], "left_semi")
    return by_service.unionByName(by_billing).dropDuplicates(["account_id"])


def prospects_in_zips(prospects: DataFrame, zips: DataFrame) -> DataFrame:
    """Prospects whose normalized ZIP is in ``zips`` (column ``zip``)."""
    from leadforge.functions.zips import normalize_zip

    z = zips.select("zip").distinct()
    return prospects.join(z, normalize_zip(prospects["zip"]) == z["zip"], "left_semi")


def suppress_prospects(details: DataFrame, prospects: DataFrame, criteria: Criteria = DEFAULT) -> DataFrame:
    """Enriched contacts whose latest address matches no prospect address."""
    from leadforge.operators.suppression import contact_suppression

    return contact_suppression(details, None, prospects, criteria.address_threshold)


def suppress_customers(details: DataFrame, customers: DataFrame, criteria: Criteria = DEFAULT) -> DataFrame:
    """Enriched contacts whose latest address matches no customer service or billing address."""
    from leadforge.operators.suppression import contact_suppression

    return contact_suppression(details, customers, None, criteria.address_threshold)
