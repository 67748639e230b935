"""Plans around the monthly campaign: several months in turn, what-if scenarios, and what became of its leads."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.functions.sqltext import zip_sql
from leadforge.functions.zips import normalize_zip
from leadforge.operators.allocation import campaign_targets
from leadforge.operators.details import latest_details
from leadforge.operators.geo import branch_nearby_zips
from leadforge.operators.selection import cap_to_quota, pick_per_company
from leadforge.operators.suppression import contact_addresses, list_addresses, match_addresses, matched_pairs_sql
from leadforge.params import DEFAULT, TARGET, Criteria
from leadforge.plans.leads import (
    CampaignInputs,
    campaign_columns,
    fill_report,
    monthly_lead_campaign,
    monthly_lead_campaign_sql,
    select_leads,
    titled_candidates,
    with_kept_address,
)
from leadforge.session import materialize
from leadforge.sources.files import deliver_campaign

QUARTER = (
    DEFAULT,
    replace(
        DEFAULT, month="2022-12", budget=3000, topics=("Termite Inspection", "Waste Hauling"),
        signal_start=dt.date(2022, 10, 1), signal_end=dt.date(2022, 11, 30),
    ),
    replace(
        DEFAULT, month="2023-01", budget=1000, topics=("Food Plant Pest Audits",),
        signal_start=dt.date(2022, 11, 1), signal_end=dt.date(2022, 12, 31),
    ),
)

#: The second search for targets that the first pull left short.
WIDER = replace(DEFAULT, radius_miles=100.0, signal_end=dt.date(2022, 11, 30))

SCENARIOS = {
    "base": DEFAULT,
    "no_billing": replace(DEFAULT, suppress=("prospect", "service")),
    "no_suppression": replace(DEFAULT, suppress=()),
    "budget_4000": replace(DEFAULT, budget=4000),
    "radius_100": replace(DEFAULT, radius_miles=100.0),
}


def consecutive_campaigns(tables, months: tuple[Criteria, ...], out_root: str) -> DataFrame:
    """The leads of several months, pulled in turn, so that nobody is delivered in two of them.

    People in ``delivered_leads`` from before the first month are left out as well. Each month's leads
    and fill report go to the month's folder in ``out_root``, which a rerun replaces.
    """
    delivered = tables.delivered_leads.where(F.col("delivery_month") < months[0].month).select("contact_id")
    pulled = []
    for criteria in months:
        fresh = tables.replacing(contacts=tables.contacts.join(delivered, "contact_id", "left_anti"))
        inputs = CampaignInputs.build(fresh, criteria)
        leads = materialize(monthly_lead_campaign(fresh, inputs))
        deliver_campaign(leads, fill_report(inputs.targets, leads), out_root, criteria.month)
        delivered = delivered.unionByName(leads.select("contact_id"))
        pulled.append(leads.select(F.lit(criteria.month).alias("month"), "*"))
    result = pulled[0]
    for leads in pulled[1:]:
        result = result.unionByName(leads)
    return result


def repeated_leads(leads: DataFrame, delivered: DataFrame, month: str) -> DataFrame:
    """The month's leads whose contact was delivered before ``month``, with the first, the last and the number of months."""
    earlier = delivered.where(F.col("delivery_month") < month).join(leads.select("contact_id").distinct(), "contact_id", "left_semi")
    history = earlier.groupBy("contact_id").agg(
        F.min("delivery_month").alias("first_month"),
        F.max("delivery_month").alias("last_month"),
        F.countDistinct("delivery_month").alias("months"),
    )
    return leads.select(*TARGET, "company_id", "contact_id").join(history, "contact_id").select(
        *TARGET, "company_id", "contact_id", "first_month", "last_month", "months"
    )


def refilled(candidates: DataFrame, leads: DataFrame, report: DataFrame) -> DataFrame:
    """The ``candidates`` that make up for the shortfall in ``report``, best first.

    ``leads`` were delivered already: of their companies, a target takes no more than ``per_site`` leaves open.
    """
    short = report.where("shortfall > 0").select(*TARGET, "shortfall")
    taken = leads.groupBy(*TARGET, "company_id").agg(F.count("*").alias("taken"))
    open_ = candidates.join(short, TARGET).join(taken, [*TARGET, "company_id"], "left")
    open_ = open_.withColumn("places", F.col("per_site") - F.coalesce("taken", F.lit(0))).where("places > 0")
    return cap_to_quota(pick_per_company(open_, "places"), "shortfall")


def enrichment_worklist(tables, inputs: CampaignInputs) -> DataFrame:
    """Contacts without an enrichment record that could fill the targets which the campaign leaves short.

    They pass every candidate test but suppression, which needs an address. Each short target takes as
    many as it lacks, and no more of a company than ``per_site`` leaves open.
    """
    leads = materialize(monthly_lead_campaign(tables, inputs))
    unknown = tables.replacing(contacts=tables.contacts.join(tables.contact_details.select("contact_id"), "contact_id", "left_anti"))
    chosen = refilled(titled_candidates(unknown, inputs), leads, fill_report(inputs.targets, leads))
    return chosen.groupBy("contact_id").agg(
        F.first("company_id").alias("company_id"), F.count("*").alias("targets"), F.max("title_score").alias("title_score")
    )


def shortfall_leads(tables, targets: DataFrame, leads: DataFrame, wider: Criteria) -> DataFrame:
    """New leads for the ``targets`` that ``leads`` left short, searched under the ``wider`` criteria.

    People who are a lead of any target already are no candidates.
    """
    report = materialize(fill_report(targets, leads).where("shortfall > 0"))
    fresh = tables.replacing(contacts=tables.contacts.join(leads.select("contact_id"), "contact_id", "left_anti"))
    short = materialize(targets.join(report.select(*TARGET), TARGET, "left_semi"))
    nearby = materialize(branch_nearby_zips(tables.branches, tables.zip_centroids, wider.radius_miles))
    inputs = CampaignInputs(short, nearby, wider)
    candidates = with_kept_address(fresh, inputs, titled_candidates(fresh, inputs))
    return campaign_columns(refilled(candidates, leads, report))


def campaign_scenarios(tables, scenarios: dict[str, Criteria]) -> DataFrame:
    """Per scenario and target: its quota, its leads, and those gained and lost against the first scenario.

    Scenarios that differ only in budget or suppression share one search for candidates, made for the largest
    budget: a target that a smaller one still pays for has the same candidates.
    """
    largest = max(criteria.budget for criteria in scenarios.values())
    searches, base, rows = {}, None, None
    for name, criteria in scenarios.items():
        search = replace(criteria, month=DEFAULT.month, budget=largest, suppress=(), address_threshold=DEFAULT.address_threshold)
        if search not in searches:
            inputs = CampaignInputs.build(tables, search)
            searches[search] = inputs, materialize(titled_candidates(tables, inputs).drop("quota"))
        inputs, candidates = searches[search]
        targets = materialize(campaign_targets(tables.region_plan, tables.branches, criteria.budget))
        found = with_kept_address(
            tables, CampaignInputs(targets, inputs.nearby, criteria), candidates.join(targets.select(*TARGET, "quota"), TARGET)
        )
        leads = materialize(select_leads(found).select(*TARGET, "contact_id"))
        base = leads if base is None else base
        both = leads.withColumn("now", F.lit(1)).join(base.withColumn("before", F.lit(1)), [*TARGET, "contact_id"], "full")
        counts = both.groupBy(*TARGET).agg(
            F.count("now").alias("delivered"),
            F.count_if(F.col("before").isNull()).alias("gained"),
            F.count_if(F.col("now").isNull()).alias("lost"),
        )
        found = targets.join(counts, TARGET, "left").select(
            F.lit(name).alias("scenario"), *TARGET, "pull", "quota",
            *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("delivered", "gained", "lost")),
        )
        rows = found if rows is None else rows.unionByName(found)
    return rows


def with_email(leads: DataFrame, details: DataFrame) -> DataFrame:
    """Leads with their latest record's contact data; ``email`` is trimmed, in lower case, and null if blank."""
    wanted = details.join(leads.select("contact_id").distinct(), "contact_id", "left_semi")
    fields = ["email", "first_name", "last_name", "job_title", "company", "phone", "mobile_phone"]
    latest = latest_details(wanted, [*fields, "direct_phone_do_not_call", "mobile_phone_do_not_call"])
    email = F.lower(F.trim("email"))

    def callable_(number: str, barred: str) -> Column:
        return F.when(~F.coalesce(F.col(barred), F.lit(False)), F.col(number)).alias(number)

    return leads.join(latest, "contact_id", "left").select(
        *TARGET, "contact_id", "title_score", F.when(email != "", email).alias("email"), "first_name", "last_name", "job_title",
        F.col("company.name").alias("company_name"),
        callable_("phone", "direct_phone_do_not_call"), callable_("mobile_phone", "mobile_phone_do_not_call"),
    )


def marketing_upload(leads: DataFrame) -> DataFrame:
    """One row per e-mail address of ``with_email`` leads: its best-titled contact, and the branches that want it."""
    fields = ["contact_id", "first_name", "last_name", "job_title", "company_name", "phone", "mobile_phone"]
    best = F.min_by(F.struct(*fields), F.struct(-F.col("title_score"), "contact_id"))
    found = leads.where("email IS NOT NULL").groupBy("email").agg(best.alias("c"), F.array_sort(F.collect_set("branch_id")).alias("branches"))
    return found.select("email", "c.*", "branches")


def lead_conversion(delivered: DataFrame, details: DataFrame, customers: DataFrame, threshold: int = DEFAULT.address_threshold) -> DataFrame:
    """Per delivery month and pull: how many people became customers, at their address, in that month or later."""
    leads = delivered.select("delivery_month", "pull", "contact_id").distinct()
    known = details.join(leads.select("contact_id").distinct(), "contact_id", "left_semi")
    addresses = contact_addresses(known).select("contact_id", F.col("street").alias("l_street"), F.col("zip").alias("l_zip"))
    opened = F.date_format(F.to_utc_timestamp("opened_at", F.current_timezone()), "yyyy-MM")
    accounts = customers.groupBy(F.col("service_street").alias("r_street"), normalize_zip("service_zip").alias("r_zip")).agg(F.max(opened).alias("opened"))
    matches = match_addresses(addresses.select("l_street", "l_zip").distinct(), accounts, threshold)
    latest = matches.groupBy("l_street", "l_zip").agg(F.max("opened").alias("opened"))
    people = addresses.join(latest, ["l_street", "l_zip"]).select("contact_id", "opened")
    found = leads.join(people, "contact_id", "left").groupBy("delivery_month", "pull").agg(
        F.count("*").alias("leads"), F.count_if(F.col("opened") >= F.col("delivery_month")).alias("converted")
    )
    return found.withColumn("share", F.col("converted") / F.col("leads"))


def missed_suppressions(
    delivered: DataFrame, details: DataFrame, customers: DataFrame, prospects: DataFrame, threshold: int = DEFAULT.address_threshold
) -> DataFrame:
    """Delivered leads whose address was on a suppression list before their delivery month began.

    Both sides are taken as they were known at that moment (00:00 UTC of the month's first day): the contact's latest
    record fetched before it, and the prospects and accounts that existed. One row per lead and list, with the
    number of matching entries and the time from which the first of them was known.
    """
    start = F.when(F.col("delivery_month").rlike(r"^\d{4}-\d{2}$"), F.concat("delivery_month", F.lit("-01T00:00:00Z")).try_cast("timestamp"))
    leads = delivered.select("delivery_month", "branch_id", "plan_row", "contact_id").distinct()
    people = leads.select("delivery_month", "contact_id", start.alias("start")).distinct().where("start IS NOT NULL")
    then = people.join(details.select("contact_id", "street", "zip", "fetched_at"), "contact_id").where("fetched_at < start")
    then = then.groupBy("delivery_month", "contact_id", "start").agg(F.max_by(F.struct("street", "zip"), "fetched_at").alias("d"))
    addresses = materialize(
        then.select("delivery_month", "contact_id", "start", F.col("d.street").alias("l_street"), normalize_zip("d.zip").alias("l_zip"))
    )
    accounts = customers.select(F.explode(F.array(F.lit("service"), F.lit("billing"))).alias("list"), F.col("account_id").alias("list_id"), F.col("opened_at").alias("since"))
    since = accounts.unionByName(prospects.select(F.lit("prospect").alias("list"), F.col("prospect_id").alias("list_id"), F.col("created_at").alias("since")))
    listed = list_addresses(customers, prospects).join(since, ["list", "list_id"])
    listed = listed.withColumnsRenamed({"street": "r_street", "zip": "r_zip"})
    matches = match_addresses(addresses.select("l_street", "l_zip").distinct(), listed, threshold)
    known = addresses.join(matches.drop("r_street", "r_zip", "score"), ["l_street", "l_zip"]).where("since < start")
    found = known.groupBy("delivery_month", "contact_id", "list").agg(F.countDistinct("list_id").alias("matches"), F.min("since").alias("known_since"))
    return leads.join(found, ["delivery_month", "contact_id"]).select(
        "delivery_month", "branch_id", "plan_row", "contact_id", "list", "matches", "known_since"
    )


def missed_suppressions_sql() -> str:
    then = f"""
SELECT delivery_month, contact_id, start, arg_max(struct_pack(s := street), fetched_at).s AS street,
       {zip_sql('arg_max(struct_pack(z := d.zip), fetched_at).z')} AS zip
FROM (SELECT DISTINCT delivery_month, contact_id, TRY_CAST(delivery_month || '-01 00:00:00+00' AS TIMESTAMPTZ) AS start FROM delivered_leads) m
JOIN contact_details d USING (contact_id) WHERE fetched_at < start GROUP BY 1, 2, 3"""
    listed = f"""
SELECT 'prospect' AS list, prospect_id AS list_id, created_at AS since, street, {zip_sql('zip')} AS zip FROM prospects
UNION ALL SELECT 'service', account_id, opened_at, service_street, {zip_sql('service_zip')} FROM customer_accounts
UNION ALL SELECT 'billing', account_id, opened_at, billing_street, {zip_sql('billing_zip')} FROM customer_accounts"""
    pairs = matched_pairs_sql(then, listed, "l.delivery_month, l.contact_id, l.start", "r.list, r.list_id, r.since")
    return f"""
SELECT l.delivery_month, branch_id, plan_row, l.contact_id, list, count(DISTINCT list_id) AS matches, min(since) AS known_since
FROM (SELECT DISTINCT delivery_month, branch_id, plan_row, contact_id FROM delivered_leads) l
JOIN ({pairs}) p ON p.delivery_month = l.delivery_month AND p.contact_id = l.contact_id AND since < start
GROUP BY 1, 2, 3, 4, 5
"""


def repeated_leads_sql() -> str:
    return f"""
SELECT l.region_id, l.branch_id, l.plan_row, l.company_id, l.contact_id, min(d.delivery_month) AS first_month,
       max(d.delivery_month) AS last_month, count(DISTINCT d.delivery_month) AS months
FROM ({monthly_lead_campaign_sql()}) l JOIN delivered_leads d ON d.contact_id = l.contact_id AND d.delivery_month < '{DEFAULT.month}'
GROUP BY 1, 2, 3, 4, 5
"""


def marketing_upload_sql() -> str:
    from leadforge.functions.sqltext import latest_by_sql

    return f"""
WITH d AS ({latest_by_sql("contact_details", "contact_id", "fetched_at DESC")}),
l AS (SELECT lower(trim(d.email)) AS mail, m.branch_id, m.title_score, d.*
      FROM ({monthly_lead_campaign_sql()}) m JOIN d USING (contact_id) WHERE trim(d.email) <> ''),
b AS (SELECT mail, list_sort(list(DISTINCT branch_id)) AS branches FROM l GROUP BY 1)
SELECT l.mail AS email, contact_id, first_name, last_name, job_title, company.name AS company_name,
       CASE WHEN direct_phone_do_not_call IS NOT true THEN phone END AS phone,
       CASE WHEN mobile_phone_do_not_call IS NOT true THEN mobile_phone END AS mobile_phone, branches
FROM l JOIN b USING (mail) QUALIFY row_number() OVER (PARTITION BY mail ORDER BY title_score DESC, contact_id) = 1
"""


def lead_conversion_sql() -> str:
    from leadforge.operators.suppression import ADDRESS_MATCH_PAIRS_SQL

    return f"""
WITH l AS (SELECT DISTINCT delivery_month, pull, contact_id FROM delivered_leads),
m AS (SELECT contact_id, max(strftime(opened_at, '%Y-%m')) AS opened
      FROM ({ADDRESS_MATCH_PAIRS_SQL}) p JOIN customer_accounts a ON a.account_id = p.list_id WHERE p.list = 'service' GROUP BY 1)
SELECT delivery_month, pull, count(*) AS leads, count(*) FILTER (WHERE opened >= delivery_month) AS converted,
       count(*) FILTER (WHERE opened >= delivery_month) / count(*) AS share
FROM l LEFT JOIN m USING (contact_id) GROUP BY 1, 2
"""
