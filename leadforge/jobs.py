"""Job entry points: each takes a session and the folder holding the input tables and returns
the result DataFrame (lazy; nothing is collected).

These are the functions a scheduler or notebook calls. They wire the input tables to the
operators in ``leadforge.operators`` and ``leadforge.plans`` with the default campaign criteria.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.operators import allocation, details, directory, erasure, geo, search, suppression, titles
from leadforge.params import DEFAULT, TARGET, Criteria
from leadforge.plans import exclusive, leads, months, recipients, reports, requests
from leadforge.session import materialize, run_folder
from leadforge.sources import responses
from leadforge.sources.files import append_version, deliver_campaign, last_version, write_csv, write_table
from leadforge.sources.tables import SCHEMAS, Tables, table_path


def _t(spark: SparkSession, path: str) -> Tables:
    return Tables(spark, path)


def _inputs(spark: SparkSession, path: str, criteria: Criteria = DEFAULT) -> tuple[Tables, leads.CampaignInputs]:
    t = _t(spark, path)
    return t, leads.CampaignInputs.build(t, criteria)


# -- stored responses -------------------------------------------------------------------------


def search_page_hits(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """The hits of all search pages. Responses whose body is not JSON are written to ``quarantine``, by default a new folder."""
    stored = _t(spark, path).api_responses
    responses.quarantined_responses(stored).write.parquet(quarantine or run_folder(spark, "quarantine"))
    return responses.search_page_hits(stored)


def intent_page_signals(spark: SparkSession, path: str) -> DataFrame:
    return responses.intent_page_signals(_t(spark, path).api_responses)


def enrichment_records(spark: SparkSession, path: str) -> DataFrame:
    return responses.enrichment_records(_t(spark, path).api_responses)


def failed_responses(spark: SparkSession, path: str) -> DataFrame:
    return responses.failed_responses(_t(spark, path).api_responses)


def arrival_order_picks(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return responses.arrival_order_picks(t.api_responses, t.contacts)


# -- reference data and allocation ------------------------------------------------------------


def zip_normalization(spark: SparkSession, path: str) -> DataFrame:
    return reports.zip_normalization(_t(spark, path))


def plan_checks(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return allocation.plan_checks(t.region_plan, t.branches, t.zip_centroids, t.companies)


def branch_budgets(spark: SparkSession, path: str) -> DataFrame:
    return allocation.branch_budgets(_t(spark, path).branches, DEFAULT.budget)


def campaign_targets(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return allocation.campaign_targets(t.region_plan, t.branches, DEFAULT.budget)


def region_quota_summary(spark: SparkSession, path: str) -> DataFrame:
    return allocation.region_quota_summary(campaign_targets(spark, path))


def branch_nearby_zips(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return geo.branch_nearby_zips(t.branches, t.zip_centroids, DEFAULT.radius_miles)


def branch_overlap(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return geo.branch_overlap(t.branches, t.zip_centroids, DEFAULT.radius_miles)


def nearest_branch_by_company(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return geo.nearest_branch_by_company(t.companies, t.branches, t.zip_centroids, DEFAULT.radius_miles)


# -- search -----------------------------------------------------------------------------------


def eligible_contacts(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return search.eligible_contacts(t.contacts, t.companies, DEFAULT)


def qualified_signals(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return search.qualified_signals(t.intent_signals, t.companies, DEFAULT)


def title_match_scores(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return titles.title_match_scores(t.contacts, t.region_plan)


def territory_candidates(spark: SparkSession, path: str) -> DataFrame:
    t, inp = _inputs(spark, path)
    el = search.eligible_contacts(t.contacts, t.companies, DEFAULT)
    return search.territory_candidates(inp.targets, inp.nearby, el)


def company_id_lookup(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.company_id_lookup(t.company_queries, t.companies)


# -- enrichment and suppression ---------------------------------------------------------------


def current_contact_details(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Merge the folder's enrichment records into the current-details table at ``table`` (by default a new one) and read it."""
    current = details.current_details_table(spark, table or run_folder(spark, "current_details"))
    current.update(details.detail_states(_t(spark, path).contact_details), merge=True)
    return details.current_contact_details(current)


def contact_detail_changes(spark: SparkSession, path: str) -> DataFrame:
    return details.contact_detail_changes(_t(spark, path).contact_details)


def stale_contact_details(spark: SparkSession, path: str) -> DataFrame:
    return details.stale_contact_details(_t(spark, path).contact_details)


def enrichment_coverage(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return details.enrichment_coverage(t.contacts, t.contact_details)


def suppression_addresses(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Write the clean address list to ``table``, which suppression runs read, and return it."""
    t = _t(spark, path)
    return suppression.write_suppression_addresses(t.customer_accounts, t.prospects, table or run_folder(spark, "addresses"))


def address_match_pairs(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return suppression.address_match_pairs(t.contact_details, t.customer_accounts, t.prospects)


def approximate_address_matches(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return suppression.address_match_pairs(t.contact_details, t.customer_accounts, t.prospects, prune=True).select(
        "contact_id", "list", "list_id", "score"
    )


def contact_suppression(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Enriched contacts at no listed address; ``table`` is a written address list, by default a new one."""
    lists = spark.read.parquet(table) if table else suppression_addresses(spark, path)
    return suppression.contact_suppression(_t(spark, path).contact_details, None, None, lists=lists)


def suppression_lists_for_zips(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return suppression.suppression_lists_for_zips(t.contact_details, t.customer_accounts, t.prospects)


def prospect_customer_overlap(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return suppression.prospect_customer_overlap(t.prospects, t.customer_accounts)


def customer_penetration_by_branch(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return suppression.customer_penetration_by_branch(t.branches, t.zip_centroids, t.companies, t.customer_accounts)


# -- lead pipelines ---------------------------------------------------------------------------


def territory_leads(spark: SparkSession, path: str, criteria: Criteria = DEFAULT) -> DataFrame:
    return leads.territory_leads(*_inputs(spark, path, criteria))


def intent_companies(spark: SparkSession, path: str, criteria: Criteria = DEFAULT) -> DataFrame:
    return leads.intent_companies(*_inputs(spark, path, criteria))


def intent_company_contacts(spark: SparkSession, path: str, criteria: Criteria = DEFAULT) -> DataFrame:
    return leads.intent_company_contacts(*_inputs(spark, path, criteria)).select(
        "region_id", "branch_id", "plan_row", "company_id", "contact_id"
    )


def intent_leads(spark: SparkSession, path: str, criteria: Criteria = DEFAULT) -> DataFrame:
    return leads.intent_leads(*_inputs(spark, path, criteria))


def _delivered(spark: SparkSession, path: str, out_root: str | None, criteria: Criteria) -> tuple[DataFrame, DataFrame]:
    """The month's leads, bare and with their details, after writing them with their fill report."""
    t = _t(spark, path)
    inp = leads.CampaignInputs.build(t, criteria)
    campaign = materialize(leads.monthly_lead_campaign(t, inp))
    detailed = materialize(leads.lead_details(campaign, t.contact_details))
    deliver_campaign(detailed, leads.fill_report(inp.targets, campaign), out_root or run_folder(spark, "campaign"), criteria.month)
    return campaign, detailed


def monthly_lead_campaign(spark: SparkSession, path: str, out_root: str | None = None, criteria: Criteria = DEFAULT) -> DataFrame:
    """Pull the month's leads and deliver them as CSV, with a fill report, to the month's folder in ``out_root``."""
    return _delivered(spark, path, out_root, criteria)[0]


def fill_report(spark: SparkSession, path: str, criteria: Criteria = DEFAULT) -> DataFrame:
    t, inp = _inputs(spark, path, criteria)
    return leads.fill_report(inp.targets, leads.monthly_lead_campaign(t, inp))


def cross_target_leads(spark: SparkSession, path: str, criteria: Criteria = DEFAULT) -> DataFrame:
    return leads.cross_target_leads(leads.monthly_lead_campaign(*_inputs(spark, path, criteria)))


def lead_file_export(spark: SparkSession, path: str, out_root: str | None = None, criteria: Criteria = DEFAULT) -> DataFrame:
    """Deliver the month's leads and return the rows of the delivered file."""
    return _delivered(spark, path, out_root, criteria)[1]


def quarter_campaign(spark: SparkSession, path: str, out_root: str | None = None, settings: tuple[Criteria, ...] = months.QUARTER) -> DataFrame:
    """Pull several months in turn, each with its own settings, and deliver each to its own folder in ``out_root``."""
    return months.consecutive_campaigns(_t(spark, path), settings, out_root or run_folder(spark, "quarter"))


def campaign_month_diff(spark: SparkSession, path: str, criteria: Criteria = DEFAULT) -> DataFrame:
    """This month's leads who were delivered in an earlier month."""
    t, inp = _inputs(spark, path, criteria)
    return months.repeated_leads(materialize(leads.monthly_lead_campaign(t, inp)), t.delivered_leads, criteria.month)


def enrichment_worklist(spark: SparkSession, path: str, criteria: Criteria = DEFAULT) -> DataFrame:
    """Contacts whose details should be fetched next."""
    return months.enrichment_worklist(*_inputs(spark, path, criteria))


def campaign_scenarios(spark: SparkSession, path: str) -> DataFrame:
    """The month's campaign under other settings, target by target."""
    return months.campaign_scenarios(_t(spark, path), months.SCENARIOS)


def _write_upload(found: DataFrame, details: DataFrame, folder: str) -> DataFrame:
    """Write leads for the marketing tool under ``folder``, and those without an e-mail address apart from them."""
    contacts = materialize(months.with_email(found, details))
    upload = materialize(months.marketing_upload(contacts))
    write_csv(upload, f"{folder}/upload")
    write_csv(contacts.where("email IS NULL"), f"{folder}/without_email")
    return upload


def marketing_upload(spark: SparkSession, path: str, out_root: str | None = None, criteria: Criteria = DEFAULT) -> DataFrame:
    """Write the month's leads for the marketing tool, and those without an e-mail address apart from them."""
    t, inp = _inputs(spark, path, criteria)
    folder = f"{out_root or run_folder(spark, 'marketing')}/month={criteria.month}"
    return _write_upload(materialize(leads.monthly_lead_campaign(t, inp)), t.contact_details, folder)


def shortfall_campaign(
    spark: SparkSession, path: str, out_root: str | None = None, criteria: Criteria = DEFAULT, wider: Criteria = months.WIDER
) -> DataFrame:
    """Search again, under the ``wider`` criteria, for the targets that the month's campaign leaves short.

    The new leads, their fill report and their upload go to ``second_pull`` in the month's folder of
    ``out_root``; what else that folder holds stays as it is.
    """
    t, inp = _inputs(spark, path, criteria)
    first = materialize(leads.monthly_lead_campaign(t, inp))
    found = materialize(months.shortfall_leads(t, inp.targets, first, wider))
    short = leads.fill_report(inp.targets, first).where("shortfall > 0").select(*TARGET, F.col("shortfall").alias("quota"))
    folder = f"{out_root or run_folder(spark, 'campaign')}/month={criteria.month}/second_pull"
    write_csv(leads.lead_details(found, t.contact_details), f"{folder}/leads")
    write_csv(leads.fill_report(inp.targets.drop("quota").join(short, TARGET), found), f"{folder}/fill_report")
    _write_upload(found, t.contact_details, folder)
    return found


def exclusive_campaign(spark: SparkSession, path: str, criteria: Criteria = DEFAULT) -> DataFrame:
    """The month's leads, with nobody delivered to two targets: contested people go to the nearest branch."""
    return exclusive.exclusive_campaign(*_inputs(spark, path, criteria))


def recipient_lead_files(
    spark: SparkSession,
    path: str,
    out_root: str | None = None,
    criteria: Criteria = DEFAULT,
    fields: dict[str, tuple[str, ...]] = recipients.RECIPIENTS,
) -> DataFrame:
    """Deliver the month's leads to each recipient in ``fields``, as a CSV of just the enrichment fields that it names."""
    recipients.require_known_fields(fields)
    t, inp = _inputs(spark, path, criteria)
    found = materialize(recipients.recipient_rows(materialize(leads.monthly_lead_campaign(t, inp)), t.contact_details, fields))
    folder = f"{out_root or run_folder(spark, 'recipients')}/month={criteria.month}"
    for recipient, names in fields.items():
        write_csv(recipients.recipient_file(found, recipient, names), f"{folder}/recipient={recipient}")
    return found


def personal_data_erasure(spark: SparkSession, path: str, out: str | None = None, people: DataFrame | None = None) -> DataFrame:
    """Write the folder's tables without ``people`` (``contact_id``) to the folder ``out``, and count what was removed.

    By default these are the people whose latest record bars calls. Stored responses that are not valid JSON
    cannot be searched; they are listed in ``out/by_hand``.
    """
    t, out = _t(spark, path), out or run_folder(spark, "erasure")
    people = materialize((erasure.barred_contacts(t.contact_details) if people is None else people).select("contact_id").distinct())
    stores = ("contacts", "contact_details", "delivered_leads")
    for store in stores:
        write_table(getattr(t, store).join(people, "contact_id", "left_anti").select(SCHEMAS[store].names), table_path(out, store))
    write_table(erasure.erased_responses(t.api_responses, people), table_path(out, "api_responses"))
    write_table(responses.quarantined_responses(t.api_responses), f"{out}/by_hand")
    before, after = (
        {store: getattr(tables, store) for store in stores} | erasure.response_rows(tables.api_responses) for tables in (t, _t(spark, out))
    )
    return erasure.removal_counts(before, after, people)


def lead_conversion(spark: SparkSession, path: str) -> DataFrame:
    """How many delivered leads later became customers."""
    t = _t(spark, path)
    return months.lead_conversion(t.delivered_leads, t.contact_details, t.customer_accounts)


def directory_refresh(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Merge stored search responses into the directory ``table``, which starts as the folder's contacts.

    Each change adds a version to the table and leaves earlier ones in place, so a stopped run loses
    nothing; without changes nothing is written.
    """
    t = _t(spark, path)
    table = table or run_folder(spark, "directory")
    stored = last_version(spark, table)
    found = materialize(directory.refreshed_directory(t.contacts if stored is None else stored, responses.search_page_hits(t.api_responses)))
    if stored is None or not found.where("source = 'response'").isEmpty():
        append_version(found.drop("source"), table)
    return found.select("contact_id", *directory.REFRESHED, "updated_at", "source")


def territory_supply(spark: SparkSession, path: str, criteria: Criteria = DEFAULT) -> DataFrame:
    return leads.territory_supply(*_inputs(spark, path, criteria))


def best_contacts_per_company(spark: SparkSession, path: str, criteria: Criteria = DEFAULT) -> DataFrame:
    return leads.best_contacts_per_company(*_inputs(spark, path, criteria))


def request_matches(spark: SparkSession, path: str) -> DataFrame:
    return requests.request_matches(_t(spark, path), DEFAULT)


def request_leads(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return requests.request_leads(t.request_list, requests.lead_directory(t, DEFAULT), t.zip_centroids, DEFAULT)


def request_summary_by_manager(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return requests.request_summary_by_manager(t, request_leads(spark, path))


# -- reports ----------------------------------------------------------------------------------


def job_title_counts(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.job_title_counts(t.contacts, t.region_plan)


def duplicate_contact_emails(spark: SparkSession, path: str) -> DataFrame:
    return reports.duplicate_contact_emails(_t(spark, path).contacts)


def company_name_collisions(spark: SparkSession, path: str) -> DataFrame:
    return reports.company_name_collisions(_t(spark, path).companies)


def company_contact_counts(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.company_contact_counts(t.contacts, t.companies, DEFAULT)


def reference_checks(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.reference_checks(t.contacts, t.companies, t.intent_signals, t.contact_details)


def late_signal_arrivals(spark: SparkSession, path: str) -> DataFrame:
    return reports.late_signal_arrivals(_t(spark, path).intent_signals)


def signal_topic_weekly(spark: SparkSession, path: str) -> DataFrame:
    return reports.signal_topic_weekly(_t(spark, path).intent_signals)


def signal_score_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return reports.signal_score_quantiles(_t(spark, path).intent_signals)


def branch_industry_mix(spark: SparkSession, path: str) -> DataFrame:
    return reports.branch_industry_mix(_t(spark, path))


def branch_intent_heat(spark: SparkSession, path: str) -> DataFrame:
    return reports.branch_intent_heat(_t(spark, path))


def territory_reach_estimate(spark: SparkSession, path: str) -> DataFrame:
    return reports.territory_reach_estimate(_t(spark, path))


def title_threshold_sensitivity(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.title_threshold_sensitivity(t.contacts, t.companies, t.region_plan)


def paged_territory_leads(spark: SparkSession, path: str, criteria: Criteria = DEFAULT) -> DataFrame:
    from leadforge.plans import paged

    return paged.paged_territory_leads(*_inputs(spark, path, criteria))


# -- streams ----------------------------------------------------------------------------------


def intent_alert_stream(spark: SparkSession, path: str) -> DataFrame:
    from leadforge.streaming import jobs as streams

    return streams.intent_alert_stream(spark, path)


def contact_details_stream_merge(spark: SparkSession, path: str) -> DataFrame:
    from leadforge.streaming import jobs as streams

    return streams.contact_details_stream_merge(spark, path)


def response_stream_ingest(spark: SparkSession, path: str) -> DataFrame:
    from leadforge.streaming import jobs as streams

    return streams.response_stream_ingest(spark, path)


def daily_signal_counts_stream(spark: SparkSession, path: str) -> DataFrame:
    from leadforge.streaming import jobs as streams

    return streams.daily_signal_counts_stream(spark, path)


def request_stream_leads(spark: SparkSession, path: str) -> DataFrame:
    from leadforge.streaming import jobs as streams

    return streams.request_stream_leads(spark, path)


def saved_search_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Contacts that came to match a request after it was made, found as the contacts stream in."""
    from leadforge.streaming import jobs as streams

    return streams.saved_search_alerts(spark, path)


def near_miss_titles(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.near_miss_titles(t.contacts, t.region_plan)


def suppression_rate_by_branch(spark: SparkSession, path: str) -> DataFrame:
    return reports.suppression_rate_by_branch(_t(spark, path))


def missed_suppressions(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return months.missed_suppressions(t.delivered_leads, t.contact_details, t.customer_accounts, t.prospects)
