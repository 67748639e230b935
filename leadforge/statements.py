"""Plain-SQL statements of the queries that SQL can state, keyed by query name.

Each statement is DuckDB SQL over the input tables registered as views under their names; it
is defined beside its query's code and collected here.
"""

from __future__ import annotations

from leadforge.operators.allocation import (
    BRANCH_BUDGETS_SQL,
    CAMPAIGN_TARGETS_SQL,
    PLAN_CHECKS_SQL,
    REGION_QUOTA_SUMMARY_SQL,
)
from leadforge.operators.details import (
    CONTACT_DETAIL_CHANGES_SQL,
    CURRENT_CONTACT_DETAILS_SQL,
    ENRICHMENT_COVERAGE_SQL,
    STALE_CONTACT_DETAILS_SQL,
)
from leadforge.operators.directory import DIRECTORY_REFRESH_SQL
from leadforge.operators.erasure import PERSONAL_DATA_ERASURE_SQL
from leadforge.operators.geo import BRANCH_NEARBY_ZIPS_SQL, BRANCH_OVERLAP_SQL, NEAREST_BRANCH_BY_COMPANY_SQL
from leadforge.operators.search import (
    ELIGIBLE_CONTACTS_SQL,
    QUALIFIED_SIGNALS_SQL,
    intent_companies_sql,
    territory_candidates_sql,
)
from leadforge.operators.suppression import (
    ADDRESS_MATCH_PAIRS_SQL,
    APPROXIMATE_ADDRESS_MATCHES_SQL,
    CONTACT_SUPPRESSION_SQL,
    PROSPECT_CUSTOMER_OVERLAP_SQL,
    SUPPRESSION_ADDRESSES_SQL,
    SUPPRESSION_LISTS_FOR_ZIPS_SQL,
    customer_penetration_by_branch_sql,
)
from leadforge.operators.titles import TITLE_MATCH_SCORES_SQL
from leadforge.operators.details import CURRENT_CONTACT_DETAILS_SQL as _CURRENT
from leadforge.streaming.jobs import DAILY_SIGNAL_COUNTS_STREAM_SQL, INTENT_ALERT_STREAM_SQL
from leadforge.sources.responses import (
    ENRICHMENT_RECORDS_SQL,
    FAILED_RESPONSES_SQL,
    INTENT_PAGE_SIGNALS_SQL,
    SEARCH_PAGE_HITS_SQL,
)
from leadforge.plans.requests import request_leads_sql, request_matches_sql, request_summary_by_manager_sql, saved_search_alerts_sql
from leadforge.plans.leads import (
    lead_file_export_sql,
    best_contacts_per_company_sql,
    intent_company_contacts_sql,
    territory_supply_sql,
    cross_target_leads_sql,
    fill_report_sql,
    intent_leads_sql,
    monthly_lead_campaign_sql,
    territory_leads_sql,
)
from leadforge.plans.months import lead_conversion_sql, marketing_upload_sql, missed_suppressions_sql, repeated_leads_sql
from leadforge.plans.recipients import recipient_rows_sql
from leadforge.plans.reports import (
    near_miss_titles_sql,
    suppression_rate_by_branch_sql,
    branch_industry_mix_sql,
    branch_intent_heat_sql,
    company_contact_counts_sql,
    job_title_counts_sql,
    title_threshold_sensitivity_sql,
    COMPANY_ID_LOOKUP_SQL,
    COMPANY_NAME_COLLISIONS_SQL,
    REFERENCE_CHECKS_SQL,
    DUPLICATE_CONTACT_EMAILS_SQL,
    LATE_SIGNAL_ARRIVALS_SQL,
    SIGNAL_TOPIC_WEEKLY_SQL,
    ZIP_NORMALIZATION_SQL,
)

STATEMENTS: dict[str, str] = {
    "branch_budgets": BRANCH_BUDGETS_SQL,
    "campaign_targets": CAMPAIGN_TARGETS_SQL,
    "region_quota_summary": REGION_QUOTA_SUMMARY_SQL,
    "eligible_contacts": ELIGIBLE_CONTACTS_SQL,
    "qualified_signals": QUALIFIED_SIGNALS_SQL,
    "branch_nearby_zips": BRANCH_NEARBY_ZIPS_SQL,
    "stale_contact_details": STALE_CONTACT_DETAILS_SQL,
    "enrichment_coverage": ENRICHMENT_COVERAGE_SQL,
    "zip_normalization": ZIP_NORMALIZATION_SQL,
    "duplicate_contact_emails": DUPLICATE_CONTACT_EMAILS_SQL,
    "late_signal_arrivals": LATE_SIGNAL_ARRIVALS_SQL,
    "signal_topic_weekly": SIGNAL_TOPIC_WEEKLY_SQL,
    "company_id_lookup": COMPANY_ID_LOOKUP_SQL,
    "territory_candidates": territory_candidates_sql(CAMPAIGN_TARGETS_SQL, BRANCH_NEARBY_ZIPS_SQL),
    "intent_companies": intent_companies_sql(CAMPAIGN_TARGETS_SQL, BRANCH_NEARBY_ZIPS_SQL),
    "branch_overlap": BRANCH_OVERLAP_SQL,
    "nearest_branch_by_company": NEAREST_BRANCH_BY_COMPANY_SQL,
    "current_contact_details": CURRENT_CONTACT_DETAILS_SQL,
    "contact_detail_changes": CONTACT_DETAIL_CHANGES_SQL,
    "suppression_lists_for_zips": SUPPRESSION_LISTS_FOR_ZIPS_SQL,
    "suppression_addresses": SUPPRESSION_ADDRESSES_SQL,
    "company_name_collisions": COMPANY_NAME_COLLISIONS_SQL,
    "reference_checks": REFERENCE_CHECKS_SQL,
    "title_match_scores": TITLE_MATCH_SCORES_SQL,
    "address_match_pairs": ADDRESS_MATCH_PAIRS_SQL,
    "approximate_address_matches": APPROXIMATE_ADDRESS_MATCHES_SQL,
    "contact_suppression": CONTACT_SUPPRESSION_SQL,
    "prospect_customer_overlap": PROSPECT_CUSTOMER_OVERLAP_SQL,
    "territory_leads": territory_leads_sql(),
    "intent_leads": intent_leads_sql(),
    "monthly_lead_campaign": monthly_lead_campaign_sql(),
    "fill_report": fill_report_sql(),
    "cross_target_leads": cross_target_leads_sql(),
    "intent_company_contacts": intent_company_contacts_sql(),
    "best_contacts_per_company": best_contacts_per_company_sql(),
    "territory_supply": territory_supply_sql(),
    "job_title_counts": job_title_counts_sql(),
    "company_contact_counts": company_contact_counts_sql(),
    "branch_industry_mix": branch_industry_mix_sql(),
    "branch_intent_heat": branch_intent_heat_sql(),
    "title_threshold_sensitivity": title_threshold_sensitivity_sql(),
    "customer_penetration_by_branch": customer_penetration_by_branch_sql(),
    "intent_alert_stream": INTENT_ALERT_STREAM_SQL,
    "daily_signal_counts_stream": DAILY_SIGNAL_COUNTS_STREAM_SQL,
    "contact_details_stream_merge": f"SELECT contact_id, fetched_at, versions, street, zip, job_title, email FROM ({_CURRENT})",
    "near_miss_titles": near_miss_titles_sql(),
    "suppression_rate_by_branch": suppression_rate_by_branch_sql(),
    "lead_file_export": lead_file_export_sql(),
    "search_page_hits": SEARCH_PAGE_HITS_SQL,
    "response_stream_ingest": SEARCH_PAGE_HITS_SQL,
    "intent_page_signals": INTENT_PAGE_SIGNALS_SQL,
    "enrichment_records": ENRICHMENT_RECORDS_SQL,
    "failed_responses": FAILED_RESPONSES_SQL,
    "request_matches": request_matches_sql(),
    "request_leads": request_leads_sql(),
    "request_stream_leads": request_leads_sql(),
    "request_summary_by_manager": request_summary_by_manager_sql(),
    "saved_search_alerts": saved_search_alerts_sql(),
    "plan_checks": PLAN_CHECKS_SQL,
    "directory_refresh": DIRECTORY_REFRESH_SQL,
    "campaign_month_diff": repeated_leads_sql(),
    "marketing_upload": marketing_upload_sql(),
    "lead_conversion": lead_conversion_sql(),
    "recipient_lead_files": recipient_rows_sql(),
    "personal_data_erasure": PERSONAL_DATA_ERASURE_SQL,
    "missed_suppressions": missed_suppressions_sql(),
}
