"""Suppressions that past deliveries missed, judged by what was known when each month began."""

import datetime as dt

from leadforge.plans.months import missed_suppressions


def day(month, number=1):
    return dt.datetime(2022, month, number)


def test_only_what_was_known_before_the_month_counts(spark):
    # Leads, addresses and accounts are made up for the test.
    leads = [("2022-05", 1, 1, 10), ("2022-05", 1, 1, 10), ("2022-05", 2, 1, 10), ("2022-03", 1, 1, 10), ("2022-05", 1, 1, 20), ("2022-5", 1, 1, 10), ("2022-13", 1, 1, 10)]
    details = [
        (10, "100 Main Street", "2134", day(2)), (10, "9 Elm Road", "02134", day(5)),  # moved on the day the month began
        (20, "7 Oak Avenue", "02134", day(6)),  # first known too late
    ]
    accounts = [(1, "100 Main St", "02134", "5 Low Rd", "02134", day(4)), (2, "100 main st", "02134.0", None, None, day(3, 9)), (3, "100 Main St", "02134", "100 Main St", "02134", day(5))]
    prospects = [(7, "100 Main", "02134", day(1)), (8, "9 Elm Road", "02134", day(1))]
    found = missed_suppressions(
        spark.createDataFrame(leads, "delivery_month string, branch_id long, plan_row int, contact_id long"),
        spark.createDataFrame(details, "contact_id long, street string, zip string, fetched_at timestamp"),
        spark.createDataFrame(accounts, "account_id long, service_street string, service_zip string, billing_street string, billing_zip string, opened_at timestamp"),
        spark.createDataFrame(prospects, "prospect_id long, street string, zip string, created_at timestamp"),
    )
    service, prospect = ("service", 2, day(3, 9)), ("prospect", 1, day(1))
    expected = [("2022-05", branch, 1, 10, *x) for branch in (1, 2) for x in (service, prospect)] + [("2022-03", 1, 1, 10, *prospect)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
