"""Campaigns in which nobody is a lead of two targets, against a plain version of the rounds."""

import random

from leadforge import jobs
from leadforge.params import TARGET
from leadforge.plans.exclusive import settled_choices

COLUMNS = "region_id long, branch_id long, plan_row int, company_id long, contact_id long, title_score int, per_site int, quota long, miles double"


def choice(rows):
    """What one target chooses from ``rows``: (company, contact, score, per_site, quota, miles)."""
    ranked, seen = [], {}
    for row in sorted(rows, key=lambda r: (-r[2], r[1])):
        seen[row[0]] = seen.get(row[0], 0) + 1
        if seen[row[0]] <= row[3]:
            ranked.append((seen[row[0]], -row[2], row[1], row))
    return [row for *_, row in sorted(ranked)[: rows[0][4]]] if rows else []


def plain_rounds(candidates):
    while True:
        chosen = {target: choice(rows) for target, rows in candidates.items()}
        holders = {}
        for target, rows in chosen.items():
            for row in rows:
                holders.setdefault(row[1], []).append((row[5], target[1], target[2], target))
        lost = {(target, contact) for contact, h in holders.items() for *_, target in sorted(h)[1:]}
        if not lost:
            return {(target, row[1], place) for target, rows in chosen.items() for place, row in enumerate(rows, 1)}
        candidates = {t: [r for r in rows if (t, r[1]) not in lost] for t, rows in candidates.items()}


def test_choices_equal_plain_rounds(spark):
    chance = random.Random(5)
    candidates = {}
    for branch in range(1, 7):
        for plan_row in (1, 2):
            people = chance.sample(range(60), 35)
            sizes = chance.choice((1, 2, 3)), chance.choice((3, 6, 9))
            # Few distinct scores and distances, so that many are equal.
            candidates[branch % 2, branch, plan_row] = [(p % 9, p, chance.choice((75, 80, 90)), *sizes, float(chance.randrange(4))) for p in people]
    rows = [(*target, *row) for target, found in candidates.items() for row in found]
    found = settled_choices(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {(tuple(r[k] for k in TARGET), r.contact_id, r.pick_rank) for r in found} == plain_rounds(candidates)
    assert settled_choices(spark.createDataFrame([], COLUMNS)).isEmpty()


def test_campaign_has_nobody_twice_and_refills(spark, small):
    shared = jobs.monthly_lead_campaign(spark, small)
    found = jobs.exclusive_campaign(spark, small)
    assert found.columns == shared.columns
    people = [r.contact_id for r in found.collect()]
    assert len(set(people)) == len(people) >= shared.select("contact_id").distinct().count()
