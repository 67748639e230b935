"""Plain pandas versions of the campaign rules, written independently of the Spark code.

They loop over targets and rows the obvious way and are only meant for small inputs; the tests
compare them with the Spark jobs on the small data folders.
"""

from __future__ import annotations

import math
import os
import re

import pandas as pd

from plain_score import token_set_score

BUDGET = 2000
RADIUS = 50.0
LEVELS = {"manager", "director", "vp level exec"}
TOPICS = {"integrated pest management", "rodent exclusion services"}


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def norm_zip(z):
    z = none(z)
    if z is None:
        return None
    t = z.strip(" ")
    if t.endswith(".0"):
        t = t[:-2]
    if re.fullmatch("[0-9]+", t) and len(t) < 5:
        t = t.rjust(5, "0")
    return t or None


def split_items(s):
    s = none(s)
    if s is None:
        return []
    return [x.strip(" ") for x in s.split(",") if x.strip(" ")]


def miles(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp = p2 - p1
    dl = math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 3958.8 * math.asin(min(1.0, math.sqrt(h)))


def targets(folder: str) -> pd.DataFrame:
    plan, br = load(folder, "region_plan"), load(folder, "branches")
    total = int(br["headcount"].fillna(0).sum())
    rows = []
    if total <= 0:
        return pd.DataFrame(rows)
    first = plan.sort_values("plan_row").groupby("region_id").first()["pull_type"]
    for b in br.itertuples():
        for p in plan[plan.region_id == b.region_id].itertuples():
            units = int(round(float(p.pct) * 10000))
            hc = 0 if none(b.headcount) is None else int(b.headcount)
            quota = units * hc * BUDGET // (1000000 * total)
            if quota > 0:
                rows.append(
                    dict(
                        region_id=b.region_id, branch_id=b.branch_id, plan_row=p.plan_row,
                        pull="territory" if first[b.region_id] == "MHA" else "intent",
                        zip=norm_zip(b.zip), codes=[c.lower() for c in split_items(p.industry_codes)],
                        titles=split_items(p.titles), per_site=p.per_site, quota=quota,
                    )
                )
    return pd.DataFrame(rows)


def nearby(folder: str) -> dict:
    br, cz = load(folder, "branches"), load(folder, "zip_centroids")
    cents = {r.zip: (r.lat, r.lon) for r in cz.itertuples()}
    out = {}
    for b in br.itertuples():
        z = norm_zip(b.zip)
        if z not in cents:
            out[b.branch_id] = set()
            continue
        out[b.branch_id] = {k for k, v in cents.items() if miles(cents[z], v) <= RADIUS}
    return out


def _eq(v, want):
    v = none(v)
    return v is not None and v.strip(" ").lower() == want


def eligible(folder: str, revenue_floor: bool = True) -> pd.DataFrame:
    c = load(folder, "contacts").drop_duplicates("contact_id")
    comp = load(folder, "companies").set_index("company_id")
    rows = []
    for r in c.itertuples():
        if not (_eq(r.department, "operations") and _eq(r.country, "us")):
            continue
        lvl = none(r.management_level)
        if lvl is None or lvl.strip(" ").lower() not in LEVELS:
            continue
        if none(r.accuracy) is None or r.accuracy < 85:
            continue
        cid = none(r.company_id)
        if cid is None or cid not in comp.index:
            continue
        co = comp.loc[cid]
        if revenue_floor and (none(co.revenue) is None or co.revenue < 1_000_000):
            continue
        rows.append(
            dict(contact_id=r.contact_id, company_id=int(cid), job_title=none(r.job_title), has_email=r.has_email,
                 has_mobile=r.has_mobile, person_zip=none(r.person_zip), hq_zip=none(co.hq_zip),
                 industry_code=none(co.industry_code))
        )
    return pd.DataFrame(rows)


def first_token(s):
    s = none(s)
    if s is None:
        return None
    parts = s.strip(" ").split()
    return parts[0] if parts else None


def addr_match(s1, z1, s2, z2) -> bool:
    if z1 is None or z2 is None or z1 != z2:
        return False
    t1, t2 = first_token(s1), first_token(s2)
    if t1 is None or t2 is None or t1 != t2:
        return False
    return token_set_score(s1, s2) >= 75


def kept(folder: str) -> pd.DataFrame:
    d = load(folder, "contact_details").sort_values("fetched_at").groupby("contact_id").tail(1)
    cu, pr = load(folder, "customer_accounts"), load(folder, "prospects")
    lists = [(r.street, norm_zip(r.zip)) for r in pr.itertuples()]
    lists += [(r.service_street, norm_zip(r.service_zip)) for r in cu.itertuples()]
    lists += [(r.billing_street, norm_zip(r.billing_zip)) for r in cu.itertuples()]
    by_zip: dict = {}
    for s, z in lists:
        by_zip.setdefault(z, []).append(s)
    rows = []
    for r in d.itertuples():
        z = norm_zip(r.zip)
        if not any(addr_match(r.street, z, s, z) for s in by_zip.get(z, []) if z is not None):
            rows.append(dict(contact_id=r.contact_id, street=none(r.street), zip=z))
    return pd.DataFrame(rows)


def best_score(title, wanted) -> int:
    if none(title) is None or not wanted:
        return 0
    return max(token_set_score(title, w) for w in wanted)


def _select(cands: list[dict], t) -> list[dict]:
    by_company: dict = {}
    for c in sorted(cands, key=lambda c: (-c["title_score"], c["contact_id"])):
        by_company.setdefault(c["company_id"], []).append(c)
    picks = []
    for lst in by_company.values():
        for i, c in enumerate(lst[: t.per_site], start=1):
            picks.append({**c, "company_rank": i})
    picks.sort(key=lambda c: (c["company_rank"], -c["title_score"], c["contact_id"]))
    out = []
    for i, c in enumerate(picks[: t.quota], start=1):
        out.append({**c, "pick_rank": i})
    return out


def _candidates(people: pd.DataFrame, t, near: set, keep: dict) -> list[dict]:
    cands = []
    for r in people.itertuples():
        code = none(r.industry_code)
        if code is None or code.strip(" ").lower() not in t.codes:
            continue
        if norm_zip(r.person_zip) not in near and norm_zip(r.hq_zip) not in near:
            continue
        if not (bool(r.has_email) or bool(r.has_mobile)):
            continue
        s = best_score(r.job_title, t.titles)
        if s < 75 or r.contact_id not in keep:
            continue
        k = keep[r.contact_id]
        cands.append(dict(region_id=t.region_id, branch_id=t.branch_id, plan_row=t.plan_row, company_id=r.company_id,
                          contact_id=r.contact_id, title_score=s, street=k["street"], zip=k["zip"]))
    return cands


def territory_leads(folder: str) -> pd.DataFrame:
    tg, near, el = targets(folder), nearby(folder), eligible(folder)
    keep = {r["contact_id"]: r for r in kept(folder).to_dict("records")}
    out = []
    for t in tg[tg.pull == "territory"].itertuples():
        out += _select(_candidates(el, t, near.get(t.branch_id, set()), keep), t)
    return pd.DataFrame(out)


def qualified_signals(folder: str, topic_test: bool = True) -> pd.DataFrame:
    s = load(folder, "intent_signals").drop_duplicates("signal_id")
    comp = load(folder, "companies").set_index("company_id")
    rows = []
    for r in s.itertuples():
        strength = none(r.audience_strength)
        if strength is None or strength.strip(" ").upper() not in ("A", "B"):
            continue
        if none(r.signal_score) is None or r.signal_score < 80:
            continue
        d = pd.Timestamp(r.signal_date)
        if not (pd.Timestamp("2022-08-21") <= d <= pd.Timestamp("2022-10-31")):
            continue
        if topic_test and (none(r.topic) is None or r.topic.strip(" ").lower() not in TOPICS):
            continue
        if r.company_id not in comp.index or comp.loc[r.company_id].country != "US":
            continue
        co = comp.loc[r.company_id]
        rows.append(dict(signal_id=r.signal_id, company_id=r.company_id, signal_score=r.signal_score,
                         hq_zip=none(co.hq_zip), industry_code=none(co.industry_code), topic=r.topic))
    return pd.DataFrame(rows)


def intent_leads(folder: str) -> pd.DataFrame:
    tg, near = targets(folder), nearby(folder)
    sig = qualified_signals(folder)
    people = eligible(folder, revenue_floor=False)
    keep = {r["contact_id"]: r for r in kept(folder).to_dict("records")}
    out = []
    for t in tg[tg.pull == "intent"].itertuples():
        nz = near.get(t.branch_id, set())
        mine = [
            r for r in sig.itertuples()
            if norm_zip(r.hq_zip) in nz and none(r.industry_code) is not None and r.industry_code.strip(" ").lower() in t.codes
        ]
        mine.sort(key=lambda r: (-r.signal_score, r.signal_id))
        companies = {r.company_id for r in mine[:250]}
        sub = people[people.company_id.isin(companies)] if len(people) else people
        out += _select(_candidates(sub, t, nz, keep), t)
    return pd.DataFrame(out)


def _digits(s):
    s = none(s)
    return None if s is None else re.sub("[^0-9]", "", s)


def _name(s):
    s = none(s)
    return None if s is None else " ".join(s.split()).lower()


def _blank(s):
    s = none(s)
    return None if s is None or not s.strip(" ") else s


def request_matches(folder: str) -> set:
    req = load(folder, "request_list")
    con = load(folder, "contacts").drop_duplicates("contact_id")
    comp = load(folder, "companies").set_index("company_id")
    cz = load(folder, "zip_centroids")
    cents = {r.zip: (r.lat, r.lon) for r in cz.itertuples()}
    people = []
    for c in con.itertuples():
        cid = none(c.company_id)
        co = comp.loc[cid] if cid is not None and cid in comp.index else None
        people.append(dict(
            contact_id=c.contact_id, company_id=cid,
            email=None if none(c.email) is None else c.email.strip(" ").lower(), phone=_digits(c.phone),
            name=_name(c.full_name), company=None if co is None else (none(co.company_name) or "").strip(" ").lower() or None,
            code=None if co is None or none(co.industry_code) is None else co.industry_code.strip(" ").lower(),
            zips=[z for z in (norm_zip(c.person_zip), None if co is None else norm_zip(co.hq_zip)) if z],
        ))
    out = set()
    for r in req.itertuples():
        email = _blank(r.email)
        email = email.strip(" ").lower() if email else None
        phone = _digits(_blank(r.phone))
        name = _name(_blank(r.full_name))
        company = _name(_blank(r.company_name))
        codes = [c.lower() for c in split_items(_blank(r.industry_codes))] or None
        rz = norm_zip(_blank(r.zip))
        radius = RADIUS if none(r.radius) is None else float(r.radius)
        for p in people:
            if email is not None and p["email"] != email:
                continue
            if phone is not None and p["phone"] != phone:
                continue
            if name is not None and p["name"] != name:
                continue
            if company is not None and (p["company"] is None or " ".join(p["company"].split()) != company):
                continue
            if codes is not None and p["code"] not in codes:
                continue
            if rz is not None:
                if rz not in cents or not any(z in cents and miles(cents[rz], cents[z]) <= radius for z in p["zips"]):
                    continue
            out.add((r.request_id, p["contact_id"]))
    return out


def request_leads(folder: str) -> pd.DataFrame:
    pairs = request_matches(folder)
    req = load(folder, "request_list").set_index("request_id")
    el = eligible(folder).set_index("contact_id")
    keep = {r["contact_id"]: r for r in kept(folder).to_dict("records")}
    best: dict = {}
    for rid, cid in pairs:
        if cid not in el.index or cid not in keep:
            continue
        e = el.loc[cid]
        if not (bool(e.has_email) or bool(e.has_mobile)):
            continue
        s = best_score(e.job_title, split_items(req.loc[rid].titles))
        if s < 75:
            continue
        cand = (-s, cid)
        if rid not in best or cand < best[rid][0]:
            best[rid] = (cand, dict(request_id=rid, contact_id=cid, company_id=int(e.company_id), title_score=s,
                                    street=keep[cid]["street"], zip=keep[cid]["zip"]))
    return pd.DataFrame([v[1] for v in best.values()])
