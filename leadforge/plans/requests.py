"""Account-manager lead requests: match each request row on the fields it fills in.

``IS NULL OR =`` conditions on several optional fields would force a nested-loop join. Requests
are therefore split by their most selective filled field (email, phone, name, company, ZIP,
industry) and each group is an equi-join on that key; the other filled fields are residual
filters. Matches may be far more than contacts and requests together, so no step shuffles or stores
them: they are tested, and reduced to the best where only that is wanted, where they are found. Only requests that fill nothing but titles have no key: for those, ``request_leads``
works on the job-title vocabulary (distinct titles) instead of on every contact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.functions.text import blank_to_null, name_key, split_list
from leadforge.functions.zips import haversine_miles, normalize_zip
from leadforge.operators.geo import zips_within
from leadforge.operators.search import contact_criteria, eligible_contacts
from leadforge.operators.titles import fitting_titles
from leadforge.params import DEFAULT, Criteria
from leadforge.plans.leads import unsuppressed
from leadforge.session import joinable, materialize

KEYS = ["email", "phone", "name", "company", "zip", "industry"]


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def normalized_requests(requests: DataFrame, default_radius: float = DEFAULT.radius_miles) -> DataFrame:
    """Request rows with comparison keys; blank fields become NULL."""
    r = requests.select(
        "request_id",
        F.lower(F.trim(blank_to_null("email"))).alias("r_email"),
        _digits(blank_to_null("phone")).alias("r_phone"),
        name_key(blank_to_null("full_name")).alias("r_name"),
        name_key(blank_to_null("company_name")).alias("r_company"),
        normalize_zip(blank_to_null("zip")).alias("r_zip"),
        F.coalesce(F.col("radius").cast("double"), F.lit(float(default_radius))).alias("r_radius"),
        F.when(F.size(split_list(blank_to_null("industry_codes"))) > 0,
               F.transform(split_list(blank_to_null("industry_codes")), F.lower)).alias("r_codes"),
        split_list("titles").alias("r_titles"),
    )
    primary = F.lit(None).cast("string")
    for key in reversed(KEYS):
        col = "r_codes" if key == "industry" else f"r_{key}"
        primary = F.when(F.col(col).isNotNull(), F.lit(key)).otherwise(primary)
    return r.withColumn("primary", primary)


def directory(contacts: DataFrame, companies: DataFrame) -> DataFrame:
    """Distinct contacts with the comparison keys of their own and their company's fields.

    Repeats are removed last, which deals the contacts of a very large company over all tasks.
    """
    c = contacts.select("contact_id", "company_id", "email", "phone", "full_name", "person_zip")
    comp = companies.select("company_id", "company_name", "industry_code", "hq_zip")
    return c.join(comp, "company_id", "left").select(
        "contact_id",
        "company_id",
        F.lower(F.trim("email")).alias("c_email"),
        _digits(F.col("phone")).alias("c_phone"),
        name_key("full_name").alias("c_name"),
        name_key("company_name").alias("c_company"),
        F.lower(F.trim("industry_code")).alias("c_code"),
        normalize_zip("person_zip").alias("c_person_zip"),
        normalize_zip("hq_zip").alias("c_hq_zip"),
    ).dropDuplicates(["contact_id"])


def _residual(key: str) -> Column:
    """NULL-or-equal test of one request field against the contact (a NULL contact field fails)."""
    if key == "industry":
        return F.col("r_codes").isNull() | F.coalesce(F.array_contains("r_codes", F.col("c_code")), F.lit(False))
    return F.col(f"r_{key}").isNull() | F.coalesce(F.col(f"r_{key}") == F.col(f"c_{key}"), F.lit(False))


def _located(df: DataFrame, centroids: DataFrame, zip_col: str, out: str) -> DataFrame:
    """``df`` with the centroid of ``zip_col`` as ``out``, NULL if it has none."""
    points = centroids.dropDuplicates(["zip"]).select(F.col("zip").alias(zip_col), F.struct("lat", "lon").alias(out))
    return df.join(F.broadcast(points), zip_col, "left")


def _in_radius(point: str) -> Column:
    """Is the contact's ``point`` within the radius of the request's?"""
    miles = haversine_miles(F.col("r_point.lat"), F.col("r_point.lon"), F.col(f"{point}.lat"), F.col(f"{point}.lon"))
    return F.coalesce(miles <= F.col("r_radius"), F.lit(False))


def _near(reqs: DataFrame, centroids: DataFrame) -> DataFrame:
    origins = reqs.where(F.col("r_zip").isNotNull()).select(
        "request_id", F.col("r_zip").alias("zip"), F.col("r_radius").alias("radius")
    )
    return zips_within(origins, centroids, "radius").select("request_id", F.col("near_zip").alias("zip"))


def request_keys(reqs: DataFrame, near: DataFrame) -> DataFrame:
    """(request_id, key_type, key) for the primary search field of each keyed request; a ZIP
    request lists every centroid ZIP within its radius, an industry request each of its codes."""
    parts = [
        reqs.where(F.col("primary") == k).select("request_id", F.lit(k).alias("key_type"), F.col(f"r_{k}").alias("key"))
        for k in ("email", "phone", "name", "company")
    ]
    parts.append(
        reqs.where(F.col("primary") == "zip")
        .select("request_id")
        .join(near, "request_id")
        .select("request_id", F.lit("zip").alias("key_type"), F.col("zip").alias("key"))
    )
    parts.append(
        reqs.where(F.col("primary") == "industry").select(
            "request_id", F.lit("industry").alias("key_type"), F.explode("r_codes").alias("key")
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def people_keys(people: DataFrame) -> DataFrame:
    """``people`` with a row for each searchable field (key_type, key) that a contact fills in."""
    entries = [
        F.struct(F.lit("email").alias("key_type"), F.col("c_email").alias("key")),
        F.struct(F.lit("phone").alias("key_type"), F.col("c_phone").alias("key")),
        F.struct(F.lit("name").alias("key_type"), F.col("c_name").alias("key")),
        F.struct(F.lit("company").alias("key_type"), F.col("c_company").alias("key")),
        F.struct(F.lit("zip").alias("key_type"), F.col("c_person_zip").alias("key")),
        F.struct(F.lit("zip").alias("key_type"), F.col("c_hq_zip").alias("key")),
        F.struct(F.lit("industry").alias("key_type"), F.col("c_code").alias("key")),
    ]
    found = people.select("*", F.explode(F.array_distinct(F.array(*entries))).alias("k"))
    return found.select(*people.columns, "k.key_type", "k.key").where(F.col("key").isNotNull())


def keyed_matches(reqs: DataFrame, people: DataFrame, centroids: DataFrame) -> DataFrame:
    """Pairs for requests with at least one search field besides titles.

    One equi-join on (key_type, key) finds each request's candidates through its primary field
    (one scan of the directory for all request kinds); the request's other filled fields are
    then applied as residual filters, the ZIP radius as a distance. A contact whose two ZIPs are both
    within the radius is kept where its own ZIP found it, so no step has to remove repeated pairs.
    """
    reqs = reqs.where(F.col("primary").isNotNull() & F.col("request_id").isNotNull())
    keys = joinable(request_keys(reqs, _near(reqs.where(F.col("primary") == "zip"), centroids)))
    people = _located(people.where(F.col("contact_id").isNotNull()), centroids, "c_person_zip", "person_point")
    people = _located(people, centroids, "c_hq_zip", "hq_point")
    pairs = people_keys(people).join(keys, ["key_type", "key"])
    pairs = pairs.join(joinable(_located(reqs, centroids, "r_zip", "r_point")), "request_id")
    for key in ("email", "phone", "name", "company", "industry"):
        pairs = pairs.where(_residual(key))
    own, hq = _in_radius("person_point"), _in_radius("hq_point")
    by_hq = (F.col("key_type") == "zip") & ~F.col("key").eqNullSafe(F.col("c_person_zip"))
    return pairs.where(F.col("r_zip").isNull() | F.when(by_hq, hq & ~own).otherwise(own | hq))


def request_matches(tables, criteria: Criteria = DEFAULT) -> DataFrame:
    """Every (request, contact) where the contact satisfies all fields the request fills in.

    A request that fills only titles pairs with every contact, so its share of the output is as
    large as the directory; that part is a broadcast of the (few) title-only requests.
    """
    reqs = materialize(normalized_requests(tables.request_list, criteria.radius_miles))
    people = directory(tables.contacts, tables.companies)
    keyed = keyed_matches(reqs, people, tables.zip_centroids).select("request_id", "contact_id", "company_id")
    open_reqs = reqs.where(F.col("primary").isNull()).select("request_id")
    everyone = tables.contacts.select("contact_id", "company_id").dropDuplicates(["contact_id"])
    return keyed.unionByName(F.broadcast(open_reqs).crossJoin(everyone).select("request_id", "contact_id", "company_id"))


def lead_directory(tables, criteria: Criteria = DEFAULT) -> DataFrame:
    """Contacts that can answer a request at all, with their comparison keys, written once.

    They are eligible, reachable, enriched and not suppressed. ``d_street`` and ``d_zip`` are their latest address.
    """
    eligible = eligible_contacts(tables.contacts, tables.companies, criteria)
    eligible = materialize(eligible.where("has_email OR has_mobile").select("contact_id", "job_title"))
    addresses = unsuppressed(tables, criteria, eligible)
    addresses = addresses.select("contact_id", F.col("street").alias("d_street"), F.col("zip").alias("d_zip"))
    found = joinable(eligible.join(addresses, "contact_id"))
    # Few contacts are left now. Only they need the fields that requests search.
    contacts = tables.contacts.where(contact_criteria(criteria)).join(found.select("contact_id"), "contact_id", "left_semi")
    return materialize(directory(contacts, tables.companies).join(found, "contact_id"))


def single_field_matches(reqs: DataFrame, people: DataFrame, centroids: DataFrame) -> DataFrame:
    """For requests that fill one search field besides titles: the lowest contact of each job title that matches.

    Such a request may match a large share of the directory, but its lead depends on the title and the id only. So it
    joins a rollup of the directory by search key and job title instead of the contacts.
    """
    titled = people_keys(people.where("job_title IS NOT NULL"))
    rollup = titled.groupBy("key_type", "key", "job_title").agg(F.min("contact_id").alias("contact_id"))
    found = request_keys(reqs, _near(reqs, centroids)).join(rollup, ["key_type", "key"]).groupBy("request_id", "job_title").agg(F.min("contact_id").alias("contact_id"))
    return found.join(reqs.select("request_id", F.col("r_titles").alias("titles")), "request_id")


def request_leads(requests: DataFrame, people: DataFrame, centroids: DataFrame, criteria: Criteria = DEFAULT) -> DataFrame:
    """At most one lead per request: its best-titled match among ``people``, ties to the lowest id.

    ``people`` is a ``lead_directory``, which many batches of requests can share.
    """
    reqs = materialize(normalized_requests(requests, criteria.radius_miles))
    filled = sum(F.col(f"r_{k}").isNotNull().cast("int") for k in ("email", "phone", "name", "company", "zip", "codes"))
    fits = joinable(fitting_titles(people, reqs.select(F.col("r_titles").alias("titles")), criteria.title_threshold))

    columns = ["request_id", "contact_id", "job_title", "titles"]
    keyed = keyed_matches(reqs.where(filled > 1), people, centroids).withColumnRenamed("r_titles", "titles").select(columns)
    keyed = keyed.unionByName(single_field_matches(reqs.where(F.col("primary").isNotNull() & (filled == 1)), people, centroids).select(columns))
    # Title-only requests: the lowest contact of each job title stands for all who have it.
    by_title = people.groupBy("job_title").agg(F.min("contact_id").alias("contact_id"))
    open_reqs = reqs.where(F.col("primary").isNull()).select("request_id", F.col("r_titles").alias("titles"))
    open_matches = open_reqs.join(fits, "titles").join(by_title, "job_title").select("request_id", "title_score", "contact_id")

    # The lowest id per request and score combines map-side in a small hash table, so a request
    # matching a huge share of the directory never lands whole in one task.
    matches = keyed.join(fits, ["titles", "job_title"]).select("request_id", "title_score", "contact_id").unionByName(open_matches)
    lowest = matches.groupBy("request_id", "title_score").agg(F.min("contact_id").alias("contact_id"))
    best = lowest.groupBy("request_id").agg(F.max_by(F.struct("contact_id", "title_score"), "title_score").alias("b")).select("request_id", "b.*")
    chosen = people.select("contact_id", "company_id", F.col("d_street").alias("street"), F.col("d_zip").alias("zip"))
    return best.join(chosen, "contact_id").select("request_id", "contact_id", "company_id", "title_score", "street", "zip")


def saved_search_matches(requests: DataFrame, contacts: DataFrame, companies: DataFrame, centroids: DataFrame, criteria: Criteria = DEFAULT) -> DataFrame:
    """Every well-titled, reachable contact that satisfies a request and was updated after the request was made.

    Of several versions of a contact, the newest counts. Requests that fill only titles are matched through the distinct
    job titles, so no contact is paired with a request that its title does not fit.
    """
    # Only the versions that meet the search criteria need their fields; the others just outdate earlier ones.
    fields = F.when(contact_criteria(criteria), F.struct(*contacts.columns))
    newest = contacts.groupBy("contact_id").agg(F.max_by(F.struct(fields.alias("c")), "updated_at").alias("v"))
    newest = materialize(newest.where("v.c IS NOT NULL").select("v.c.*"))
    eligible = eligible_contacts(newest, companies, criteria).where("has_email OR has_mobile").select("contact_id", "job_title")
    times = newest.select("contact_id", "updated_at")
    people = materialize(directory(newest, companies).join(eligible.where("job_title IS NOT NULL"), "contact_id").join(times, "contact_id"))

    made = requests.select("request_id", "requested_by", "submitted_at")
    reqs = materialize(normalized_requests(requests, criteria.radius_miles).join(made, "request_id"))
    fits = joinable(fitting_titles(people, reqs.select(F.col("r_titles").alias("titles")), criteria.title_threshold))
    columns = ["request_id", "contact_id", "requested_by", "title_score", "updated_at"]
    later = F.col("updated_at") > F.col("submitted_at")
    keyed = keyed_matches(reqs, people, centroids).where(later).withColumnRenamed("r_titles", "titles").join(fits, ["titles", "job_title"])
    open_reqs = reqs.where(F.col("primary").isNull()).withColumnRenamed("r_titles", "titles").join(fits, "titles")
    titled = people.join(joinable(open_reqs.select("request_id", "requested_by", "submitted_at", "job_title", "title_score")), "job_title").where(later)
    return keyed.select(columns).unionByName(titled.select(columns))


def request_summary_by_manager(tables, leads: DataFrame) -> DataFrame:
    """Requests made and answered per account manager."""
    r = tables.request_list.select("request_id", "requested_by")
    answered = leads.select("request_id").distinct().withColumn("answered", F.lit(1))
    per = r.join(answered, "request_id", "left").groupBy("requested_by").agg(
        F.count(F.lit(1)).alias("requests"), F.count("answered").alias("answered")
    )
    return per.select(
        "requested_by",
        F.col("requests").cast("long").alias("requests"),
        F.col("answered").cast("long").alias("answered"),
        (F.col("requests") - F.col("answered")).cast("long").alias("unanswered"),
    )


# Plain-SQL statements (DuckDB dialect, input tables as views).
def _key_sql(col: str) -> str:
    return f"lower(trim(regexp_replace({col}, '\\s+', ' ', 'g')))"


def request_matches_sql() -> str:
    from leadforge.functions.sqltext import miles_sql, split_sql, zip_sql

    blank = "CASE WHEN trim({c}) <> '' THEN {v} END"
    return f"""
WITH r AS (
  SELECT request_id,
         {blank.format(c='email', v='lower(trim(email))')} AS email,
         {blank.format(c='phone', v="regexp_replace(phone, '[^0-9]', '', 'g')")} AS phone,
         {blank.format(c='full_name', v=_key_sql('full_name'))} AS name,
         {blank.format(c='company_name', v=_key_sql('company_name'))} AS company,
         {blank.format(c='zip', v=zip_sql('zip'))} AS zip,
         coalesce(CAST(radius AS DOUBLE), 50.0) AS radius,
         CASE WHEN trim(industry_codes) <> '' AND len({split_sql('industry_codes')}) > 0
              THEN list_transform({split_sql('industry_codes')}, lambda x: lower(x)) END AS codes
  FROM request_list
),
c AS (SELECT DISTINCT contact_id, company_id, email, phone, full_name, person_zip FROM contacts),
p AS (
  SELECT c.contact_id, c.company_id, lower(trim(c.email)) AS email, regexp_replace(c.phone, '[^0-9]', '', 'g') AS phone,
         {_key_sql('c.full_name')} AS name, {_key_sql('co.company_name')} AS company, lower(trim(co.industry_code)) AS code,
         {zip_sql('c.person_zip')} AS pz, {zip_sql('co.hq_zip')} AS hz
  FROM c LEFT JOIN companies co USING (company_id)
)
SELECT r.request_id, p.contact_id, p.company_id FROM r, p
WHERE (r.email IS NULL OR r.email = p.email) AND (r.phone IS NULL OR r.phone = p.phone)
  AND (r.name IS NULL OR r.name = p.name) AND (r.company IS NULL OR r.company = p.company)
  AND (r.codes IS NULL OR coalesce(list_contains(r.codes, p.code), false))
  AND (r.zip IS NULL OR EXISTS (
        SELECT 1 FROM zip_centroids a, zip_centroids b
        WHERE a.zip = r.zip AND (b.zip = p.pz OR b.zip = p.hz) AND {miles_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= r.radius))
"""


def request_leads_sql() -> str:
    from leadforge.functions.sqltext import scored_pairs_sql, split_sql
    from leadforge.operators.search import ELIGIBLE_CONTACTS_SQL
    from leadforge.operators.suppression import CONTACT_SUPPRESSION_SQL

    return f"""
WITH m AS ({request_matches_sql()}), el AS ({ELIGIBLE_CONTACTS_SQL}), kept AS ({CONTACT_SUPPRESSION_SQL}),
rt AS (SELECT request_id, unnest({split_sql('titles')}) AS title FROM request_list),
cand AS (
  SELECT m.request_id, m.contact_id, el.company_id, el.job_title FROM m JOIN el USING (contact_id)
  WHERE coalesce(el.has_email, false) OR coalesce(el.has_mobile, false)
),
pairs AS (SELECT DISTINCT cand.job_title AS a, rt.title AS b FROM cand JOIN rt USING (request_id) WHERE cand.job_title IS NOT NULL),
sc AS ({scored_pairs_sql("SELECT a, b FROM pairs")}),
best AS (
  SELECT cand.request_id, cand.contact_id, max(sc.score) AS title_score
  FROM cand JOIN rt USING (request_id) JOIN sc ON sc.a = cand.job_title AND sc.b = rt.title GROUP BY 1, 2
),
q AS (
  SELECT cand.request_id, cand.contact_id, cand.company_id, best.title_score, k.street, k.zip
  FROM cand JOIN best USING (request_id, contact_id) JOIN kept k USING (contact_id) WHERE best.title_score >= 75
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY title_score DESC, contact_id) AS rn FROM q)
SELECT request_id, contact_id, company_id, CAST(title_score AS INTEGER) AS title_score, street, zip FROM ranked WHERE rn = 1
"""


def saved_search_alerts_sql() -> str:
    from leadforge.functions.sqltext import scored_pairs_sql, split_sql
    from leadforge.operators.search import ELIGIBLE_CONTACTS_SQL

    return f"""
WITH m AS ({request_matches_sql()}), el AS ({ELIGIBLE_CONTACTS_SQL}),
u AS (SELECT DISTINCT contact_id, updated_at FROM contacts),
rt AS (SELECT request_id, requested_by, submitted_at, unnest({split_sql('titles')}) AS title FROM request_list),
cand AS (
  SELECT rt.*, m.contact_id, el.job_title, u.updated_at
  FROM m JOIN el USING (contact_id) JOIN u USING (contact_id) JOIN rt USING (request_id)
  WHERE (coalesce(el.has_email, false) OR coalesce(el.has_mobile, false)) AND u.updated_at > rt.submitted_at
),
pairs AS (SELECT DISTINCT job_title AS a, title AS b FROM cand WHERE job_title IS NOT NULL),
sc AS ({scored_pairs_sql("SELECT a, b FROM pairs")})
SELECT request_id, contact_id, requested_by, CAST(max(score) AS INTEGER) AS title_score, updated_at
FROM cand JOIN sc ON sc.a = cand.job_title AND sc.b = cand.title WHERE score >= 75 GROUP BY ALL
"""


def request_summary_by_manager_sql() -> str:
    return f"""
WITH l AS (SELECT DISTINCT request_id FROM ({request_leads_sql()}))
SELECT requested_by, count(*) AS requests, count(l.request_id) AS answered, count(*) - count(l.request_id) AS unanswered
FROM request_list r LEFT JOIN l USING (request_id) GROUP BY 1
"""
