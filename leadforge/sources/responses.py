"""Stored provider responses: flatten JSON bodies into rows, set failures aside.

Bodies are parsed as variants, and each field is read with its declared type: a value of another type
is converted or null, and costs nothing else of its page. A body that does not parse goes to a
quarantine output instead of silently producing nothing. Arrays become rows with ``posexplode``
so the 0-based position of each hit survives as its arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _parsed(body: Column) -> Column:
    """The body as a variant, or null if it is not one whole JSON value.

    The parser stops at the end of the first value. A body with anything behind it breaks at least
    one of the two wrappers.
    """
    wrapped = [F.try_parse_json(F.concat(F.lit(before), body, F.lit(after))) for before, after in (('{"b":', "}"), ("[", "]"))]
    return F.when(wrapped[0].isNotNull() & wrapped[1].isNotNull(), F.try_parse_json(body))


def _accept_repeated_keys(responses: DataFrame) -> None:
    """Let the session's variants keep the last value of a repeated key, as JSON parsers do, instead of failing."""
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _ok(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.where((F.col("endpoint") == endpoint) & (F.col("status_code") == 200))


def elements(responses: DataFrame, path: str) -> DataFrame:
    """One row per element of the array at ``path``, as it came: a field of an odd type loses nothing else."""
    _accept_repeated_keys(responses)
    parsed = responses.select("response_id", "fetched_at", _parsed(F.col("body")).alias("json"))
    items = F.try_variant_get("json", path, "array<variant>")
    return parsed.select("response_id", "fetched_at", "json", F.posexplode(items).alias("position", "item"))


def _field(path: str, kind: str) -> Column:
    """A field of an element, or null where it is absent or does not fit ``kind``."""
    return F.try_variant_get("item", f"$.{path}", kind)


def search_page_hits(responses: DataFrame) -> DataFrame:
    """One row per hit of each successful contact search page, keyed by (response_id, position)."""
    hits = elements(_ok(responses, "search/contact"), "$.data")
    return hits.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        _field("id", "bigint").alias("contact_id"),
        _field("jobTitle", "string").alias("job_title"),
        _field("hasEmail", "boolean").alias("has_email"),
        _field("hasMobilePhone", "boolean").alias("has_mobile"),
        _field("contactAccuracyScore", "int").alias("accuracy"),
        _field("company.id", "bigint").alias("company_id"),
        _field("company.name", "string").alias("company_name"),
        "fetched_at",
    )


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Responses whose body is not valid JSON: kept aside with their raw body for inspection."""
    _accept_repeated_keys(responses)
    return responses.where(_parsed(F.col("body")).isNull()).select("response_id", "endpoint", "status_code", "body", "fetched_at")


def intent_page_signals(responses: DataFrame) -> DataFrame:
    """One row per signal of each successful intent search page."""
    hits = elements(_ok(responses, "search/intent"), "$.data")
    return hits.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        _field("company.id", "bigint").alias("company_id"),
        _field("company.name", "string").alias("company_name"),
        _field("topic", "string").alias("topic"),
        _field("signalScore", "int").alias("signal_score"),
        _field("audienceStrength", "string").alias("audience_strength"),
        F.when(_field("signalDate", "string").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(_field("signalDate", "string"), "yyyy-MM-dd")).alias(
            "signal_date"
        ),
        "fetched_at",
    )


def enrichment_records(responses: DataFrame) -> DataFrame:
    """One row per person in the first result of each successful enrichment response."""
    rows = elements(_ok(responses, "enrich/contact"), "$.data.result[0].data")
    return rows.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        F.try_variant_get("json", "$.data.result[0].input.personid", "bigint").alias("requested_id"),
        _field("id", "bigint").alias("contact_id"),
        _field("street", "string").alias("street"),
        _field("zipCode", "string").alias("zip"),
        _field("jobTitle", "string").alias("job_title"),
        _field("company.id", "bigint").alias("company_id"),
        "fetched_at",
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    """Responses carrying an error instead of data, with the reason and the error text."""
    _accept_repeated_keys(responses)
    parsed = responses.select(
        "response_id", "endpoint", "status_code", "fetched_at", _parsed(F.col("body")).alias("json")
    ).withColumn("valid", F.col("json").isNotNull())
    failed = parsed.where(
        (F.col("status_code") != 200) | ~F.col("valid") | ~F.coalesce(F.try_variant_get("json", "$.success", "boolean"), F.lit(True))
    )
    reason = (
        F.when(~F.col("valid"), "invalid_json")
        .when(F.col("status_code") == 400, "past_last_page")
        .when(F.col("status_code") == 401, "unauthorized")
        .otherwise("other")
    )
    return failed.select(
        "response_id",
        "endpoint",
        "status_code",
        reason.alias("reason"),
        F.try_variant_get("json", "$.error", "string").alias("error"),
        "fetched_at",
    )


def arrival_order_picks(responses: DataFrame, contacts: DataFrame) -> DataFrame:
    """The literal pick of the paging script: within each search page and company, the hit that
    arrived last (highest position), whatever its title score.

    Only hits that the script would consider are ranked: the contact is reachable (e-mail or
    mobile) and has a company. The directory's current job title is attached for comparison.
    """
    hits = search_page_hits(responses).where(
        F.col("company_id").isNotNull()
        & (F.coalesce(F.col("has_email"), F.lit(False)) | F.coalesce(F.col("has_mobile"), F.lit(False)))
    )
    last = hits.groupBy("response_id", "company_id").agg(
        F.max_by(F.struct("position", "contact_id", "job_title"), "position").alias("p"),
        F.count(F.lit(1)).alias("hits_in_company"),
    )
    directory = contacts.select("contact_id", F.col("job_title").alias("directory_title")).dropDuplicates(["contact_id"])
    return last.select(
        "response_id",
        "company_id",
        F.col("p.position").alias("position"),
        F.col("p.contact_id").alias("contact_id"),
        F.col("p.job_title").alias("job_title"),
        F.col("hits_in_company").cast("long").alias("hits_in_company"),
    ).join(directory, "contact_id", "left")


# Plain-SQL statements (DuckDB dialect with its JSON functions, input tables as views).
def _elements_sql(endpoint: str, array_path: str, extra: str = "") -> str:
    return f"""
SELECT response_id, fetched_at, body {extra}, idx AS position, '{array_path}[' || idx || ']' AS p
FROM (
  SELECT *, unnest(range(CAST(json_array_length(body, '{array_path}') AS BIGINT))) AS idx FROM api_responses
  WHERE endpoint = '{endpoint}' AND status_code = 200 AND json_valid(body) AND json_type(body, '{array_path}') = 'ARRAY'
)
"""


SEARCH_PAGE_HITS_SQL = f"""
SELECT response_id, CAST(position AS INTEGER) AS position,
       TRY_CAST(json_extract_string(body, p || '.id') AS BIGINT) AS contact_id,
       json_extract_string(body, p || '.jobTitle') AS job_title,
       TRY_CAST(json_extract_string(body, p || '.hasEmail') AS BOOLEAN) AS has_email,
       TRY_CAST(json_extract_string(body, p || '.hasMobilePhone') AS BOOLEAN) AS has_mobile,
       TRY_CAST(json_extract_string(body, p || '.contactAccuracyScore') AS INTEGER) AS accuracy,
       TRY_CAST(json_extract_string(body, p || '.company.id') AS BIGINT) AS company_id,
       json_extract_string(body, p || '.company.name') AS company_name, fetched_at
FROM ({_elements_sql('search/contact', '$.data')})
"""

INTENT_PAGE_SIGNALS_SQL = f"""
SELECT response_id, CAST(position AS INTEGER) AS position,
       TRY_CAST(json_extract_string(body, p || '.company.id') AS BIGINT) AS company_id,
       json_extract_string(body, p || '.company.name') AS company_name,
       json_extract_string(body, p || '.topic') AS topic,
       TRY_CAST(json_extract_string(body, p || '.signalScore') AS INTEGER) AS signal_score,
       json_extract_string(body, p || '.audienceStrength') AS audience_strength,
       CASE WHEN regexp_full_match(json_extract_string(body, p || '.signalDate'), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
            THEN TRY_CAST(json_extract_string(body, p || '.signalDate') AS DATE) END AS signal_date,
       fetched_at
FROM ({_elements_sql('search/intent', '$.data')})
"""

ENRICHMENT_RECORDS_SQL = f"""
SELECT response_id, CAST(position AS INTEGER) AS position,
       TRY_CAST(json_extract_string(body, '$.data.result[0].input.personid') AS BIGINT) AS requested_id,
       TRY_CAST(json_extract_string(body, p || '.id') AS BIGINT) AS contact_id,
       json_extract_string(body, p || '.street') AS street,
       json_extract_string(body, p || '.zipCode') AS zip,
       json_extract_string(body, p || '.jobTitle') AS job_title,
       TRY_CAST(json_extract_string(body, p || '.company.id') AS BIGINT) AS company_id, fetched_at
FROM ({_elements_sql('enrich/contact', '$.data.result[0].data')})
"""

FAILED_RESPONSES_SQL = """
SELECT response_id, endpoint, status_code,
       CASE WHEN NOT json_valid(body) THEN 'invalid_json' WHEN status_code = 400 THEN 'past_last_page'
            WHEN status_code = 401 THEN 'unauthorized' ELSE 'other' END AS reason,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.error') END AS error, fetched_at
FROM api_responses
WHERE status_code <> 200 OR NOT json_valid(body) OR coalesce(json_extract_string(body, '$.success') = 'false', false)
"""
