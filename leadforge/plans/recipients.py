"""Lead deliveries to several recipients, each with just the enrichment fields it asks for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.operators.details import latest_details
from leadforge.params import TARGET
from leadforge.plans.leads import monthly_lead_campaign_sql
from leadforge.sources.tables import SCHEMAS

RECIPIENTS = {
    "calls": ("id", "firstName", "lastName", "phone", "directPhoneDoNotCall", "mobilePhone", "mobilePhoneDoNotCall", "companyName"),
    "mail": ("salutation", "firstName", "lastName", "street", "city", "state", "zipCode", "country"),
    "analysis": (
        "jobTitle", "managementLevel", "contactAccuracyScore", "personHasMoved", "companyId", "companyZipCode", "companyRevenueRange",
    ),
}


def _camel(name: str) -> str:
    first, *others = name.split("_")
    return first + "".join(map(str.capitalize, others))


def enrichment_fields() -> dict[str, str]:
    """Each field that a recipient can ask for, with its place in an enrichment record."""
    record = SCHEMAS["contact_details"]
    own = {_camel(name): name for name in record.names if name not in ("contact_id", "zip", "company")}
    company = {_camel(f"company_{name}"): f"company.{name}" for name in record["company"].dataType.names}
    return {"id": "contact_id", "zipCode": "zip", **own, **company}


def require_known_fields(recipients: dict[str, tuple[str, ...]]) -> None:
    """Fail on a field that does not exist, or that a recipient names twice."""
    known = enrichment_fields()
    for recipient, fields in recipients.items():
        if unknown := [f for f in fields if f not in known]:
            raise ValueError(f"{recipient}: unknown field {', '.join(unknown)}")
        if not fields or len(set(fields)) < len(fields):
            raise ValueError(f"{recipient}: name at least one field, and each only once")


def _text(path: str) -> Column:
    """A field as text; lists become JSON."""
    top, _, _ = path.partition(".")
    if isinstance(SCHEMAS["contact_details"][top].dataType, T.ArrayType):
        return F.when(F.col(path).isNotNull(), F.to_json(path))
    return F.col(path).cast("string")


def recipient_rows(leads: DataFrame, details: DataFrame, recipients: dict[str, tuple[str, ...]]) -> DataFrame:
    """One row per recipient and lead: the texts of the recipient's fields, in its order, from the latest record."""
    require_known_fields(recipients)
    paths = enrichment_fields()
    wanted = {paths[f].partition(".")[0] for fields in recipients.values() for f in fields} - {"contact_id"}
    known = details.join(leads.select("contact_id").distinct(), "contact_id", "left_semi")
    records = leads.select(*TARGET, "contact_id").join(latest_details(known, sorted(wanted)), "contact_id", "left")
    values = [F.struct(F.lit(name).alias("recipient"), F.array(*(_text(paths[f]) for f in fields)).alias("field_values")) for name, fields in recipients.items()]
    return records.select(*TARGET, "contact_id", F.explode(F.array(*values)).alias("r")).select("r.recipient", *TARGET, "contact_id", "r.field_values")


def recipient_file(rows: DataFrame, recipient: str, fields: tuple[str, ...]) -> DataFrame:
    """One recipient's ``recipient_rows`` as a table with a column for each of its fields."""
    own = rows.where(F.col("recipient") == recipient)
    return own.select(*(F.col("field_values")[place].alias(field) for place, field in enumerate(fields)))


def recipient_rows_sql() -> str:
    from leadforge.functions.sqltext import latest_by_sql

    paths = enrichment_fields()
    selects = [
        f"SELECT '{name}' AS recipient, region_id, branch_id, plan_row, l.contact_id,"
        f" [{', '.join(f'CAST(d.{paths[f]} AS VARCHAR)' for f in fields)}] AS field_values FROM l LEFT JOIN d USING (contact_id)"
        for name, fields in RECIPIENTS.items()
    ]
    latest = latest_by_sql("contact_details", "contact_id", "fetched_at DESC")
    return f"WITH l AS ({monthly_lead_campaign_sql()}), d AS ({latest}) {' UNION ALL '.join(selects)}"
