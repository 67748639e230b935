"""Declared schemas of the input tables and readers that apply them.

Every table is read with its declared ``StructType`` rather than an inferred one, so a
mis-typed file fails at the scan instead of half-way through a campaign. Parquet scans keep
predicate pushdown and column pruning: callers select only what they use and Catalyst prunes
the ``ReadSchema`` down to that.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS, _DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "zip_centroids": _schema(("zip", _S), ("lat", _D), ("lon", _D), ("city", _S), ("state", _S)),
    "branches": _schema(("branch_id", _L), ("region_id", _L), ("branch_name", _S), ("zip", _S), ("headcount", _L)),
    "region_plan": _schema(
        ("region_id", _L),
        ("plan_row", _I),
        ("pull_type", _S),
        ("industry", _S),
        ("industry_codes", _S),
        ("titles", _S),
        ("pct", T.DecimalType(7, 4)),
        ("per_site", _I),
    ),
    "companies": _schema(
        ("company_id", _L),
        ("company_name", _S),
        ("industry_code", _S),
        ("country", _S),
        ("hq_street", _S),
        ("hq_city", _S),
        ("hq_state", _S),
        ("hq_zip", _S),
        ("revenue", _L),
        ("employee_count", _I),
        ("is_defunct", _B),
        ("website", _S),
        ("updated_at", _TS),
    ),
    "contacts": _schema(
        ("contact_id", _L),
        ("company_id", _L),
        ("full_name", _S),
        ("email", _S),
        ("phone", _S),
        ("job_title", _S),
        ("department", _S),
        ("management_level", _S),
        ("country", _S),
        ("person_zip", _S),
        ("accuracy", _I),
        ("has_email", _B),
        ("has_mobile", _B),
        ("updated_at", _TS),
    ),
    "contact_details": _schema(
        ("contact_id", _L),
        ("first_name", _S),
        ("middle_name", _S),
        ("last_name", _S),
        ("salutation", _S),
        ("email", _S),
        ("phone", _S),
        ("mobile_phone", _S),
        ("direct_phone_do_not_call", _B),
        ("mobile_phone_do_not_call", _B),
        ("has_canadian_email", _B),
        ("street", _S),
        ("city", _S),
        ("state", _S),
        ("zip", _S),
        ("country", _S),
        ("person_has_moved", _B),
        ("within_eu", _B),
        ("within_california", _B),
        ("within_canada", _B),
        ("job_title", _S),
        ("job_function", _S),
        ("management_level", _S),
        ("contact_accuracy_score", _I),
        ("last_updated_date", _TS),
        ("notice_provided_date", _DT),
        ("external_urls", T.ArrayType(_S)),
        ("company_naics_codes", T.ArrayType(_S)),
        ("company_description", _S),
        (
            "company",
            _schema(("id", _L), ("name", _S), ("street", _S), ("zip_code", _S), ("revenue_range", _S)),
        ),
        ("fetched_at", _TS),
    ),
    "intent_signals": _schema(
        ("signal_id", _L),
        ("company_id", _L),
        ("topic", _S),
        ("category", _S),
        ("signal_score", _I),
        ("audience_strength", _S),
        ("signal_date", _DT),
        ("received_at", _TS),
    ),
    "customer_accounts": _schema(
        ("account_id", _L),
        ("account_name", _S),
        ("service_street", _S),
        ("service_city", _S),
        ("service_state", _S),
        ("service_zip", _S),
        ("billing_street", _S),
        ("billing_zip", _S),
        ("account_status", _S),
        ("opened_at", _TS),
    ),
    "prospects": _schema(
        ("prospect_id", _L),
        ("company_name", _S),
        ("street", _S),
        ("city", _S),
        ("zip", _S),
        ("lead_source", _S),
        ("created_at", _TS),
    ),
    "request_list": _schema(
        ("request_id", _L),
        ("requested_by", _S),
        ("region_id", _L),
        ("radius", _I),
        ("zip", _S),
        ("industry_codes", _S),
        ("company_name", _S),
        ("titles", _S),
        ("email", _S),
        ("phone", _S),
        ("full_name", _S),
        ("submitted_at", _TS),
    ),
    "company_queries": _schema(("query_id", _L), ("company_name", _S), ("industry", _S), ("submitted_at", _TS)),
    "api_responses": _schema(
        ("response_id", _L),
        ("endpoint", _S),
        ("status_code", _I),
        ("request_body", _S),
        ("body", _S),
        ("fetched_at", _TS),
    ),
    "delivered_leads": _schema(
        ("delivery_month", _S),
        ("region_id", _L),
        ("branch_id", _L),
        ("plan_row", _I),
        ("pull", _S),
        ("company_id", _L),
        ("contact_id", _L),
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``<base>/<name>.parquet`` (file or folder)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the input tables of one data folder: ``Tables(spark, base).contacts``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def replacing(self, **tables: DataFrame) -> "Tables":
        """The same folder's tables, with some replaced by the given ones."""
        other = Tables(self.spark, self.base)
        other._cache = self._cache | tables
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
