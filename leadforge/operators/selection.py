"""Per-group ranking and top-N cuts that survive skewed groups.

A plain ``row_number`` window puts every row of a group in one task; one company can hold a
tenth of all contacts, so a hot group would land on a single executor. ``top_n_per_group``
ranks in two stages: first within (group, salt) where the salt hashes the row's unique id, then
within the group over the at most ``n x buckets`` survivors. The global first ``n`` of a group
are always among the first ``n`` of their salt bucket, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge.params import TARGET

SALT_BUCKETS = 64


def top_n_per_group(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    n: int | str | Column,
    rank_col: str,
    salt_by: str,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Keep the first ``n`` rows of each ``keys`` group in ``order`` and number them 1..n.

    ``n`` may be a literal or a per-row column (constant within a group). ``order`` must end
    with a unique tie-breaker so the ranking is deterministic; ``salt_by`` names a column that
    spreads a group's rows over ``buckets`` partial rankings.
    """
    limit = F.col(n) if isinstance(n, str) else (n if isinstance(n, Column) else F.lit(n))
    salt = F.pmod(F.xxhash64(F.col(salt_by)), F.lit(buckets))
    staged = df.withColumn("__salt", salt)
    first = Window.partitionBy(*keys, "__salt").orderBy(*order)
    staged = staged.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= limit).drop("__r", "__salt")
    final = Window.partitionBy(*keys).orderBy(*order)
    return staged.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= limit)


def pick_per_company(df: DataFrame, per_site: str = "per_site") -> DataFrame:
    """Per target and company keep the ``per_site`` best by title_score desc, contact_id asc,
    numbered in ``company_rank``."""
    return top_n_per_group(
        df,
        [*TARGET, "company_id"],
        [F.col("title_score").desc(), F.col("contact_id").asc()],
        per_site,
        "company_rank",
        "contact_id",
    )


def cap_to_quota(df: DataFrame, quota: str = "quota", keys: list[str] | None = None) -> DataFrame:
    """Per target keep the first ``quota`` picks ordered by company_rank, title_score desc,
    contact_id, numbered in ``pick_rank``."""
    return top_n_per_group(
        df,
        keys or TARGET,
        [F.col("company_rank").asc(), F.col("title_score").desc(), F.col("contact_id").asc()],
        quota,
        "pick_rank",
        "contact_id",
    )
