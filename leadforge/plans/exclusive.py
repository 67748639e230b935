"""The month's leads with each person delivered to one target only.

Targets choose in rounds. Whoever several targets chose stays with the nearest branch; the other targets lose
that person for good and choose again. Later rounds only look at the targets that lost someone, as the
choices of all others cannot have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.params import TARGET
from leadforge.functions.zips import normalize_zip
from leadforge.plans.leads import CampaignInputs, campaign_columns, select_leads, titled_candidates, with_kept_address
from leadforge.session import materialize


def with_branch_miles(candidates: DataFrame, nearby: DataFrame) -> DataFrame:
    """Adds ``miles`` from the target's branch to the nearer of ``person_zip`` and ``hq_zip``."""
    for side in ("person", "hq"):
        near = nearby.select("branch_id", F.col("zip").alias(f"{side}_near"), F.col("miles").alias(f"{side}_miles"))
        candidates = candidates.withColumn(f"{side}_near", normalize_zip(f"{side}_zip")).join(near, ["branch_id", f"{side}_near"], "left")
    return candidates.withColumn("miles", F.least("person_miles", "hq_miles"))


def settled_choices(candidates: DataFrame) -> DataFrame:
    """The rows of ``candidates`` that targets end up with, no ``contact_id`` twice, with their ``pick_rank``.

    Needs the target's keys, ``per_site`` and ``quota``, and ``company_id``, ``contact_id``, ``title_score`` and ``miles``.
    """
    candidates = materialize(candidates)
    chosen, lost = materialize(select_leads(candidates)), None
    while True:
        keeper = F.min(F.struct("miles", "branch_id", "plan_row", "region_id")).alias("keeper")
        kept = chosen.groupBy("contact_id").agg(keeper).select("contact_id", *(f"keeper.{key}" for key in TARGET))
        losses = materialize(chosen.select(*TARGET, "contact_id").join(kept, [*TARGET, "contact_id"], "left_anti"))
        if losses.isEmpty():
            return chosen
        lost = losses if lost is None else materialize(lost.unionByName(losses))
        again = losses.select(*TARGET).distinct()
        left = candidates.join(again, TARGET, "left_semi").join(lost, [*TARGET, "contact_id"], "left_anti")
        chosen = materialize(chosen.join(again, TARGET, "left_anti").unionByName(select_leads(left)))


def exclusive_campaign(tables, inputs: CampaignInputs) -> DataFrame:
    """The monthly campaign's leads, but nobody is a lead of two targets."""
    candidates = with_kept_address(tables, inputs, titled_candidates(tables, inputs, also=("person_zip", "hq_zip")))
    return campaign_columns(settled_choices(with_branch_miles(candidates, inputs.nearby)))
