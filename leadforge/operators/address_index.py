"""Which addresses are listed? An index that answers without comparing every pair.

Two addresses can only match if their ZIP and first street token are equal, which makes a block. A block may be
large: every PO box of a ZIP is in one. The index deals a block's listed addresses into slots of a few
each. An address is compared with one slot first, the one that holds an equal listed address if there is one,
then with two more, four more, and so on, and leaves at its first match. So the number of scored pairs
follows the number of addresses, unless an address of a large block matches nothing at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions.text import first_token, score_tokens
from leadforge.operators.titles import score_pairs
from leadforge.session import materialize

BLOCK = ["zip", "token"]
#: Listed addresses in a slot, on average.
SLOT_ADDRESSES = 16


def _places(addresses: DataFrame) -> DataFrame:
    """``addresses`` (``street``, ``zip``) with their block and ``text``, the sorted tokens that the score compares."""
    text = F.array_join(F.array_sort(score_tokens("street")), " ")
    found = addresses.withColumn("token", first_token("street")).withColumn("text", text)
    return found.where("zip IS NOT NULL AND token IS NOT NULL AND text <> ''")


def address_index(listed: DataFrame) -> DataFrame:
    """The index of ``listed`` (``street``, ``zip``): ``zip``, ``token``, ``text``, its ``slot`` and the block's ``slots``."""
    places = _places(listed).select(*BLOCK, "text").distinct()
    slots = places.groupBy(*BLOCK).agg(F.ceil(F.count("*") / SLOT_ADDRESSES).alias("slots"))
    return materialize(places.join(slots, BLOCK).withColumn("slot", F.pmod(F.xxhash64("text"), "slots")))


def _matched(pairs: DataFrame, threshold: int) -> DataFrame:
    """The places in ``pairs`` whose ``text`` scores at least ``threshold`` against a ``listed`` text.

    The score is the largest of three ratios. Two follow from the lengths of the common and of all tokens
    and settle many pairs; the third has a bound, and only pairs that can still reach the threshold are scored.
    """
    texts = pairs.select("text", "listed").distinct()
    one, other = F.split("text", " "), F.split("listed", " ")
    texts = texts.withColumn("common", F.length(F.array_join(F.array_sort(F.array_intersect(one, other)), " ")))
    shorter, longer = F.least(F.length("text"), F.length("listed")), F.greatest(F.length("text"), F.length("listed"))
    texts = texts.withColumn("sure", 200 * F.col("common") > (threshold - 0.5) * (F.col("common") + shorter))
    texts = materialize(texts.where(F.col("sure") | (200 * shorter >= (threshold - 0.5) * (shorter + longer))))
    scored = score_pairs(texts.where("NOT sure"), "text", "listed").where(F.col("score") >= threshold)
    found = texts.where("sure").select("text", "listed").unionByName(scored.select("text", "listed"))
    return pairs.join(found, ["text", "listed"]).select(*BLOCK, "text").distinct()


def listed_addresses(addresses: DataFrame, index: DataFrame, threshold: int) -> DataFrame:
    """The rows of ``addresses`` (``street``, ``zip`` and others) that match at least one address of the index."""
    blocks = index.select(*BLOCK, "slots").distinct()
    waiting = materialize(_places(addresses).select(*BLOCK, "text").distinct().join(blocks, BLOCK))
    held, matched, start, count = index.select(*BLOCK, "slot", F.col("text").alias("listed")), None, 0, 1
    while not waiting.isEmpty():
        tried = waiting.withColumn("turn", F.explode(F.sequence(F.lit(start), F.least(F.lit(start + count), "slots") - 1)))
        tried = tried.withColumn("slot", F.pmod(F.xxhash64("text") + F.col("turn"), "slots"))
        found = materialize(_matched(tried.join(held, [*BLOCK, "slot"]), threshold))
        matched = found if matched is None else matched.unionByName(found)
        start, count = start + count, 2 * count
        waiting = materialize(waiting.where(F.col("slots") > start).join(found, [*BLOCK, "text"], "left_anti"))
    if matched is None:
        return addresses.limit(0)
    return _places(addresses).join(matched, [*BLOCK, "text"], "left_semi").select(addresses.columns)
