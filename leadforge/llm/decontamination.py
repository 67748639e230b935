"""Benchmark decontamination: find test items inside documents of any length.

An item of fewer than five words is one shingle of its own length. Scripts that put no spaces between words
count each character as a word. Items are partitioned by their number of shingles. In a partition every item keeps the same number
of minimum hashes: one more than the shingles that an item of the partition's largest size may lack and
still count as contained. A document that contains an item therefore shares at least one of its
minimum hashes, however long the document is. Documents that share one are checked by exact
shingle containment. Everything is built from SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.session import materialize

#: Hashes or candidates up to which a table is broadcast (about 50 MB); larger ones are shuffled.
BROADCAST_ROWS = 1_000_000
#: Thai and Lao, Burmese, Khmer, Japanese syllables, and Han characters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"


def _of_words(text: str, body: str) -> Column:
    """SQL ``body`` over ``w``, the words of a text, lower-cased, with all but letters and digits ignored."""
    apart = f"regexp_replace(lower({text}), '([{UNSPACED}])', ' $1 ')"
    return F.expr(f"get(transform(array(filter(split({apart}, '[^\\\\p{{L}}\\\\p{{N}}]+'), w -> w <> '')), w -> {body}), 0)")


def _windows(words: int) -> str:
    parts = ", ".join(f"get(w, i + {k})" for k in range(words))
    return f"if(size(w) < {words}, array(), transform(sequence(0, size(w) - {words}), i -> xxhash64({parts})))"


def _item_shingles(text: str, words: int) -> Column:
    """The hashes of an item's shingles of ``words`` words, or of all its words if it has fewer."""
    whole = ", ".join(f"get(w, {k})" for k in range(words))  # hashing skips the nulls behind the last word
    return _of_words(text, f"CASE WHEN size(w) = 0 THEN array() WHEN size(w) < {words} THEN array(xxhash64({whole})) ELSE {_windows(words)} END")


def _small(table: DataFrame, size: str = "count(*)") -> DataFrame:
    """``table``, written once, with a broadcast hint if its ``size`` allows it."""
    table = materialize(table)
    return F.broadcast(table) if (table.selectExpr(size).first()[0] or 0) <= BROADCAST_ROWS else table


def minimum_hashes(items: DataFrame, containment: float) -> DataFrame:
    """``item_id``, ``n_shingles`` and ``hash`` for each minimum hash of each item (``shingles``)."""
    n = F.size("shingles")
    largest = F.pow(F.lit(2), F.ceil(F.log2(n)))  # sizes in (8, 16] form a partition, and so on
    may_lack = F.floor(largest * (1 - containment) + 1e-9)
    lowest = F.slice(F.array_sort("shingles"), F.lit(1), (may_lack + 1).cast("int"))
    return items.where(n > 0).select("item_id", n.alias("n_shingles"), F.explode(lowest).alias("hash"))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, words: int = 5, shortest: int = 1) -> DataFrame:
    """The items (``item_id``, ``text``) that stand in documents (``doc_id``, ``text``).

    Returns ``doc_id``, ``item_id`` and ``containment``, the share of the item's distinct shingles that the
    document has, where it reaches the limit. An item of fewer than ``words`` words must stand there whole;
    one of fewer than ``shortest`` words, or without any, is never found. Null texts contain nothing. Rows that
    repeat an id are checked each, and the best value counts; rows without an id come back with a null id.
    """
    if not 0 < containment <= 1 or not math.isfinite(containment):
        raise ValueError("containment must be above 0 and at most 1")
    length = _of_words("text", f"least(size(w), {words})").alias("length")
    items = items.select("item_id", length, F.array_distinct(_item_shingles("text", words)).alias("shingles"))
    items = _small(items.where(F.col("length") >= max(1, min(shortest, words))), "sum(size(shingles))")
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect()) or [words]  # at most ``words`` rows
    items = items.drop("length")
    shingles = _of_words("text", f"concat({', '.join(map(_windows, lengths))})")
    sketch = _small(minimum_hashes(items, containment))
    hashes = docs.select("doc_id", shingles.alias("shingles"))
    hashes = hashes.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("hash"))
    shared = hashes.join(sketch, "hash").where(F.col("n") >= containment * F.col("n_shingles"))
    candidates = _small(shared.select(F.col("doc_id").alias("_doc"), "item_id").distinct())
    texts = docs.select("doc_id", "text").join(candidates, F.col("doc_id").eqNullSafe(F.col("_doc")))
    texts = texts.select("doc_id", "item_id", shingles.alias("in_text")).join(items, "item_id")
    share = F.size(F.array_intersect("shingles", "in_text")) / F.size("shingles")
    found = texts.select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= containment)
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
