"""Shards of nearly equal size by k-d tree partitioning over document metadata.

The tree splits the documents along the metadata dimension in which a node is widest, at the
weighted median of the documents' sizes. A node that is to become n shards gives its lower half
n // 2 of them and a proportional share of the bytes. All nodes of a level are split together. Each
median comes from histograms that Spark sums; only one row per node and bin reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge.session import materialize

BINS = 256
#: Key bits below the metadata value; they order documents of equal value by a hash.
TIE_BITS = 20


def _table(rows: DataFrame, values: list[tuple], columns: str) -> DataFrame:
    """A table of one row per node of a level, so never more rows than shards."""
    return F.broadcast(rows.sparkSession.createDataFrame(values, columns))


def _medians(rows: DataFrame, spans: dict[int, int], tolerance: float) -> dict[int, tuple[int, int]]:
    """For each node in ``spans`` (with its number of shards): its widest dimension and where to cut it."""
    found = rows.select("node", "size", F.posexplode("keys").alias("d", "key"))
    found = found.groupBy("node", "d").agg(F.min("key").alias("lo"), F.max("key").alias("hi"), F.sum("size").alias("bytes")).collect()
    widest = {d: max(r["hi"] for r in found if r["d"] == d) - min(r["lo"] for r in found if r["d"] == d) + 1 for d in {r["d"] for r in found}}
    open_: dict[int, tuple] = {}
    for r in sorted(found, key=lambda r: (r["hi"] - r["lo"]) / widest[r["d"]]):
        if r["node"] in spans:
            share = r["bytes"] * (spans[r["node"]] // 2) / spans[r["node"]]
            open_[r["node"]] = (r["d"], r["lo"], r["hi"], share)  # the widest comes last and stays
    cuts = {}
    while open_:
        # A round's bins split the range that still holds the median; ranges shrink by BINS each time.
        ranges = [(node, d, lo, hi, (hi - lo) // BINS + 1) for node, (d, lo, hi, _) in open_.items()]
        near = rows.join(_table(rows, ranges, "node long, d int, lo long, hi long, step long"), "node")
        near = near.withColumn("key", F.expr("keys[d]")).where("key BETWEEN lo AND hi")
        weights: dict[int, dict[int, int]] = {}
        for r in near.groupBy("node", F.expr("(key - lo) div step").alias("bin")).agg(F.sum("size").alias("bytes")).collect():
            weights.setdefault(r["node"], {})[r["bin"]] = r["bytes"]
        for node, d, lo, _, step in ranges:
            share = open_.pop(node)[3]
            for b, weight in sorted(weights[node].items()):
                if weight >= share or b == max(weights[node]):
                    break
                share -= weight
            low, high = lo + b * step, lo + (b + 1) * step - 1
            if step == 1 or weight <= tolerance:
                cuts[node] = (d, high if 2 * share >= weight else low - 1)
            else:
                open_[node] = (d, low, high, share)
    return cuts


def kd_leaves(rows: DataFrame, shards: int, tolerance: float = 0.0) -> DataFrame:
    """``rows`` with the leaf, 0 to ``shards`` - 1, that each falls into, in column ``node``.

    ``rows`` has a ``size`` (long) and its coordinates ``keys`` (array of long). A cut may be off
    its median by up to ``tolerance`` bytes.
    """
    rows, spans = materialize(rows.withColumn("node", F.lit(0).cast("long"))), {0: shards}
    while wide := {node: n for node, n in spans.items() if n > 1}:
        cuts = _medians(rows, wide, tolerance)
        upper = [(node, d, cut, node + wide[node] // 2) for node, (d, cut) in cuts.items()]
        split = rows.join(_table(rows, upper, "node long, d int, cut long, upper long"), "node", "left")
        rows = materialize(split.withColumn("node", F.expr("if(keys[d] > cut, upper, node)")).drop("d", "cut", "upper"))
        spans |= {node + n // 2: n - n // 2 for node, n in wide.items()} | {node: n // 2 for node, n in wide.items()}
    return rows


def numbered(rows: DataFrame, group: str, to: str, spread: Column, rows_per_part: int = 200_000) -> DataFrame:
    """``rows`` numbered from 0 without gaps within each ``group``, however large a group is.

    Rows are numbered within parts of a group, chosen by the hash ``spread``, and moved by the number of
    rows in the parts before. The number of parts follows the number of rows.
    """
    parts = max(4, rows.count() // rows_per_part)
    rows = rows.withColumn("_part", F.pmod(spread, F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, "_part").count()
    starts = sizes.select(group, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(spread)) - 1
    return rows.withColumn(to, inside).join(starts, [group, "_part"]).withColumn(to, F.col(to) + F.col("_start")).drop("_part", "_start")


def sharded(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Every row of ``docs`` with a shard from 0 to ``shards`` - 1, all of nearly equal bytes.

    A document's ``size`` is its text's UTF-8 bytes plus ``overhead``; a null text has none. The metadata
    dimensions are text length, source, language and id. Returns ``doc_id``, ``size``, ``text_crc32``
    (null for a null text), ``source``, ``shard`` and ``slot``, numbered from 0 in each shard.
    Rows of equal metadata, repeated rows included, are split between shards where a median falls
    among them. A shard stays empty only if there are too few rows.
    """
    optional = [F.col(c) if c in docs.columns else F.lit(None).alias(c) for c in ("source", "lang")]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + overhead
    rows = docs.select("doc_id", size.alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"), *optional)
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    hashed = [F.pmod(F.xxhash64(F.coalesce(F.col(c).cast("string"), F.lit(""))), F.lit(1 << 30)) for c in ("source", "lang")]
    doc_id = F.pmod(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), F.lit(1 << 42))
    tie = F.pmod(F.xxhash64("_row"), F.lit(1 << TIE_BITS))
    keys = [F.shiftleft(value.cast("long"), TIE_BITS) + tie for value in (F.least("size", F.lit(1 << 42)), *hashed, doc_id)]
    total = rows.agg(F.sum("size")).first()[0] or 0
    placed = kd_leaves(rows.withColumn("keys", F.array(*keys)).drop("lang"), shards, tolerance=total / shards / 5000)
    placed = placed.drop("keys").withColumn("shard", F.col("node").cast("int")).drop("node")
    return numbered(placed, "shard", "slot", F.xxhash64("_row")).drop("_row")
