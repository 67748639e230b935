"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

A document's 64-bit fingerprint is the bitwise majority of its shingles' hashes. Two documents are
linked if their fingerprints differ in few bits.

Two fingerprints at distance d or less agree in at least one of d + 1 blocks of bits, so each distinct
fingerprint is dealt out once per block, to the group that shares the block's value. Groups above
a set size are dealt again by blocks of their remaining bits, which bounds every group and loses
no pair. Within a partition the fingerprints are sorted by Gray rank, where neighbours differ in few
bits. Nodes over runs of neighbours keep the bits that all of them share; two nodes whose shared
bits already differ too often are pruned with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.llm.components import components
from leadforge.session import materialize

FANOUT = 16
#: Pairs of index nodes compared at a time, which bounds a task's memory.
BLOCK = 200_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as an unsigned number; 0 without words.

    Words are separated by ASCII white space, and only A to Z are lower-cased. A text with fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of ``text`` in column ``to``, its 64 bits as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(x, shingle_words) for x in batch], "u8").view("i8"))

    return docs.withColumn(to, simhash(F.col(text).cast("string")))


def _gray_rank(x: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def close_pairs(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of one group whose fingerprints differ in at most ``max_bits`` bits.

    The input must be sorted by group, then by Gray rank. Pairs come in blocks of bounded size.
    """
    # levels[0] are the fingerprints themselves; each level above covers FANOUT nodes of the one below.
    levels = [(prints, np.full(len(prints), ~np.uint64(0)), groups, groups)]
    while len(levels[-1][0]) > 1:
        value, shared, first, last = levels[-1]
        cuts = np.arange(0, len(value), FANOUT)
        ones = np.bitwise_and.reduceat(value & shared, cuts)
        zeros = np.bitwise_and.reduceat(~value & shared, cuts)
        levels.append((ones, ones | zeros, np.minimum.reduceat(first, cuts), np.maximum.reduceat(last, cuts)))

    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))] if len(prints) else []
    children = np.arange(FANOUT)
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > BLOCK:
            waiting += [(level, a[k : k + BLOCK], b[k : k + BLOCK]) for k in range(0, len(a), BLOCK)]
            continue
        value, shared, first, last = levels[level]
        differing = np.bitwise_count((value[a] ^ value[b]) & shared[a] & shared[b])
        near = (differing <= max_bits) & (first[b] <= last[a]) & (first[a] <= last[b])
        a, b = a[near], b[near]
        if level == 0:
            yield a[a < b], b[a < b]
        elif len(a):
            size = len(levels[level - 1][0])
            step = max(1, BLOCK // FANOUT**2)
            for k in range(0, len(a), step):
                low = (a[k : k + step, None, None] * FANOUT + children[None, :, None]).repeat(FANOUT, axis=2).ravel()
                high = (b[k : k + step, None, None] * FANOUT + children[None, None, :]).repeat(FANOUT, axis=1).ravel()
                real = (low < size) & (high < size) & (low <= high)
                waiting.append((level - 1, low[real], high[real]))


def _linked(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """The links of a partition as a forest: each node with a smaller node that it reaches."""
    rows = pd.concat([pd.DataFrame({"mask": [], "part": [], "print": [], "node": []}, dtype="int64"), *batches])
    rank = _gray_rank(rows["print"].to_numpy().view("u8"))
    order = np.lexsort((rank, rows["part"], rows["mask"]))
    rows = rows.iloc[order]
    changes = (rows[["mask", "part"]].diff() != 0).any(axis=1).to_numpy()
    nodes, where = np.unique(rows["node"].to_numpy(), return_inverse=True)
    root = np.arange(len(nodes))
    for a, b in close_pairs(np.cumsum(changes), rows["print"].to_numpy().view("u8"), max_bits):
        a, b = root[where[a]], root[where[b]]
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
            a, b = a[a != b], b[a != b]
    yield pd.DataFrame({"a": nodes, "b": nodes[root]})[root != np.arange(len(nodes))]


def _split_bits(mask: int, parts: int) -> list[int]:
    """``mask`` with one of ``parts`` blocks of its unset bits added, for each block."""
    unset = [b for b in range(64) if not mask >> b & 1]
    masks = [mask | sum(1 << b for b in unset[k * len(unset) // parts : (k + 1) * len(unset) // parts]) for k in range(parts)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _dealt(prints: DataFrame, max_bits: int, max_group: int) -> DataFrame:
    """Each fingerprint once per group (``mask``, ``part``) in which its close partners may be."""
    masks = _split_bits(0, max_bits + 1)
    rows = prints.withColumn("mask", F.explode(F.array(*map(F.lit, masks)))).withColumn("part", F.expr("print & mask"))
    bounded = []
    while True:
        large = materialize(rows.groupBy("mask", "part").count().where(F.col("count") > max_group).drop("count"))
        if large.isEmpty():
            break
        bounded.append(rows.join(large, ["mask", "part"], "left_anti"))
        finer = {m: _split_bits(m % (1 << 64), max_bits + 1) for m in masks}
        choice = F.coalesce(*(F.when(F.col("mask") == m, F.array(*map(F.lit, finer[m]))) for m in masks))
        rows = rows.join(large, ["mask", "part"], "left_semi").withColumn("mask", F.explode(choice))
        rows = rows.withColumn("part", F.expr("print & mask"))
        masks = [m for each in finer.values() for m in each]
    for part in bounded:
        rows = rows.unionByName(part.select(rows.columns))
    return rows


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text", max_group: int = 20_000
) -> DataFrame:
    """The group of near-duplicates of each row of ``docs``.

    Returns ``doc_id`` (long), ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the smallest
    id that it reaches over links of at most ``max_bits`` differing bits, its own included. Texts
    without words have fingerprint 0 and are linked like others. Rows without an id link nothing
    and have a null component. Repeated rows are returned each. Other columns are not read. A task
    searches groups of at most ``max_group`` fingerprints; it should be in the thousands.
    """
    found = with_fingerprints(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), shingle_words, to="print")
    found = materialize(found.select("doc_id", "print"))
    prints = materialize(found.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("node")))
    dealt = _dealt(prints, max_bits, max_group).select("mask", "part", "print", "node").repartition("mask", "part")
    links = dealt.mapInPandas(lambda batches: _linked(batches, max_bits), "a long, b long")
    groups = prints.join(components(links), "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return found.join(groups, "print", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
