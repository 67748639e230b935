"""Documents whose word shingles overlap enough, by a grouped prefix join.

A document is the set of its word shingles, ordered from rare to frequent. Two sets of high Jaccard similarity
share a shingle among the first few of each, the prefix. Documents of the same prefix and size form a
group; groups that share a prefix shingle are compared by size, and only then are their members:
first by small bitmaps, which bound how much two sets can have in common, then exactly.

The result is one component per document, so most links inside a component need no check. Every document
is first compared with its likeliest partner outside its component. What is still apart afterwards is
compared in full, unless a bound rules it out. Counts that order the shingles are estimated from all documents
in a table of fixed size; they decide how much work there is, not what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.llm.components import components
from leadforge.session import materialize

#: Texts are hashed in pieces of about this size.
PIECE_BYTES = 1 << 16
FACTOR = 0x9E3779B97F4A7C15
_LOWER = bytes(32 if 9 <= b <= 13 else b for b in range(256)).lower()
_BYTE_VALUES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
#: The table of counts has between these numbers of cells (as powers of two), and is handled in slices.
CELL_BITS, SLICE = (20, 26), 1 << 16
#: Tables of counts of a slice that are left after a first round of adding up; each is shuffled once more.
COUNT_PARTS = 8
BITMAP_BITS = 1024
#: Documents of a shared shingle that are compared in one piece; more are compared block by block.
BLOCK_DOCUMENTS = 4096
ROWS_PER_TASK = 10_000
#: Rows up to which a table of keys is broadcast (some 50 MB); larger ones are shuffled.
BROADCAST_ROWS = 2_000_000


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number and of its inverse, modulo 2 to the 64."""
    return tuple(np.cumprod(np.full(length, base, np.uint64)) for base in (FACTOR, pow(FACTOR, -1, 1 << 64)))


def word_hashes(text: bytes | None) -> np.ndarray:
    """One hash per word, in order. ASCII white space separates words, and only A to Z are lower-cased.

    A word's hash is a polynomial in its bytes, taken from running sums over the text.
    """
    text, found, start = (text or b"").translate(_LOWER), [np.zeros(0, np.uint64)], 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES) if start + PIECE_BYTES < len(text) else -1
        end = len(text) if end < 0 else end
        piece = np.frombuffer(text, np.uint8, end - start, start)
        edges = np.flatnonzero(np.diff(piece != 32, prepend=False, append=False))
        powers, inverse = _powers(max(PIECE_BYTES + 1, 1 << len(piece).bit_length()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * powers[: len(piece)], out=sums[1:])
        found.append((sums[edges[1::2]] - sums[edges[::2]]) * inverse[edges[::2]])
        start = end
    return np.concatenate(found)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles of ``words`` words; fewer words are one shingle."""
    hashes = word_hashes(text)
    width = min(words, len(hashes))
    shingles = np.zeros(len(hashes) - width + 1 if width else 0, np.uint64)
    for k in range(width):
        shingles = (shingles ^ (shingles >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(shingles)]
    shingles = np.sort((shingles ^ (shingles >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])] if len(shingles) else shingles


def _frequency_classes(texts: DataFrame, words: int) -> np.ndarray:
    """For each cell of hashes a class that grows with the number of documents that have one of them."""
    bits = min(max(CELL_BITS[0], (64 * texts.count()).bit_length()), CELL_BITS[1])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                cells[(shingle_set(text, words) >> np.uint64(64 - bits)).astype(np.int64)] += 1
        for k in range(0, len(cells), SLICE):
            if cells[k : k + SLICE].any():
                yield pd.DataFrame({"slice": [k], "cells": [zstandard.compress(cells[k : k + SLICE].tobytes())]})

    def add(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(SLICE, np.uint32)
        for cells in group["cells"]:
            total += np.frombuffer(zstandard.decompress(cells), np.uint32)
        return pd.DataFrame({"slice": [key[0]], "cells": [zstandard.compress(total.tobytes())]})

    schema = "slice long, cells binary"
    counted = texts.select("text").mapInPandas(count, schema).withColumn("part", F.spark_partition_id() % COUNT_PARTS)
    counted = counted.groupBy("slice", "part").applyInPandas(add, schema).groupBy("slice").applyInPandas(add, schema)
    classes = np.zeros(1 << bits, np.uint8)
    for row in counted.toLocalIterator():
        cells = np.frombuffer(zstandard.decompress(row["cells"]), np.uint32)
        classes[row["slice"] : row["slice"] + SLICE] = 2 * np.log2(np.maximum(cells, 1))
    return classes


def _prefixes(texts: DataFrame, classes: np.ndarray, percent: int, words: int) -> DataFrame:
    """``doc_id``, ``key``, ``n`` (size of the set), ``prefix``, ``grp`` (the hash of prefix and size) and ``bitmap``.

    The bitmap says for each cell whether an odd number of shingles falls there.
    """
    shared = texts.sparkSession.sparkContext.broadcast(classes)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = shared.value
        shift = np.uint64(65 - len(classes).bit_length())
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(batch["doc_id"], batch["key"], batch["text"]):
                shingles = shingle_set(text, words)
                ordered = classes[shingles >> shift].astype(np.uint64) << np.uint64(58) | shingles >> np.uint64(6)
                length = len(ordered) + (-len(ordered) * percent // 100) + 1 if len(ordered) else 0
                prefix = np.sort(ordered)[:length]
                grp = xxhash.xxh64_intdigest(prefix.tobytes(), len(ordered)) >> 1
                cells = np.bincount((shingles % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=BITMAP_BITS)
                rows.append((doc_id, key, len(ordered), prefix.view(np.int64), grp, np.packbits(cells & 1).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "key", "n", "prefix", "grp", "bitmap"]).astype({"doc_id": "Int64"})

    return texts.mapInPandas(find, "doc_id long, key long, n long, prefix array<long>, grp long, bitmap binary")


def _small(table: DataFrame) -> DataFrame:
    """``table``, written once, with a broadcast hint if its size allows it."""
    table = materialize(table)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _shared_lists(found: DataFrame) -> DataFrame:
    """``token``, ``key``, ``grp`` and ``size``: the different texts of each prefix shingle that several groups share.

    The texts of one group are a list, too. Of lists with the same texts one is kept.
    """
    entries = found.where("n > 0").select(
        "key", "grp", F.explode(F.expr("concat(transform(prefix, t -> struct(t AS token, grp AS other)), array(struct(grp AS token, key AS other)))")).alias("e")
    ).select("key", "grp", "e.token", "e.other")
    several = entries.groupBy("token").agg(F.min("other").alias("low"), F.max("other").alias("high")).where("low <> high")
    lists = materialize(entries.join(_small(several.select("token")), "token").select("token", "key", "grp").distinct())
    content = F.sum(F.xxhash64("key").cast("decimal(38,0)")).alias("content")
    kept = lists.groupBy("token").agg(F.count("*").alias("size"), content).groupBy("size", "content").agg(F.min("token").alias("token"))
    return materialize(lists.join(_small(kept.select("token", "size")), "token"))


def _sets(texts: DataFrame, pairs: DataFrame, built: DataFrame | None, words: int) -> DataFrame:
    """``key`` and ``shingles`` of each text in ``pairs``, besides the sets that are ``built`` already.

    Sets take more room than texts, so only texts that may be similar to another get theirs.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in batch.itertuples(index=False):
                rows.append((key, shingle_set(text, words).view(np.int64)))
            yield pd.DataFrame(rows, columns=["key", "shingles"])

    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    if built is not None:
        keys = keys.join(built.select("key"), "key", "left_anti")
    # Copies are removed from the texts, which take less room in a shuffle than their sets.
    chosen = texts.join(_small(keys), "key", "left_semi").select("key", "text").dropDuplicates(["key"])
    sets = materialize(chosen.mapInPandas(build, "key long, shingles array<long>"))
    return sets if built is None else built.unionByName(sets)


def possible_pairs(
    component: np.ndarray, n: np.ndarray, grp: np.ndarray, bitmap: np.ndarray, percent: int, nearest: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows in different components that may be similar enough; with ``nearest``, at most one for each row."""
    if (component == component[0]).all():
        return
    _, first, group = np.unique(grp, return_index=True, return_inverse=True)
    sizes, bitmaps = n[first], np.frombuffer(b"".join(bitmap), np.uint64).reshape(len(n), -1).T
    for start in range(0, len(n), 256):
        some = np.arange(start, min(start + 256, len(n)))
        own = sizes[group[some], None]  # one comparison per pair of groups, then of members
        fits = (100 * np.minimum(own, sizes) >= percent * np.maximum(own, sizes))[:, group]
        fits &= component[some, None] != component
        if not nearest:
            fits &= some[:, None] < np.arange(len(n))
        differing = np.zeros(fits.shape, np.int64)
        for cells in bitmaps:
            differing += np.bitwise_count(cells[some, None] ^ cells)
        both = n[some, None] + n
        common = (both - differing) // 2
        fits &= 100 * common >= percent * (both - common)
        if nearest:
            differing[~fits] = np.iinfo(np.int64).max
            partner, fitting = differing.argmin(axis=1), fits.any(axis=1)
            yield some[fitting], partner[fitting]
        else:
            a, b = np.nonzero(fits)
            yield some[a], b


def _members(lists: DataFrame, found: DataFrame) -> DataFrame:
    """The texts of each list with what is needed to compare them, dealt into blocks ``i`` and ``j`` of bounded size."""
    listed = found.join(_small(lists.select("key").distinct()), "key", "left_semi").select("key", "n", "bitmap").dropDuplicates(["key"])
    rows = lists.withColumn("blocks", F.ceil(F.col("size") / BLOCK_DOCUMENTS)).withColumn("block", F.expr("pmod(xxhash64(key), blocks)"))
    rows = rows.withColumn("with", F.explode(F.expr("sequence(0L, blocks - 1)"))).join(listed, "key")
    return materialize(rows.select("token", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"), "key", "grp", "n", "bitmap"))


def _candidates(members: DataFrame, component: DataFrame | None, percent: int, nearest: bool) -> DataFrame:
    """Distinct pairs of keys (``a`` < ``b``) that are not in one component and may be similar enough."""

    def pairs(rows: pd.DataFrame, cuts: list[int]) -> pd.DataFrame:
        columns, found = [rows[c].to_numpy() for c in ("component", "n", "grp", "bitmap")], [np.zeros((2, 0), np.int64)]
        for start, end in zip(cuts, cuts[1:]):
            found += [np.stack(pair) + start for pair in possible_pairs(*(c[start:end] for c in columns), percent, nearest)]
        keys = np.sort(rows["key"].to_numpy()[np.concatenate(found, axis=1)], axis=0)
        return pd.DataFrame({"a": keys[0], "b": keys[1]}).drop_duplicates()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            place = rows[["token", "i", "j"]].to_numpy()
            cuts = [0, *(np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1)]
            yield pairs(rows, cuts)
            rest = rows.iloc[cuts[-1] :]  # may go on in the next batch
        if rest is not None and len(rest):
            yield pairs(rest, [0, len(rest)])

    if component is None:
        rows = members.withColumn("component", F.col("key"))
    else:
        rows = members.join(_small(component.withColumnRenamed("node", "key")), "key", "left").withColumn("component", F.coalesce("component", "key"))
    tasks = members.count() // ROWS_PER_TASK + 1
    dealt = rows.repartition(tasks, "token", "i", "j").sortWithinPartitions("token", "i", "j")
    return materialize(dealt.mapInPandas(search, "a long, b long").distinct())


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough."""
    compared = _small(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    sets = sets.join(compared, "key", "left_semi")
    one, other = (sets.select(F.col("key").alias(k), F.col("shingles").alias(f"in_{k}")) for k in ("a", "b"))
    both = pairs.join(one, "a").join(other, "b").withColumn("common", F.size(F.array_intersect("in_a", "in_b")))
    return both.where(100 * F.col("common") >= percent * (F.size("in_a") + F.size("in_b") - F.col("common"))).select("a", "b")


def similar_documents(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """The component of each row of ``docs`` (``doc_id``, ``text``) under links of high Jaccard similarity.

    Two documents are linked if their sets of ``words``-word shingles have at least ``percent`` % of their
    union in common. Returns ``doc_id``, ``n_shingles`` (the set's size) and ``component_id``, the
    smallest id that is reachable, the document's own included. A text with fewer words is one shingle. Texts that are null
    or have no word are linked to nothing. Rows without an id link others but have no component id. Repeated
    rows are returned each. Other columns are not read.
    """
    content = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(content).alias("key"), content.cast("binary").alias("text"))
    found = materialize(_prefixes(texts, _frequency_classes(texts, words), percent, words))
    members, sets, links, component = _members(_shared_lists(found), found), None, None, None
    for nearest in (True, False):
        pairs = _candidates(members, component, percent, nearest)
        sets = _sets(texts, pairs, sets, words)
        new = _verified(pairs, sets, percent)
        links = materialize(new if links is None else links.unionByName(new))
        component = materialize(components(links))
    grouped = found.select("doc_id", "n", "key").join(component.withColumnRenamed("node", "key"), "key", "left")
    grouped = materialize(grouped.select("doc_id", "n", F.coalesce("component", "key").alias("component")))
    lowest = grouped.groupBy("component").agg(F.min("doc_id").alias("lowest"))
    linked = F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("doc_id"))
    return grouped.join(lowest, "component").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), linked).alias("component_id")
    )
