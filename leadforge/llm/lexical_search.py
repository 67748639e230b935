"""Ranked lexical search over bit-sliced Bloom signatures.

The index holds blocks of documents. A block's signature is a matrix with a row of bits (a slice) per hash
value and a column per document. A term's slices, combined by AND, mark every document that has the term and a few
that don't; further entries mark those that have it twice, three times, and so on. Adding up the
most that each marked term can be worth gives an upper bound of every document's score.

The documents with the highest bounds are scored exactly first. Whatever has a bound below the worst of an
item's best is provably not among them; all other documents are scored exactly from their texts.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.operators.selection import top_n_per_group
from leadforge.session import materialize

#: A document's entry for a term says that it occurs at least so often.
LEVELS = (1, 2, 3, 4, 8, 16, 64)
HASHES = 4
BITS_PER_ENTRY = 12
BLOCK_DOCUMENTS = 1024
BLOCK_BITS = 1 << 25
#: Terms whose slices are combined at a time.
TERMS_AT_ONCE = 4096
#: Items times distinct terms that are searched together; more items go in further rounds.
BATCH_CELLS = 1 << 22
#: Candidates up to which their keys are broadcast (some 30 MB); more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Words whose hashes a worker keeps.
MAX_WORDS = 300_000
#: Letters and digits in lower case; bytes of other characters stay; everything else separates terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
INDEX = "keys binary, lengths binary, width int, slices binary, terms binary, holders binary, documents long, occurrences long"


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(_TERM_BYTES).split()


class TermHashes(dict):
    """The hash of each term, computed once per worker."""

    def __missing__(self, term: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[term] = value = xxhash.xxh64_intdigest(term)
        return value


def _slices_of(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The ``HASHES`` slices of each term's entry for a level, one row per term."""
    mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xD6E8FEB86659FD93)
    low, high = mixed & np.uint64(0xFFFFFFFF), (mixed >> np.uint64(32)) | np.uint64(1)
    steps = (low[:, None] + high[:, None] * np.arange(HASHES, dtype=np.uint64)) & np.uint64(0xFFFFFFFF)
    return (steps * np.uint64(width) >> np.uint64(32)).astype(np.int64)


def _block(documents: list[tuple[int, np.ndarray, np.ndarray]], width: int) -> tuple:
    bits = np.zeros((width, -(-len(documents) // 8) * 8), bool)
    column = np.repeat(np.arange(len(documents)), [len(h) for _, h, _ in documents])
    hashes, times = (np.concatenate([d[k] for d in documents]) for k in (1, 2))
    for level, least in enumerate(LEVELS):
        has = times >= least
        bits[_slices_of(hashes[has], level, width), column[has][:, None]] = True
    distinct, holders = np.unique(hashes, return_counts=True)
    lengths = np.array([t.sum() for _, _, t in documents], np.int64)
    keys = np.array([key for key, _, _ in documents], np.int64)
    binary = [x.tobytes() for x in (np.packbits(bits, axis=1), distinct, holders.astype(np.int64))]
    return keys.tobytes(), lengths.tobytes(), width, *binary, int((lengths > 0).sum()), int(lengths.sum())


def build_index(docs: DataFrame, text: str = "text") -> DataFrame:
    """The index of all rows of ``docs``: one row per block of documents of similar size.

    A document is known by the hash of its text, so copies have one key. Null texts and texts without a
    term are left out: no item finds them, and no statistic counts them.
    """

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashed = TermHashes()
        for batch in batches:
            waiting = []
            for key, content in zip(batch["key"], batch["text"]):
                if counts := Counter(terms(content)):
                    of_terms = np.fromiter(map(hashed.__getitem__, counts), np.uint64, len(counts))
                    waiting.append((key, of_terms, np.fromiter(counts.values(), np.int64, len(counts))))
            entries = np.array([sum(int((t >= least).sum()) for least in LEVELS) for _, _, t in waiting], np.int64)
            order, rows = np.argsort(-entries, kind="stable"), []
            while len(order):
                width = max(64, BITS_PER_ENTRY * int(entries[order[0]]))
                taken, order = np.split(order, [min(BLOCK_DOCUMENTS, max(8, BLOCK_BITS // width))])
                rows.append(_block([waiting[i] for i in taken], width))
                if len(rows) == 8 or not len(order):
                    yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])
                    rows = []

    content = F.col(text).cast("string")
    return docs.where(content.isNotNull()).select(F.xxhash64(content).alias("key"), content.cast("binary").alias("text")).mapInPandas(index, INDEX)


class Queries(NamedTuple):
    """A batch of items with the corpus statistics that weigh their terms."""

    counts: list[dict[bytes, int]]
    weights: dict[bytes, int]
    documents: int
    occurrences: int
    hashes: np.ndarray
    worth: np.ndarray  # items x terms: weight times occurrences in the item

    def score(self, item: int, found: dict[bytes, int], damping: int) -> int:
        total = 0
        for term, times in self.counts[item].items():
            if tf := found.get(term):
                total += times * self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * damping))
        return total

    def damping(self, length: int) -> int:
        """How much a text of ``length`` terms damps repeated terms; 100 at the average length."""
        return 25 + 75 * length * self.documents // self.occurrences


def _holders(index: DataFrame, hashes: np.ndarray) -> dict[int, int]:
    """How many documents hold each of the wanted terms."""
    wanted = index.sparkSession.sparkContext.broadcast(np.sort(hashes))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sought = wanted.value
        total = np.zeros(len(sought), np.int64)
        for batch in batches:
            for known, holders in zip(batch["terms"], batch["holders"]):
                known, holders = np.frombuffer(known, np.uint64), np.frombuffer(holders, np.int64)
                at = np.minimum(np.searchsorted(known, sought), len(known) - 1)
                total += np.where(known[at] == sought, holders[at], 0)
        yield pd.DataFrame({"term": sought.view(np.int64), "n": total})[total > 0]

    counted = index.select("terms", "holders").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"] % (1 << 64): r["n"] for r in counted.collect()}


def _queries(index: DataFrame, counts: list[dict[bytes, int]], documents: int, occurrences: int) -> Queries:
    distinct = sorted(set().union(*counts))
    hashes = np.array([xxhash.xxh64_intdigest(t) for t in distinct], np.uint64)
    holders = _holders(index, np.unique(hashes))
    weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(int(h), 0) + 1))) for t, h in zip(distinct, hashes)}
    place, worth = {t: i for i, t in enumerate(distinct)}, np.zeros((len(counts), len(distinct)), np.float32)
    for item, held in enumerate(counts):
        for term, times in held.items():
            worth[item, place[term]] = times * weights[term]
    return Queries(counts, weights, documents, occurrences, hashes, worth)


def upper_bounds(queries: Queries, width: int, slices: bytes, lengths: np.ndarray) -> np.ndarray:
    """For each item and document of a block a number that the document's score can't exceed."""
    matrix = np.frombuffer(slices, np.uint8).reshape(width, -1)
    # Rounded down, so that rounding never damps a term too much.
    damping = 25 + np.floor(75.0 * lengths * queries.documents / queries.occurrences * (1 - 1e-12))
    most = [np.full(len(lengths), nxt - 1.0) for nxt in LEVELS[1:]] + [np.maximum(lengths, LEVELS[-1]).astype(float)]
    worth = np.array([1e9 * tf / (1000 * tf + 8 * damping) for tf in most])
    gain = np.zeros((len(LEVELS), matrix.shape[1] * 8), np.float32)
    gain[:, : len(lengths)] = np.diff(worth, axis=0, prepend=0)
    total = np.zeros((len(queries.counts), gain.shape[1]), np.float32)
    for start in range(0, len(queries.hashes), TERMS_AT_ONCE):
        some = slice(start, start + TERMS_AT_ONCE)
        hashes = queries.hashes[some]
        value = np.zeros((len(hashes), gain.shape[1]), np.float32)
        rows, held = np.arange(len(hashes)), np.full((len(hashes), matrix.shape[1]), 255, np.uint8)
        for level in range(len(LEVELS)):
            for k in _slices_of(hashes[rows], level, width).T:
                held &= matrix[k]
            marked = held.any(axis=1)
            rows, held = rows[marked], held[marked]
            if not len(rows):
                break
            value[rows] += np.unpackbits(held, axis=1) * gain[level]
        total += queries.worth[:, some] @ value
    # Single precision errs by less than this on a sum of so many terms.
    most_terms = max(map(len, queries.counts))
    return total[:, : len(lengths)] * np.float32(1 + (most_terms + 16) * 2.0**-22)


def _bounded(index: DataFrame, shared: Broadcast, least: np.ndarray | None, keep: int) -> DataFrame:
    """``item`` and ``key`` of the texts whose bound reaches the item's ``least``, or without it of the ``keep`` highest."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = shared.value
        best, best_keys = np.zeros((len(queries.counts), keep), np.float32), np.zeros((len(queries.counts), keep), np.int64)
        for batch in batches:
            for keys, lengths, width, slices in zip(batch["keys"], batch["lengths"], batch["width"], batch["slices"]):
                keys, bounds = np.frombuffer(keys, np.int64), upper_bounds(queries, width, slices, np.frombuffer(lengths, np.int64))
                if least is None:
                    bounds, keys = np.hstack([best, bounds]), np.hstack([best_keys, np.broadcast_to(keys, bounds.shape)])
                    top = np.argpartition(-bounds, keep - 1, axis=1)[:, :keep]
                    best, best_keys = np.take_along_axis(bounds, top, 1), np.take_along_axis(keys, top, 1)
                else:
                    item, column = np.nonzero((bounds >= least[:, None]) & (bounds > 0))
                    found = pd.DataFrame({"item": item, "key": keys[column], "bound": bounds[item, column]})
                    yield found.drop_duplicates(["item", "key"])
        if least is None:
            item, column = np.nonzero(best)
            yield pd.DataFrame({"item": item, "key": best_keys[item, column], "bound": best[item, column]})

    return index.select("keys", "lengths", "width", "slices").mapInPandas(search, "item int, key long, bound double")


def _scored(texts: DataFrame, candidates: DataFrame, shared: Broadcast, k: int) -> DataFrame:
    """The ``k`` best documents of each item among those whose texts are candidates, by exact scores."""
    candidates = materialize(candidates.select("item", "key").distinct())
    by_text = candidates.groupBy("key").agg(F.collect_list("item").alias("items"))  # one batch's items at most
    if candidates.count() <= BROADCAST_ROWS:
        by_text = F.broadcast(by_text)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, known = shared.value, {}
        best: list[list[tuple[int, int]]] = [[] for _ in queries.counts]
        for batch in batches:
            for doc_id, key, text, items in zip(batch["doc_id"], batch["key"], batch["text"], batch["items"]):
                if key not in known:  # copies of a text are scored once
                    found = Counter(terms(text))
                    damping = queries.damping(found.total())
                    if len(known) >= 10_000:
                        known.clear()
                    known[key] = [(i, s) for i in items if (s := queries.score(i, found, damping)) > 0]
                for item, value in known[key]:
                    heap = best[item]
                    if len(heap) < k:
                        heapq.heappush(heap, (value, -doc_id))
                    elif (value, -doc_id) > heap[0]:
                        heapq.heapreplace(heap, (value, -doc_id))
        rows = [(item, -negative, value) for item, heap in enumerate(best) for value, negative in heap]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"])

    scored = texts.join(by_text, "key").mapInPandas(score, "item int, doc_id long, score long").withColumn("_salt", F.monotonically_increasing_id())
    order = [F.col("score").desc(), F.col("doc_id"), F.col("_salt")]
    return materialize(top_n_per_group(scored, ["item"], order, k, "rank", salt_by="_salt").drop("_salt"))


def _batches(items: DataFrame) -> Iterator[list[tuple[object, dict[bytes, int]]]]:
    """The items with their terms, in batches of bounded size."""
    batch, distinct = [], set()
    for row in items.select("item_id", F.col("text").cast("string").cast("binary").alias("text")).toLocalIterator():
        if counts := dict(Counter(terms(row["text"]))):
            if batch and (len(batch) + 1) * len(distinct | counts.keys()) > BATCH_CELLS:
                yield batch
                batch, distinct = [], set()
            batch.append((row["item_id"], counts))
            distinct |= counts.keys()
    if batch:
        yield batch


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents (``doc_id``, ``text``) of each item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` (long, above 0); equal scores rank by
    ``doc_id``. Rare terms weigh more, and repeats count less in long texts. Null and empty texts and texts without terms
    find nothing and are never found. Repeated rows of ``docs`` are ranked each, rows without an id
    only count in the statistics. Repeated items are answered each. Other columns are not read.
    """
    spark, item_type = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    results = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    index = materialize(build_index(docs))
    total = index.agg(F.sum("documents"), F.sum("occurrences")).first()
    if not total[0]:
        return results
    content = F.col("text").cast("string")
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(content).alias("key"), content.cast("binary").alias("text"))
    for batch in _batches(items):
        queries = _queries(index, [counts for _, counts in batch], *total)
        shared = spark.sparkContext.broadcast(queries)
        likely = _bounded(index, shared, None, 2 * k).distinct()
        likely = top_n_per_group(likely, ["item"], [F.col("bound").desc(), F.col("key")], 2 * k, "place", salt_by="key")
        least = np.zeros(len(batch), np.float32)
        for row in _scored(texts, likely, shared, k).where(F.col("rank") == k).collect():
            least[row["item"]] = np.nextafter(np.float32(row["score"]), np.float32(0))
        best = _scored(texts, _bounded(index, shared, least, 1), shared, k)
        ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(batch)], f"item int, item_id {item_type}")
        results = results.unionByName(best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return results
