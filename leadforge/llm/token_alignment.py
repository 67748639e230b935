"""Alignment of two tokenizers' tokens, and how often their ids go together in a corpus.

Both tokenizers cut the same bytes. Tokens that overlap belong to one group, and so does whatever overlaps
those. Groups are found by pointer jumping: every token points to the token that overlaps it and reaches farthest
right; replacing each pointer by its target's pointer, for all tokens at once, doubles the
distance covered, until every token points to the last one of its group.

Neither tokenizer joins a word to the space that begins the next one. A text is therefore cut there, each
distinct segment is aligned once, and the alignment of a text is that of its segments in a row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from leadforge.llm.packing import ByteTokenizer
from leadforge.llm.token_counts import vocabulary
from leadforge.session import materialize

#: Before a single space that begins a word.
_BREAK = re.compile(r"(?<=[^ ]) (?=\w)")
#: Documents handled at a time, and aligned segments that a worker keeps between them.
DOCUMENTS, MAX_SEGMENTS = 1000, 300_000
#: Groups of more links than this are counted by distinct ids instead of being listed.
LISTED_LINKS = 4096
#: Distinct id pairs that are broadcast with their counts (some 30 MB), most frequent first; the rest is joined.
BROADCAST_PAIRS = 2_000_000
#: Distinct id pairs that a counting task holds.
HELD_PAIRS = 1_000_000
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"


def group_of_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of each A token and each B token, given where they end; both end at the same last byte."""
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    last = b_ends[over_a] == a_ends
    pointer = np.concatenate([np.where(last, np.arange(len(a_ends)), len(a_ends) + over_a), over_b])
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            break
        pointer = farther
    number = np.cumsum(last) - 1
    groups = number[pointer]
    return groups[: len(a_ends)], groups[len(a_ends) :]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, in a row."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class Segments:
    """Segments and their alignments, numbered in the order in which they were first met."""

    def __init__(self, byte_file: str, piece_file: str):
        vocabulary(piece_file)  # raises an error if pieces of this model go on after a space
        self.a, self.b = ByteTokenizer(byte_file).plain, SentencePieceProcessor(model_file=piece_file)
        self.a_bytes = {self.a.encode_single_token(token): token for token in self.a.token_byte_values()}
        pieces = ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.a_lengths = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_lengths[list(self.a_bytes)] = [len(x) for x in self.a_bytes.values()]
        self.b_lengths = np.array([len(x) for x in self.b_bytes], np.int64)
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.digests: list[bytes] = []
        self.counts = np.zeros((0, 5), np.int64)  # A tokens, B tokens, groups, links, rows of ``links``
        self.links = np.zeros((0, 2), np.int64)  # id pair, times
        self.starts = np.zeros(0, np.int64)

    def of(self, text: str) -> list[str]:
        return _BREAK.split(text)

    def learn(self, segments: list[str]) -> None:
        """Align the segments; one whose tokens do not give its bytes back has no group."""
        a = [self.a.encode_ordinary(" " + s) for s in segments]
        b = self.b.encode(segments, num_threads=1)
        for i, segment in enumerate(segments):
            content = b" " + segment.encode("utf-8", "replace")
            if b"".join(map(self.b_bytes.__getitem__, b[i])) != content or b"".join(map(self.a_bytes.__getitem__, a[i])) != content:
                a[i] = b[i] = []
            self.numbers[segment] = len(self.digests) + i
        a_size, b_size = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        a_ids, b_ids = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        a_group, b_group = group_of_tokens(np.cumsum(self.a_lengths[a_ids]), np.cumsum(self.b_lengths[b_ids]))
        groups = int(a_group[-1]) + 1 if len(a_group) else 0
        in_a, in_b = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
        a_start, b_start = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        segment = np.repeat(np.arange(len(segments)), a_size)[a_start]  # of each group

        listed = in_a * in_b <= LISTED_LINKS
        rows = _ranges(a_start[listed], in_a[listed])
        partners = in_b[a_group[rows]]
        pair = np.repeat(a_ids[rows], partners) * len(self.b_bytes) + b_ids[_ranges(b_start[a_group[rows]], partners)]
        links, owner = [np.column_stack([pair, np.ones(len(pair), np.int64)])], [np.repeat(segment[a_group[rows]], partners)]
        for g in np.nonzero(~listed)[0]:
            some_a, times_a = np.unique(a_ids[a_start[g] : a_start[g] + in_a[g]], return_counts=True)
            some_b, times_b = np.unique(b_ids[b_start[g] : b_start[g] + in_b[g]], return_counts=True)
            pair = (some_a[:, None] * len(self.b_bytes) + some_b).ravel()
            links.append(np.column_stack([pair, np.outer(times_a, times_b).ravel()]))
            owner.append(np.full(len(pair), segment[g]))
        links, owner = np.concatenate(links), np.concatenate(owner)
        links = links[np.argsort(owner, kind="stable")]

        def per_segment(of_group: np.ndarray) -> np.ndarray:
            return np.bincount(segment, of_group, len(segments)).astype(np.int64)

        n_rows = np.bincount(owner, minlength=len(segments))
        counts = np.column_stack([a_size, b_size, per_segment(np.ones(groups)), per_segment(in_a * in_b), n_rows])
        self.starts = np.append(self.starts, len(self.links) + np.cumsum(n_rows) - n_rows)
        self.counts, self.links = np.vstack([self.counts, counts]), np.vstack([self.links, links])
        self._write_digests(a, b, a_group, b_group)

    def _write_digests(self, a: list[list[int]], b: list[list[int]], a_group: np.ndarray, b_group: np.ndarray) -> None:
        """``a1,a2|b1;a3|b2,b3`` for each segment."""
        # A token that is the last of its side in its group is followed by another sign.
        a_last, b_last = (np.append(g[1:] != g[:-1], True).tolist() if len(g) else [] for g in (a_group, b_group))
        i = j = 0
        for of_a, of_b in zip(a, b):
            parts, k = [], 0
            for token in of_a:
                parts.append(f"{token}|" if a_last[i] else f"{token},")
                if a_last[i]:
                    while True:
                        ends = b_last[j]
                        parts.append(f"{of_b[k]};" if ends else f"{of_b[k]},")
                        j, k = j + 1, k + 1
                        if ends:
                            break
                i += 1
            self.digests.append("".join(parts)[:-1].encode())


@lru_cache(maxsize=1)
def _segments(byte_file: str, piece_file: str) -> Segments:
    return Segments(byte_file, piece_file)


def _aligned(known: Segments, doc_ids: list, texts: list[str | None]) -> pd.DataFrame:
    """The alignment of a few documents, with each one's distinct id pairs and their times."""
    if len(known.digests) > MAX_SEGMENTS:
        known.clear()
    cut = [known.of(t) if t else [] for t in texts]
    if new := list(dict.fromkeys(s for segments in cut for s in segments if s not in known.numbers)):
        known.learn(new)
    rows = []
    for doc_id, segments in zip(doc_ids, cut):
        numbers = np.fromiter(map(known.numbers.__getitem__, segments), np.int64, len(segments))
        counts = known.counts[numbers]
        if not len(numbers) or not counts[:, 0].all():
            rows.append((doc_id, 0, 0, 0, 0, "", b""))
            continue
        links = known.links[_ranges(known.starts[numbers], counts[:, 4])]
        order = np.argsort(links[:, 0], kind="stable")
        pairs, times = links[order].T
        first = np.nonzero(np.append(True, pairs[1:] != pairs[:-1]))[0]
        sha = hashlib.sha256(b";".join(map(known.digests.__getitem__, numbers.tolist()))).hexdigest()
        packed = zstandard.compress(np.concatenate([pairs[first], np.add.reduceat(times, first)]).tobytes(), 1)
        rows.append((doc_id, *counts[:, :4].sum(axis=0).tolist(), sha, packed))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in ALIGNED.split(", ")]).astype({"doc_id": "Int64"})


def _unpacked(links: bytes) -> np.ndarray:
    """A document's distinct id pairs, in order, and how often each is linked."""
    return np.frombuffer(zstandard.decompress(links) if links else b"", np.int64).reshape(2, -1)


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The alignment of each row of ``docs`` by itself: the columns of ``ALIGNED``."""

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _segments(byte_file, piece_file)
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS):
                some = batch.iloc[start : start + DOCUMENTS]
                yield _aligned(known, some["doc_id"].tolist(), some["text"].tolist())

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each id pair (``pair``) is linked (``n``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS):
                some = batch.iloc[start : start + DOCUMENTS]
                new = np.concatenate([_unpacked(links)[0] for links in some["links"]])
                held, place = np.unique(np.concatenate([held, new]), return_inverse=True)
                n = np.bincount(place, np.concatenate([n, np.ones(len(new))]), len(held)).astype(np.int64)
                if len(held) > HELD_PAIRS:
                    yield pd.DataFrame({"pair": held, "n": n})
                    held, n = held[:0], n[:0]
        yield pd.DataFrame({"pair": held, "n": n})

    return aligned.select("links").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _least_count(counts: DataFrame) -> int:
    """The lowest count for which the pairs of that count or more may be broadcast."""
    by_size = counts.groupBy(F.floor(F.log2("n")).alias("size")).count().orderBy(F.desc("size")).collect()
    total, least = 0, 1 << 62
    for row in by_size:
        total += row["count"]
        if total > BROADCAST_PAIRS:
            break
        least = 1 << row["size"]
    return least


def token_alignment(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two vocabularies align in each row of ``docs`` (``doc_id``, ``text``).

    ``byte_file`` is a byte-level BPE file, ``piece_file`` a SentencePiece BPE model; both read the text after a
    space. Returns ``doc_id``; ``n_a``, ``n_b``: tokens; ``n_groups``; ``n_links``: pairs of an A and a B token of
    one group; ``n_best``: links whose id pair is linked in as many documents as any pair of the same A id;
    ``count_sum``: the sum of these document counts over the links; ``groups_sha256`` of the groups as text.
    Null and empty texts, and texts that a tokenizer does not give back unchanged, have zeros and an empty
    text. Special tokens' strings are plain text. Repeated rows and rows without an id count each.
    """
    spark = docs.sparkSession
    size = SentencePieceProcessor(model_file=piece_file).get_piece_size()
    aligned = materialize(aligned_tokens(docs, byte_file, piece_file).withColumn("row", F.monotonically_increasing_id()))
    counts = materialize(pair_counts(aligned))
    best = np.zeros(0, np.int64)  # by A id, so never longer than that vocabulary
    if highest := counts.groupBy(F.expr(f"pair div {size}").alias("a")).agg(F.max("n").alias("n")).collect():
        best = np.zeros(max(r["a"] for r in highest) + 1, np.int64)
        best[[r["a"] for r in highest]] = [r["n"] for r in highest]
    least = _least_count(counts)
    frequent = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast((frequent["pair"].to_numpy(), frequent["n"].to_numpy(), best))

    def looked_up(batches: Iterator[pd.DataFrame], rare: bool) -> Iterator[pd.DataFrame]:
        known, n, best = shared.value
        for batch in batches:
            rows = []
            for row, links in zip(batch["row"], batch["links"]):
                pairs, times = _unpacked(links)
                at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
                found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                if rare:
                    rows.append(pd.DataFrame({"row": row, "pair": pairs[~found], "times": times[~found], "best": best[pairs[~found] // size]}))
                else:
                    count, times = n[at[found]], times[found]
                    rows.append((row, int(times[count == best[pairs[found] // size]].sum()), int((times * count).sum())))
            yield pd.concat(rows) if rare and rows else pd.DataFrame(rows, columns=["row", "pair", "times", "best"] if rare else ["row", "n_best", "count_sum"])

    packed, sums = aligned.select("row", "links"), "row long, n_best long, count_sum long"
    summed = packed.mapInPandas(lambda batches: looked_up(batches, rare=False), sums)
    if least > 1:
        rest = packed.mapInPandas(lambda batches: looked_up(batches, rare=True), "row long, pair long, times long, best long")
        rest = rest.join(counts.where(F.col("n") < least), "pair")
        summed = summed.unionByName(rest.select("row", F.expr("if(n = best, times, 0L)").alias("n_best"), F.expr("times * n").alias("count_sum")))
        summed = summed.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(summed, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
