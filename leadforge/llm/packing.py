"""Packing token sequences: best-fit decreasing with certified bounds.

Documents are tokenized and cut into pieces of at most one sequence. Pieces are dealt into groups of
bounded size, and each group is packed by best-fit decreasing: longest piece first, into the fullest
sequence that still has room. Dual-feasible functions turn the pieces' lengths into a lower bound on
the number of sequences that any packing needs. A group that meets its own bound is certified: no packing
of its pieces is better. In the other groups, sequences with gaps give up their pieces; these are dealt anew,
so that groups exchange them, and packed again. Once that saves nothing more and the corpus is still above
its bound, the sequences that certified groups could not fill take part as well.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: The split pattern of the byte-level vocabulary.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Token ids of a byte-level BPE file of the ``tokenizers`` library, as little-endian uint32 bytes.

    Plain text goes through the faster ``tiktoken``, which gives the same ids for the same
    vocabulary; texts that hold a special token's string go through ``tokenizers`` itself.
    """

    def __init__(self, file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(file)
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        # Byte-level vocabularies write bytes that do not print as the characters from 256 on.
        prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in prints]
        byte_of = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {
            bytes(byte_of[c] for c in token): i
            for token, i in self.full.get_vocab(with_added_tokens=False).items()
            if token not in self.special
        }
        self.plain = tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.plain.encode_ordinary(text), "<u4")


@lru_cache(maxsize=2)
def _tokenizer(file: str) -> ByteTokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ByteTokenizer(file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of a document's tokens, which end with ``end_id``.

    A document of more than ``capacity`` tokens is cut; its first piece takes what full pieces leave.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(tokenizer.ids(text or ""), np.uint32(end_id)).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(cut, PIECES)


def fewest_sequences(counts: dict[int, int], capacity: int) -> int:
    """A lower bound on the sequences that pieces need; ``counts``: how many there are of each length.

    The largest bound of two families of dual-feasible functions: one rounds long pieces up to a
    whole sequence and short ones down to nothing, one rounds every piece to a multiple of 1/k.
    """
    if not counts:
        return 0
    size = np.array(sorted(counts), dtype=np.int64)
    n = np.array([counts[s] for s in sorted(counts)], dtype=np.int64)
    best = -(-int((size * n).sum()) // capacity)
    for short in range(1, capacity // 2 + 1):
        value = np.where(size > capacity - short, capacity, np.where(size < short, 0, size))
        best = max(best, -(-int((value * n).sum()) // capacity))
    for k in range(1, 20):
        exact = size * (k + 1) % capacity == 0
        value = np.where(exact, size * k, size * (k + 1) // capacity * capacity)  # in units of 1 / (k * capacity)
        best = max(best, -(-int((value * n).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each length: its sequence, its offset there, and the room that the sequence has left."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: dict[int, list[int]] = defaultdict(list)  # sequences by the room that they have left
    rooms, left = 0, []  # rooms: bit r is set if some sequence has room r
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(left)
            left.append(capacity)
        sequence[i], offset[i], left[chosen] = chosen, capacity - room, room - length
        with_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return sequence, offset, np.array(left, np.int64)[sequence] if left else np.zeros(0, np.int64)


def pack(pieces: DataFrame, capacity: int, group_pieces: int = 20_000, max_exchanges: int = 5) -> DataFrame:
    """``pieces`` (each with a ``length`` of 1 to ``capacity``) with a ``sequence_id`` and an ``offset`` there.

    Sequences are filled without gaps from offset 0. Groups hold about ``group_pieces`` pieces. Pieces
    are exchanged until the corpus's lower bound is met, an exchange among all groups saves no sequence,
    or ``max_exchanges`` have run; every piece is packed either way. Repeated rows are
    packed each, and an empty table stays empty. Input columns named like the added ones are replaced.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    loose = materialize(pieces.select(columns).withColumn("_item", F.monotonically_increasing_id()))
    fields = ", ".join(f"`{name}` {kind}" for name, kind in [*loose.dtypes, ("sequence_id", "long"), ("offset", "long"), ("_room", "long"), ("_certified", "boolean")])
    lengths = loose.groupBy("length").agg(F.count("*").alias("n")).collect()
    bound = fewest_sequences({r["length"]: r["n"] for r in lengths}, capacity)

    def packed(items: DataFrame, turn: int, groups: int) -> DataFrame:
        def pack_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            sequence, offset, room = best_fit_decreasing(group["length"].to_numpy(), capacity)
            number = (turn << 56) + (int(key[0]) << 24) + sequence
            certified = sequence.max() + 1 <= fewest_sequences(group["length"].value_counts().to_dict(), capacity)
            return group.drop(columns="_group").assign(sequence_id=number, offset=offset, _room=room, _certified=certified)

        dealt = items.withColumn("_group", F.pmod(F.xxhash64("_item", F.lit(turn)), F.lit(groups)))
        return materialize(dealt.groupBy("_group").applyInPandas(pack_group, fields))

    def sequences(items: DataFrame) -> int:
        return items.where("offset = 0").count()

    groups = max(1, sum(r["n"] for r in lengths) // group_pieces)
    last = packed(loose, 0, groups)
    total, exchanged = sequences(last), "_room > 0 AND NOT _certified"
    for turn in range(1, max_exchanges + 1):
        if total <= bound or groups == 1:
            break
        gaps = last.where(exchanged)
        again = packed(gaps.drop("sequence_id", "offset", "_room", "_certified"), turn, max(1, gaps.count() // group_pieces))
        saved = sequences(gaps) - sequences(again)
        if saved > 0:
            last, total = last.where(f"NOT ({exchanged})").unionByName(again), total - saved
        elif exchanged == "_room > 0":
            break
        else:
            exchanged = "_room > 0"
    return last.select(*columns, "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where every token of ``docs`` (``doc_id``, ``text``) lies in sequences of ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece`` from 0, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` of its ids as little-endian unsigned 32-bit numbers, ``sequence_id`` and
    ``offset``. A null or empty text is its end token alone. Other columns are not read.
    """
    return pack(token_pieces(docs, tokenizer_file, capacity, end_id), capacity)
