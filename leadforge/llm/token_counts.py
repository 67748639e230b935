"""Token counts from a compiled finite-state transducer, without running the tokenizer.

A byte-pair tokenizer's result can be followed from left to right. Of the tokens that end at a
character, exactly one can end the tokenization of the text so far: the one that stays whole when
it is tokenized together with the token before it. Which one that is depends only on the last few
characters and tokens, so finitely many states suffice, and every transition is annotated with the
change that it makes to the number of tokens. States are compiled when a text first needs them.

No piece of such a vocabulary has a space after another character. A run of spaces therefore always
starts afresh, and a chunk of text is a map with few parts: the fragment before its first fresh
start, whose count depends on the entry state, a fixed count, and the fragment that the next chunk
continues. These maps compose associatively, so a long text is counted chunk by chunk and the
maps are combined pairwise, as in a parallel prefix scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CHUNK_CHARS = 1 << 16
#: Compiled transitions and counted units kept by a worker; beyond them it compiles anew.
MAX_TRANSITIONS, MAX_UNITS = 1_000_000, 300_000
_UNITS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_CHAR_BITS, _CHANGE_BITS, _CHANGE_ZERO = 21, 8, 128


def vocabulary(model_file: str) -> dict[str, float]:
    """The rank of each mergeable piece of a SentencePiece BPE model; lower ranks merge first."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    sp = SentencePieceProcessor(model_file=model_file)
    model.ParseFromString(sp.serialized_model_proto())
    rules = model.normalizer_spec
    plain = rules.name == "identity" and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
    ranks = {
        sp.id_to_piece(i): -sp.get_score(i)
        for i in range(sp.get_piece_size())
        if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))
    }
    if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or not plain:
        raise ValueError("only BPE models with byte fallback and unchanged text can be compiled")
    if any(SPACE in piece.lstrip(SPACE) for piece in ranks):
        raise ValueError("a piece of this model goes on after a space")
    return ranks


class ChunkMap(NamedTuple):
    """What a chunk does to a count: ``head`` and ``tail`` wait for their neighbours.

    ``count`` is None if the chunk has no fresh start inside; then ``head`` is all of it.
    """

    head: str
    count: int | None
    tail: str


class TokenTransducer:
    """Counts tokens by following compiled transitions."""

    def __init__(self, ranks: dict[str, float]):
        self.ranks = ranks
        self.open_prefixes = {piece[:k] for piece in ranks for k in range(1, len(piece))}
        self._reset()

    def _reset(self) -> None:
        self.units: dict[str, int] = {}
        self.whole_pairs: dict[str, bool] = {}
        self.transitions: dict[int, int] = {}
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self._number((("", "", 0),))

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def _merged(self, text: str) -> list[str]:
        """The tokenization of a few characters, by merging the best pair again and again."""
        parts = list(text)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, 1e99), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1e99:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stays_whole(self, before: str, token: str) -> bool:
        key = f"{before}\n{len(before)}\n{token}"
        if key not in self.whole_pairs:
            self.whole_pairs[key] = self._merged(before + token) == ([before, token] if before else [token])
        return self.whole_pairs[key]

    def _compile(self, state: int, char: str) -> int:
        """The transition from ``state`` over ``char``: next state and change of the count.

        A state lists, longest first, the ends of the text that a token may still continue: the
        end itself, the token before it, and how many tokens were counted since.
        """
        for end, before, since in self.states[state]:
            token = end + char
            if (token in self.ranks or not end) and self._stays_whole(before, token):
                break
        change = (1 if token in self.ranks else len(char.encode("utf-8", "replace"))) - since
        still_open = tuple((e + char, b, s + change) for e, b, s in self.states[state] if e + char in self.open_prefixes)
        following = self._number((*still_open, ("", token, 0)))
        packed = following << _CHANGE_BITS | (change + _CHANGE_ZERO)
        self.transitions[state << _CHAR_BITS | ord(char)] = packed
        return packed

    def _count_unit(self, unit: str) -> int:
        state, total, known = 0, 0, self.transitions.get
        for char in unit:
            step = known(state << _CHAR_BITS | ord(char)) or self._compile(state, char)
            total += step & 255
            state = step >> _CHANGE_BITS
        return total - _CHANGE_ZERO * len(unit)

    def _count(self, units: list[str]) -> int:
        if len(self.units) > MAX_UNITS:
            self.units.clear()
        if len(self.transitions) > MAX_TRANSITIONS:
            self._reset()
        counts, total = self.units, 0
        for unit in units:
            n = counts.get(unit)
            if n is None:
                n = self._count_unit(unit)
                if len(unit) < 64:
                    counts[unit] = n
            total += n
        return total

    def chunk_map(self, chunk: str) -> ChunkMap:
        units = _UNITS.findall(chunk)
        return ChunkMap(units[0], self._count(units[1:-1]), units[-1]) if len(units) > 1 else ChunkMap(chunk, None, "")

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if a.count is None:
            return self._joined(a.head + b.head, b)
        if b.count is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self._count(_UNITS.findall(a.tail + b.head)) + b.count, b.tail)

    @staticmethod
    def _joined(head: str, b: ChunkMap) -> ChunkMap:
        return ChunkMap(head, b.count, b.tail)

    def count(self, text: str | None, chunk_chars: int = CHUNK_CHARS) -> int:
        """The number of tokens of a whole text; null and empty texts have none."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        maps = [self.chunk_map(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[len(pairs) * 2 :]
        head, count, tail = maps[0]
        return self._count(_UNITS.findall(head)) + (count or 0) + self._count(_UNITS.findall(tail))


@lru_cache(maxsize=1)
def _transducer(ranks: Broadcast) -> TokenTransducer:
    return TokenTransducer(ranks.value)


def with_token_counts(docs: DataFrame, model_file: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole ``text`` in column ``to`` (long).

    The count is that of the model's own library without begin, end or other added tokens. Null
    and empty texts have 0 tokens. Repeated rows are counted each; a column ``to`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary(model_file))

    @F.pandas_udf("long")
    def n_tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _transducer(ranks).count
        for batch in texts:
            yield pd.Series([count(x) for x in batch], dtype="int64")

    return docs.withColumn(to, n_tokens(F.col(text)))
