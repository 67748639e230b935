"""Text quality from compression: which dictionary makes a text smaller?

Two zstandard dictionaries are built, one from good and one from bad labelled texts. A text resembles the
kind whose dictionary compresses it better. The difference of the two compressed sizes, as a share of
the text's size, becomes a probability by a logistic curve fitted to labelled texts that the
dictionaries have not seen.

A dictionary only helps until a text has enough matches of its own. Texts are therefore compressed in
blocks, each afresh, so that every part of a long text counts as much as a short text does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.llm.word_vectors import minimise

LEVEL = 12
#: A dictionary holds labelled text as it stands. Bad texts have little in common, so what counts is how much of it fits.
DICTIONARY_BYTES = 1_000_000
#: The size of the blocks that texts are compressed in.
BLOCK_BYTES = 4_000


class Model(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    offset: float


def _blocks(text: str) -> list[bytes]:
    whole = text.encode("utf-8", "replace")
    return [whole[i : i + BLOCK_BYTES] for i in range(0, len(whole), BLOCK_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary for texts like these: the texts themselves, as many as it holds."""
    return "\n".join(filter(None, texts)).encode("utf-8", "replace")[-DICTIONARY_BYTES:]


class Scale:
    """The normalised difference of a text's two compressed sizes over all its blocks; above 0, it is more like good texts."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = (zstandard.ZstdCompressor(level=LEVEL, dict_data=self._prepared(d)) if d else None for d in (good, bad))

    @staticmethod
    def _prepared(content: bytes) -> zstandard.ZstdCompressionDict:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        return dictionary

    def difference(self, text: str | None) -> float:
        blocks = _blocks(text or "")
        if not blocks or not self.good or not self.bad:
            return 0.0
        return sum(len(self.bad.compress(b)) - len(self.good.compress(b)) for b in blocks) / sum(map(len, blocks))


def fit(sample: pd.DataFrame) -> Model:
    """The model of ``sample`` (``text``, ``label``: 1 for good, 0 for bad), with the classes' own shares.

    Two thirds of each class fill the dictionaries, the rest calibrates. If a class is missing, every text
    gets the score of the other one.
    """
    part = sample.groupby("label").cumcount() % 3
    texts = {k: sample[(sample["label"] == k) & (part < 2)]["text"].tolist() for k in (0, 1)}
    good, bad = _dictionary(texts[1]), _dictionary(texts[0])
    if not good or not bad:
        return Model(good, bad, 0.0, 4.0 if good else -4.0)
    rest = sample[part == 2]
    scale, label = Scale(good, bad), rest["label"].to_numpy(float)
    x = np.column_stack([[100 * scale.difference(t) for t in rest["text"]], np.ones(len(rest))])

    def gradient(at: np.ndarray) -> np.ndarray:
        return x.T @ (1 / (1 + np.exp(-x @ at)) - label) / max(1, len(label)) + np.array([1e-3, 0]) * at

    slope, offset = minimise(gradient, np.zeros(2), steps=1000, rate=0.05)
    return Model(good, bad, float(100 * slope), float(offset))


@lru_cache(maxsize=1)
def _scale(model: Broadcast) -> Scale:
    return Scale(model.value.good, model.value.bad)


def score(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """The probability, 0 to 1, that the whole text of a row of ``docs`` is good; an empty text's is that of difference 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scale = _scale(shared)
        for batch in texts:
            difference = np.array([scale.difference(x) for x in batch], float)
            yield pd.Series(1 / (1 + np.exp(-shared.value.slope * difference - shared.value.offset)))

    return quality(F.col(text).cast("string"))
