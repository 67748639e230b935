"""Toxicity scores from a classifier with counterfactual regularisation.

A logistic model over words and their beginnings is fitted to labelled documents. Sentences that name a
group of people are copied with the group swapped for another one, and the fit is penalised for every
difference between the scores of a sentence and its copy. What a text says decides its score, not
whom it mentions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.llm.word_vectors import WordVectors, minimise

FEATURES = 1 << 20
#: Groups of identity terms; a term is swapped for the next one of its group.
IDENTITY_TERMS = [
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["black", "white", "asian", "latino", "arab"],
    ["women", "men"],
    ["woman", "man"],
    ["immigrants", "refugees", "foreigners", "locals"],
    ["disabled", "blind", "deaf"],
]
_EDGES = re.compile(r"^\W+|\W+$")


def word_features(word: str) -> list[int]:
    """The hashed features of a lower-cased word: itself and its beginnings of 3 to 6 characters."""
    word = _EDGES.sub("", word)
    parts = [f"{word}$", *(word[:n] for n in range(3, min(6, len(word)) + 1))] if word else []
    return [crc32(p.encode("utf-8", "replace")) % FEATURES for p in parts]


def counterfactual(text: str, groups: list[list[str]]) -> str | None:
    """The sentences of ``text`` that hold identity terms, with each term swapped; None if there are none."""
    after = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    words = text.lower().split()
    swapped = [w.replace(t, after[t]) if (t := _EDGES.sub("", w)) in after else w for w in words]
    return " ".join(swapped) if swapped != words else None


def _rows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A sparse matrix of the texts' features: row, column and value of its entries."""
    found = [np.array([f for w in dict.fromkeys(t.lower().split()) for f in word_features(w)], np.int32) for t in texts]
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(f) for f in found])
    value = np.repeat([1 / np.sqrt(max(1, len(f))) for f in found], [len(f) for f in found])
    return row, np.concatenate([*found, np.zeros(0, np.int32)]), value


def fit(
    sample: pd.DataFrame, groups: list[list[str]] | None = None, fairness: float = 10.0, decay: float = 1e-4, steps: int = 150
) -> tuple[np.ndarray, float]:
    """Weights and intercept fitted to ``sample`` (``text``, ``label`` 0 or 1).

    ``fairness`` weighs the squared score differences between sentences and their counterfactuals.
    Both classes count alike. Without rows of both classes all weights are 0.
    """
    label = sample["label"].to_numpy(float)
    if len(set(label)) < 2:
        return np.zeros(FEATURES, np.float32), (4.0 if len(label) and label[0] else -4.0)
    sentences = [s for text in sample["text"] for s in re.split(r"(?<=[.!?])\s+|\n", text)]
    pairs = [(s, c) for s in dict.fromkeys(sentences) if (c := counterfactual(s, groups or IDENTITY_TERMS))]
    n, m = len(sample), len(pairs)
    row, column, value = _rows([*sample["text"], *(p for p, _ in pairs), *(c for _, c in pairs)])
    weight = np.where(label == 1, 0.5 / label.sum(), 0.5 / (1 - label).sum())

    def gradient(parameters: np.ndarray) -> np.ndarray:
        w, bias = parameters[:-1], parameters[-1]
        score = np.bincount(row, value * w[column], n + 2 * m) + bias
        slope = np.zeros(n + 2 * m)
        slope[:n] = weight * (1 / (1 + np.exp(-score[:n])) - label)
        differences = 2 * fairness * (score[n : n + m] - score[n + m :]) / max(1, m)
        slope[n : n + m], slope[n + m :] = differences, -differences
        return np.append(np.bincount(column, value * slope[row], FEATURES) + decay * w, slope[:n].sum())

    fitted = minimise(gradient, np.zeros(FEATURES + 1), steps, rate=0.2)
    return fitted[:-1].astype(np.float32), float(fitted[-1])


@lru_cache(maxsize=1)
def _word_vectors(model: Broadcast) -> WordVectors:
    weights = model.value[0]

    def vector(word: str) -> np.ndarray:
        features = word_features(word)
        return np.array([weights[features].sum(), len(features)])

    return WordVectors(vector, 2)


def score(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text") -> Column:
    """The probability, 0 to 1, that the whole text of a row of ``docs`` is toxic; empty texts get the intercept's."""
    shared, bias = docs.sparkSession.sparkContext.broadcast(model), model[1]

    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _word_vectors(shared)
        for batch in texts:
            sums = np.array([words.total(x) for x in batch]).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-sums[:, 0] / np.sqrt(np.maximum(sums[:, 1], 1)) - bias)))

    return toxicity(F.col(text).cast("string"))
