"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over character n-grams is fitted
to tell the languages whose bit is 1 from the others. A text gets the language whose codeword its bits
miss by the smallest loss, where a bit counts by how reliably its classifier gets that
language right. A text whose two best codewords are almost equally near is flagged as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.llm.word_vectors import minimise

FEATURE_BITS = 12
FEATURES = 1 << FEATURE_BITS
UNDETERMINED = "und"
#: Texts whose n-gram shares are held at a time.
BLOCK_TEXTS = 256
_BETWEEN = re.compile(r"[\W\d_]+")


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    trust: np.ndarray  # languages x bits, each row sums to 1
    weights: np.ndarray  # features x bits
    bias: np.ndarray


def codewords(languages: int) -> np.ndarray:
    """A codeword of -1 and 1 per language: all different splits for few languages, else random ones far apart."""
    if languages <= 6:
        splits = np.arange(1, 1 << max(0, languages - 1))
        return np.array([[1 if s >> k & 1 else -1 for s in splits] for k in range(languages)]).reshape(languages, len(splits))
    random, bits = np.random.default_rng(3), int(np.ceil(10 * np.log2(languages)))
    drawn = [random.choice([-1, 1], (languages, bits)) for _ in range(50)]
    return min(drawn, key=lambda code: (code @ code.T - np.eye(languages) * bits).max())


def gram_shares(text: str | None) -> np.ndarray:
    """The shares of the hashed 1- to 4-grams of a text's letters; all 0 if it has none.

    Anything between letters counts as one blank.
    """
    letters = _BETWEEN.sub(" ", f" {text or ''} ".lower())
    if not any(map(str.isalpha, letters)):  # number signs such as a half are not letters either
        return np.zeros(FEATURES)
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), "<u4")
    counts, grams = np.zeros(FEATURES), codes * np.uint32(2654435761)
    for n in range(4):
        if n:
            grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15)) ^ codes[n:]) * np.uint32(2246822519)
        counts += np.bincount(grams >> np.uint32(32 - FEATURE_BITS), minlength=FEATURES)
    return counts / counts.sum()


def fit(sample: pd.DataFrame, steps: int = 200, decay: float = 1e-5) -> Model:
    """The model of ``sample`` (``text``, ``label``: its language)."""
    languages = sorted(set(sample["label"]))
    codes = codewords(len(languages))
    x = np.array([gram_shares(text) for text in sample["text"]], np.float32).reshape(-1, FEATURES)
    language = np.array([languages.index(k) for k in sample["label"]], int)
    target = codes[language]
    weight = (1 / np.maximum(np.bincount(language, minlength=len(languages)), 1)[language] / max(1, len(languages)))[:, None]

    def gradient(parameters: np.ndarray) -> np.ndarray:
        w, bias = parameters[:-1], parameters[-1]
        slope = -weight * target / (1 + np.exp(target * (x @ w + bias)))
        return np.vstack([x.T @ slope.astype(np.float32) + decay * w, slope.sum(axis=0)]).astype(np.float32)

    fitted = minimise(gradient, np.zeros((FEATURES + 1, codes.shape[1]), np.float32), steps, rate=1.0)
    w, bias = fitted[:-1], fitted[-1]
    right = (np.sign(x @ w + bias) == target).astype(float)
    trust = np.array([right[language == k].mean(axis=0) for k in range(len(languages))]).reshape(codes.shape) + 1e-3
    return Model(languages, codes, trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-9), w, bias)


def decode(model: Model, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest language's number and the probability of each, from rows of the bits' margins."""
    loss = (np.log1p(np.exp(-margins[:, None, :] * model.codes)) * model.trust).sum(axis=2)
    likely = np.exp(4 * (loss.min(axis=1, keepdims=True) - loss))
    return loss.argmin(axis=1), likely / likely.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, model: Model, text: str = "text", min_margin: float = 0.2) -> Column:
    """``lang`` (string), ``score`` (0 to 1) and ``ambiguous`` of the whole text of each row of ``docs``.

    Null texts and texts without letters are ``und`` with score 0. ``ambiguous`` is true if the two likeliest
    languages are less than ``min_margin`` apart. Without any language to learn all texts are ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def language(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in texts:
            known, margins = np.zeros(len(batch), bool), np.zeros((len(batch), len(model.bias)))
            for start in range(0, len(batch), BLOCK_TEXTS):
                some = slice(start, start + BLOCK_TEXTS)
                shares = np.array([gram_shares(x) for x in batch.iloc[some]])
                known[some], margins[some] = shares.any(axis=1), shares @ model.weights + model.bias
            known &= len(model.languages) > 0
            likely = np.zeros((len(batch), len(names) + 1))  # with 0 for und and for a missing runner-up
            found = np.full(len(batch), -1)
            if known.any():
                found[known], likely[known, : len(model.languages)] = decode(model, margins[known])
            second, first = np.sort(likely, axis=1)[:, -2:].T
            yield pd.DataFrame({"lang": names[found], "score": first, "ambiguous": known & (first - second < min_margin)})

    return language(F.col(text).cast("string"))
