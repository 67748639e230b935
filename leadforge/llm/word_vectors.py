"""What the linear text classifiers share: sums of per-word vectors, and gradient descent."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Words whose vectors a worker keeps; beyond them it starts afresh.
MAX_WORDS = 500_000


class WordVectors(dict):
    """The summed vectors of a text's distinct words, each computed once per worker."""

    def __init__(self, vector: Callable[[str], np.ndarray], width: int):
        super().__init__()
        self.vector, self.width = vector, width

    def __missing__(self, word: str) -> bytes:
        value = self.vector(word).astype("f4").tobytes()
        if len(word) <= 40:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[word] = value
        return value

    def total(self, text: str | None) -> np.ndarray:
        words = dict.fromkeys((text or "").lower().split())
        return np.frombuffer(b"".join(map(self.__getitem__, words)), "f4").reshape(-1, self.width).sum(axis=0, dtype="f8")


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """``start`` after ``steps`` of descent along ``gradient``, each parameter at its own pace (Adam)."""
    at, momentum, scale = start, np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        slope = gradient(at)
        momentum = 0.9 * momentum + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        at = at - rate * momentum / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-6)
    return at
