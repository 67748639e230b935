"""License notices in documents, found by MinHash over overlapping windows.

A template of n shingles is looked for in windows of 2n shingles, one starting at every n-th, so some window
holds the whole notice. If it has 80 % of the template's shingles, window and template have a Jaccard
similarity of at least 0.8 n / 2.2 n = 0.36. With 24 bands of one minimum hash each, such a window is
retrieved with a probability above 99.99 %. Retrieved windows are verified by the exact share of
the template's shingles that they hold. A notice shorter than a shingle is one shingle of its own length.

Some licenses have nearly the same notice, such as two versions of one license. There, the shingles that tell
a notice from the other one must be found at the same share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BANDS = 24
#: Shingles handled at a time; longer texts go through in overlapping stretches.
STRETCH = 1 << 14
_WORD = re.compile(r"[^\W_]+")


def _gnu(name: str, version: str) -> list[str]:
    return [
        f"This work is licensed under the GNU {name}, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
        f" as published by the Free Software Foundation, either version {version} of the License",
    ]


#: Notices by which authors state a license or reserve their rights.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software",
        "Licensed under the MIT License.",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-3.0": _gnu("General Public License", "3"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC0-1.0": ["Licensed under CC0 1.0.", "has waived all copyright and related or neighboring rights to"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "All-Rights-Reserved": ["All rights reserved."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, in order; case and punctuation are ignored."""
    return np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "replace")) for w in _WORD.findall(text.lower())], np.uint64)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per shingle of ``width`` consecutive words, given by their hashes."""
    count = max(0, len(words) - width + 1)
    hashes = np.zeros(count, np.uint64)
    for k in range(width):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count]
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class Template(NamedTuple):
    license: str
    length: int
    shingles: np.ndarray
    signature: np.ndarray
    #: For each other license with a similar notice, the shingles that only this one has.
    telling: list[np.ndarray]


class Templates:
    def __init__(self, notices: dict[str, list[str]], words: int):
        random = np.random.default_rng(7)
        self.factors = random.integers(0, 1 << 31, BANDS, np.uint32) * np.uint32(2) + np.uint32(1)
        found = []
        for name, hashed in ((name, word_hashes(text)) for name, texts in notices.items() for text in texts):
            if not len(hashed):
                raise ValueError(f"a notice of {name} has no words")
            width = min(words, len(hashed))
            found.append((width, name, shingle_hashes(hashed, width)))
        self.by_width: dict[int, list[Template]] = {}
        for width, name, hashes in found:
            others = [np.setdiff1d(hashes, h) for w, other, h in found if w == width and other != name]
            telling = [only for only in others if 0 < 2 * len(only) <= len(np.unique(hashes))]
            template = Template(name, len(hashes), np.unique(hashes), self.mixed(hashes).min(axis=0), telling)
            self.by_width.setdefault(width, []).append(template)
        self.known = {width: np.concatenate([t.shingles for t in ts]) for width, ts in self.by_width.items()}
        self.longest = max(len(hashes) for _, _, hashes in found)

    def mixed(self, hashes: np.ndarray) -> np.ndarray:
        """A row of ``BANDS`` different hashes for each shingle."""
        return (hashes >> np.uint64(32)).astype(np.uint32)[:, None] * self.factors

    def search(self, hashes: np.ndarray, width: int, containment: float) -> Iterator[tuple[str, float, int]]:
        """License, containment and first shingle of every verified window of shingles of ``width`` words."""
        if not np.isin(hashes, self.known[width]).any():
            return
        mixed = self.mixed(hashes)
        for name, n, shingles, signature, telling in self.by_width[width]:
            lowest = np.minimum.reduceat(mixed, np.arange(0, len(hashes), n)) if n > 1 else mixed
            hits = (lowest == signature).any(axis=1)
            hits[:-1] |= hits[1:]  # a window's minimum is that of one of its two halves
            for start in np.nonzero(hits)[0] * n:
                window = hashes[start : start + 2 * n]
                share = np.isin(shingles, window).mean()
                if share >= containment and all(np.isin(only, window).mean() >= containment for only in telling):
                    yield name, float(share), int(start + np.isin(window, shingles).argmax())


@lru_cache(maxsize=2)
def _templates(notices: tuple, words: int) -> Templates:
    return Templates({name: list(texts) for name, texts in notices}, words)


def license_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, containment: float = 0.8, words: int = 5) -> DataFrame:
    """The licenses that documents (``doc_id``, ``text``) state: one row per row of ``docs`` and license.

    ``license``; ``containment``: the best share of a notice's shingles found in one place; ``first_word``:
    the word at which that place begins. Null and empty texts and texts without a notice give no row.
    Repeated rows and rows without an id are scanned each. Other columns are not read.
    """
    fixed = tuple((name, tuple(texts)) for name, texts in (notices or NOTICES).items())
    overlap = 2 * Templates(dict(fixed), words).longest

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = _templates(fixed, words)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashed, best = word_hashes(text or ""), {}
                for width in templates.by_width:
                    hashes = shingle_hashes(hashed, width)
                    for start in range(0, len(hashes), STRETCH):
                        for name, share, at in templates.search(hashes[start : start + STRETCH + overlap], width, containment):
                            best[name] = max(best.get(name, (0.0, 0)), (share, -start - at))
                rows += [(doc_id, name, share, -at) for name, (share, at) in best.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "containment", "first_word"]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInPandas(scan, "doc_id long, license string, containment double, first_word long")
