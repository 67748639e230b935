"""Plain-Python versions of the fuzzy score, used by the tests as a brute-force check."""

from __future__ import annotations

import re

_DROP = re.compile("[\u0080-ÿ]")



def tokens(s: str | None) -> set[str]:
    if s is None:
        return set()
    s = _DROP.sub("", s)
    s = "".join(ch if (ch.isalnum() or ch == "_") else " " for ch in s)
    return set(s.lower().split())


def lcs(x: str, y: str) -> int:
    prev = [0] * (len(y) + 1)
    for cx in x:
        cur = [0]
        for j, cy in enumerate(y, start=1):
            cur.append(prev[j - 1] + 1 if cx == cy else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def ratio(x: str, y: str) -> int:
    total = len(x) + len(y)
    if total == 0:
        return 0
    num = 200 * lcs(x, y)
    q, rem = divmod(num, total)
    if 2 * rem > total or (2 * rem == total and q % 2 == 1):
        q += 1
    return q


def token_set_score(a: str | None, b: str | None) -> int:
    ta, tb = tokens(a), tokens(b)
    if not ta or not tb:
        return 0
    inter = " ".join(sorted(ta & tb))
    sa = (inter + " " + " ".join(sorted(ta - tb))).strip()
    sb = (inter + " " + " ".join(sorted(tb - ta))).strip()
    return max(ratio(inter, sa), ratio(inter, sb), ratio(sa, sb))
