import random

import pytest

from leadforge.llm import jaccard_join


def plain_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def plain_components(rows, percent=80):
    sets = [(i, plain_set(t)) for i, t in rows]
    group = list(range(len(rows)))
    for x, (_, a) in enumerate(sets):
        for y, (_, b) in enumerate(sets[:x]):
            if a and b and group[x] != group[y] and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[x], group[y]
                group = [new if g == old else g for g in group]
    lowest = {}
    for g, (i, _) in zip(group, sets):
        lowest[g] = min(lowest.get(g, i), i, key=lambda v: (v is None, v or 0))
    return sorted((i, len(s), lowest[g] if s else i) for g, (i, s) in zip(group, sets) if i is not None)


def edited(text, edits, seed):
    chance, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[chance.randrange(len(words))] = f"new{chance.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [4096, 8])
def test_equals_brute_force(documents, prose, odd, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", block)
    shared = prose(99, 60)
    rows = [(100 + k, prose(k, 80)) for k in range(30)] + odd
    rows += [(1000 + 10 * k + e, edited(prose(k, 80), e, k * e)) for k in range(15) for e in range(1, 6)]
    rows += [(2000 + k, edited(prose(77, 200), k % 9, k)) for k in range(60)]  # one large group around the limit
    rows += [(3000 + k, shared + " " + prose(300 + k, 12 + k)) for k in range(25)]  # a passage that many share
    rows += [(4000, "ONE two"), (4001, "one  two"), (4002, "É a b c d e"), (4003, "é a b c d e"), (4004, "a b a b a b a b"), (4005, "b a b a b a b a b")]
    found = jaccard_join.similar_documents(documents(rows)).collect()
    assert len(found) == len(rows)
    assert sorted(tuple(r) for r in found if r.doc_id is not None) == plain_components(rows)
    assert all(r.component_id is None for r in found if r.doc_id is None)


def test_only_texts_that_may_be_similar_get_sets(documents, prose, monkeypatch):
    sizes, write = [], jaccard_join.materialize

    def counted(df):
        written = write(df)
        sizes.extend([written.count()] if "shingles" in written.columns else [])
        return written

    monkeypatch.setattr(jaccard_join, "materialize", counted)
    passage = prose(99, 12)
    rows = [(k, passage + " " + prose(300 + k, 100)) for k in range(40)]  # all share a passage, none is similar
    rows += [(100, prose(1, 200)), (101, edited(prose(1, 200), 2, 5))]
    found = jaccard_join.similar_documents(documents(rows)).collect()
    assert sorted(tuple(r) for r in found) == plain_components(rows)
    assert 2 <= sum(sizes) < 10


def test_empty_table(documents):
    assert jaccard_join.similar_documents(documents([])).collect() == []
