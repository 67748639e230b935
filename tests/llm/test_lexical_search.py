import math
import random
import re
from collections import Counter

from leadforge.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_search(docs, items, k=10):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(n for _, _, n in counts)
    held, out = Counter(t for _, c, _ in counts for t in c), []
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for _, text in items for t in plain_terms(text)}
    for item_id, text in items:
        scores = []
        for i, c, n in counts:
            m = 100 - 75 + (75 * n * n_docs) // n_terms
            score = sum(weight[t] * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in plain_terms(text))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def rows(found):
    return sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect())


def test_equals_brute_force(documents, prose, odd, spark):
    chance = random.Random(5)
    docs = [(100 + k, prose(k, chance.choice([3, 40, 400]))) for k in range(300)] + odd
    docs += [(1000 + k, prose(7, 40)) for k in range(30)]  # copies tie
    docs += [(2000, "Ünï-code été9 ÉTÉ9 zero\x00byte"), (2001, "word " * 5000)]
    items = [(k, prose(500 + k, 30)) for k in range(12)] + [(20, prose(7, 40)), (21, "été9 ZERO byte byte"), (22, "nowhere"), (23, None), (24, "?!"), (25, "word")]
    table = spark.createDataFrame(items, "item_id long, text string")
    assert rows(lexical_search.search(documents(docs), table)) == plain_search(docs, items)


def test_items_in_several_batches_and_shuffled_candidates(documents, prose, spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BATCH_CELLS", 100)
    monkeypatch.setattr(lexical_search, "BROADCAST_ROWS", 0)
    docs, items = [(k, prose(k, 50)) for k in range(40)], [(k, prose(90 + k, 20)) for k in range(3)]
    table = spark.createDataFrame(items, "item_id long, text string")
    assert rows(lexical_search.search(documents(docs), table, k=3)) == plain_search(docs, items, k=3)


def test_empty_tables(documents, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert lexical_search.search(documents([(1, "a b")]), none).collect() == []
    assert lexical_search.search(documents([(1, None)]), spark.createDataFrame([(1, "a")], none.schema)).collect() == []
