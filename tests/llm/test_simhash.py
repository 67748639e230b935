import xxhash

from leadforge.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows, max_bits=2):
    prints = [(i, plain_fingerprint(t)) for i, t in rows if i is not None]
    group = {i: i for i, _ in prints}
    while True:
        links = [(a, b) for a, p in prints for b, q in prints if (p ^ q).bit_count() <= max_bits and group[a] < group[b]]
        if not links:
            return group
        for a, b in links:
            group[b] = min(group[a], group[b])


def test_components_equal_brute_force_also_with_tiny_groups(documents, prose, odd):
    rows = [(100 + 10 * k + c, prose(k, 60) + " end" * (c % 3)) for k in range(12) for c in range(7)] + odd
    rows += [(500, "É Éa a"), (501, "é éa a"), (502, "ONE"), (503, "one")]
    expected = plain_components(rows)
    for limit in (20_000, 4):
        found = simhash.near_duplicates(documents(rows), max_group=limit).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
        assert all(r.component_id is None for r in found if r.doc_id is None)
    prints = {r.doc_id: r.fingerprint for r in found}
    assert all(prints[i] == f"{plain_fingerprint(t):016x}" for i, t in rows if i is not None)


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).collect() == []
