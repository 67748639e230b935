"""The address index against a brute-force search, also where thousands of addresses share a block."""

import random

from leadforge.operators import address_index as index
from plain_score import token_set_score

SCHEMA = "id bigint, street string, zip string"


def plain_listed(addresses, listed, threshold=75):
    blocks = {}
    for _, street, code in listed:
        if street and street.split() and code:
            blocks.setdefault((code, street.split()[0]), set()).add(street)
    known = lambda s, z: blocks.get((z, s.split()[0]), ()) if s and s.split() and z else ()
    return {i for i, s, z in addresses if any(token_set_score(s, other) >= threshold for other in known(s, z))}


def found(spark, addresses, listed):
    rows = index.listed_addresses(spark.createDataFrame(addresses, SCHEMA), index.address_index(spark.createDataFrame(listed, SCHEMA)), 75)
    ids = [r.id for r in rows.collect()]
    assert len(ids) == len(set(ids))
    return set(ids)


def test_equals_brute_force(spark):
    chance = random.Random(3)
    streets = ["Main Street", "Main St", "Oak Avenue", "oak ave", "Elm Rd Suite 4", "St Main", "É Rue", "Industrial Park Road North"]
    made = lambda k: (k, f"{chance.choice([1, 12, 100])} {chance.choice(streets)} {chance.choice(['', '5', 'Unit 9'])}", chance.choice(["02134", "02135"]))
    odd = [(9001, None, "02134"), (9002, "", "02134"), (9003, "100 Main", None), (9004, "?? !", "02134"), (9005, "  100   main  st", "02134")]
    addresses, listed = [made(k) for k in range(300)] + odd, [made(k) for k in range(25)] + odd
    assert found(spark, addresses, listed) == plain_listed(addresses, listed)
    assert found(spark, addresses, []) == set() == found(spark, [], listed)


def test_boxes_of_one_zip_are_not_all_paired(spark, monkeypatch):
    scored = []
    plain = index.score_pairs
    monkeypatch.setattr(index, "score_pairs", lambda pairs, *names: (scored.append(pairs.count()), plain(pairs, *names))[1])
    boxes = 20_000
    listed = [(k, f"PO Box {100_000 + 7 * k}", "02134") for k in range(boxes)]
    addresses = [(k, f"PO Box {100_003 + 7 * k}", "02134") for k in range(boxes)] + [(-1, "PO Drawer", "02134"), (-2, "PO Box 100007", "02134")]
    assert found(spark, addresses, listed) == plain_listed(addresses, listed)
    assert sum(scored) < 40 * boxes
