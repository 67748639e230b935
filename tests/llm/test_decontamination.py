import re

import pytest

from leadforge.llm import decontamination


def shingles(text, length=5):
    words = re.findall(r"[\u3040-\u30ff\u3400-\u9fff]|[^\W_\u3040-\u30ff\u3400-\u9fff]+", (text or "").lower())
    length = min(length, len(words)) or 1
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def test_contained_items_equal_brute_force(spark, documents, prose, odd):
    items = [(k, prose(k, n)) for k, n in enumerate((5, 6, 11, 20, 21, 40, 59, 120))] + [(90, "too short"), (91, None), (92, ""), (93, "?!")]
    # Made up for the test: short questions, and Chinese and Japanese ones.
    short = ["Why?", "who asked", "is it so", "what then is art", "\u4f55\u65f6", "\u5929\u6c14\u4eca\u5929\u600e\u4e48\u6837", "GPU\u3068\u306f\u4f55\u3067\u3059\u304b"]
    items += list(enumerate(short, 100))
    rows = [*odd, *((600 + k, f"{prose(k, 40)} {t.upper()}. {prose(k, 9)}") for k, t in enumerate([*short, "too short", "is it not so"]))]
    for k, item in items[:8]:
        words = item.split()
        changed = " ".join(["other", *words[1:-1], "end"])
        rows += [(100 + k, item), (200 + k, f"{prose(k + 50, 3000)}\n{item.upper()}! {prose(k + 60, 3000)}"), (300 + k, changed)]
        rows += [(400 + k, " ".join(words[: len(words) // 2])), (500 + k, prose(k + 70, 300))]
    expected = {}
    for doc_id, text in rows:
        for item_id, item in items:
            want = shingles(item)
            have = shingles(text, len(next(iter(want)))) if want else set()
            if want and len(want & have) / len(want) >= 0.8:
                expected[doc_id, item_id] = len(want & have) / len(want)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contained_items(documents(rows), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.containment for r in found} == pytest.approx(expected)
    assert len(expected) >= 24 and {(600 + k, 100 + k) for k in range(len(short))} <= set(expected)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contained_items(documents([(1, "a b c d e f")]), none).collect() == []
    assert decontamination.contained_items(documents([]), none).collect() == []


def test_items_below_the_shortest_length_are_left_out(spark, documents):
    items = spark.createDataFrame([(1, "one two"), (2, "one two three")], "item_id long, text string")
    found = decontamination.contained_items(documents([(5, "zero one two three")]), items, shortest=3)
    assert [(r.doc_id, r.item_id, r.containment) for r in found.collect()] == [(5, 2, 1.0)]
