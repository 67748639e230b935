import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadforge.functions.text import first_token, list_item, split_list, with_token_set_score
from leadforge.functions.zips import normalize_zip
from plain_score import token_set_score as plain

HAND = [
    ("Operations Manager", "Manager, Operations", 100),
    ("Senior Operations Manager", "Operations Manager", 100),
    ("Facilities Manager", "Facility Manager", 88),
    ("Plant Manager", "Plant Mgr", 82),
    ("abcx", "abcy", 75),
    ("Director of Operations", "Operations Manager", 71),
    ("abcdexxx", "abcdeyyy", 62),
    (None, "anything", 0),
    ("", "anything", 0),
    ("100 Main Street", "100 Main St", 85),
    ("100 Main Street", "102 Main Street", 93),
    ("100 Main Street", "100 Oak Avenue", 48),
    ("100 Main Street", "100 Oak Street", 83),
    ("PO Box 12", "PO Box 99", 80),
    ("12A Elm Road", "12a Elm Road", 100),
    # Characters U+0080..U+00FF are deleted, other letters are kept.
    ("Café Mánager", "cafe manager", None),
    ("Straße 5", "strasse 5", None),
]


def _scores(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    return [r.s for r in with_token_set_score(df, "a", "b", "s").collect()]


def test_hand_cases(spark):
    got = _scores(spark, [(a, b) for a, b, _ in HAND])
    for (a, b, want), s in zip(HAND, got):
        assert s == plain(a, b), (a, b)
        if want is not None:
            assert s == want, (a, b)


def test_long_strings_use_exact_lcs(spark):
    pairs = [("x" * 100 + " q", "y" + "x" * 90 + " z"), ("a" * 70, "a" * 65 + "b" * 10), ("ab " * 40, "ba " * 45)]
    assert _scores(spark, pairs) == [plain(a, b) for a, b in pairs]


def test_random_pairs_match_plain_dp(spark):
    rng = random.Random(7)
    pairs = [
        ("".join(rng.choice("ab cé1") for _ in range(rng.randint(0, 40))), "".join(rng.choice("abc 1") for _ in range(rng.randint(0, 40))))
        for _ in range(400)
    ]
    assert _scores(spark, pairs) == [plain(a, b) for a, b in pairs]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="abc XY,-", max_size=25), st.text(alphabet="abc XY,-", max_size=25)), min_size=1, max_size=40))
def test_score_properties(spark, pairs):
    fwd = _scores(spark, pairs)
    back = _scores(spark, [(b, a) for a, b in pairs])
    assert fwd == back
    assert all(0 <= s <= 100 for s in fwd)
    assert fwd == [plain(a, b) for a, b in pairs]


@pytest.mark.parametrize(
    "raw,want",
    [("2134", "02134"), ("02134", "02134"), ("02134-1234", "02134-1234"), ("2134.0", "02134"), (None, None),
     ("  ", None), (" 501 ", "00501"), ("K1A 0B1", "K1A 0B1"), ("123456", "123456"), (".0", None)],
)
def test_normalize_zip(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "z string")
    assert df.select(normalize_zip("z").alias("n")).first().n == want


def test_lists_and_tokens(spark):
    df = spark.createDataFrame([("a, b,,c ", "All,kw", "  12 Main St")], "l string, i string, s string")
    r = df.select(split_list("l").alias("l"), list_item("i", 1).alias("k"), first_token("s").alias("t")).first()
    assert r.l == ["a", "b", "c"] and r.k == "kw" and r.t == "12"
    df = spark.createDataFrame([("All",), ("All, ",), (None,)], "i string")
    assert [r.k for r in df.select(list_item("i", 1).alias("k")).collect()] == [None, None, None]
