"""String column functions: comma lists, name keys, first tokens and the token-set score.

Everything here returns a Spark ``Column`` built from built-in functions, so it runs in the JVM
next to the rest of the plan. The fuzzy score is the expensive one; callers apply it to
*distinct* string pairs and join the result back (see ``operators.titles``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longest string the single-word bit-parallel LCS handles. A 64-bit signed long holds
# 62 payload bits plus the carry out of ``v + (v & m)`` without overflowing under ANSI mode.
_BITVECTOR_MAX = 62


def _shl(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(c: Column | str) -> Column:
    """Comma list -> array of trimmed, non-empty items in their original order."""
    return F.filter(F.transform(F.split(_col(c), ","), lambda s: F.trim(s)), lambda s: s != "")


def list_item(c: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) trimmed comma item, NULL when the list is shorter or the item empty."""
    item = F.trim(F.get(F.split(_col(c), ","), index))
    return F.when(item != "", item)


def name_key(c: Column | str) -> Column:
    """Trimmed, lower-cased text with inner white space collapsed: the key for name lookups."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def blank_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def first_token(c: Column | str) -> Column:
    """First whitespace-separated token of the trimmed text (case kept); NULL when there is none."""
    tok = F.regexp_extract(F.trim(_col(c)), r"^(\S+)", 1)
    return F.when(tok != "", tok)


def score_tokens(c: Column | str) -> Column:
    """Token set of the token-set score: drop U+0080..U+00FF, turn every character that is not a
    letter, digit or underscore into a space, lower-case, split on white space, de-duplicate."""
    s = F.regexp_replace(_col(c), r"[\x{80}-\x{FF}]", "")
    s = F.lower(F.regexp_replace(s, r"[^\p{L}\p{N}_]", " "))
    return F.array_distinct(F.filter(F.split(F.trim(s), " +"), lambda t: t != ""))


def _chars(s: Column, n: Column) -> Column:
    # sequence(1, 0) counts down, so guard the empty string explicitly.
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(s, i, 1))).otherwise(
        F.array().cast("array<string>")
    )


def _lcs_bitvector(xs: Column, ys: Column, positions: Column, mask: Column, ly: Column) -> Column:
    """LCS length by the bit-vector method over the character arrays ``xs`` and ``ys``
    (``ys`` at most 62 long, ``positions`` = 0..ly-1, ``mask`` = ly one-bits).

    ``v`` starts as ``mask``. For each character of ``x``, ``m`` marks its positions in ``y``
    and ``v`` becomes ``((v + (v & m)) | (v - (v & m))) & mask``. The LCS is the number of zero
    bits left in ``v``.
    """
    one = F.lit(1).cast("long")

    def step(v: Column, ch: Column) -> Column:
        m = F.aggregate(
            positions,
            F.lit(0).cast("long"),
            lambda acc, j: acc.bitwiseOR(F.when(F.element_at(ys, j + 1) == ch, _shl(one, j)).otherwise(0)),
        )
        u = v.bitwiseAND(m)
        return (v + u).bitwiseOR(v - u).bitwiseAND(mask)

    return ly - F.bit_count(F.aggregate(xs, mask, step))


def _lcs_dp(xs: Column, ys: Column, ly: Column) -> Column:
    """LCS length by a row-by-row dynamic programme, for strings beyond the bit-vector width.

    Row update: ``t[j] = max(prev[j], prev[j-1] + 1 if x_i == y_j)``; the new row is the running
    maximum of ``t``, which equals the textbook recurrence because LCS rows never decrease.
    """
    zero_row = F.array_repeat(F.lit(0), ly + 1)

    def step(prev: Column, ch: Column) -> Column:
        t = F.transform(
            prev,
            lambda p, j: F.when(j == 0, F.lit(0)).otherwise(
                F.greatest(p, F.when(F.element_at(ys, j) == ch, F.element_at(prev, j) + 1).otherwise(0))
            ),
        )
        running = F.aggregate(
            t,
            F.struct(F.array().cast("array<int>").alias("row"), F.lit(0).alias("best")),
            lambda acc, val: F.struct(
                F.concat(acc["row"], F.array(F.greatest(acc["best"], val))).alias("row"),
                F.greatest(acc["best"], val).alias("best"),
            ),
        )
        return running["row"]

    return F.element_at(F.aggregate(xs, zero_row, step), ly + 1)


def _ratio(common: Column, total: Column) -> Column:
    """round_half_even(200 * common / total) in exact integer arithmetic; 0 when total is 0."""
    num = (F.lit(200) * common).cast("long")
    q = F.floor(num / total).cast("long")
    rem = num - q * total
    rounded = F.when(rem * 2 > total, q + 1).when((rem * 2 == total) & (q % 2 == 1), q + 1).otherwise(q)
    return F.when(total > 0, rounded).otherwise(F.lit(0)).cast("int")


def with_token_set_score(df: DataFrame, a: str, b: str, out: str = "score") -> DataFrame:
    """Add ``out``, the token-set similarity of string columns ``a`` and ``b`` (0 to 100).

    Tokens: drop U+0080..U+00FF, turn every character that is not a letter, digit or underscore
    into a space, lower-case, split on white space. Either side without tokens scores 0. With
    ``I`` the sorted common tokens and ``A``/``B`` each ``I`` followed by that side's sorted
    remaining tokens, the score is the largest of r(I, A), r(I, B) and r(A, B), where
    ``r(x, y) = 200 * LCS(x, y) / (len x + len y)`` rounded half to even. ``I`` is a prefix of
    both ``A`` and ``B``, so LCS(I, A) = len I and LCS(A, B) = len I + LCS of the two suffixes:
    only the leftover text needs the character-level LCS.

    The work is staged through temporary columns; every intermediate that a lambda reads is
    also referenced outside it, so the optimizer keeps it computed once per row instead of
    inlining it into the per-character loop. Apply this to distinct pairs and join back.
    """
    t = "__tss_"
    ta, tb = F.col(t + "ta"), F.col(t + "tb")
    staged = df.withColumn(t + "ta", score_tokens(a)).withColumn(t + "tb", score_tokens(b))
    staged = staged.withColumn(t + "i", F.array_join(F.array_sort(F.array_intersect(ta, tb)), " ")).withColumn(
        t + "ra", F.array_join(F.array_sort(F.array_except(ta, tb)), " ")
    ).withColumn(t + "rb", F.array_join(F.array_sort(F.array_except(tb, ta)), " ")).withColumn(
        t + "empty", (F.size(ta) == 0) | (F.size(tb) == 0)
    )
    common = F.col(t + "i")
    staged = staged.withColumn(t + "fa", F.trim(F.concat_ws(" ", common, F.col(t + "ra")))).withColumn(
        t + "fb", F.trim(F.concat_ws(" ", common, F.col(t + "rb")))
    ).withColumn(t + "li", F.length(common))
    li, fa, fb = F.col(t + "li"), F.col(t + "fa"), F.col(t + "fb")
    staged = staged.withColumn(t + "sa", F.substring(fa, li + 1, 1 << 30)).withColumn(
        t + "sb", F.substring(fb, li + 1, 1 << 30)
    ).withColumn(t + "la", F.length(fa)).withColumn(t + "lb", F.length(fb))
    sa, sb = F.col(t + "sa"), F.col(t + "sb")
    # LCS is symmetric: the shorter tail goes on the bit-vector side.
    swap = F.length(sb) > F.length(sa)
    staged = staged.withColumn(t + "x", F.when(swap, sb).otherwise(sa)).withColumn(
        t + "y", F.when(swap, sa).otherwise(sb)
    )
    x, y = F.col(t + "x"), F.col(t + "y")
    staged = staged.withColumn(t + "lx", F.length(x)).withColumn(t + "ly", F.length(y))
    lx, ly = F.col(t + "lx"), F.col(t + "ly")
    staged = staged.withColumn(t + "xs", _chars(x, lx)).withColumn(t + "ys", _chars(y, ly)).withColumn(
        t + "pos", F.when(ly > 0, F.sequence(F.lit(0), ly - 1)).otherwise(F.array().cast("array<int>"))
    ).withColumn(t + "mask", _shl(F.lit(1).cast("long"), F.least(ly, F.lit(_BITVECTOR_MAX))) - 1)
    xs, ys, pos, mask = F.col(t + "xs"), F.col(t + "ys"), F.col(t + "pos"), F.col(t + "mask")
    # The guard references ys, pos and mask outside the lambdas (see the docstring).
    ready = (F.size(ys) > 0) & (F.size(pos) == ly) & (mask >= 0) & (F.size(xs) > 0)
    tail = (
        F.when(~ready, F.lit(0))
        .when(ly <= _BITVECTOR_MAX, _lcs_bitvector(xs, ys, pos, mask, ly))
        .otherwise(_lcs_dp(xs, ys, ly))
    )
    staged = staged.withColumn(t + "tail", tail)
    la, lb = F.col(t + "la"), F.col(t + "lb")
    score = F.greatest(_ratio(li, li + la), _ratio(li, li + lb), _ratio(li + F.col(t + "tail"), la + lb))
    staged = staged.withColumn(
        out,
        F.when(F.col(a).isNull() | F.col(b).isNull() | F.col(t + "empty"), F.lit(0)).otherwise(score).cast("int"),
    )
    return staged.drop(*[c for c in staged.columns if c.startswith(t)])
