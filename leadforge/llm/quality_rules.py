"""Quality rules: per-document counts and cross-document line frequency.

Lines that many documents of one host share (menus, notices, templates) are removed, and documents of
which little else is left are rejected. Everything is built from SQL functions.

Exact copies of a document count once, so a document is not rejected because it was crawled
often. A line is above the limit if it stands in more than ``min_documents`` distinct documents of its
host. The limit is the same on every host: a notice does not become content because its host is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
_KEY = ["_host", "_text"]


def _words(text: str) -> str:
    """SQL for the words of ``text``, which ASCII white space separates."""
    return f"filter(split(coalesce({text}, ''), '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w <> '')"


def with_base_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the per-document rules use; null texts have no words.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: characters such as ``#`` or ``|``;
    ``n_dup_lines``: lines with a word that repeat an earlier line; ``n_repeat_words``: words in
    3-word windows that occur twice or more in the text; ``base_failed``: under 50 words, or more than half
    of them repeated.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, WHITE, "")) != "")
    counted = docs.withColumn("_words", F.expr(_bound(_words("text"), "w", f"struct(size(w) AS n, {_repeated('w')} AS repeated)")))
    return counted.withColumns({
        "n_words": F.col("_words.n").cast("long"),
        "word_chars": F.length(F.translate(text, WHITE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.col("_words.repeated").cast("long"),
        "base_failed": F.expr("_words.n < 50 OR 100 * _words.repeated > 50 * _words.n"),
    }).drop("_words")


def _bound(value: str, name: str, body: str) -> str:
    """SQL for ``body``, in which ``name`` stands for ``value``, evaluated once."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _repeated(w: str) -> str:
    """SQL for the number of ``w``'s words in 3-word windows that occur twice or more."""
    # Each window's hash and place: sorted, equal windows are neighbours.
    windows = (
        f"sort_array(transform(sequence(0, size({w}) - 3), i ->"
        f" struct(xxhash64(get({w}, i), get({w}, i + 1), get({w}, i + 2)) AS hash, i AS place)))"
    )
    place, following = "x.place", "get(v, i + 1).place"
    equal = " AND ".join(f"get({w}, {place} + {k}) = get({w}, {following} + {k})" for k in range(3))
    pairs = (
        f"flatten(filter(transform(v, (x, i) -> if(x.hash = get(v, i + 1).hash AND {equal},"
        f" array({place}, {following}), null)), p -> p IS NOT NULL))"
    )
    covered = "size(array_distinct(concat(s, transform(s, p -> p + 1), transform(s, p -> p + 2))))"
    return f"if(size({w}) < 4, 0, {_bound(windows, 'v', _bound(pairs, 's', covered))})"


def _text_key(host: str) -> dict[str, Column]:
    return {"_host": F.coalesce(F.col(host).cast("string"), F.lit("")), "_text": F.xxhash64(F.coalesce("text", F.lit("")))}


def frequent_lines(docs: DataFrame, host: str = "source", min_documents: int = 20) -> DataFrame:
    """For each distinct text of a host that has lines above the limit: those lines' hashes.

    Lines are compared in lower case with white space collapsed. Columns: ``_host``, ``_text`` (hash) and
    ``_removed`` (hashes of the lines).
    """
    texts = docs.where("text IS NOT NULL").select(*(c.alias(n) for n, c in _text_key(host).items()), _hashed_lines().alias("_lines"))
    lines = texts.select(*_KEY, F.explode(F.array_distinct("_lines")).alias("l")).select(*_KEY, F.col("l.line").alias("line"))
    seen = lines.where("line <> xxhash64('')").distinct()
    counts = seen.groupBy("_host", "line").agg(F.count("*").alias("documents"))
    above = counts.where(F.col("documents") > min_documents).select("_host", "line")
    return seen.join(above, ["_host", "line"]).groupBy(*_KEY).agg(F.collect_list("line").alias("_removed"))


def _line(line: str) -> str:
    return f"trim(regexp_replace(lower({line}), '[\\\\x20\\\\x09-\\\\x0D]+', ' '))"


def _hashed_lines() -> Column:
    """The hash and the number of words of each line of ``text``."""
    line = _bound(_line("line"), "l", "struct(xxhash64(l) AS line, size(split(l, ' ')) AS words)")
    return F.expr(f"transform(split(text, '\n'), line -> {line})")


def judged(docs: DataFrame, host: str = "source", min_left: float = 0.3, min_documents: int = 20) -> DataFrame:
    """``docs`` with the base counts, the text that is left without frequent lines, and the verdict.

    Adds ``clean_text`` (``text`` without the lines above the limit), ``n_removed_words`` and ``kept``:
    false if ``base_failed``, or if under ``min_left`` of the words are left. Repeated rows and rows
    without id are judged each; a null host counts as one host. Input columns of these names are replaced.
    """
    found = frequent_lines(docs, host, min_documents)
    keyed = with_base_counts(docs).withColumns({**_text_key(host), "_lines": _hashed_lines()}).join(found, _KEY, "left")
    left = F.expr(f"array_join(filter(split(text, '\n'), line -> NOT array_contains(_removed, xxhash64({_line('line')}))), '\n')")
    keyed = keyed.withColumn("clean_text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(left))
    removed = F.expr("aggregate(filter(_lines, l -> array_contains(_removed, l.line)), 0L, (n, l) -> n + l.words)")
    keyed = keyed.withColumn("n_removed_words", F.coalesce(removed, F.lit(0)))
    # One comparison, so that a filter on it is not taken apart and the counts are not computed again for it.
    needed = F.when(F.col("base_failed"), F.col("n_words") + 1).otherwise(min_left * F.col("n_words"))
    kept = F.col("n_words") - F.col("n_removed_words") >= needed
    return keyed.withColumn("kept", kept).drop(*_KEY, "_lines", "_removed")
