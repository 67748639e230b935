"""SQL text of the shared column rules, for the statements that state queries in plain SQL.

The statements (``*_SQL`` constants next to each query's code) are written for DuckDB over the
input tables registered as views; the tests run them and compare with the Spark jobs.
"""

from __future__ import annotations


def zip_sql(col: str) -> str:
    """SQL form of ``normalize_zip``: trim, drop one trailing '.0', pad short digit strings."""
    t = f"regexp_replace(trim({col}), '\\.0$', '')"
    padded = f"CASE WHEN regexp_full_match({t}, '[0-9]+') AND length({t}) < 5 THEN lpad({t}, 5, '0') ELSE {t} END"
    return f"(CASE WHEN {padded} = '' THEN NULL ELSE {padded} END)"


def split_sql(col: str) -> str:
    """SQL form of ``split_list``: comma items, trimmed, empty ones dropped, order kept."""
    return f"list_filter(list_transform(string_split({col}, ','), lambda x: trim(x)), lambda x: x <> '')"


def miles_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine distance in miles (Earth radius 3958.8)."""
    h = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    )
    return f"(2 * 3958.8 * asin(least(1.0, sqrt({h}))))"


def _tokens_sql(col: str) -> str:
    cleaned = f"lower(regexp_replace(regexp_replace({col}, '[\\x{{80}}-\\x{{FF}}]', '', 'g'), '[^\\p{{L}}\\p{{N}}_]', ' ', 'g'))"
    return f"list_distinct(list_filter(string_split_regex(trim({cleaned}), ' +'), lambda t: t <> ''))"


def _ratio_sql(num: str, den: str) -> str:
    q = f"(200 * ({num})) // ({den})"
    rem = f"(200 * ({num}) - {q} * ({den}))"
    return (
        f"(CASE WHEN ({den}) = 0 THEN 0 WHEN 2 * {rem} > ({den}) THEN {q} + 1 "
        f"WHEN 2 * {rem} = ({den}) AND {q} % 2 = 1 THEN {q} + 1 ELSE {q} END)"
    )


def scored_pairs_sql(pairs_sql: str) -> str:
    """SQL of the token-set score over a query returning string columns ``a`` and ``b``;
    yields ``a, b, score`` (see ``text.with_token_set_score`` for the definition)."""
    mask_of = "list_reduce(range(ly), lambda acc, j: acc | CASE WHEN ys[j + 1] = ch THEN (1::BIGINT << j) ELSE 0::BIGINT END, 0::BIGINT)"
    bitvector = (
        f"ly - bit_count(list_reduce(xs, lambda v, ch: ((v + (v & {mask_of})) | (v - (v & {mask_of}))) "
        f"& ((1::BIGINT << ly) - 1), (1::BIGINT << ly) - 1))"
    )
    row = "list_transform(prev, lambda p, k: CASE WHEN k = 1 THEN 0 ELSE greatest(p, CASE WHEN ys[k - 1] = ch THEN prev[k - 1] + 1 ELSE 0 END) END)"
    dp = (
        f"list_reduce(xs, lambda prev, ch: list_transform({row}, lambda v, k: list_max(({row})[1:k])), "
        f"list_transform(range(ly + 1), lambda z: 0))[ly + 1]"
    )
    return f"""
WITH p AS (SELECT DISTINCT a, b FROM ({pairs_sql})),
s1 AS (SELECT a, b, {_tokens_sql('a')} AS ta, {_tokens_sql('b')} AS tb FROM p),
s2 AS (
  SELECT a, b, ta, tb, array_to_string(list_sort(list_intersect(ta, tb)), ' ') AS i,
         array_to_string(list_sort(list_filter(ta, lambda x: NOT list_contains(tb, x))), ' ') AS ra,
         array_to_string(list_sort(list_filter(tb, lambda x: NOT list_contains(ta, x))), ' ') AS rb
  FROM s1
),
s3 AS (SELECT a, b, ta, tb, i, trim(concat_ws(' ', i, ra)) AS fa, trim(concat_ws(' ', i, rb)) AS fb FROM s2),
s4 AS (
  SELECT a, b, ta, tb, length(i) AS li, length(fa) AS la, length(fb) AS lb,
         substr(fa, length(i) + 1) AS sa, substr(fb, length(i) + 1) AS sb
  FROM s3
),
s5 AS (
  SELECT *, CASE WHEN length(sb) > length(sa) THEN sb ELSE sa END AS x,
            CASE WHEN length(sb) > length(sa) THEN sa ELSE sb END AS y
  FROM s4
),
s6 AS (
  SELECT *, length(y) AS ly,
         CASE WHEN length(x) = 0 THEN []::VARCHAR[] ELSE string_split(x, '') END AS xs,
         CASE WHEN length(y) = 0 THEN []::VARCHAR[] ELSE string_split(y, '') END AS ys
  FROM s5
),
s7 AS (
  SELECT *, CASE WHEN ly = 0 OR len(xs) = 0 THEN 0 WHEN ly <= 62 THEN {bitvector} ELSE {dp} END AS tail FROM s6
)
SELECT a, b,
       CAST(CASE WHEN a IS NULL OR b IS NULL OR coalesce(len(ta), 0) = 0 OR coalesce(len(tb), 0) = 0 THEN 0
            ELSE greatest({_ratio_sql('li', 'li + la')}, {_ratio_sql('li', 'li + lb')}, {_ratio_sql('li + tail', 'la + lb')})
       END AS INTEGER) AS score
FROM s7
"""


def first_token_sql(col: str) -> str:
    return f"nullif(regexp_extract(trim({col}), '^(\\S+)', 1), '')"


def latest_by_sql(table: str, key: str, order: str) -> str:
    """SQL for the first row of each ``key`` of ``table`` in ``order``."""
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"
