"""Job-title scoring against wanted titles.

The fuzzy score is computed once per *distinct* (job title, wanted title) pair and joined back,
so its cost follows the title vocabulary, not the number of contacts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions.sqltext import scored_pairs_sql, split_sql
from leadforge.functions.text import split_list, with_token_set_score


def plan_titles(plan: DataFrame) -> DataFrame:
    """Distinct wanted titles of the plan (comma items, trimmed, empty ones dropped)."""
    return plan.select(F.explode(split_list("titles")).alias("title")).distinct()


def score_pairs(pairs: DataFrame, left: str, right: str, out: str = "score") -> DataFrame:
    """Score distinct (left, right) string pairs; NULL or token-less sides score 0.

    The scores end in an aggregate on (left, right). The input is already distinct on those
    keys, so this costs no shuffle, but it stops the optimizer from pushing a later filter on
    the score below the staged projections, where it would be re-evaluated with every
    intermediate inlined into the per-character loop.
    """
    scored = with_token_set_score(pairs.select(left, right).distinct(), left, right, out)
    return scored.groupBy(left, right).agg(F.max(out).alias(out))


def title_match_scores(contacts: DataFrame, plan: DataFrame) -> DataFrame:
    """Every distinct contact job title scored against every distinct wanted plan title.

    Both sides are vocabularies (distinct titles); the wanted list is a handful of plan items and
    is broadcast.
    """
    titles = contacts.where(F.col("job_title").isNotNull()).select("job_title").distinct()
    wanted = plan_titles(plan)
    pairs = titles.crossJoin(F.broadcast(wanted))
    return score_pairs(pairs, "job_title", "title", "score")


def with_best_title_score(df: DataFrame, title_col: str, wanted_col: str, out: str = "title_score") -> DataFrame:
    """Add ``out``: the highest score of ``title_col`` against the array of wanted titles in
    ``wanted_col`` (0 for a NULL title or an empty list)."""
    keys = df.select(title_col, wanted_col).where(F.col(title_col).isNotNull()).distinct()
    exploded = keys.select(title_col, wanted_col, F.explode(wanted_col).alias("__wanted"))
    scored = score_pairs(exploded, title_col, "__wanted", "__s")
    best = (
        exploded.join(scored, [title_col, "__wanted"])
        .groupBy(title_col, wanted_col)
        .agg(F.max("__s").alias("__best"))
    )
    return (
        df.join(best, [title_col, wanted_col], "left")
        .withColumn(out, F.coalesce(F.col("__best"), F.lit(0)).cast("int"))
        .drop("__best")
    )


def fitting_titles(people: DataFrame, lists: DataFrame, threshold: int) -> DataFrame:
    """The job titles of ``people`` that fit a list in ``lists`` (column ``titles``), with their ``title_score``.

    The score is the highest against the list's titles, as in ``with_best_title_score``. Here it is known before
    people are paired with lists, so pairs that don't fit need not be kept.
    """
    lists = lists.select("titles").distinct()
    wanted = lists.select("titles", F.explode("titles").alias("title"))
    held = people.where(F.col("job_title").isNotNull()).select("job_title").distinct()
    pairs = held.crossJoin(F.broadcast(wanted.select("title").distinct()))
    scored = score_pairs(pairs, "job_title", "title", "score").where(F.col("score") >= threshold)
    return wanted.join(scored, "title").groupBy("titles", "job_title").agg(F.max("score").cast("int").alias("title_score"))


# Plain-SQL statement (DuckDB dialect, input tables as views).
TITLE_MATCH_SCORES_SQL = f"""
WITH jt AS (SELECT DISTINCT job_title FROM contacts WHERE job_title IS NOT NULL),
wt AS (SELECT DISTINCT unnest({split_sql('titles')}) AS title FROM region_plan),
sc AS ({scored_pairs_sql("SELECT job_title AS a, title AS b FROM jt, wt")})
SELECT a AS job_title, b AS title, score FROM sc
"""
