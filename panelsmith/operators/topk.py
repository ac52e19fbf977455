"""Top-k reports over dimension-fact pairs.

A report orders pairs by columns of one side (the driving side) and shows
columns of both. Instead of building every pair and sorting them, the driving
side is cut to its k best rows with a partner, only those rows are joined to
the other side, and the best k pairs are taken from that. Each pair of the result is a real pair, and
a key that is repeated on both sides never multiplies rows before the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import views_per_euro
from .joins import distinct_keys

KEY = "comic_id"


def top_pairs(
    driving: DataFrame,
    partner: DataFrame,
    order: Sequence[Column],
    k: int,
    columns: Sequence[str],
) -> DataFrame:
    """The first ``k`` pairs (equal non-NULL comic_id) in ``order``, which
    names only columns of ``driving``; ``comic_id`` ascending breaks ties.

    A semi join with the partner's distinct keys keeps the driving rows that
    have a partner; the best k of them are joined to it as a broadcast of at
    most k rows.
    """
    ordering = [*order, F.col(KEY).asc()]
    best = driving.join(distinct_keys(partner), KEY, "left_semi").orderBy(*ordering).limit(k)
    return F.broadcast(best).join(partner, KEY, "inner").orderBy(*ordering).limit(k).select(*columns)


def top_by_views(dim: DataFrame, fact: DataFrame, k: int = 5) -> DataFrame:
    return top_pairs(
        fact.select(KEY, "views", "review_score", "cost_eur"),
        dim.select(KEY, "title", "published_date"),
        [F.col("views").desc_nulls_last()],
        k,
        ["title", "published_date", "views", "review_score", "cost_eur"],
    )


def top_by_review(dim: DataFrame, fact: DataFrame, k: int = 10) -> DataFrame:
    return top_pairs(
        fact.select(KEY, "views", "review_score", "cost_eur"),
        dim.select(KEY, "title", "published_date"),
        [F.col("review_score").desc_nulls_last(), F.col("views").desc_nulls_last()],
        k,
        ["title", "published_date", "review_score", "views", "cost_eur"],
    )


def top_by_cost(dim: DataFrame, fact: DataFrame, k: int = 10) -> DataFrame:
    return top_pairs(
        fact.select(KEY, "views", "review_score", "cost_eur"),
        dim.select(KEY, "title", "title_letter_count"),
        [F.col("cost_eur").desc_nulls_last()],
        k,
        ["title", "title_letter_count", "cost_eur", "views", "review_score"],
    )


def top_by_value(dim: DataFrame, fact: DataFrame, k: int = 5) -> DataFrame:
    """Best views per euro; the order uses the rounded ratio."""
    f = fact.select(KEY, "views", "cost_eur", "review_score").withColumn(
        "views_per_euro", views_per_euro(F.col("views"), F.col("cost_eur"))
    )
    return top_pairs(
        f,
        dim.select(KEY, "title"),
        [F.col("views_per_euro").desc_nulls_last()],
        k,
        ["title", "views", "cost_eur", "views_per_euro", "review_score"],
    )


def most_recent(dim: DataFrame, fact: DataFrame, k: int = 10) -> DataFrame:
    """Latest published first; the order is on the dimension side."""
    return top_pairs(
        dim.select(KEY, "title", "published_date"),
        fact.select(KEY, "views", "review_score", "cost_eur"),
        [F.col("published_date").desc_nulls_last()],
        k,
        ["title", "published_date", "views", "review_score", "cost_eur"],
    )


def preview(dim: DataFrame, fact: DataFrame, k: int = 10) -> DataFrame:
    """Any ``k`` pairs in star-join form; the smallest ids are shown, so a
    preview is repeatable."""
    return top_pairs(
        dim.select(KEY, "title", "title_letter_count"),
        fact.select(KEY, "views", "review_score", "cost_eur"),
        [],
        k,
        ["comic_id", "title", "title_letter_count", "views", "review_score", "cost_eur"],
    )


def model_top(model: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """Top ``k`` rows of a model with one row per comic; no join needed."""
    return model.orderBy(*order, F.col(KEY).asc()).limit(k).select(*columns)


def fact_views_per_euro(fact: DataFrame) -> DataFrame:
    """``comic_id, views, cost_eur, views_per_euro`` for every fact row."""
    return fact.select(
        KEY, "views", "cost_eur",
        views_per_euro(F.col("views"), F.col("cost_eur")).alias("views_per_euro"),
    )


# Reference SQL (DuckDB) over ``comic_dim`` and ``comic_metrics``; comic_id
# breaks ties, as in the Spark reports.

_PAIRS_SQL = """
WITH pairs AS (
  SELECT d.comic_id, d.title, d.title_letter_count, d.published_date,
         f.views, f.review_score, f.cost_eur,
         CASE WHEN f.cost_eur <> 0 THEN
           sign(f.views) * sign(f.cost_eur) *
           ((200 * abs(f.views) + abs(f.cost_eur)) // (2 * abs(f.cost_eur))) / 100.0
         END AS views_per_euro
  FROM comic_dim d JOIN comic_metrics f ON d.comic_id = f.comic_id
)"""

TOP_BY_VIEWS_SQL = f"""{_PAIRS_SQL}
SELECT title, published_date, views, review_score, cost_eur FROM pairs
ORDER BY views DESC NULLS LAST, comic_id LIMIT 5
"""

TOP_BY_REVIEW_SQL = f"""{_PAIRS_SQL}
SELECT title, published_date, review_score, views, cost_eur FROM pairs
ORDER BY review_score DESC NULLS LAST, views DESC NULLS LAST, comic_id LIMIT 10
"""

TOP_BY_COST_SQL = f"""{_PAIRS_SQL}
SELECT title, title_letter_count, cost_eur, views, review_score FROM pairs
ORDER BY cost_eur DESC NULLS LAST, comic_id LIMIT 10
"""

TOP_BY_VALUE_SQL = f"""{_PAIRS_SQL}
SELECT title, views, cost_eur, CAST(views_per_euro AS DOUBLE) AS views_per_euro, review_score
FROM pairs ORDER BY views_per_euro DESC NULLS LAST, comic_id LIMIT 5
"""

MOST_RECENT_SQL = f"""{_PAIRS_SQL}
SELECT title, published_date, views, review_score, cost_eur FROM pairs
ORDER BY published_date DESC NULLS LAST, comic_id LIMIT 10
"""

PREVIEW_SQL = f"""{_PAIRS_SQL}
SELECT comic_id, title, title_letter_count, views, review_score, cost_eur FROM pairs
ORDER BY comic_id LIMIT 10
"""

VIEWS_PER_EURO_SQL = """
SELECT comic_id, views, cost_eur,
  CAST(CASE WHEN cost_eur <> 0 THEN
    sign(views) * sign(cost_eur) * ((200 * abs(views) + abs(cost_eur)) // (2 * abs(cost_eur))) / 100.0
  END AS DOUBLE) AS views_per_euro
FROM comic_metrics
"""
