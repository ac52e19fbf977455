"""Joins between the comic dimension and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import EUROS_PER_LETTER

KEY = "comic_id"


def star_join(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Every pair of a dimension row and a fact row with equal non-NULL
    comic_id: ``comic_id, title, title_letter_count, views, review_score,
    cost_eur``. Repeated rows on either side multiply, as in SQL."""
    d = dim.select(KEY, "title", "title_letter_count")
    f = fact.select(KEY, "views", "review_score", "cost_eur")
    return d.join(f, KEY, "inner").select(
        KEY, "title", "title_letter_count", "views", "review_score", "cost_eur"
    )


def distinct_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """The distinct non-NULL keys of a table (map-side pre-aggregated)."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def orphan_rows(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows whose comic_id equals no dimension comic_id, NULL keys
    included, each as often as it occurs. An anti join: Catalyst keeps an
    outer join with an IS NULL filter as an outer join."""
    return fact.join(distinct_keys(dim), KEY, "left_anti")


def rule_mismatch_rows(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Pairs with equal non-NULL comic_id whose cost is not five euros per
    title letter: ``comic_id, cost_eur, title_letter_count``. A pair with
    either value NULL passes (the comparison is unknown).

    Equal rows of a side are counted before the join and repeated after the
    comparison, so pairs that pass are never built."""
    f = fact.groupBy(KEY, "cost_eur").agg(F.count(F.lit(1)).alias("_facts"))
    d = dim.groupBy(KEY, "title_letter_count").agg(F.count(F.lit(1)).alias("_dims"))
    broken = f.join(d, KEY, "inner").where(
        F.col("cost_eur") != F.col("title_letter_count") * F.lit(EUROS_PER_LETTER)
    )
    one = F.lit(1).cast("bigint")
    for copies in ("_facts", "_dims"):
        broken = broken.withColumn("_copy", F.explode(F.sequence(one, F.col(copies))))
    return broken.select(KEY, "cost_eur", "title_letter_count")


# Reference SQL (DuckDB) over ``comic_dim`` and ``comic_metrics``.
STAR_JOIN_SQL = """
SELECT d.comic_id, d.title, d.title_letter_count, f.views, f.review_score, f.cost_eur
FROM comic_dim d JOIN comic_metrics f ON d.comic_id = f.comic_id
"""

ORPHAN_ROWS_SQL = """
SELECT f.* FROM comic_metrics f
WHERE NOT EXISTS (SELECT 1 FROM comic_dim d WHERE d.comic_id = f.comic_id)
"""

RULE_MISMATCH_ROWS_SQL = """
SELECT f.comic_id, f.cost_eur, d.title_letter_count
FROM comic_metrics f JOIN comic_dim d ON f.comic_id = d.comic_id
WHERE f.cost_eur <> d.title_letter_count * 5
"""
