"""Keep the latest version of every key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """One row per value of ``key``, one or more columns (NULL is one value):
    the first row in ``order``, ties broken by ``tie_breakers`` ascending with
    NULLs first.

    Written as ``row_number() == 1`` over a window, which Catalyst plans as a
    per-key group limit on both sides of the shuffle: each map task forwards
    at most one row per key, so a key that holds a large share of all rows
    does not overload its reducer.
    """
    ordering = list(order) + [F.col(c).asc_nulls_first() for c in tie_breakers]
    w = Window.partitionBy(key).orderBy(*ordering)
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def dedup_latest(raw: DataFrame, tie_breakers: Sequence[str] | None = None) -> DataFrame:
    """The most recently fetched row of each comic id, all columns unchanged.

    Rows of one id that tie on fetched_at are ordered by every other column,
    so the result does not depend on row order or partitioning, and applying
    the job to its own output returns it unchanged.
    """
    if tie_breakers is None:
        tie_breakers = [c for c in raw.columns if c not in ("comic_id", "fetched_at")]
    return latest_per_key(raw, "comic_id", [F.col("fetched_at").desc_nulls_last()], tie_breakers)


# Reference SQL (DuckDB): latest fetch per comic id, ties ordered by content.
DEDUP_LATEST_SQL = """
SELECT * FROM raw_comics
QUALIFY row_number() OVER (
  PARTITION BY comic_id
  ORDER BY fetched_at DESC NULLS LAST, month NULLS FIRST, day NULLS FIRST,
           year NULLS FIRST, title NULLS FIRST, safe_title NULLS FIRST,
           alt NULLS FIRST, img_url NULLS FIRST, transcript NULLS FIRST,
           news NULLS FIRST, link NULLS FIRST, published_date NULLS FIRST,
           source_url NULLS FIRST, raw_json NULLS FIRST) = 1
"""
