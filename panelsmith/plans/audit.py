"""Audits of the model against its sources: how comics changed between
fetches, and where the stored dimension drifted from the one raw implies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators.cleaning import clean_text
from ..sources.feed import attempt_outcomes, requested_id_of
from . import model

KEY = "comic_id"


def comic_version_history(raw: DataFrame) -> DataFrame:
    """One row per comic and distinct cleaned (title, alt) version seen in
    raw: ``version`` (1 for the first fetched), ``first_fetched_at``,
    ``last_fetched_at`` and ``fetches``. Re-crawls that edited a title show up
    as a second version; whitespace-only differences do not.

    Fetches are reduced per (comic, version) before the per-comic window, so a
    comic fetched very often still has only its few versions in one group.
    """
    cleaned = clean_text(raw.select(KEY, "fetched_at", *schemas.TEXT_COLUMNS)).select(
        KEY, "fetched_at", "title", "alt"
    )
    versions = cleaned.where(F.col(KEY).isNotNull()).groupBy(KEY, "title", "alt").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("fetches"),
    )
    w = Window.partitionBy(KEY).orderBy(
        F.col("first_fetched_at").asc_nulls_last(),
        F.col("title").asc_nulls_first(),
        F.col("alt").asc_nulls_first(),
    )
    return versions.withColumn("version", F.row_number().over(w)).select(
        KEY, "version", "title", "alt", "first_fetched_at", "last_fetched_at", "fetches"
    )


def _differs(left: Column, right: Column) -> Column:
    return ~left.eqNullSafe(right)


def dim_drift(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Per non-NULL comic_id, how the stored dimension compares with the one
    rebuilt from raw: ``status`` is 'same', 'changed', 'only_stored' or
    'only_rebuilt'; ``stored_rows`` counts the stored rows of the id and
    ``changed_columns`` names the columns where some stored row differs
    (NULL-safe) from the rebuilt row."""
    rebuilt = model.dim_build(model.staging(raw))
    compared = [c for c in schemas.DIM_COLUMNS if c != KEY]
    s = stored.where(F.col(KEY).isNotNull()).select(
        KEY, *[F.col(c).alias(f"s_{c}") for c in compared], F.lit(True).alias("_in_stored")
    )
    r = rebuilt.select(KEY, *[F.col(c).alias(f"r_{c}") for c in compared], F.lit(True).alias("_in_rebuilt"))
    # Two joins that adaptive execution can split by a repeated id, where one
    # full outer join could not.
    missing = r.join(s.select(KEY).distinct(), KEY, "left_anti")
    joined = s.join(r, KEY, "left").unionByName(missing, allowMissingColumns=True)
    both = F.col("_in_stored") & F.col("_in_rebuilt")
    # One flag per column and id, aggregated like a count: no id gathers its
    # rows into a list, however many stored copies it has.
    per_id = joined.groupBy(KEY).agg(
        F.count_if(F.col("_in_stored")).alias("stored_rows"),
        F.max(F.coalesce(F.col("_in_rebuilt"), F.lit(False)).cast("int")).alias("rebuilt"),
        *[
            F.max(F.when(both, _differs(F.col(f"s_{c}"), F.col(f"r_{c}")).cast("int"))).alias(f"d_{c}")
            for c in compared
        ],
    )
    changed = F.array_sort(
        F.filter(
            F.array(*[F.when(F.col(f"d_{c}") == 1, F.lit(c)) for c in compared]),
            lambda x: x.isNotNull(),
        )
    )
    per_id = per_id.withColumn("changed_columns", changed)
    status = (
        F.when(F.col("stored_rows") == 0, F.lit("only_rebuilt"))
        .when(F.col("rebuilt") == 0, F.lit("only_stored"))
        .when(F.size("changed_columns") > 0, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return per_id.select(KEY, status.alias("status"), F.col("stored_rows").cast("bigint"), "changed_columns")


MEASURES = ["views", "review_score", "cost_eur"]


def fact_drift(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """How each stored fact compares with the one rebuilt from raw, to find
    facts that are stale, edited by hand, missing or left over.

    One row per stored row, and one per rebuilt comic that has none: status
    ('same', 'changed', 'only_stored' or 'only_rebuilt'), the measures that
    differ, and both sides' values. Two NULLs agree."""
    built = model.fact_build(model.dim_build(model.staging(raw)))
    old = stored.select(KEY, *[F.col(c).alias(f"stored_{c}") for c in MEASURES], F.lit(True).alias("_old"))
    new = built.select(KEY, *[F.col(c).alias(f"rebuilt_{c}") for c in MEASURES], F.lit(True).alias("_new"))
    missing = new.join(stored.select(KEY).distinct(), KEY, "left_anti").where(F.col(KEY).isNotNull())
    rows = old.join(new, KEY, "left").unionByName(missing, allowMissingColumns=True)
    differing = F.filter(
        F.array(*[F.when(_differs(F.col(f"stored_{c}"), F.col(f"rebuilt_{c}")), F.lit(c)) for c in MEASURES]),
        lambda name: name.isNotNull(),
    )
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    rows = rows.withColumn("changed_columns", F.when(both, differing).otherwise(F.array().cast("array<string>")))
    status = (
        F.when(F.col("_new").isNull(), F.lit("only_stored"))
        .when(F.col("_old").isNull(), F.lit("only_rebuilt"))
        .when(F.size("changed_columns") > 0, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    sides = [f"{side}_{c}" for c in MEASURES for side in ("stored", "rebuilt")]
    return rows.select(KEY, status.alias("status"), "changed_columns", *sides)


def payload_id_mismatches(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Raw rows and landed attempts whose payload carries another comic id than
    the URL asked for: the requested id stays a hole in raw.

    ``origin`` is 'raw' or 'landed'; a payload that landed and was loaded has
    both rows. URLs that name no id, as the latest endpoint's, are left out."""
    landed = attempt_outcomes(feed.select(*schemas.FEED_FETCHES.names))
    rows = [
        side.select(
            F.lit(origin).alias("origin"), requested_id_of(F.col("source_url")).alias("requested_id"), KEY, "source_url", "fetched_at"
        )
        for origin, side in (("raw", raw), ("landed", landed))
    ]
    return rows[0].unionByName(rows[1]).where(F.col("requested_id") != F.col(KEY))


# Reference SQL (DuckDB) over ``raw_comics``.

def _audit_sql():
    from ..operators.cleaning import trim_sql

    history = f"""
WITH cleaned AS (
  SELECT comic_id, fetched_at, {trim_sql('title')} AS title, NULLIF({trim_sql('alt')}, '') AS alt
  FROM raw_comics WHERE comic_id IS NOT NULL
), versions AS (
  SELECT comic_id, title, alt, min(fetched_at) AS first_fetched_at,
         max(fetched_at) AS last_fetched_at, count(*) AS fetches
  FROM cleaned GROUP BY comic_id, title, alt
)
SELECT comic_id,
  row_number() OVER (PARTITION BY comic_id ORDER BY first_fetched_at NULLS LAST,
                     title NULLS FIRST, alt NULLS FIRST) AS version,
  title, alt, first_fetched_at, last_fetched_at, fetches
FROM versions
"""
    return history


COMIC_VERSION_HISTORY_SQL = _audit_sql()
