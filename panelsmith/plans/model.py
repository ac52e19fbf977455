"""The analytics model: staging view, comic dimension and fact table.

Staging keeps the latest fetch of every comic with cleaned text and the
title's letter count. The dimension renames the date parts; the fact table
adds the hash-seeded views and review score and the letter-based cost. Dim
and fact are rebuilt in full on each refresh; there is no history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.measures import letter_cost, seeded_review_score, seeded_views
from ..operators import checks
from ..operators.cleaning import clean_text, with_letter_count
from ..operators.dedup import latest_per_key
from ..sources import tables

# Payload columns of a staged row, in the order that breaks ties between raw
# rows of one id fetched at the same time. source_url and raw_json are never
# read.
TIE_ORDER = [
    "title", "published_date", "year", "month", "day",
    "safe_title", "alt", "img_url", "transcript", "news", "link",
]


def latest_rows(raw: DataFrame, columns: int = len(TIE_ORDER)) -> DataFrame:
    """The latest raw row of each comic id, reading only comic_id, fetched_at
    and the first ``columns`` payload columns of ``TIE_ORDER``.

    Ties on fetched_at are broken by the columns read, in that order, so a
    narrow read keeps the same values as the full one for every column it
    reads, and reports that need only a title never read transcripts.
    """
    kept = TIE_ORDER[:columns]
    return latest_per_key(
        raw.select("comic_id", "fetched_at", *kept),
        "comic_id",
        [F.col("fetched_at").desc_nulls_last()],
        kept,
    )


def staging(raw: DataFrame) -> DataFrame:
    """One cleaned row per comic id: the latest fetch (rows tied on
    fetched_at are ordered by their content), trimmed text, blank text as
    NULL except in title, and ``title_letter_count``."""
    return staged(latest_rows(raw))


def staged(latest: DataFrame, *extra: str) -> DataFrame:
    """Staging rows of raw rows that hold each comic once, with any ``extra``
    columns."""
    return with_letter_count(clean_text(latest)).select(*schemas.STAGING_COLUMNS, *extra)


def dim_build(stage: DataFrame, *extra: str) -> DataFrame:
    """The comic dimension: staging without fetched_at, with the payload's
    date parts as ``publish_year``, ``publish_month`` and ``publish_day``, and
    any ``extra`` columns."""
    return stage.select(
        "comic_id", "title", "safe_title", "alt", "img_url", "transcript", "news", "link",
        "published_date",
        F.col("year").alias("publish_year"),
        F.col("month").alias("publish_month"),
        F.col("day").alias("publish_day"),
        "title_letter_count",
        *extra,
    )


def fact_build(dim: DataFrame, *extra: str) -> DataFrame:
    """The fact table: per dimension row, seeded views and review score and a
    cost of five euros per title letter, and any ``extra`` columns."""
    return dim.select(
        "comic_id",
        seeded_views(F.col("comic_id")).alias("views"),
        seeded_review_score(F.col("comic_id")).alias("review_score"),
        letter_cost(F.col("title_letter_count")).alias("cost_eur"),
        *extra,
    )


def model(raw: DataFrame, columns: int = len(TIE_ORDER)) -> DataFrame:
    """Dimension and fact columns of every comic side by side.

    Both tables hold exactly one row per distinct comic_id of the same
    staging rows, so joining them on comic_id is the identity; the model is
    one projection of staging and needs no join or second shuffle. With
    ``columns`` below the full count only the leading payload columns of
    ``TIE_ORDER`` are read and the others are NULL.
    """
    latest = latest_rows(raw, columns)
    missing = {c: F.lit(None).cast(raw.schema[c].dataType) for c in TIE_ORDER[columns:]}
    return dim_build(staged(latest.withColumns(missing))).select(
        *schemas.DIM_COLUMNS,
        seeded_views(F.col("comic_id")).alias("views"),
        seeded_review_score(F.col("comic_id")).alias("review_score"),
        letter_cost(F.col("title_letter_count")).alias("cost_eur"),
    )


@dataclass
class RefreshResult:
    """Outcome of a model refresh: the rows written and the check report
    computed on the written tables."""

    dim_rows: int
    fact_rows: int
    report: DataFrame

    def raise_for_failures(self) -> list[tuple[str, str, int]]:
        """Raise ``QualityGateFailed`` when any check failed."""
        return checks.enforce(self.report)


def refresh_model(
    raw: DataFrame, dim_table: str | tables.SwitchedTable, fact_table: str | tables.SwitchedTable
) -> RefreshResult:
    """Rebuild staging, then write the dimension, then the fact table built
    from the written dimension, then check both written tables.

    Readers of ``SwitchedTable`` targets see the old tables until both new ones
    are complete; with paths, each table is overwritten in place. Tables stay
    written when a check fails (there is no rollback); call
    ``raise_for_failures`` to fail the run after the report.
    """
    spark = raw.sparkSession
    new_dim = tables.write_replacement(dim_build(staging(raw)), dim_table)
    dim = tables.read_dim(spark, new_dim.path)
    new_fact = tables.write_replacement(fact_build(dim), fact_table)
    for written in (new_dim, new_fact):
        written.publish(spark)
    report = checks.check_report(dim, tables.read_fact(spark, new_fact.path)).checkpoint(eager=True)
    return RefreshResult(new_dim.rows, new_fact.rows, report)


# Reference SQL (DuckDB) over ``raw_comics``.
REPLACE_TABLE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows_written FROM (SELECT DISTINCT comic_id FROM raw_comics)
"""
