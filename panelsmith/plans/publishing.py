"""Publish the part of the stored model that passes every check."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import letter_cost
from ..operators import checks
from ..sources import tables

KEY = checks.KEY


def _named(rules: dict[str, Column]) -> Column:
    """Names of the rules that a row breaks, in alphabetical order. A rule that
    a NULL leaves open is not broken."""
    return F.filter(F.array(*[F.when(rules[name], F.lit(name)) for name in sorted(rules)]), lambda name: name.isNotNull())


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Distinct rows, with ``_repeated`` where others share their key. Only the
    repeated keys are joined to the rows, so adaptive execution can split a key
    that many rows share."""
    columns = rows.columns
    whole = F.struct(*columns)
    repeated = rows.groupBy(KEY).agg((F.min(whole) != F.max(whole)).alias("_repeated")).where("_repeated")
    joined = rows.distinct().join(repeated.withColumnRenamed(KEY, "_key"), F.col(KEY).eqNullSafe(F.col("_key")), "left")
    return joined.select(*columns, F.col("_repeated").isNotNull().alias("_repeated"))


def judged_dim(dim: DataFrame) -> DataFrame:
    """Distinct dimension rows with ``failed_checks``, the dimension rules that
    each breaks."""
    rules = {
        "null_comic_id": F.col(KEY).isNull(),
        "duplicate_comic_id": F.col("_repeated"),
        "null_published_date": F.col("published_date").isNull(),
        "null_title": F.col("title").isNull(),
        "invalid_title_letter_count": F.col("title_letter_count") < 0,
    }
    return _with_repeats(dim).select(*dim.columns, _named(rules).alias("failed_checks"))


def judged_fact(fact: DataFrame, accepted_dim: DataFrame) -> DataFrame:
    """Distinct fact rows with ``failed_checks``, the fact rules and the
    relationship rules with the accepted dimension that each breaks."""
    letters = accepted_dim.select(F.col(KEY).alias("_dim_id"), F.col("title_letter_count").alias("_letters"))
    joined = _with_repeats(fact).join(letters, F.col(KEY) == F.col("_dim_id"), "left")
    rules = {
        "null_comic_id": F.col(KEY).isNull(),
        "duplicate_comic_id": F.col("_repeated"),
        "invalid_views": ~F.col("views").between(*checks.VIEWS_RANGE),
        "invalid_review_score": ~F.col("review_score").between(*checks.REVIEW_SCORE_RANGE),
        "invalid_cost_eur": F.col("cost_eur") < 0,
        "fact_row_missing_in_dim": F.col("_dim_id").isNull(),
        "invalid_cost_logic": F.col("cost_eur") != letter_cost(F.col("_letters")),
    }
    return joined.select(*fact.columns, _named(rules).alias("failed_checks"))


@dataclass(frozen=True)
class CleanModel:
    """The published tables, and the rejected rows with all their columns and
    ``failed_checks``."""

    dim: DataFrame
    fact: DataFrame
    dim_rejects: DataFrame
    fact_rejects: DataFrame

    def rejects(self) -> DataFrame:
        """``table_name``, ``comic_id`` and ``failed_checks`` of every rejected row."""
        sides = {"dim": self.dim_rejects, "fact": self.fact_rejects}
        dim, fact = (rows.select(F.lit(name).alias("table_name"), KEY, "failed_checks") for name, rows in sides.items())
        return dim.unionByName(fact)


def publish_clean_model(
    dim: DataFrame,
    fact: DataFrame,
    dim_table: str | tables.SwitchedTable,
    fact_table: str | tables.SwitchedTable,
    quarantine: str,
) -> CleanModel:
    """Write the distinct dimension and fact rows that pass all checks to
    ``dim_table`` and ``fact_table``, and the others to tables below the folder
    ``quarantine``.

    A fact needs an accepted dimension row, so facts of a rejected comic are
    rejected too. Every check finds nothing in the published tables, and
    publishing these again rejects nothing. Both tables are switched, or written
    for paths, once all rows are judged.
    """
    spark = dim.sparkSession
    passed = F.size("failed_checks") == 0
    dims = judged_dim(dim).checkpoint()
    facts = judged_fact(fact, dims.where(passed)).checkpoint()
    written = [
        tables.write_replacement(rows.where(passed).drop("failed_checks"), target)
        for rows, target in ((dims, dim_table), (facts, fact_table))
    ]
    paths = [f"{quarantine.rstrip('/')}/{name}_rejects" for name in ("dim", "fact")]
    for rows, path in zip((dims, facts), paths, strict=True):
        tables.replace_table(rows.where(~passed), path)
    for new in written:
        new.publish(spark)
    published = (tables.read_dim(spark, written[0].path), tables.read_fact(spark, written[1].path))
    return CleanModel(*published, *(spark.read.parquet(path) for path in paths))


# Reference SQL (DuckDB) over ``comic_dim`` and ``comic_metrics``: the rejected rows.
PUBLISH_CLEAN_MODEL_SQL = """
WITH d AS (
  SELECT *, count(*) OVER (PARTITION BY comic_id) AS same_id FROM (SELECT DISTINCT * FROM comic_dim)
), dims AS (
  SELECT *, list_filter([
    CASE WHEN same_id > 1 THEN 'duplicate_comic_id' END,
    CASE WHEN title_letter_count < 0 THEN 'invalid_title_letter_count' END,
    CASE WHEN comic_id IS NULL THEN 'null_comic_id' END,
    CASE WHEN published_date IS NULL THEN 'null_published_date' END,
    CASE WHEN title IS NULL THEN 'null_title' END], lambda x: x IS NOT NULL) AS failed_checks
  FROM d
), f AS (
  SELECT *, count(*) OVER (PARTITION BY comic_id) AS same_id FROM (SELECT DISTINCT * FROM comic_metrics)
), facts AS (
  SELECT f.comic_id, list_filter([
    CASE WHEN same_id > 1 THEN 'duplicate_comic_id' END,
    CASE WHEN a.comic_id IS NULL THEN 'fact_row_missing_in_dim' END,
    CASE WHEN cost_eur < 0 THEN 'invalid_cost_eur' END,
    CASE WHEN cost_eur <> 5 * a.title_letter_count THEN 'invalid_cost_logic' END,
    CASE WHEN review_score < 1 OR review_score > 10 THEN 'invalid_review_score' END,
    CASE WHEN views < 0 OR views > 10000 THEN 'invalid_views' END,
    CASE WHEN f.comic_id IS NULL THEN 'null_comic_id' END], lambda x: x IS NOT NULL) AS failed_checks
  FROM f LEFT JOIN (SELECT comic_id, title_letter_count FROM dims WHERE len(failed_checks) = 0) a
    ON f.comic_id = a.comic_id
)
SELECT 'dim' AS table_name, comic_id, failed_checks FROM dims WHERE len(failed_checks) > 0
UNION ALL
SELECT 'fact', comic_id, failed_checks FROM facts WHERE len(failed_checks) > 0
"""
