"""Data-quality checks on the stored dimension and fact tables.

Each suite reports one ``(check_name, failed_records)`` row per check, present
even when the count is 0 and also on empty tables; a check passes at 0. The
row-level checks of a suite and its uniqueness check share one aggregation
per key, so a suite scans its table once.

Comparisons follow SQL's three-valued logic: a NULL value passes a range or
rule check, because the comparison is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import EUROS_PER_LETTER

KEY = "comic_id"

# Check names of each suite, in report order.
DIM_CHECKS = [
    "null_comic_id",
    "duplicate_comic_id",
    "null_published_date",
    "null_title",
    "invalid_title_letter_count",
]
FACT_CHECKS = [
    "null_comic_id",
    "duplicate_comic_id",
    "invalid_views",
    "invalid_review_score",
    "invalid_cost_eur",
]
RELATIONSHIP_CHECKS = ["fact_row_missing_in_dim", "invalid_cost_logic"]

# Valid ranges of the fact measures.
VIEWS_RANGE = (0, 10000)
REVIEW_SCORE_RANGE = (1, 10)


class QualityGateFailed(RuntimeError):
    """Raised after a full check report when any check found a bad record."""

    def __init__(self, failures: list[tuple[str, str, int]]):
        self.failures = failures
        listed = ", ".join(f"{s}.{c}={n}" for s, c, n in failures)
        super().__init__(f"{len(failures)} data-quality check(s) failed: {listed}")


def _outside(col: Column, low: float, high: float) -> Column:
    return (col < F.lit(low)) | (col > F.lit(high))


def _dim_groups(dim: DataFrame) -> DataFrame:
    """Dimension rows counted per key, letter count and row-level failure
    flags. Shared by the dimension suite and the relationship suite: the
    count is the only aggregate, so column pruning leaves both branches the
    same plan and Spark reuses one scan and one shuffle for them."""
    return dim.groupBy(
        KEY,
        "title_letter_count",
        F.col("published_date").isNull().alias("null_published_date"),
        F.col("title").isNull().alias("null_title"),
    ).agg(F.count(F.lit(1)).alias("n"))


def _fact_groups(fact: DataFrame) -> DataFrame:
    """Fact rows counted per key, cost and row-level failure flags."""
    return fact.groupBy(
        KEY,
        "cost_eur",
        F.coalesce(_outside(F.col("views"), *VIEWS_RANGE), F.lit(False)).alias("invalid_views"),
        F.coalesce(_outside(F.col("review_score"), *REVIEW_SCORE_RANGE), F.lit(False)).alias(
            "invalid_review_score"
        ),
    ).agg(F.count(F.lit(1)).alias("n"))


def _key_suite(groups: DataFrame, row_checks: dict[str, Column], names: list[str]) -> DataFrame:
    """Null-key, duplicate-key and row-level checks from per-group counts:
    groups are summed per key, then over all keys."""
    per_key = groups.groupBy(KEY).agg(
        F.sum("n").alias("_rows"),
        *[F.sum(expr).alias(name) for name, expr in row_checks.items()],
    )
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(KEY).isNull(), F.col("_rows"))), F.lit(0)).alias(
            "null_comic_id"
        ),
        F.count_if(F.col("_rows") > 1).alias("duplicate_comic_id"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in row_checks],
    )
    return _as_report(totals, names)


def _as_report(totals: DataFrame, names: list[str]) -> DataFrame:
    """Turn one row of named counts into ``(check_name, failed_records)``
    rows, in the given order."""
    stacked = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("check_name"),
                        F.col(n).cast("bigint").alias("failed_records"),
                    )
                    for n in names
                ]
            )
        ).alias("r")
    )
    return stacked.select("r.check_name", "r.failed_records")


def _dim_suite(groups: DataFrame) -> DataFrame:
    return _key_suite(
        groups,
        {
            "null_published_date": F.when(F.col("null_published_date"), F.col("n")),
            "null_title": F.when(F.col("null_title"), F.col("n")),
            "invalid_title_letter_count": F.when(F.col("title_letter_count") < 0, F.col("n")),
        },
        DIM_CHECKS,
    )


def _fact_suite(groups: DataFrame) -> DataFrame:
    return _key_suite(
        groups,
        {
            "invalid_views": F.when(F.col("invalid_views"), F.col("n")),
            "invalid_review_score": F.when(F.col("invalid_review_score"), F.col("n")),
            "invalid_cost_eur": F.when(F.col("cost_eur") < 0, F.col("n")),
        },
        FACT_CHECKS,
    )


def _relationship_suite(fact_groups: DataFrame, dim_groups: DataFrame) -> DataFrame:
    f = fact_groups.select(KEY, "cost_eur", F.col("n").alias("nf"))
    d = dim_groups.select(KEY, "title_letter_count", F.col("n").alias("nd"))
    # A full outer join keeps both sides whole, so no NULL-key filter is
    # inferred on either side and both inputs stay the very plans the other
    # suites use; dimension-only rows carry no fact count and add nothing.
    joined = f.alias("f").join(d.alias("d"), F.col(f"f.{KEY}") == F.col(f"d.{KEY}"), "full_outer")
    mismatch = F.col("f.cost_eur") != F.col("d.title_letter_count") * F.lit(EUROS_PER_LETTER)
    totals = joined.agg(
        F.coalesce(F.sum(F.when(F.col("d.nd").isNull(), F.col("f.nf"))), F.lit(0)).alias(
            "fact_row_missing_in_dim"
        ),
        F.coalesce(F.sum(F.when(mismatch, F.col("f.nf") * F.col("d.nd"))), F.lit(0)).alias(
            "invalid_cost_logic"
        ),
    )
    return _as_report(totals, RELATIONSHIP_CHECKS)


def dim_checks(dim: DataFrame) -> DataFrame:
    """The five dimension checks."""
    return _dim_suite(_dim_groups(dim))


def fact_checks(fact: DataFrame) -> DataFrame:
    """The five fact checks."""
    return _fact_suite(_fact_groups(fact))


def relationship_checks(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """``fact_row_missing_in_dim``: fact rows with no dimension row (a NULL key
    never matches); ``invalid_cost_logic``: pairs with equal non-NULL key
    whose cost is not five euros per letter, every pair counted.

    Both sides are reduced to counts per (key, value) before one outer join,
    so repeated keys multiply counts, not rows.
    """
    return _relationship_suite(_fact_groups(fact), _dim_groups(dim))


def check_report(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """All twelve checks as ``(suite, check_name, failed_records)``. Each
    table is scanned and shuffled once: the per-(key, value) counts feed both
    its own suite and the relationship suite (Spark reuses the exchange)."""
    dim_groups = _dim_groups(dim)
    fact_groups = _fact_groups(fact)
    parts = [
        _dim_suite(dim_groups).select(F.lit("dim").alias("suite"), "*"),
        _fact_suite(fact_groups).select(F.lit("fact").alias("suite"), "*"),
        _relationship_suite(fact_groups, dim_groups).select(F.lit("relationship").alias("suite"), "*"),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def failing_checks(report: DataFrame) -> DataFrame:
    """The report rows whose check found at least one bad record."""
    return report.where(F.col("failed_records") > 0)


def enforce(report: DataFrame) -> list[tuple[str, str, int]]:
    """Evaluate the whole report (twelve small rows) and raise
    ``QualityGateFailed`` naming every failing check; return the report rows
    when all pass."""
    rows = [(r["suite"], r["check_name"], int(r["failed_records"])) for r in report.collect()]
    failures = [r for r in rows if r[2] > 0]
    if failures:
        raise QualityGateFailed(failures)
    return rows
