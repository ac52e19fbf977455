"""Summary aggregates over the model tables.

Means and totals are rounded to two decimals with halves away from zero, in
exact decimal arithmetic, so results do not depend on the order in which
partial sums are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import exact_count, exact_sum, rounded_ratio, rounded_total

KEY = "comic_id"


def kpi_summary(fact: DataFrame) -> DataFrame:
    """One row: ``total_comics`` (every row, repeats and NULL keys included),
    ``avg_views``, ``avg_review_score``, ``total_cost_eur``, ``avg_cost_eur``
    (over non-NULL values)."""
    sums = fact.agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum(F.col("views")).alias("sv"),
        F.count("views").alias("cv"),
        exact_sum(F.col("review_score")).alias("sr"),
        exact_count(F.col("review_score")).alias("cr"),
        exact_sum(F.col("cost_eur")).alias("sc"),
        F.count("cost_eur").alias("cc"),
    )
    return sums.select(
        F.col("n").cast("bigint").alias("total_comics"),
        rounded_ratio(F.col("sv"), F.col("cv")).alias("avg_views"),
        rounded_ratio(F.col("sr"), F.col("cr")).alias("avg_review_score"),
        rounded_total(F.col("sc")).alias("total_cost_eur"),
        rounded_ratio(F.col("sc"), F.col("cc")).alias("avg_cost_eur"),
    )


def yearly_summary(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Per ``publish_year`` over the dimension-fact pairs (equal non-NULL
    comic_id; repeats multiply): ``total_comics`` pairs, ``avg_views``,
    ``avg_review_score``, ``total_cost_eur``; ascending year.

    Neither side is joined row by row. Each is first reduced to one row per
    key (dimension: per key and year), so a key repeated on both sides costs
    a multiplication of counts, never a product of rows.
    """
    d = (
        dim.where(F.col(KEY).isNotNull())
        .groupBy(KEY, "publish_year")
        .agg(F.count(F.lit(1)).alias("nd"))
    )
    f = (
        fact.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("nf"),
            exact_sum(F.col("views")).alias("sv"),
            F.count("views").alias("cv"),
            exact_sum(F.col("review_score")).alias("sr"),
            exact_count(F.col("review_score")).alias("cr"),
            exact_sum(F.col("cost_eur")).alias("sc"),
        )
    )
    nd = F.col("nd")
    per_year = (
        d.join(f, KEY, "inner")
        .groupBy("publish_year")
        .agg(
            F.sum(nd * F.col("nf")).alias("pairs"),
            F.sum(nd * F.col("sv")).alias("sv"),
            F.sum(nd * F.col("cv")).alias("cv"),
            F.sum(nd * F.col("sr")).alias("sr"),
            F.sum(nd * F.col("cr")).alias("cr"),
            F.sum(nd * F.col("sc")).alias("sc"),
        )
    )
    return per_year.select(
        "publish_year",
        F.col("pairs").cast("bigint").alias("total_comics"),
        rounded_ratio(F.col("sv"), F.col("cv")).alias("avg_views"),
        rounded_ratio(F.col("sr"), F.col("cr")).alias("avg_review_score"),
        rounded_total(F.col("sc")).alias("total_cost_eur"),
    ).orderBy("publish_year")


def model_yearly_summary(model: DataFrame) -> DataFrame:
    """Per ``publish_year`` of a model with one row per comic (dimension and
    fact columns side by side): comics, mean views, mean score, total cost."""
    per_year = model.groupBy("publish_year").agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum(F.col("views")).alias("sv"),
        F.count("views").alias("cv"),
        exact_sum(F.col("review_score")).alias("sr"),
        exact_count(F.col("review_score")).alias("cr"),
        exact_sum(F.col("cost_eur")).alias("sc"),
    )
    return per_year.select(
        "publish_year",
        F.col("n").cast("bigint").alias("total_comics"),
        rounded_ratio(F.col("sv"), F.col("cv")).alias("avg_views"),
        rounded_ratio(F.col("sr"), F.col("cr")).alias("avg_review_score"),
        rounded_total(F.col("sc")).alias("total_cost_eur"),
    ).orderBy("publish_year")


def measure_ranges(fact: DataFrame) -> DataFrame:
    """Smallest and largest value of each measure, NULLs ignored."""
    return fact.agg(
        F.min("views").alias("min_views"),
        F.max("views").alias("max_views"),
        F.min("review_score").alias("min_review_score"),
        F.max("review_score").alias("max_review_score"),
        F.min("cost_eur").alias("min_cost_eur"),
        F.max("cost_eur").alias("max_cost_eur"),
    )


def duplicate_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Keys found on more than one row, with ``cnt`` rows each; NULL is one
    key."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


def row_count(df: DataFrame, label: str) -> DataFrame:
    """``(table_name, total_rows)`` of one table or view."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows")).select(
        F.lit(label).alias("table_name"), "total_rows"
    )


def distinct_key_count(df: DataFrame, label: str, key: str = KEY) -> DataFrame:
    """``(table_name, total_rows)`` where rows are the distinct keys of
    ``df`` (NULL counts as one key): the size of a one-row-per-key view
    without building it."""
    return row_count(df.select(key).distinct(), label)


def approx_distinct(df: DataFrame, key: str = KEY, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct non-NULL keys, from a DataSketches HLL
    sketch with 2**lg_k buckets.

    At lg_k = 16 the relative standard error is about 0.4%, so the estimate
    stays within 2% of the exact count with overwhelming probability. Each
    task builds one fixed-size sketch and the sketches are merged by union,
    so only sketches are shuffled, and row order and partitioning do not
    change the estimate.
    """
    sketch = F.hll_sketch_agg(F.col(key), lg_k)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_ids"))


# Reference SQL (DuckDB) over ``comic_dim`` and ``comic_metrics``. Means are
# rounded half away from zero in exact integer arithmetic on sums taken in
# millionths: round(S / N, 2) = sign(S) * ((200 * |S| + N) div (2 * N)) / 100.


def rounded_mean_sql(micro_sum: str, count: str) -> str:
    """SQL rounding (micro_sum / 1e6) / count to two decimals, halves away
    from zero; NULL when count is 0."""
    return (
        f"CASE WHEN {count} > 0 THEN sign({micro_sum}) * "
        f"((200 * abs({micro_sum}) + 1000000 * {count}) // (2000000 * {count})) / 100.0 END"
    )


def micro_sum_sql(column: str) -> str:
    """SQL summing ``column`` exactly, in millionths, as HUGEINT."""
    return f"CAST(sum(CAST({column} AS DECIMAL(38,6))) * 1000000 AS HUGEINT)"


KPI_SUMMARY_SQL = f"""
WITH s AS (
  SELECT count(*) AS n,
    {micro_sum_sql('views')} AS sv, count(views) AS cv,
    {micro_sum_sql('review_score')} AS sr, count(review_score) AS cr,
    {micro_sum_sql('cost_eur')} AS sc, count(cost_eur) AS cc
  FROM comic_metrics
)
SELECT CAST(n AS BIGINT) AS total_comics,
  CAST({rounded_mean_sql('sv', 'cv')} AS DOUBLE) AS avg_views,
  CAST({rounded_mean_sql('sr', 'cr')} AS DOUBLE) AS avg_review_score,
  CAST(sc / 1000000 AS DOUBLE) AS total_cost_eur,
  CAST({rounded_mean_sql('sc', 'cc')} AS DOUBLE) AS avg_cost_eur
FROM s
"""

YEARLY_SUMMARY_SQL = f"""
WITH pairs AS (
  SELECT d.publish_year, f.views, f.review_score, f.cost_eur
  FROM comic_dim d JOIN comic_metrics f ON d.comic_id = f.comic_id
), s AS (
  SELECT publish_year, count(*) AS n,
    {micro_sum_sql('views')} AS sv, count(views) AS cv,
    {micro_sum_sql('review_score')} AS sr, count(review_score) AS cr,
    {micro_sum_sql('cost_eur')} AS sc
  FROM pairs GROUP BY publish_year
)
SELECT publish_year, CAST(n AS BIGINT) AS total_comics,
  CAST({rounded_mean_sql('sv', 'cv')} AS DOUBLE) AS avg_views,
  CAST({rounded_mean_sql('sr', 'cr')} AS DOUBLE) AS avg_review_score,
  CAST(sc / 1000000 AS DOUBLE) AS total_cost_eur
FROM s ORDER BY publish_year
"""

MEASURE_RANGES_SQL = """
SELECT min(views) AS min_views, max(views) AS max_views,
       min(review_score) AS min_review_score, max(review_score) AS max_review_score,
       min(cost_eur) AS min_cost_eur, max(cost_eur) AS max_cost_eur
FROM comic_metrics
"""

DUPLICATE_KEYS_SQL = """
SELECT comic_id, count(*) AS cnt FROM comic_dim GROUP BY comic_id HAVING count(*) > 1
"""

ROW_COUNTS_SQL = """
SELECT 'staging' AS table_name, CAST(count(*) AS BIGINT) AS total_rows
FROM (SELECT DISTINCT comic_id FROM raw_comics)
UNION ALL SELECT 'dim', CAST(count(*) AS BIGINT) FROM comic_dim
UNION ALL SELECT 'fact', CAST(count(*) AS BIGINT) FROM comic_metrics
"""
