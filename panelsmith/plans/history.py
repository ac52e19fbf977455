"""Headline figures of the model as they stood at the end of each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import letter_cost, rounded_ratio, rounded_total, seeded_review_score, seeded_views
from ..functions.text import ascii_letter_count
from ..operators.dedup import latest_per_key

KEY = "comic_id"


def _utc_month(moment: Column) -> Column:
    """First day of the UTC month, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000.0)).cast("int"))
    return F.trunc(day, "month")


def kpi_history(raw: DataFrame) -> DataFrame:
    """Per UTC month from the first fetch to the last, the headline figures of
    the model built from the rows fetched until the month's end.

    Each comic's last title of a month changes the figures by its difference
    from the title before, so raw is reduced once, not once a month. Views and
    scores depend on the id alone and come with a comic's first fetch. Months
    without fetches repeat the figures before them.
    """
    fetched = raw.select(KEY, "fetched_at", "title").where("fetched_at is not null").withColumn("month", _utc_month(F.col("fetched_at")))
    versions = latest_per_key(fetched, [KEY, "month"], [F.col("fetched_at").desc()], ["title"])
    by_month = Window.partitionBy(KEY).orderBy("month")
    cost = letter_cost(ascii_letter_count(F.col("title")))
    versions = versions.select(KEY, "month", cost.alias("cost")).withColumns(
        {"before": F.lag("cost").over(by_month), "new": F.row_number().over(by_month) == 1}
    )
    zero = F.lit(0)
    changes = {
        "n": F.col("new").cast("int"),
        "views": F.when(F.col("new"), seeded_views(F.col(KEY))),
        "views_n": (F.col("new") & F.col(KEY).isNotNull()).cast("int"),
        "score": F.when(F.col("new"), seeded_review_score(F.col(KEY))),
        "cost": F.coalesce("cost", zero) - F.coalesce("before", zero),
        "cost_n": F.col("cost").isNotNull().cast("int") - F.col("before").isNotNull().cast("int"),
    }
    monthly = versions.groupBy("month").agg(*[F.sum(value.cast("decimal(38,6)")).alias(name) for name, value in changes.items()])
    step = F.expr("interval 1 month")
    months = monthly.agg(F.explode(F.sequence(F.min("month"), F.max("month"), step)).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = months.join(monthly, "month", "left").select(
        "month", *[F.sum(F.coalesce(name, F.lit(0).cast("decimal(38,6)"))).over(so_far).alias(name) for name in changes]
    )
    return totals.select(
        "month",
        F.col("n").cast("bigint").alias("total_comics"),
        rounded_ratio(F.col("views"), F.col("views_n")).alias("avg_views"),
        rounded_ratio(F.col("score"), F.col("views_n")).alias("avg_review_score"),
        F.when(F.col("cost_n") > 0, rounded_total(F.col("cost"))).alias("total_cost_eur"),
        rounded_ratio(F.col("cost"), F.col("cost_n")).alias("avg_cost_eur"),
    )
