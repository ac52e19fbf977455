"""Positions and running totals over groups of any size.

A group is cut into chunks that tasks number on their own; the chunks' totals,
one small row each, give every chunk its start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_total_before(
    rows: DataFrame,
    name: str,
    chunk: str,
    order: Sequence[str],
    group: Sequence[str] = (),
    size: Column | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``size`` (default 1, so a gapless position from
    0) over the rows of the same group that come earlier by (chunk, order).

    Group and chunk columns must not be NULL. Rows equal in chunk and order
    get their places in any order.
    """
    size = F.lit(1) if size is None else size
    keys = [*group, chunk]
    totals = rows.groupBy(*keys).agg(F.sum(size).cast("long").alias("_total"))
    earlier = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, keys)
        .withColumn(name, (F.col("_start") + F.coalesce(F.sum(size).over(inside), F.lit(0))).cast("long"))
        .drop("_start")
    )


def in_sorted_chunks(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``_chunk``, numbers of ranges of about equal size that
    follow ``order``. Rows are checkpointed, so that all later steps see the
    same ranges. Give enough columns to tell most rows apart: equal rows stay
    in one chunk."""
    return rows.repartitionByRange(*order).withColumn("_chunk", F.spark_partition_id()).checkpoint()
