"""A SparkSession configured for the pipeline, and SQL views of its tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from .plans import model
from .sources import tables

# Settings the jobs rely on: UTC for dates derived from timestamps, adaptive
# execution to coalesce small shuffles, split skewed join partitions and pick
# broadcast joins from measured sizes, and Arrow for the fingerprint UDF.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "panelsmith", **conf: str) -> SparkSession:
    """Get or create a session with the pipeline's defaults; ``conf``
    overrides them (for example ``spark.sql.shuffle.partitions``). The
    cluster must name a shared ``spark.checkpoint.dir``."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the tables under ``root`` and the staging view as temporary
    views, so that reports can also be written in SQL:
    ``feed_fetches``, ``raw_comics``, ``comic_dim``, ``comic_metrics`` and
    ``stg_comics`` (staging over raw_comics, lazy)."""
    readers = {
        tables.FEED_TABLE: tables.read_feed,
        tables.RAW_TABLE: tables.read_raw,
        tables.DIM_TABLE: tables.read_dim,
        tables.FACT_TABLE: tables.read_fact,
    }
    for name, read in readers.items():
        read(spark, tables.table_path(root, name)).createOrReplaceTempView(name)
    model.staging(spark.table(tables.RAW_TABLE)).createOrReplaceTempView("stg_comics")
    return [*readers, "stg_comics"]
