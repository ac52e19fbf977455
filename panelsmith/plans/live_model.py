"""Dimension and fact tables that follow the latest-version table bucket by bucket.

All three are partitioned by the same id buckets and number the rows of each
comic. When versions change, only the rows of their comics are added, so the cost
of an update grows with what arrived, not with the model; readers take each
comic's newest row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from . import ingest, model


def _write_buckets(rows: DataFrame, path: str) -> None:
    """Add ``rows`` to their bucket partitions."""
    rows.write.mode("append").partitionBy("bucket").parquet(path)


def _replace_buckets(rows: DataFrame, path: str) -> None:
    """Replace the bucket partitions that ``rows`` has rows for."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("bucket").parquet(path)


@dataclass(frozen=True)
class LiveModel:
    """Where the latest versions and the two tables built from them are kept."""

    versions_path: str
    dim_path: str
    fact_path: str

    def refresh(
        self, spark: SparkSession, buckets: list[int | None] | None = None, changed: DataFrame | None = None
    ) -> None:
        """Build the dimension rows of these id buckets (None: of all) from the
        latest versions, then the fact rows from the written dimension. With
        ``changed``, latest versions of some comics, only add their rows.

        Refreshing again changes nothing."""
        extra = ["_version", "bucket"]
        if changed is not None:
            dim = model.dim_build(model.staged(changed, *extra), *extra)
            _write_buckets(dim, self.dim_path)
            _write_buckets(model.fact_build(dim, *extra), self.fact_path)
            return

        def stored(rows: DataFrame) -> DataFrame:
            return rows if buckets is None else rows.where(ingest.in_buckets(buckets))

        versions = stored(ingest.stored_versions(spark, self.versions_path)).drop("source_url", "raw_json")
        if not versions.where("_version > 0").isEmpty():  # else each comic has one row
            versions = ingest.newest_rows(versions)
        _replace_buckets(model.dim_build(model.staged(versions, *extra), *extra), self.dim_path)
        _replace_buckets(model.fact_build(stored(spark.read.parquet(self.dim_path)), *extra), self.fact_path)

    def dim(self, spark: SparkSession) -> DataFrame:
        return ingest.newest_rows(spark.read.parquet(self.dim_path)).select(*schemas.DIM_COLUMNS)

    def fact(self, spark: SparkSession) -> DataFrame:
        return ingest.newest_rows(spark.read.parquet(self.fact_path)).select(*schemas.FACT_COLUMNS)

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per comic: what the reports read of both tables, and when the
        version they show was fetched."""
        versions = ingest.read_versions(spark, self.versions_path).select("comic_id", "fetched_at")
        dim = self.dim(spark).select("comic_id", "title", "published_date", "publish_year", "title_letter_count")
        return dim.join(versions, "comic_id").join(self.fact(spark), "comic_id")
