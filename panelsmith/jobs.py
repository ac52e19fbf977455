"""Ready-to-run read-only jobs over a table directory.

Each job takes a SparkSession and the directory that holds the deployment's
tables (``<dir>/feed_fetches.parquet``, ``raw_comics.parquet``,
``comic_dim.parquet``, ``comic_metrics.parquet``) and returns a lazy
DataFrame; nothing is written. Jobs that write tables take explicit table
paths and live in :mod:`panelsmith.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import measures
from .functions.fingerprint import fingerprint64
from .operators import aggregates, checks, joins, topk
from .operators.cleaning import clean_text as clean_text_op
from .operators.cleaning import with_letter_count
from .operators.dedup import dedup_latest as dedup_latest_op
from .plans import audit, characters, history, ingest, model, monitoring, runs
from .sources import feed as feedsrc
from .sources import tables


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_feed(spark, tables.table_path(root, tables.FEED_TABLE))


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_raw(spark, tables.table_path(root, tables.RAW_TABLE))


def _dim(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_dim(spark, tables.table_path(root, tables.DIM_TABLE))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_fact(spark, tables.table_path(root, tables.FACT_TABLE))


def _distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).select("comic_id").distinct()


# Feed and ingestion -----------------------------------------------------------


def feed_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Classify every distinct landed attempt as a valid payload or by its
    failure."""
    return feedsrc.attempt_outcomes(_feed(spark, root))


def feed_head(spark: SparkSession, root: str) -> DataFrame:
    """The newest comic id announced by the latest-comic endpoint."""
    return feedsrc.feed_head(_feed(spark, root))


def payload_to_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw-table rows of every valid landed comic payload."""
    return feedsrc.payload_to_raw(_feed(spark, root))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """The largest comic id already loaded, 0 for an empty raw table."""
    return ingest.high_water_mark(_raw(spark, root))


def pending_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids the strict load must fetch: above the loaded mark, up to the head."""
    mark = ingest.loaded_mark(_raw(spark, root))
    head = ingest.latest_feed_id(_feed(spark, root))
    return ingest.pending_ids(spark, mark, head)


def missing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every id from 1 to the feed head that raw does not hold."""
    head = ingest.latest_feed_id(_feed(spark, root))
    return ingest.missing_ids(_raw(spark, root), head)


def backfill_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Missing ids a backfill would skip, each with its reason."""
    feed = _feed(spark, root)
    raw = _raw(spark, root)
    status = ingest.backfill_plan(raw, feed, ingest.latest_feed_id(feed))
    return ingest.backfill_rejects(status)


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counters of a backfill run on the current tables: loaded mark before
    the run, feed head and rows the backfill appends (evaluated without
    writing)."""
    feed = _feed(spark, root)
    raw = _raw(spark, root)
    mark = ingest.loaded_mark(raw)
    head = ingest.latest_feed_id(feed)
    rows = ingest.backfill_rows(ingest.backfill_plan(raw, feed, head))
    counted = rows.agg(F.count(F.lit(1)).alias("rows_loaded"))
    return counted.select(
        F.lit(mark).cast("bigint").alias("latest_loaded_before_run"),
        F.lit(head).cast("bigint").alias("latest_api_comic_id"),
        F.col("rows_loaded").cast("bigint"),
    )


def fetch_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fetch attempts per UTC day, kind and outcome."""
    return monitoring.fetch_outcome_summary(_feed(spark, root))


def unknown_payload_keys(spark: SparkSession, root: str) -> DataFrame:
    """Payload keys outside the eleven known ones."""
    return monitoring.unknown_payload_keys(_feed(spark, root))


def approx_distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct comic ids in raw, within 2%."""
    return aggregates.approx_distinct(_raw(spark, root))


# Staging and model rows ------------------------------------------------------------


def dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """The most recently fetched raw row of each comic id."""
    return dedup_latest_op(_raw(spark, root))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with its seven text columns trimmed."""
    return clean_text_op(_raw(spark, root)).select(
        "comic_id", "fetched_at", "title", "safe_title", "alt", "img_url",
        "transcript", "news", "link",
    )


def letter_count(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row's title with its ASCII letter count."""
    return with_letter_count(_raw(spark, root)).select(
        "comic_id", "fetched_at", "title", "title_letter_count"
    )


def staging(spark: SparkSession, root: str) -> DataFrame:
    """The staging view over raw."""
    return model.staging(_raw(spark, root))


def letter_cost(spark: SparkSession, root: str) -> DataFrame:
    """Each staged comic's letter count and cost."""
    return model.staging(_raw(spark, root)).select(
        "comic_id",
        "title_letter_count",
        measures.letter_cost(F.col("title_letter_count")).alias("cost_eur"),
    )


def key_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """FarmHash fingerprint of each distinct comic id's decimal text."""
    return _distinct_ids(spark, root).select(
        "comic_id", fingerprint64(F.col("comic_id").cast("string")).alias("fingerprint")
    )


def seeded_views(spark: SparkSession, root: str) -> DataFrame:
    """Stable pseudo-random view count of each distinct comic id."""
    return _distinct_ids(spark, root).select(
        "comic_id", measures.seeded_views(F.col("comic_id")).alias("views")
    )


def seeded_review_score(spark: SparkSession, root: str) -> DataFrame:
    """Stable pseudo-random review score of each distinct comic id."""
    return _distinct_ids(spark, root).select(
        "comic_id", measures.seeded_review_score(F.col("comic_id")).alias("review_score")
    )


# Reports on the stored model ----------------------------------------------------------


def star_join(spark: SparkSession, root: str) -> DataFrame:
    return joins.star_join(_dim(spark, root), _fact(spark, root))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.kpi_summary(_fact(spark, root))


def yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.yearly_summary(_dim(spark, root), _fact(spark, root))


def top_by_views(spark: SparkSession, root: str) -> DataFrame:
    return topk.top_by_views(_dim(spark, root), _fact(spark, root))


def top_by_review(spark: SparkSession, root: str) -> DataFrame:
    return topk.top_by_review(_dim(spark, root), _fact(spark, root))


def top_by_cost(spark: SparkSession, root: str) -> DataFrame:
    return topk.top_by_cost(_dim(spark, root), _fact(spark, root))


def top_by_value(spark: SparkSession, root: str) -> DataFrame:
    return topk.top_by_value(_dim(spark, root), _fact(spark, root))


def most_recent(spark: SparkSession, root: str) -> DataFrame:
    return topk.most_recent(_dim(spark, root), _fact(spark, root))


def preview(spark: SparkSession, root: str) -> DataFrame:
    return topk.preview(_dim(spark, root), _fact(spark, root))


def views_per_euro(spark: SparkSession, root: str) -> DataFrame:
    return topk.fact_views_per_euro(_fact(spark, root))


def measure_ranges(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.measure_ranges(_fact(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.duplicate_keys(_dim(spark, root))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the staging view (one per distinct raw comic id) and of the
    stored dimension and fact tables."""
    return (
        aggregates.distinct_key_count(_raw(spark, root), "staging")
        .unionByName(aggregates.row_count(_dim(spark, root), "dim"))
        .unionByName(aggregates.row_count(_fact(spark, root), "fact"))
    )


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return joins.orphan_rows(_fact(spark, root), _dim(spark, root))


def rule_mismatch_rows(spark: SparkSession, root: str) -> DataFrame:
    return joins.rule_mismatch_rows(_fact(spark, root), _dim(spark, root))


# Checks ------------------------------------------------------------------------


def dim_checks(spark: SparkSession, root: str) -> DataFrame:
    return checks.dim_checks(_dim(spark, root))


def fact_checks(spark: SparkSession, root: str) -> DataFrame:
    return checks.fact_checks(_fact(spark, root))


def relationship_checks(spark: SparkSession, root: str) -> DataFrame:
    return checks.relationship_checks(_fact(spark, root), _dim(spark, root))


def check_report(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_report(_dim(spark, root), _fact(spark, root))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The failing checks of the stored model. Use
    :func:`panelsmith.operators.checks.enforce` to fail a run on them."""
    return checks.failing_checks(checks.check_report(_dim(spark, root), _fact(spark, root)))


# Reports on the model freshly built from raw -------------------------------------------


def _model(spark: SparkSession, root: str, columns: int) -> DataFrame:
    """The freshly built model, reading only the first ``columns`` payload
    columns of the tie order that a report needs."""
    return model.model(_raw(spark, root), columns)


def refreshed_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.kpi_summary(_model(spark, root, 1))


def refreshed_yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.model_yearly_summary(_model(spark, root, 3))


def refreshed_top_by_views(spark: SparkSession, root: str) -> DataFrame:
    return topk.model_top(
        _model(spark, root, 2),
        [F.col("views").desc_nulls_last()],
        5,
        ["title", "published_date", "views", "review_score", "cost_eur"],
    )


def refreshed_top_by_value(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root, 1).withColumn(
        "views_per_euro", topk.views_per_euro(F.col("views"), F.col("cost_eur"))
    )
    return topk.model_top(
        m,
        [F.col("views_per_euro").desc_nulls_last()],
        5,
        ["title", "views", "cost_eur", "views_per_euro", "review_score"],
    )


# Audits and feed health ------------------------------------------------------------


def comic_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned (title, alt) versions of every comic in raw."""
    return audit.comic_version_history(_raw(spark, root))


def dim_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored dimension against the dimension rebuilt from raw, per comic."""
    return audit.dim_drift(_dim(spark, root), _raw(spark, root))


def persistent_failures(spark: SparkSession, root: str) -> DataFrame:
    """Requested ids whose every landed attempt failed."""
    return monitoring.persistent_failures(_feed(spark, root))


def landing_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and late landings per landed day."""
    return monitoring.landing_delay_summary(_feed(spark, root))


def fact_drift(spark: SparkSession, root: str) -> DataFrame:
    return audit.fact_drift(_fact(spark, root), _raw(spark, root))


def payload_id_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return audit.payload_id_mismatches(_raw(spark, root), _feed(spark, root))


def polling_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The polling schedule replayed on the landed head polls."""
    return runs.polling_backtest(_feed(spark, root), _raw(spark, root))


def retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How often each further try for a comic succeeds."""
    return monitoring.retry_outcomes(_feed(spark, root))


def missing_from_reports(spark: SparkSession, root: str) -> DataFrame:
    """Announced comics that the stored reports lack, and where they got stuck."""
    feed = _feed(spark, root)
    head = ingest.latest_feed_id(feed)
    return monitoring.missing_from_reports(feed, _raw(spark, root), _dim(spark, root), _fact(spark, root), head)


def kpi_history(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the rebuilt model at each month's end."""
    return history.kpi_history(_raw(spark, root))


def character_report(spark: SparkSession, root: str) -> DataFrame:
    """Comics, lines, partners and mean views per speaking character."""
    return characters.character_report(_raw(spark, root))
