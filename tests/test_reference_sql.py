"""Each query against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import decimal

import duckdb
import pytest

from panelsmith import jobs
from panelsmith.operators import aggregates, checks, cleaning, dedup, joins, topk
from panelsmith.plans import audit, ingest, model, monitoring
from panelsmith.sources import feed

PAIRS = [
    (jobs.feed_head, feed.FEED_HEAD_SQL),
    (jobs.feed_fetch, feed.FEED_FETCH_SQL),
    (jobs.payload_to_raw, feed.PAYLOAD_TO_RAW_SQL),
    (jobs.high_water_mark, ingest.HIGH_WATER_MARK_SQL),
    (jobs.pending_ids, ingest.PENDING_IDS_SQL),
    (jobs.missing_ids, ingest.MISSING_IDS_SQL),
    (jobs.backfill_rejects, ingest.BACKFILL_REJECTS_SQL),
    (jobs.load_summary, ingest.LOAD_SUMMARY_SQL),
    (jobs.clean_text, cleaning.CLEAN_TEXT_SQL),
    (jobs.letter_count, cleaning.LETTER_COUNT_SQL),
    (jobs.dedup_latest, dedup.DEDUP_LATEST_SQL),
    (jobs.star_join, joins.STAR_JOIN_SQL),
    (jobs.orphan_rows, joins.ORPHAN_ROWS_SQL),
    (jobs.rule_mismatch_rows, joins.RULE_MISMATCH_ROWS_SQL),
    (jobs.kpi_summary, aggregates.KPI_SUMMARY_SQL),
    (jobs.yearly_summary, aggregates.YEARLY_SUMMARY_SQL),
    (jobs.measure_ranges, aggregates.MEASURE_RANGES_SQL),
    (jobs.duplicate_keys, aggregates.DUPLICATE_KEYS_SQL),
    (jobs.row_counts, aggregates.ROW_COUNTS_SQL),
    (jobs.top_by_views, topk.TOP_BY_VIEWS_SQL),
    (jobs.top_by_review, topk.TOP_BY_REVIEW_SQL),
    (jobs.top_by_cost, topk.TOP_BY_COST_SQL),
    (jobs.top_by_value, topk.TOP_BY_VALUE_SQL),
    (jobs.most_recent, topk.MOST_RECENT_SQL),
    (jobs.preview, topk.PREVIEW_SQL),
    (jobs.views_per_euro, topk.VIEWS_PER_EURO_SQL),
    (jobs.fetch_outcome_summary, monitoring.FETCH_OUTCOME_SUMMARY_SQL),
    (jobs.unknown_payload_keys, monitoring.UNKNOWN_PAYLOAD_KEYS_SQL),
    (jobs.comic_version_history, audit.COMIC_VERSION_HISTORY_SQL),
    (jobs.persistent_failures, monitoring.PERSISTENT_FAILURES_SQL),
    (jobs.landing_delay_summary, monitoring.LANDING_DELAY_SUMMARY_SQL),
    (jobs.retry_outcomes, monitoring.RETRY_OUTCOMES_SQL),
    (jobs.missing_from_reports, monitoring.MISSING_FROM_REPORTS_SQL),
]

TABLES = ["feed_fetches", "raw_comics", "comic_dim", "comic_metrics"]


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def tables_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_query_matches_reference_sql(spark, tables_dir, duck, job, sql):
    got = _rows(job(spark, tables_dir).collect())
    expected = _rows(duck.execute(sql).fetchall())
    assert got == expected


def test_approx_distinct_within_two_percent(spark, tables_dir, duck):
    exact = duck.execute("SELECT count(DISTINCT comic_id) FROM raw_comics").fetchone()[0]
    est = jobs.approx_distinct_ids(spark, tables_dir).first()["distinct_ids"]
    assert abs(est - exact) <= 0.02 * exact


def _raw(spark, root):
    from panelsmith.sources import tables

    return tables.read_raw(spark, tables.table_path(root, tables.RAW_TABLE))


def test_merge_latest_versions_matches_reference_sql(spark, tables_dir, duck, scratch):
    import uuid

    from panelsmith.sources import tables

    out = f"{scratch}/merge-{uuid.uuid4().hex}"
    feed_df = tables.read_feed(spark, tables.table_path(tables_dir, tables.FEED_TABLE))
    got = _rows(ingest.merge_latest_versions(spark, out, _raw(spark, tables_dir), feed_df).collect())
    assert got == _rows(duck.execute(ingest.MERGE_LATEST_VERSIONS_SQL).fetchall())
