"""Physical plan shapes that keep the jobs cheap on large tables."""

import pytest
from pyspark.sql import functions as F

from panelsmith import jobs
from panelsmith.plans import ingest
from panelsmith.sources import tables


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_staging_limits_each_key_on_both_sides_of_the_shuffle(spark, root):
    plan = planned(jobs.staging(spark, root))
    assert plan.count("WindowGroupLimit") == 2
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "raw_json" not in read and "source_url" not in read


def test_both_fingerprints_share_one_arrow_evaluation(spark, root):
    plan = planned(jobs.refreshed_kpi_summary(spark, root))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_check_report_reuses_each_table_scan(spark, root):
    plan = executed(jobs.check_report(spark, root))
    assert "ReusedExchange" in plan


def test_strict_load_pushes_the_id_window_to_the_scan(spark, root):
    feed = tables.read_feed(spark, f"{root}/feed_fetches.parquet")
    relevant = feed.where(F.col("requested_id").between(1156, 1200))
    plan = planned(ingest.fetch_status(ingest.pending_ids(spark, 1155, 1200), relevant))
    assert "GreaterThanOrEqual(requested_id,1156)" in plan
    assert "LessThanOrEqual(requested_id,1200)" in plan


def test_missing_ids_shuffle_bitmaps_and_no_id_lists(spark, root):
    raw = tables.read_raw(spark, f"{root}/raw_comics.parquet")
    plan = planned(ingest.missing_ids(raw, 1200))
    assert "partial_bitmap_construct_agg" in plan and "collect_set" not in plan
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read == "struct<comic_id:bigint>"


def test_top_k_cuts_the_driving_side_before_the_join(spark, root):
    plan = planned(jobs.top_by_views(spark, root))
    assert "LeftSemi" in plan and "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan


def test_feed_outcomes_shuffle_no_bodies(spark, root):
    lines = planned(jobs.feed_fetch(spark, root)).split("\n")
    at = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    # The map-side aggregate below the exchange carries only outcome columns.
    assert "fetch_id" in lines[at + 1] and "body" not in lines[at + 1]


def test_yearly_summary_joins_reduced_sides(spark, root):
    plan = planned(jobs.yearly_summary(spark, root))
    join_at = plan.index("Join")
    # Both sides are aggregated per key below the join.
    assert plan[join_at:].count("HashAggregate") >= 4


@pytest.mark.parametrize("job", [jobs.payload_to_raw, jobs.feed_fetch, jobs.backfill_rejects])
def test_each_body_is_parsed_once(spark, root, job):
    plan = planned(job(spark, root))
    assert plan.count("from_json(") == 1
    assert plan.count("json_object_keys(") <= 1


def test_loader_reads_raw_from_the_time_of_the_attempts(spark, data_dir):
    raw = tables.read_raw(spark, f"{data_dir}/odd/raw_comics.parquet")
    attempts = tables.read_feed(spark, f"{data_dir}/odd/feed_fetches.parquet").where("requested_id > 0")
    plan = planned(ingest.loaded_under_other_ids(raw, attempts))
    assert "GreaterThanOrEqual(fetched_at" in plan and "), LessThanOrEqua" in plan
    assert ingest.loaded_under_other_ids(raw, attempts.limit(0)).count() == 0
