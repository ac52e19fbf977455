"""Table replacement, model refresh, scheduled runs and polling."""

import datetime as dt
import json

import pytest

from panelsmith import schemas
from panelsmith.operators import checks
from panelsmith.plans import model, runs
from panelsmith.sources import feed as feedsrc
from panelsmith.sources import tables
from tests.test_ingest import comic_payload, make_feed, make_raw


def test_replace_table_overwrites_everything(spark, workdir, data_dir):
    raw = tables.read_raw(spark, f"{data_dir}/odd/raw_comics.parquet")
    path = f"{workdir}/dim"
    tables.read_dim(spark, f"{data_dir}/odd/comic_dim.parquet").write.parquet(path)
    n = tables.replace_table(model.dim_build(model.staging(raw)), path)
    assert n == raw.select("comic_id").distinct().count()
    first = sorted(tables.read_dim(spark, path).collect())
    assert len(first) == n
    assert tables.replace_table(model.dim_build(model.staging(raw)), path) == n
    assert sorted(tables.read_dim(spark, path).collect()) == first


def test_refresh_model_writes_then_checks(spark, workdir, data_dir):
    raw = tables.read_raw(spark, f"{data_dir}/odd/raw_comics.parquet")
    dim_path, fact_path = f"{workdir}/dim", f"{workdir}/fact"
    result = model.refresh_model(raw, dim_path, fact_path)
    dim, fact = tables.read_dim(spark, dim_path), tables.read_fact(spark, fact_path)
    assert result.dim_rows == dim.count() == fact.count() == result.fact_rows
    got = {(r["suite"], r["check_name"]): r["failed_records"] for r in result.report.collect()}
    expected = {(r["suite"], r["check_name"]): r["failed_records"] for r in checks.check_report(dim, fact).collect()}
    assert got == expected and len(got) == 12
    for name in ("null_comic_id", "duplicate_comic_id"):
        assert got[("dim", name)] == got[("fact", name)] == 0
    assert got[("relationship", "fact_row_missing_in_dim")] == 0
    latest_null = model.staging(raw).where("title IS NULL").count()
    assert got[("dim", "null_title")] == latest_null
    if any(got.values()):
        with pytest.raises(checks.QualityGateFailed):
            result.raise_for_failures()


def test_scheduled_run_gates_the_refresh(spark, workdir):
    raw = make_raw(spark, f"{workdir}/raw", [1, 2])
    dim_path, fact_path = f"{workdir}/dim", f"{workdir}/fact"
    nothing_new = runs.scheduled_run(spark, raw, make_feed(spark, [1, 2]), dim_path, fact_path)
    assert nothing_new.report.count() == 0 and not nothing_new.passed
    assert not tables.path_exists(spark, dim_path)
    with pytest.raises(runs.RunFailed):
        nothing_new.raise_for_failure()
    loaded = runs.scheduled_run(spark, raw, make_feed(spark, [1, 2, 3, 4]), dim_path, fact_path)
    assert loaded.report.count() == 12 and loaded.passed
    assert sorted(r["comic_id"] for r in tables.read_dim(spark, dim_path).collect()) == [1, 2, 3, 4]


def test_backfill_and_refresh_fills_holes_first(spark, workdir):
    raw = make_raw(spark, f"{workdir}/raw", [1, 3])
    bodies = {2: json.dumps(comic_payload(2, title=None))}
    result = runs.backfill_and_refresh(
        spark, raw, make_feed(spark, [1, 2, 3, 4, 5], head=6, bodies=bodies),
        f"{workdir}/rejects", f"{workdir}/dim", f"{workdir}/fact",
    )
    report = {(r["suite"], r["check_name"]): r["failed_records"] for r in result.report.collect()}
    assert report[("dim", "null_title")] == 1
    with pytest.raises(checks.QualityGateFailed):
        result.raise_for_failure()
    assert sorted(r["comic_id"] for r in tables.read_dim(spark, f"{workdir}/dim").collect()) == [1, 2, 3, 4, 5]
    rejects = {r["comic_id"]: r["error"] for r in spark.read.parquet(f"{workdir}/rejects").collect()}
    assert rejects == {6: "not_fetched"}


def test_poll_and_load_waits_for_new_comics(spark, workdir):
    raw = make_raw(spark, f"{workdir}/raw", [1, 2])
    feeds = [make_feed(spark, [1, 2]), make_feed(spark, [1, 2]), make_feed(spark, [1, 2, 3])]
    calls, sleeps = iter(feeds), []
    result = runs.poll_and_load(spark, raw, lambda: next(calls), interval_seconds=1800, sleep=sleeps.append)
    assert (result.attempts, result.load.rows_loaded, result.verdict.passed) == (3, 1, True)
    assert sleeps == [1800, 1800]


def test_poll_and_load_gives_up_after_the_window(spark, workdir):
    raw = make_raw(spark, f"{workdir}/raw", [1, 2])
    sleeps = []
    result = runs.poll_and_load(
        spark, raw, lambda: make_feed(spark, [1, 2]), max_attempts=3, sleep=sleeps.append
    )
    assert (result.attempts, result.verdict.reason, len(sleeps)) == (3, runs.NOTHING_NEW, 2)


def test_poll_and_load_stops_on_a_failed_load(spark, workdir):
    raw = make_raw(spark, f"{workdir}/raw", [1])
    result = runs.poll_and_load(spark, raw, lambda: make_feed(spark, [1, 3], head=3), sleep=lambda s: None)
    assert (result.attempts, result.load.outcome, result.load.failed_comic_id) == (1, "failed", 2)
    assert result.verdict.reason == runs.LOAD_FAILED


def test_polling_backtest_follows_the_schedule(spark, workdir):
    def poll(day, hour, minute, body):
        at = dt.datetime(2026, 6, day, hour, minute)  # June 1 was a Monday
        return (day * 10_000 + hour * 100 + minute, None, feedsrc.HEAD_URL, at, at, 200, body, None)

    polls = [
        poll(1, 8, 0, '{"num": 2}'), poll(1, 10, 0, '{"num": 4}'), poll(1, 10, 1, '{"num": 5}'),
        poll(2, 12, 0, "no object"), poll(3, 9, 0, '{"num": 5}'), poll(5, 20, 31, '{"num": 9}'), poll(8, 8, 59, '{"num": 9}'),
    ]
    raw = tables.read_raw(spark, make_raw(spark, f"{workdir}/raw", [1, 2]))
    found = runs.polling_backtest(spark.createDataFrame(polls, schemas.FEED_FETCHES), raw).orderBy("run_at").collect()
    assert [tuple(row) for row in found] == [
        (dt.datetime(2026, 6, 1, 9), 3, "loaded", 2),  # the read at 10:00 sees 4
        (dt.datetime(2026, 6, 3, 9), 1, "loaded", 1),
        (dt.datetime(2026, 6, 5, 9), 24, "nothing_new", 0),  # the last read is at 20:30
    ]
    assert runs.polling_backtest(spark.createDataFrame(polls[3:4], schemas.FEED_FETCHES), raw).count() == 0
