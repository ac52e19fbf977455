"""Strict and lenient loads, holes, marks and the upsert, on made-up feeds."""

import datetime as dt
import json

import pytest

from panelsmith import schemas
from panelsmith.plans import ingest, runs
from panelsmith.sources import feed as feedsrc
from panelsmith.sources import tables

T0 = dt.datetime(2026, 5, 1)


def comic_payload(cid, **changes):
    p = {
        "num": cid, "year": "2020", "month": "1", "day": "5", "title": f" Comic {cid} ",
        "safe_title": f"Comic {cid}", "alt": "", "img": f"https://example.invalid/img/{cid}.png",
        "transcript": "", "news": "", "link": "",
    }
    p.update(changes)
    return {k: v for k, v in p.items() if v is not KeyError}


def make_feed(spark, ids, head=None, bodies=None):
    """Landed attempts: one head poll, then one attempt per id."""
    bodies = bodies or {}
    head = head if head is not None else max(ids)
    rows = [(1, None, feedsrc.HEAD_URL, T0, T0, 200, json.dumps({"num": head}), None)]
    for i, cid in enumerate(ids, start=2):
        at = T0 + dt.timedelta(minutes=i)
        body = bodies.get(cid, json.dumps(comic_payload(cid)))
        rows.append((i, cid, f"https://feed.example.invalid/{cid}/info.0.json", at, at, 200, body, None))
    return spark.createDataFrame(rows, schemas.FEED_FETCHES)


def make_raw(spark, path, ids):
    feed = make_feed(spark, ids) if ids else None
    rows = feedsrc.payload_to_raw(feed) if ids else spark.createDataFrame([], schemas.RAW)
    rows.write.mode("overwrite").parquet(path)
    return path


def raw_ids(spark, path):
    return sorted(r["comic_id"] for r in tables.read_raw(spark, path).collect())


SCENARIOS = [
    # loaded, feed ids, head, bodies, strict (outcome, failed, mark, head, rows), backfill ids, rejects
    ([], [1, 2, 3], None, {}, ("loaded", None, 0, 3, 3), [1, 2, 3], {}),
    ([1, 2, 3], [1, 2, 3], None, {}, ("loaded", None, 3, 3, 0), [], {}),
    ([1, 3], [1, 2, 3, 4], None, {}, ("loaded", None, 3, 4, 1), [2, 4], {}),
    ([1], [1, 2, 4], 4, {}, ("failed", 3, 1, 4, 0), [2, 4], {3: "not_fetched"}),
    ([1], [1, 2, 3], None, {2: json.dumps(comic_payload(2, alt=KeyError))},
     ("failed", 2, 1, 3, 0), [3], {2: "missing_key"}),
    ([1], [1, 2, 3], None, {2: json.dumps(comic_payload(2, month="x"))},
     ("failed", 2, 1, 3, 0), [3], {2: "bad_number"}),
    ([1], [1, 2, 3], None, {2: "not json"}, ("failed", 2, 1, 3, 0), [3], {2: "bad_json"}),
    ([1], [1, 2], None, {2: json.dumps(comic_payload(2, title=None, extra="kept"))},
     ("loaded", None, 1, 2, 1), [2], {}),
    ([1, 2, 3, 4, 5], [1, 2, 3], None, {}, ("loaded", None, 5, 3, 0), [], {}),
]


@pytest.mark.parametrize("case", range(len(SCENARIOS)))
def test_strict_load(spark, workdir, case):
    loaded, ids, head, bodies, strict, _, _ = SCENARIOS[case]
    raw = make_raw(spark, f"{workdir}/raw", loaded)
    feed = make_feed(spark, ids, head, bodies)
    before = raw_ids(spark, raw)
    result = ingest.incremental_load(spark, raw, feed)
    got = (result.outcome, result.failed_comic_id, result.latest_loaded_before_run,
           result.latest_api_comic_id, result.rows_loaded)
    assert got == strict
    after = raw_ids(spark, raw)
    if result.outcome == "failed":
        assert after == before
    else:
        assert len(after) == len(before) + result.rows_loaded
        again = ingest.incremental_load(spark, raw, feed)
        assert again.rows_loaded == 0 and raw_ids(spark, raw) == after
    verdict = runs.freshness_gate(result)
    assert verdict.passed == (result.outcome == "loaded" and result.rows_loaded > 0)


@pytest.mark.parametrize("case", range(len(SCENARIOS)))
def test_backfill(spark, workdir, case):
    loaded, ids, head, bodies, _, appended, rejects = SCENARIOS[case]
    raw = make_raw(spark, f"{workdir}/raw", loaded)
    feed = make_feed(spark, ids, head, bodies)
    result = ingest.backfill_load(spark, raw, feed, f"{workdir}/rejects")
    assert sorted(r["comic_id"] for r in result.appended.collect()) == appended
    assert result.rows_loaded == len(appended)
    assert {r["comic_id"]: r["error"] for r in result.rejects.collect()} == rejects
    assert raw_ids(spark, raw) == sorted(loaded + appended)
    rerun = ingest.backfill_load(spark, raw, feed, f"{workdir}/rejects2")
    assert rerun.rows_loaded == 0


def test_extra_key_survives_in_raw_json(spark, workdir):
    raw = make_raw(spark, f"{workdir}/raw", [1])
    body = json.dumps(comic_payload(2, title=None, extra="kept"))
    ingest.incremental_load(spark, raw, make_feed(spark, [1, 2], None, {2: body}))
    row = tables.read_raw(spark, raw).where("comic_id = 2").first()
    assert row["title"] is None and row["raw_json"] == body


def test_missing_ids_match_brute_force(spark):
    rows = [(i,) for i in [3, 4, 4, 5, 8, 9, 16, 4097, 4098, 9000, 20000, 32_768, 32_769, 65_540, 99_999, -1, 0, None]]
    raw = spark.createDataFrame(rows, "comic_id bigint")
    present = {r[0] for r in rows}
    for head in [0, 1, 5, 7, 8, 100, 4097, 32_768, 32_770, 98_305]:
        got = sorted(r[0] for r in ingest.missing_ids(raw, head).collect())
        assert got == [i for i in range(1, head + 1) if i not in present], head


def test_high_water_mark_of_empty_table(spark, workdir):
    assert ingest.loaded_mark(tables.raw_before_load(spark, f"{workdir}/never_written")) == 0


def test_feed_head_missing_is_fatal(spark):
    feed = spark.createDataFrame([], schemas.FEED_FETCHES)
    with pytest.raises(ingest.FeedHeadUnavailable):
        ingest.latest_feed_id(feed)


def test_append_raw_appends_exactly_the_batch(spark, workdir, data_dir):
    raw = make_raw(spark, f"{workdir}/raw", [1, 2])
    feed = tables.read_feed(spark, f"{data_dir}/odd/feed_fetches.parquet")
    batch = feedsrc.payload_to_raw(feed)
    before = sorted(tables.read_raw(spark, raw).collect())
    n = ingest.append_raw(spark, raw, batch).first()["rows_appended"]
    assert n == batch.count() > 0
    after = tables.read_raw(spark, raw).collect()
    assert len(after) == len(before) + n
    empty = ingest.append_raw(spark, raw, batch.limit(0)).first()["rows_appended"]
    assert empty == 0 and len(tables.read_raw(spark, raw).collect()) == len(after)


def test_merge_latest_versions_rules(spark, workdir):
    late = T0 + dt.timedelta(days=30)
    raw_rows = [
        (1, 1, 5, 2020, "raw one", None, None, None, None, None, None, dt.date(2020, 1, 5), late, "u1", "{}"),
        (2, 1, 5, 2020, "raw two", None, None, None, None, None, None, dt.date(2020, 1, 5), late, "u2", "{}"),
    ]
    raw = spark.createDataFrame(raw_rows, schemas.RAW)
    feed_rows = [
        # An older attempt never replaces a newer raw row.
        (10, 1, "a1", T0, T0, 200, json.dumps(comic_payload(1, title="old")), None),
        # An attempt beats a raw row of equal fetched_at; the greater fetch_id wins.
        (11, 2, "a2", late, late, 200, json.dumps(comic_payload(2, title="tie low")), None),
        (12, 2, "a2", late, late, 200, json.dumps(comic_payload(2, title="tie high")), None),
        (13, 3, "a3", T0, T0, 200, json.dumps(comic_payload(3)), None),
        (14, 3, "a3", late, late, 200, json.dumps(comic_payload(3, alt=KeyError)), None),
    ]
    feed = spark.createDataFrame(feed_rows, schemas.FEED_FETCHES)
    path = f"{workdir}/versions"
    got = {r["comic_id"]: r["title"] for r in ingest.merge_latest_versions(spark, path, raw, feed).collect()}
    assert got == {1: "raw one", 2: "tie high", 3: " Comic 3 "}
    again = {r["comic_id"]: r["title"] for r in ingest.merge_latest_versions(spark, path, raw, feed).collect()}
    assert again == got


def test_upsert_rewrites_only_touched_buckets(spark, workdir):
    import os

    late = T0 + dt.timedelta(days=30)
    raw_rows = [
        (cid, 1, 5, 2020, f"raw {cid}", None, None, None, None, None, None, dt.date(2020, 1, 5), T0, "u", "{}")
        for cid in (5, 150, 250)
    ]
    raw = spark.createDataFrame(raw_rows, schemas.RAW)
    path = f"{workdir}/versions"
    ingest.merge_versions(spark, path, ingest.raw_candidates(raw), 100)

    def files(bucket):
        d = f"{path}/bucket={bucket}"
        return {(f, os.path.getmtime(os.path.join(d, f))) for f in os.listdir(d)}

    before = {b: files(b) for b in (0, 1, 2)}
    newer = [(9, 150, "a", late, late, 200, json.dumps(comic_payload(150, title="edited")), None)]
    feed = spark.createDataFrame(newer, schemas.FEED_FETCHES)
    ingest.merge_versions(spark, path, ingest.attempt_candidates(feed), 100)
    assert files(0) == before[0] and files(2) == before[2]
    assert files(1) != before[1]
    got = {r["comic_id"]: r["title"] for r in ingest.read_versions(spark, path).collect()}
    assert got == {5: "raw 5", 150: "edited", 250: "raw 250"}


def test_a_merge_stores_only_newer_versions_until_buckets_are_folded(spark, workdir, monkeypatch):
    path = f"{workdir}/versions"

    def merge(day, title):
        at = T0 + dt.timedelta(days=day)
        rows = [(100 + day, 7, "a", at, at, 200, json.dumps(comic_payload(7, title=title)), None)]
        return ingest.merge_versions(spark, path, ingest.attempt_candidates(spark.createDataFrame(rows, schemas.FEED_FETCHES)), 100)

    def seven():
        return ingest.read_versions(spark, path).where("comic_id = 7").first()["title"]

    ingest.merge_versions(spark, path, ingest.attempt_candidates(make_feed(spark, list(range(1, 51)))), 100)
    for day in (40, 41, 30, 41):  # an older version and a repeated one add nothing
        assert merge(day, f"day {day}") == [0]
    assert ingest.stored_versions(spark, path).count() == 52
    assert seven() == "day 41" and ingest.read_versions(spark, path).count() == 50
    assert ingest.fold_versions(spark, path, [0], 100) == []
    monkeypatch.setattr(ingest, "MOST_FILES", 1)
    assert ingest.fold_versions(spark, path, [0], 100) == [0]
    assert ingest.stored_versions(spark, path).count() == 50 and seven() == "day 41"
    ingest.finish_merge(spark, path, 100)
    assert ingest.stored_versions(spark, path).count() == 50


def test_reruns_append_nothing_when_a_payload_names_another_id(spark, workdir):
    # Made-up payloads: requests for 3 and 6 answer with the ids 1 and 2.
    bodies = {3: json.dumps(comic_payload(1)), 6: json.dumps(comic_payload(2))}
    feed = make_feed(spark, [1, 2, 3, 4, 5, 6], bodies=bodies)
    backfilled = make_raw(spark, f"{workdir}/backfilled", [1, 2])
    runs = [ingest.backfill_load(spark, backfilled, feed, f"{workdir}/rejects") for _ in range(3)]
    assert [run.rows_loaded for run in runs] == [4, 0, 0]
    assert runs[-1].rejects.count() == 0
    loaded = make_raw(spark, f"{workdir}/loaded", [1, 2])
    assert [ingest.incremental_load(spark, loaded, feed).rows_loaded for _ in range(3)] == [4, 0, 0]


def test_missing_tables_fail_except_raw_before_its_first_load(spark, workdir):
    for read in (tables.read_raw, tables.read_dim, tables.read_fact, tables.read_feed):
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            read(spark, f"{workdir}/mistyped")
    assert ingest.incremental_load(spark, f"{workdir}/new", make_feed(spark, [1, 2])).rows_loaded == 2


def test_files_of_a_version_bucket_do_not_grow_with_shuffle_partitions(spark, workdir):
    from pathlib import Path

    feed = make_feed(spark, list(range(1, 301)))
    path = f"{workdir}/versions"
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for _ in range(2):
            ingest.merge_versions(spark, path, ingest.attempt_candidates(feed), 100)
            assert len(list(Path(path).glob("bucket=*/*.parquet"))) <= 4 * ingest.FILES_PER_BUCKET
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert ingest.read_versions(spark, path).count() == 300


def test_compaction_keeps_each_distinct_row_once(spark, workdir):
    path = make_raw(spark, f"{workdir}/raw", [1, 2])
    tables.read_raw(spark, path).write.mode("append").parquet(path + "_twice")
    tables.append_rows(tables.read_raw(spark, path + "_twice"), path)
    edited = tables.read_raw(spark, path + "_twice").where("comic_id = 2").selectExpr("* except (raw_json)", "upper(raw_json) raw_json")
    tables.append_rows(edited.select(*schemas.RAW_COLUMNS), path)
    rows = set(tables.read_raw(spark, path).collect())
    assert ingest.compact_raw(spark, path).collect() == [(5, 3)]
    assert set(tables.read_raw(spark, path).collect()) == rows
    assert ingest.compact_raw(spark, path).collect() == [(3, 3)]


def test_compaction_restores_rows_that_an_interrupted_run_left_aside(spark, workdir):
    path = make_raw(spark, f"{workdir}/raw", [7])  # all that was written before the run ended, and a later load
    make_raw(spark, f"{path}_compacted", [1, 2, 3])
    ingest.compact_raw(spark, path)
    assert raw_ids(spark, path) == [1, 2, 3, 7]


def test_compaction_of_an_empty_table(spark, workdir):
    assert ingest.compact_raw(spark, make_raw(spark, f"{workdir}/raw", [])).collect() == [(0, 0)]
