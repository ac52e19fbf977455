"""Fetching a feed served from files, landing the attempts, then loading."""

import json
import os

import pytest
from pyspark.sql import functions as F

from panelsmith.plans import ingest
from panelsmith.sources import feed as feedsrc
from panelsmith.sources import fetcher, tables
from tests.test_ingest import comic_payload, make_raw


def write_feed(root, ids, head, bodies=None):
    """A made-up feed: one JSON document per id and one for the head."""
    bodies = bodies or {}
    for cid in ids:
        os.makedirs(f"{root}/{cid}", exist_ok=True)
        with open(f"{root}/{cid}/info.0.json", "w") as fh:
            fh.write(bodies.get(cid, json.dumps(comic_payload(cid))))
    with open(f"{root}/info.0.json", "w") as fh:
        fh.write(json.dumps(comic_payload(head)))


def test_fetch_land_and_load(spark, workdir):
    feed_dir = f"{workdir}/feed"
    write_feed(feed_dir, [1, 2, 4], head=4)
    base = f"file://{feed_dir}"
    landing = f"{workdir}/landing"
    ids = spark.range(1, 5, numPartitions=2).select(F.col("id").alias("comic_id"))
    assert fetcher.land_attempts(fetcher.fetch_head(spark, base), landing) == 1
    assert fetcher.land_attempts(fetcher.fetch_comics(ids, base), landing) == 4

    landed = tables.read_feed(spark, landing)
    rows = {r["requested_id"]: r for r in landed.collect()}
    assert rows[None]["source_url"] == f"{base}/info.0.json" and rows[None]["http_status"] == 200
    assert rows[3]["http_status"] == 404 and rows[2]["http_status"] == 200
    assert json.loads(rows[2]["body"])["num"] == 2
    assert landed.select("fetch_id").distinct().count() == 5
    assert all(r["landed_at"] >= r["fetched_at"] for r in rows.values())

    outcomes = {r["requested_id"]: r["outcome"] for r in feedsrc.attempt_outcomes(landed).collect()}
    assert outcomes == {None: "ok", 1: "ok", 2: "ok", 3: "http_error", 4: "ok"}

    raw = make_raw(spark, f"{workdir}/raw", [1])
    strict = ingest.incremental_load(spark, raw, landed, head_url=f"{base}/info.0.json")
    assert (strict.outcome, strict.failed_comic_id) == ("failed", 3)
    result = ingest.backfill_load(spark, raw, landed, f"{workdir}/rejects", head_url=f"{base}/info.0.json")
    assert sorted(r["comic_id"] for r in result.appended.collect()) == [2, 4]
    assert {r["comic_id"]: r["error"] for r in result.rejects.collect()} == {3: "http_error"}


def test_unreadable_document_lands_a_transport_error(spark, workdir):
    feed_dir = f"{workdir}/feed"
    os.makedirs(f"{feed_dir}/7/info.0.json")  # a folder where the document should be
    landing = f"{workdir}/landing"
    ids = spark.createDataFrame([(7,)], "comic_id bigint")
    fetcher.land_attempts(fetcher.fetch_comics(ids, f"file://{feed_dir}"), landing)
    row = tables.read_feed(spark, landing).first()
    assert row["http_status"] is None and row["body"] is None and row["error"]
    assert feedsrc.attempt_outcomes(tables.read_feed(spark, landing)).first()["outcome"] == "no_response"


def test_polling_a_live_feed_until_a_new_comic_appears(spark, workdir):
    from panelsmith.plans import runs

    feed_dir = f"{workdir}/feed"
    write_feed(feed_dir, [1, 2], head=2)
    base = f"file://{feed_dir}"
    raw = make_raw(spark, f"{workdir}/raw", [1, 2])

    def publish_next(_seconds):
        # The feed publishes comic 3 while the run waits between polls.
        write_feed(feed_dir, [3], head=3)

    read = runs.live_feed(spark, raw, f"{workdir}/landing", base, timeout=5.0)
    result = runs.poll_and_load(
        spark, raw, read, max_attempts=3, sleep=publish_next, head_url=fetcher.head_url(base)
    )
    assert (result.attempts, result.load.rows_loaded, result.verdict.passed) == (2, 1, True)
    assert sorted(r["comic_id"] for r in tables.read_raw(spark, raw).collect()) == [1, 2, 3]


def test_poll_and_refresh_command(spark, workdir):
    from panelsmith.__main__ import main

    feed_dir = f"{workdir}/feed"
    write_feed(feed_dir, [1, 2, 3], head=3)
    root = f"{workdir}/tables"
    make_raw(spark, f"{root}/raw_comics.parquet", [1])
    code = main(["poll-and-refresh", root, "--base-url", f"file://{feed_dir}", "--interval", "0", "--attempts", "1"])
    assert code == 0
    assert sorted(r["comic_id"] for r in spark.read.parquet(f"{root}/comic_dim.parquet").collect()) == [1, 2, 3]


def test_attempt_ids_never_repeat_with_a_fixed_clock():
    from panelsmith.sources.fetcher import _attempt_ids

    ids = [_attempt_ids(0)(1_780_000_000.0, True)]
    for partition in range(0, 3000, 7):
        next_id = _attempt_ids(partition)
        ids += [next_id(1_780_000_000.0) for _ in range(200)]
    assert len(set(ids)) == len(ids) and max(ids) < 2**63
    with pytest.raises(ValueError):
        _attempt_ids(1 << 16)


def test_local_files_are_read_without_requests(tmp_path, monkeypatch):
    def refuse(*args, **options):
        raise AssertionError("a request was made")

    monkeypatch.setattr(fetcher.urllib.request, "urlopen", refuse)
    (tmp_path / "7 a").mkdir()
    (tmp_path / "7 a" / "info.0.json").write_text("{}")
    assert fetcher._get(f"file://{tmp_path}/7%20a/info.0.json", 1) == (200, "{}", None)
    assert fetcher._get(f"file://{tmp_path}/8/info.0.json", 1)[0] == 404
    status, body, error = fetcher._get(f"file://{tmp_path}/7%20a", 1)  # a folder
    assert (status, body) == (None, None) and error
