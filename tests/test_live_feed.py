"""The feed as a data source, served from files made up for each test."""

import json

import pytest

from panelsmith.plans import ingest
from panelsmith.sources import fetcher, live_feed
from panelsmith.streaming import landing
from tests.test_fetcher import write_feed
from tests.test_ingest import make_raw


def test_batch_read_requests_an_id_range(spark, workdir):
    write_feed(workdir, [1, 2, 4, 5], head=5)
    live_feed.register(spark)
    feed = spark.read.format(live_feed.FORMAT).options(url=f"file://{workdir}", idsPerPartition=2)
    rows = feed.load().collect()
    assert {r["requested_id"]: r["http_status"] for r in rows} == {None: 200, 1: 200, 2: 200, 3: 404, 4: 200, 5: 200}
    assert len({r["fetch_id"] for r in rows}) == 6
    some = feed.options(first=2, last=4).load()
    assert sorted(r["requested_id"] for r in some.collect()) == [2, 3, 4]
    assert feed.options(first=4, last=3).load().count() == 0
    with open(f"{workdir}/info.0.json", "w") as fh:
        fh.write("<html>")
    with pytest.raises(Exception, match="announces no newest comic"):
        spark.read.format(live_feed.FORMAT).option("url", f"file://{workdir}").load().collect()


def land(spark, workdir):
    query = landing.start_landing_stream(
        spark, f"file://{workdir}/feed", f"{workdir}/landing", f"{workdir}/checkpoint", idsPerPartition=2
    )
    assert query.awaitTermination(120)
    rows = landing.landed_attempts(spark, f"{workdir}/landing").collect()
    return sorted(r["requested_id"] for r in rows if r["requested_id"]), rows


def test_stream_lands_each_comic_once_across_restarts(spark, workdir):
    assert landing.landed_attempts(spark, f"{workdir}/landing").count() == 0
    write_feed(f"{workdir}/feed", [1, 2, 4], head=4)
    assert land(spark, workdir)[0] == [1, 2, 3, 4]
    assert land(spark, workdir)[0] == [1, 2, 3, 4]
    write_feed(f"{workdir}/feed", [5], head=2)  # an old copy of the head
    assert land(spark, workdir)[0] == [1, 2, 3, 4]
    write_feed(f"{workdir}/feed", [5, 6, 7], head=7)
    ids, rows = land(spark, workdir)
    assert ids == [1, 2, 3, 4, 5, 6, 7]
    assert sorted(json.loads(r["body"])["num"] for r in rows if r["requested_id"] is None) == [4, 7]

    # What was landed loads like any other landed feed.
    head = fetcher.head_url(f"file://{workdir}/feed")
    feed = landing.landed_attempts(spark, f"{workdir}/landing")
    raw = make_raw(spark, f"{workdir}/raw", [1, 2, 3, 4])
    result = ingest.incremental_load(spark, raw, feed, head_url=head)
    assert (result.outcome, result.latest_api_comic_id, result.rows_loaded) == ("loaded", 7, 3)


def test_offset_never_falls(workdir):
    write_feed(workdir, [], head=9)
    reader = live_feed.ComicFeed({"url": f"file://{workdir}", "landed": "4"}).streamReader(live_feed.ComicFeed({}).schema())
    assert reader.initialOffset() == {"id": 0}
    assert reader.partitions({"id": 4}, {"id": 12})[0].first == 5  # repeated after a crash
    assert reader.latestOffset() == {"id": 12}
    assert reader.partitions({"id": 12}, {"id": 12}) == []
    with open(f"{workdir}/info.0.json", "w") as fh:
        fh.write('{"num": null}')
    assert reader.latestOffset() == {"id": 12}
