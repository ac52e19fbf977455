"""Dimension drift and version history on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from panelsmith import schemas
from panelsmith.plans import audit, model
from panelsmith.sources import tables

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 2, 1)


def raw(cid, title, fetched, alt="a"):
    return (cid, 1, 2, 2020, title, "s", alt, "i", "", "", "", dt.date(2020, 1, 2), fetched, "u", "{}")


def test_drift_statuses(spark):
    raws = spark.createDataFrame(
        [raw(1, "One", T1), raw(2, "Two", T1), raw(3, "Three", T1)], schemas.RAW
    )
    rebuilt = {r["comic_id"]: r for r in model.dim_build(model.staging(raws)).collect()}
    same = tuple(rebuilt[1])
    changed = tuple(rebuilt[2])[:1] + ("Deux",) + tuple(rebuilt[2])[2:]
    stored = spark.createDataFrame(
        [same, same, changed, (9,) + same[1:], (None,) + same[1:]], schemas.DIM
    )
    got = {r["comic_id"]: (r["status"], r["stored_rows"], r["changed_columns"])
           for r in audit.dim_drift(stored, raws).collect()}
    assert got == {
        1: ("same", 2, []),
        2: ("changed", 1, ["title"]),
        3: ("only_rebuilt", 0, []),
        9: ("only_stored", 1, []),
    }


def test_version_history_ignores_padding(spark):
    raws = spark.createDataFrame(
        [raw(1, "Old", T1), raw(1, " Old\t", T2), raw(1, "New", T2 + dt.timedelta(days=1))],
        schemas.RAW,
    )
    got = [(r["version"], r["title"], r["fetches"]) for r in
           audit.comic_version_history(raws).orderBy("version").collect()]
    assert got == [(1, "Old", 2), (2, "New", 1)]


def test_fact_drift_and_foreign_payload_ids(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = tables.read_raw(spark, f"{root}/raw_comics.parquet").where("comic_id is not null")
    built = model.fact_build(model.dim_build(model.staging(raw))).checkpoint()
    assert {r["status"] for r in audit.fact_drift(built, raw).select("status").distinct().collect()} == {"same"}
    low = built.agg({"comic_id": "min"}).first()[0]
    # One comic is missing, one repeated with other views, one unknown and one has no id.
    stored = built.where(f"comic_id > {low}").unionByName(built.where(f"comic_id = {low + 1}").withColumn("views", F.lit(-1).cast("bigint")))
    stored = stored.unionByName(spark.createDataFrame([(-5, 1, 1.0, 5), (None, 1, 1.0, 5)], built.schema))
    rows = [r for r in audit.fact_drift(stored, raw).collect() if r["status"] != "same"]
    assert sorted((r["status"], r["comic_id"] or 0, tuple(r["changed_columns"])) for r in rows) == [
        ("changed", low + 1, ("views",)), ("only_rebuilt", low, ()), ("only_stored", -5, ()), ("only_stored", 0, ()),
    ]
    feed = tables.read_feed(spark, f"{root}/feed_fetches.parquet")
    for r in audit.payload_id_mismatches(raw, feed).collect():
        assert r["requested_id"] != r["comic_id"] and f"/{r['requested_id']}/info" in r["source_url"]
