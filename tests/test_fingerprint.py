"""The FarmHash fingerprint and the measures seeded by it."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelsmith.functions.fingerprint import fingerprint64, fingerprint_bytes, fingerprint_strings
from panelsmith.functions.measures import seeded_review_score, seeded_views

# (id, fingerprint of '<id>_views', views, fingerprint of '<id>_review', score)
VECTORS = [
    (1, -3385421023064402608, 1316, -849828843332648163, 3.99),
    (10, 7664244451373013483, 7218, 4748991763611549687, 2.11),
    (772, -2373210456433341736, 9994, -2103056053785348151, 4.43),
    (150000, -7826044395678507582, 8427, -6404088769698667776, 8.80),
    (1000000000, 1705151692585827511, 873, 2149902895292455490, 3.10),
    (10000000000, 501582412502594171, 6505, -2696119138757126100, 1.39),
    (9223372036854775807, 6609502331250349088, 8525, 1322826739327466161, 4.14),
]


def test_vectors_locally():
    keys = [f"{i}_views".encode() for i, *_ in VECTORS] + [f"{i}_review".encode() for i, *_ in VECTORS]
    got = list(fingerprint_bytes(keys))
    assert got == [v[1] for v in VECTORS] + [v[3] for v in VECTORS]


def test_matches_guava_on_every_length(spark):
    guava = spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    rnd = random.Random(7)
    items = [bytes(rnd.randrange(256) for _ in range(n)) for n in range(0, 200) for _ in range(2)]
    ours = fingerprint_bytes(items)
    for item, value in zip(items, ours):
        assert guava.hashBytes(bytearray(item)).asLong() == int(value), len(item)


def test_null_stays_null():
    out = fingerprint_strings(pd.Series(["1_views", None, ""]))
    assert out.iloc[0] == -3385421023064402608
    assert pd.isna(out.iloc[1])
    assert out.iloc[2] == fingerprint_bytes([b""])[0]


def test_non_ascii_text_hashes_utf8_bytes():
    text = "café ☕ 漫画"
    assert fingerprint_strings(pd.Series([text])).iloc[0] == fingerprint_bytes([text.encode("utf-8")])[0]


def test_seeded_measures_in_spark(spark):
    ids = spark.createDataFrame([(v[0],) for v in VECTORS] + [(None,)], "comic_id bigint")
    rows = {
        r["comic_id"]: r
        for r in ids.select(
            "comic_id",
            fingerprint64(F.concat(F.col("comic_id").cast("string"), F.lit("_views"))).alias("h"),
            seeded_views(F.col("comic_id")).alias("views"),
            seeded_review_score(F.col("comic_id")).alias("score"),
        ).collect()
    }
    for cid, vh, views, _rh, score in VECTORS:
        assert rows[cid]["h"] == vh
        assert rows[cid]["views"] == views
        assert rows[cid]["score"] == pytest.approx(score, abs=1e-9)
        assert round(rows[cid]["score"], 2) == rows[cid]["score"]
    assert rows[None]["views"] is None and rows[None]["score"] is None


def test_published_aggregate_law(spark):
    """Ids 1..3234 without 404 give 3233 comics, mean views 5010.79, mean
    score 5.50 and top views 9998, 9998, 9998, 9994, 9992."""
    from panelsmith.operators.aggregates import kpi_summary

    ids = spark.range(1, 3235).where("id <> 404").select(F.col("id").alias("comic_id"))
    fact = ids.select(
        "comic_id",
        seeded_views(F.col("comic_id")).alias("views"),
        seeded_review_score(F.col("comic_id")).alias("review_score"),
        F.lit(5).cast("bigint").alias("cost_eur"),
    )
    kpi = kpi_summary(fact).first()
    assert kpi["total_comics"] == 3233
    assert kpi["avg_views"] == 5010.79
    assert kpi["avg_review_score"] == 5.5
    top = [r["views"] for r in fact.orderBy(F.desc("views")).limit(5).collect()]
    assert top == [9998, 9998, 9998, 9994, 9992]
