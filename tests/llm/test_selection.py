"""Resampling, URL rules and clustering on small made-up rows, against brute force."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelsmith.llm import clustering, resampling, url_rules

TEXTS = [
    "The cat, the dog", "", None, "é漢 9x\x00Y É", "a" * 30_000 + " b", "-- ! --", "one two three " * 12,
    *(" ".join(f"w{(i * j) % 17}" for j in range(25)) for i in range(40)),
]


def plain_features(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(found), [zlib.crc32(" ".join(found[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def test_runs_of_words_get_their_buckets():
    for text, (words, buckets) in zip(TEXTS, resampling.feature_buckets(TEXTS), strict=True):
        assert (words, buckets.tolist()) == plain_features(text)
        assert resampling.unpack(resampling.pack(buckets)).tolist() == sorted(buckets)
    wide = np.array([0, 0, 254, 509, 9999, 9999])
    assert resampling.unpack(resampling.pack(wide)).tolist() == wide.tolist()


def plain_draw(rows, target):
    source, wanted = (Counter(b for text in texts for b in plain_features(text)[1]) for texts in ([t for _, t in rows], target))
    s, t = sum(source.values()), sum(wanted.values())
    out, eligible = [], []
    for doc_id, text in rows:
        words, buckets = plain_features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append((doc_id, len(buckets), weight, score))
        if words >= 20:
            eligible.append(out[-1])
    drawn = sorted(eligible, key=lambda r: (-r[3], -1 if r[0] is None else r[0]))[: len(eligible) * 20 // 100]
    return out, drawn


def test_resampling_matches_plain_draw(spark):
    rows = [*enumerate(TEXTS), (7, TEXTS[7]), (None, TEXTS[6])]
    target = ["w3 w4 w5", None, "one two", ""]
    docs = spark.createDataFrame([(i, text, 1, 2) for i, text in rows], "doc_id long, text string, score int, rank int").repartition(4)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    got = resampling.resample(docs, wanted, percent=20).collect()
    want, drawn = plain_draw(rows, target)
    assert Counter(tuple(r)[:4] for r in got) == Counter(want)
    assert [tuple(r)[:4] for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == drawn and len(drawn) > 5
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, len(drawn) + 1))
    assert resampling.resample(docs.limit(0), wanted).count() == 0
    assert resampling.resample(docs, wanted.limit(0)).count() == len(rows)


RULES = [
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"),
    ("a.com/", "block"), ("a.com/fr/x/", "allow"), ("a.com/fr/x/y", "block"), ("b.a.com/f", "allow"), ("net", "block"), ("net", "allow"), (None, "block"),
]
URLS = [
    None, "", "no scheme", "http://", "http://ORG", "https://ORG/x", "http://www.example.org/es/1", "http://example.org/es", "http://notexample.org/es/1",
    "http://example.org/en/12?x=/es/", "http://example.org/en/2#/en/1", "http://x.com/fr/1", "http://x.com/de/?q", "http://com.x/de/", "ftp://a.com",
    "http://a.com/fr/x/", "http://b.a.com/fr/x/y/z", "http://b.a.com/f", "http://b.a.com/", "http://x.net?://org/", "a://b://org/", "http://a.com./", "http://..a.com/é",
    "http://" + "a." * 3000 + "com/" + "de/" * 9000, "x://Ünet.net/\n/#", "http://com/de/", "http://com/de",
]


def plain_verdict(url):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    rest = re.split("[?#]", rest, maxsplit=1)[0]
    host, path = re.match("([^/]*)(.*)", rest, re.DOTALL).groups()
    host, best = re.sub("[A-Z]", lambda m: m[0].lower(), host), None
    for rule, verdict in RULES:
        if rule is not None:
            own, start = re.match("([^/]*)(.*)", rule).groups()
            if (host == own or host.endswith("." + own)) and path.startswith(start):
                best = max(best or (0,), (len(rule), len(own), verdict, rule))
    return (host, path, best[3], best[2]) if best else (host, path, None, "allow")


@pytest.mark.parametrize("partitions", [1, 40])
def test_url_rules_match_plain_ones(spark, partitions):
    # Many partitions cut the sweep between a rule and the URLs that it covers.
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(URLS * 3)], "page_id long, url string, host string")
        rules = spark.createDataFrame(RULES, "rule string, verdict string")
        got = {r["page_id"]: tuple(r)[2:] for r in url_rules.judge_urls(pages, rules).collect()}
        assert got == {i: plain_verdict(url) for i, url in enumerate(URLS * 3)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_rules.judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}


def plain_clusters(rows, count, rounds):
    first = sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:count]
    centroids = [list(values) for _, values in first]

    def assign():
        return [min((sum((x - c) ** 2 for x, c in zip(values, centre, strict=True)), i) for i, centre in enumerate(centroids)) for _, values in rows]

    for _ in range(rounds):
        near = assign()
        for i in range(len(centroids)):
            own = [values for (_, values), (_, cluster) in zip(rows, near, strict=True) if cluster == i]
            if own:
                centroids[i] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    near = assign()
    inertia = Counter()
    for distance, i in near:
        inertia[i] += distance
    names = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centroids]
    return [(vec_id, i, d, inertia[i], inertia.total(), names[i]) for (vec_id, _), (d, i) in zip(rows, near, strict=True)]


def test_clusters_match_plain_ones(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(8)
    values = (rng.normal(size=(6, 5))[rng.integers(0, 6, 400)] * 300 + rng.normal(size=(400, 5)) * 90).astype(int)
    values[:30] = values[0]
    rows = [(i, row) for i, row in enumerate(values.tolist())]
    table = spark.createDataFrame(rows, "vec_id long, values array<long>").withColumn("cluster", F.lit("clash")).repartition(3)
    for rounds in (0, 3, 10):
        got = clustering.cluster_vectors(table, 8, rounds).collect()
        assert sorted(map(tuple, got)) == plain_clusters(rows, 8, rounds)
    assert clustering.cluster_vectors(table.limit(0)).collect() == []
    few = clustering.cluster_vectors(table.where("vec_id < 2")).collect()
    assert [r["distance"] for r in few] == [0, 0]
    huge = spark.createDataFrame([(None, [2**62] * 64), (1, [-(2**62)] * 64), (1, [-(2**62)] * 64), (1, [-(2**62)] * 64)], "vec_id long, values array<long>")
    assert {(r["distance"], r["inertia"]) for r in clustering.cluster_vectors(huge.where("vec_id is null").union(huge), 1, 0).collect()} == {(0, 2**63 - 1), (2**62, 2**63 - 1)}
