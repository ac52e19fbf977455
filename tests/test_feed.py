"""Classification of landed attempts, payload shaping and the feed head."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from panelsmith import schemas
from panelsmith.functions.text import WHITE_SPACE
from panelsmith.sources import feed as feedsrc

T0 = dt.datetime(2026, 5, 1, 12, 0, 0)
GOOD = {
    "num": 3, "year": "2020", "month": "1", "day": "5", "title": " Sample ", "safe_title": "Sample",
    "alt": "", "img": "https://example.invalid/img/3.png", "transcript": "", "news": "", "link": "",
}


def attempt(fid, body, status=200, requested=3, url=None, error=None, landed=None):
    url = url or f"https://feed.example.invalid/{requested}/info.0.json"
    fetched = T0 + dt.timedelta(minutes=fid)
    return (fid, requested, url, fetched, landed or fetched, status, body, error)


def payload(**changes):
    p = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            p.pop(k)
        else:
            p[k] = v
    return json.dumps(p)


# Made-up landed attempts, one per rule of the classification.
CASES = [
    (attempt(1, None, status=None, error="timed out"), "no_response", None),
    (attempt(2, "<html>404</html>", status=404), "http_error", None),
    (attempt(3, payload()[:-5]), "bad_json", None),
    (attempt(4, payload() + " trailing"), "bad_json", None),
    (attempt(5, "[1, 2]"), "bad_json", None),
    (attempt(6, None), "bad_json", None),
    (attempt(7, payload(alt=KeyError)), "missing_key", None),
    (attempt(8, payload(month="x")), "bad_number", None),
    (attempt(9, payload(month="July")), "bad_number", None),
    (attempt(10, payload(month="")), "bad_number", None),
    (attempt(11, payload(num=3.5)), "bad_number", None),
    (attempt(12, payload(num=None)), "bad_number", None),
    (attempt(13, payload(month=2, day="30")), "bad_date", 3),
    (attempt(14, payload(year="0")), "bad_date", 3),
    (attempt(15, payload(num=" +3 ", day=5, title=None, extra_key={"a": 1})), "ok", 3),
    (attempt(16, payload(num="3", title="Café ☕ 漫画")), "ok", 3),
    (attempt(17, "{'num': 3}"), "bad_json", None),
    (attempt(18, payload(num="99999999999999999999")), "bad_number", None),
    (attempt(19, "  " + payload() + "\n"), "ok", 3),
]


@pytest.fixture
def cases(spark):
    rows = [c[0] for c in CASES]
    # Each attempt lands twice; copies are equal in every column.
    return spark.createDataFrame(rows + rows, schemas.FEED_FETCHES)


def test_outcomes(cases):
    got = {r["fetch_id"]: (r["outcome"], r["comic_id"]) for r in feedsrc.attempt_outcomes(cases).collect()}
    assert len(got) == len(CASES)
    for row, outcome, cid in CASES:
        assert got[row[0]] == (outcome, cid), row


def test_payload_to_raw_keeps_text_and_body(cases):
    rows = {r["source_url"] + str(r["fetched_at"]): r for r in feedsrc.payload_to_raw(cases).collect()}
    assert len(rows) == 3
    r15 = next(r for r in rows.values() if r["day"] == 5 and r["title"] is None)
    assert r15["comic_id"] == 3 and r15["month"] == 1 and r15["year"] == 2020
    assert r15["published_date"] == dt.date(2020, 1, 5)
    assert "extra_key" in r15["raw_json"]
    r16 = next(r for r in rows.values() if r["title"] and "Café" in r["title"])
    assert r16["title"] == "Café ☕ 漫画" and r16["img_url"] == GOOD["img"] and r16["alt"] == ""
    assert r16["raw_json"] == CASES[15][0][6]


def test_feed_head(spark):
    head = feedsrc.HEAD_URL
    rows = [
        attempt(1, json.dumps({"num": 40}), requested=None, url=head),
        attempt(2, json.dumps({"num": "41"}), requested=None, url=head),
        attempt(3, json.dumps({"num": 99}), status=503, requested=None, url=head),
        attempt(4, '{"num": 100', requested=None, url=head),
        attempt(5, json.dumps({"num": 500}), requested=500),
    ]
    df = spark.createDataFrame(rows + rows, schemas.FEED_FETCHES)
    assert feedsrc.feed_head(df).collect()[0]["latest_api_comic_id"] == 41
    nothing = spark.createDataFrame(rows[2:], schemas.FEED_FETCHES)
    with pytest.raises(Exception, match="no successful poll"):
        feedsrc.feed_head(nothing).collect()


def test_text_after_the_payload_makes_it_bad_json(spark):
    # Deliberately corrupted bodies, made up for this test.
    good = json.dumps(GOOD)
    bodies = [good, good + "}", good + ',"q":1', good + "},{", good + " ", f"[{good}]", "null", "7"]
    df = spark.createDataFrame([attempt(i, body) for i, body in enumerate(bodies)], schemas.FEED_FETCHES)
    got = {r["fetch_id"]: r["outcome"] for r in feedsrc.attempt_outcomes(df).collect()}
    assert [got[i] == "ok" for i in range(len(bodies))] == [True, False, False, False, True, False, False, False]


# A brute-force classifier on Python's json module, as the specification of
# an attempt's outcome.

_DIGITS = re.compile(r"[+-]?[0-9]+")


def _int_value(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str):
        s = v.strip(WHITE_SPACE)
        if _DIGITS.fullmatch(s):
            n = int(s)
            return n if -(2**63) <= n < 2**63 else None
    return None


def brute_outcome(status, body):
    if status is None:
        return "no_response", None
    if status != 200:
        return "http_error", None
    try:
        p = json.loads(body)
    except (TypeError, ValueError):
        return "bad_json", None
    if not isinstance(p, dict):
        return "bad_json", None
    if any(k not in p for k in feedsrc.PAYLOAD_KEYS):
        return "missing_key", None
    vals = [_int_value(p[k]) for k in ("num", "month", "day", "year")]
    if any(v is None for v in vals):
        return "bad_number", None
    num, m, d, y = vals
    try:
        if not 1 <= y <= 9999:
            raise ValueError
        dt.date(y, m, d)
    except (ValueError, OverflowError):
        return "bad_date", num
    return "ok", num


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_brute_force_on_landed_tables(spark, data_dir, scale):
    path = f"{data_dir}/{scale}/feed_fetches.parquet"
    table = pq.read_table(path, columns=["fetch_id", "http_status", "body"]).to_pylist()
    expected = {r["fetch_id"]: brute_outcome(r["http_status"], r["body"]) for r in table}
    got = {
        r["fetch_id"]: (r["outcome"], r["comic_id"])
        for r in feedsrc.attempt_outcomes(spark.read.schema(schemas.FEED_FETCHES).parquet(path)).collect()
    }
    assert got == expected
    assert {o for o, _ in got.values()} >= {"ok", "http_error", "no_response", "bad_json"}


def test_dates_do_not_depend_on_the_session_time_zone(spark, data_dir):
    from panelsmith import jobs

    root = f"{data_dir}/odd"

    def snapshot():
        out = {}
        for job in (jobs.fetch_outcome_summary, jobs.landing_delay_summary, jobs.payload_to_raw):
            df = job(spark, root)
            kept = [c for c in df.columns if c not in ("fetched_at", "landed_at")]
            out[job.__name__] = sorted(str(tuple(r)) for r in df.select(*kept).collect())
        return out

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
