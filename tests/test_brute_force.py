"""Hash-seeded queries against a brute-force computation in plain Python, with
rounding in exact fractions."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from panelsmith import jobs
from panelsmith.functions.fingerprint import fingerprint_bytes
from panelsmith.functions.text import WHITE_SPACE
from panelsmith.plans.model import TIE_ORDER


def fp(text: str) -> int:
    return int(fingerprint_bytes([text.encode()])[0])


def trunc_mod(x: int, n: int) -> int:
    return abs(x) % n  # |x mod n| with truncated division equals |x| mod n


def half_up(x: Fraction, places: int = 2) -> float:
    sign = -1 if x < 0 else 1
    q = (abs(x) * 10**places * 2 + 1) // 2
    return sign * float(Decimal(int(q)) / Decimal(10**places))


def ascii_letters(title):
    return None if title is None else sum(c.isascii() and c.isalpha() for c in title)


def staged(path):
    """Latest raw row of each comic with its trimmed title, in plain Python.
    Ties go to the smaller content, NULL first."""
    latest = {}
    for row in pq.read_table(path).to_pylist():
        best = latest.get(row["comic_id"])
        if best is None or _newer(row, best):
            latest[row["comic_id"]] = row
    return [r | {"title": r["title"] and r["title"].strip(WHITE_SPACE)} for r in latest.values()]


def _newer(row, best):
    times = [(r["fetched_at"] is not None, r["fetched_at"]) for r in (row, best)]
    if times[0] != times[1]:
        return times[0] > times[1]
    content = [[(r[c] is not None, r[c]) for c in TIE_ORDER] for r in (row, best)]
    return next((a < b for a, b in zip(*content, strict=True) if a != b), False)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    rows = [
        (r["comic_id"], r["title"], r["year"], r["published_date"], ascii_letters(r["title"]))
        for r in staged(f"{root}/raw_comics.parquet")
    ]
    model = []
    for cid, title, year, date, letters in rows:
        views = trunc_mod(fp(f"{cid}_views"), 10001)
        score = Fraction(trunc_mod(fp(f"{cid}_review"), 901) + 100, 100)
        cost = None if letters is None else 5 * letters
        model.append(dict(comic_id=cid, title=title, year=year, date=date, views=views, score=score, cost=cost))
    return root, model


def test_seeded_measures_and_fingerprint(spark, case):
    root, model = case
    views = {r["comic_id"]: r["views"] for r in jobs.seeded_views(spark, root).collect()}
    scores = {r["comic_id"]: r["review_score"] for r in jobs.seeded_review_score(spark, root).collect()}
    prints = {r["comic_id"]: r["fingerprint"] for r in jobs.key_fingerprint(spark, root).collect()}
    for m in model:
        assert views[m["comic_id"]] == m["views"]
        assert scores[m["comic_id"]] == float(m["score"])
        assert prints[m["comic_id"]] == fp(str(m["comic_id"]))


def test_letter_cost(spark, case):
    root, model = case
    got = {r["comic_id"]: r["cost_eur"] for r in jobs.letter_cost(spark, root).collect()}
    assert got == {m["comic_id"]: m["cost"] for m in model}


def test_refreshed_kpi_summary(spark, case):
    root, model = case
    costs = [m["cost"] for m in model if m["cost"] is not None]
    expected = dict(
        total_comics=len(model),
        avg_views=half_up(Fraction(sum(m["views"] for m in model), len(model))),
        avg_review_score=half_up(sum(m["score"] for m in model) / len(model)),
        total_cost_eur=float(sum(costs)),
        avg_cost_eur=half_up(Fraction(sum(costs), len(costs))),
    )
    assert jobs.refreshed_kpi_summary(spark, root).first().asDict() == expected


def test_refreshed_yearly_summary(spark, case):
    root, model = case
    by_year = defaultdict(list)
    for m in model:
        by_year[m["year"]].append(m)
    expected = []
    for year in sorted(by_year):
        ms = by_year[year]
        expected.append(dict(
            publish_year=year,
            total_comics=len(ms),
            avg_views=half_up(Fraction(sum(m["views"] for m in ms), len(ms))),
            avg_review_score=half_up(sum(m["score"] for m in ms) / len(ms)),
            total_cost_eur=float(sum(m["cost"] for m in ms if m["cost"] is not None)),
        ))
    assert [r.asDict() for r in jobs.refreshed_yearly_summary(spark, root).collect()] == expected


def test_refreshed_top_reports(spark, case):
    root, model = case
    top_views = sorted((m["views"] for m in model), reverse=True)[:5]
    got = jobs.refreshed_top_by_views(spark, root).collect()
    assert [r["views"] for r in got] == top_views
    by_id = {(m["title"], m["views"]) for m in model}
    assert all((r["title"], r["views"]) in by_id for r in got)
    ratios = sorted(
        (half_up(Fraction(m["views"], m["cost"])) for m in model if m["cost"]), reverse=True
    )[:5]
    value = jobs.refreshed_top_by_value(spark, root).collect()
    assert [r["views_per_euro"] for r in value] == ratios


def test_staging_keeps_the_latest_row(spark, case):
    root, model = case
    got = {r["comic_id"]: (r["title"], r["year"], r["published_date"]) for r in jobs.staging(spark, root).collect()}
    assert got == {m["comic_id"]: (m["title"], m["year"], m["date"]) for m in model}
