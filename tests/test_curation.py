"""Publishing, repair, history and character jobs against plain versions of them."""

import collections
import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from panelsmith import schemas
from panelsmith.operators import aggregates, checks
from panelsmith.plans import characters, history, model, publishing, repair
from panelsmith.sources import tables


@pytest.fixture(params=["odd", "sf0.01"])
def root(data_dir, request):
    return f"{data_dir}/{request.param}"


def test_published_tables_pass_all_checks(spark, workdir, root):
    dim, fact = (tables.read_table(spark, f"{root}/{n}.parquet", s) for n, s in (("comic_dim", schemas.DIM), ("comic_metrics", schemas.FACT)))
    result = publishing.publish_clean_model(dim, fact, f"{workdir}/dim", f"{workdir}/fact", f"{workdir}/rejects")
    assert {r["failed_records"] for r in checks.check_report(result.dim, result.fact).collect()} == {0}
    assert result.dim.count() + result.dim_rejects.count() == dim.distinct().count()
    assert result.fact.count() + result.fact_rejects.count() == fact.distinct().count()
    assert result.fact_rejects.columns == [*schemas.FACT_COLUMNS, "failed_checks"]
    con = duckdb.connect()
    for name in ("comic_dim", "comic_metrics"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    want = con.execute(publishing.PUBLISH_CLEAN_MODEL_SQL).fetchall()
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in result.rejects().collect()) and want
    again = publishing.publish_clean_model(result.dim, result.fact, f"{workdir}/d2", f"{workdir}/f2", f"{workdir}/r2")
    assert again.rejects().count() == 0 and again.fact.count() == result.fact.count()


def test_history_equals_the_summary_of_each_month(spark, root):
    raw = tables.read_raw(spark, f"{root}/raw_comics.parquet")
    got = {r["month"]: tuple(r)[1:] for r in history.kpi_history(raw.union(raw.limit(50))).collect()}
    months = sorted(got)
    steps = {(b.year - a.year) * 12 + b.month - a.month for a, b in zip(months, months[1:], strict=False)}
    assert steps == {1}
    for month in {months[0], months[len(months) // 2], months[-1]}:
        end = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
        until = raw.where(F.col("fetched_at") < F.to_timestamp(F.lit(str(end))))
        assert got[month] == tuple(aggregates.kpi_summary(model.model(until, 1)).first())
    assert history.kpi_history(raw.limit(0)).count() == 0


def raw_rows(spark, rows):
    """Raw rows of (comic_id, transcript), each fetched an hour after the one before."""
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    made = [
        {**dict.fromkeys(schemas.RAW_COLUMNS), "comic_id": i, "transcript": text, "published_date": dt.date(2020, 1, 1 + (i or 0)), "fetched_at": start + dt.timedelta(hours=n)}
        for n, (i, text) in enumerate(rows)
    ]
    return spark.createDataFrame([tuple(r[c] for c in schemas.RAW_COLUMNS) for r in made], schemas.RAW)


def test_characters_speak_before_the_first_colon(spark):
    rows = [
        (1, "Ann: old version\nCy: gone"),
        (1, " 　ANN : hi: there\nBo: x\nann: again\n[[Sign: no]]\n((a: b))\n{{Title text: t}}\nno colon\n: nobody\n \t: nobody"),
        (2, "É: 1\nAnn: 2"), (3, None), (4, ""), (5, "Bo:"), (6, "é: other letters stay"),
    ]
    got = {r["character"]: r for r in characters.character_report(raw_rows(spark, rows)).collect()}
    figures = {name: (r["comics"], r["lines"], r["partners"], r["first_published"].day, r["last_published"].day) for name, r in got.items()}
    assert figures == {"ann": (2, 3, 2, 2, 3), "bo": (2, 2, 1, 2, 6), "É": (1, 1, 1, 3, 3), "é": (1, 1, 0, 7, 7)}
    views = {r["comic_id"]: r["views"] for r in model.model(raw_rows(spark, rows)).collect()}
    assert got["ann"]["avg_views"] == (views[1] + views[2]) / 2


def payload(**changed):
    """A made-up comic payload."""
    return {"num": 7, "month": "2", "day": "3", "year": "2020", "title": "It's \"é\"\n", "safe_title": None, "alt": "a", "img": "", "transcript": "", "news": "", "link": "", **changed}


def test_repair_takes_changed_columns_from_the_payload(spark, workdir):
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    right = (7, 2, 3, 2020, "It's \"é\"\n", None, "a", "", "", "", "", dt.date(2020, 2, 3))
    wrong = (7, 3, 2, 2020, "It's", "", "a", None, "", "", "", dt.date(2020, 3, 2))
    texts = [
        (right, json.dumps(payload()), "same"), (right, str(payload()), "same"), (wrong, str(payload()), "changed"), (wrong, json.dumps(payload()), "changed"),
        (wrong, "{'num': 7}", "unreadable"), (wrong, "not a payload", "unreadable"), (wrong, None, "unreadable"), (wrong, "", "unreadable"), (wrong, "[" * 5000, "unreadable"),
        (wrong, str(payload(month="x")), "unreadable"), (wrong, str(payload(day="30")), "unreadable"), (wrong, "__import__('os')", "unreadable"), (wrong, "{1: {2}}", "unreadable"),
    ]
    texts.append(texts[2])
    raw = spark.createDataFrame([(*columns, when, str(i), text) for i, (columns, text, _) in enumerate(texts)], schemas.RAW)
    report = sorted(repair.repair_raw(raw, f"{workdir}/repaired").collect(), key=lambda r: int(r["source_url"]))
    assert [r["status"] for r in report] == [status for _, _, status in texts]
    assert {tuple(r["changed_columns"]) for r in report if r["status"] == "changed"} == {("month", "day", "title", "safe_title", "img_url", "published_date")}
    repaired = tables.read_raw(spark, f"{workdir}/repaired")
    rows = sorted(repaired.collect(), key=lambda r: int(r["source_url"]))
    assert [tuple(r)[:12] for r in rows] == [wrong if status == "unreadable" else right for _, _, status in texts]
    assert [r["raw_json"] for r in rows] == [text for _, text, _ in texts]
    assert repair.compare_with_payload(repaired).where("status = 'changed'").count() == 0
