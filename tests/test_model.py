"""Staging, dimension, fact and the reports on hand-made edge rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelsmith import schemas
from panelsmith.operators import aggregates, topk
from panelsmith.operators.dedup import dedup_latest
from panelsmith.plans import model

EARLY = dt.datetime(2024, 1, 1)
LATE = dt.datetime(2024, 1, 2)


def raw_row(cid, title, fetched, **text):
    base = dict(
        comic_id=cid, month=1, day=2, year=2020, title=title, safe_title="s", alt="a",
        img_url="i", transcript="", news="", link="", published_date=dt.date(2020, 1, 2),
        fetched_at=fetched, source_url=f"https://feed.example.invalid/{cid}/info.0.json",
        raw_json="{}",
    )
    base.update(text)
    return tuple(base[c] for c in schemas.RAW_COLUMNS)


@pytest.fixture
def edge_raw(spark):
    rows = [
        raw_row(1, "Old", EARLY),
        raw_row(1, "  New Name ", LATE),
        raw_row(2, "1337", EARLY),
        raw_row(3, "   ", EARLY),
        raw_row(4, "Café 2", EARLY),
        raw_row(5, None, EARLY),
        raw_row(6, "\tX\n", EARLY),
        raw_row(7, "　Ünï cödé ", EARLY, safe_title="", alt="  ", transcript=" a "),
    ]
    return spark.createDataFrame(rows, schemas.RAW)


def test_staging_edge_rows(edge_raw):
    got = {r["comic_id"]: r for r in model.staging(edge_raw).collect()}
    assert got[1]["title"] == "New Name" and got[1]["title_letter_count"] == 7
    assert got[2]["title"] == "1337" and got[2]["title_letter_count"] == 0
    assert got[3]["title"] == "" and got[3]["title_letter_count"] == 0
    assert got[4]["title"] == "Café 2" and got[4]["title_letter_count"] == 3
    assert got[5]["title"] is None and got[5]["title_letter_count"] is None
    assert got[6]["title"] == "X" and got[6]["title_letter_count"] == 1
    assert got[7]["title"] == "Ünï cödé"
    assert got[7]["safe_title"] is None and got[7]["alt"] is None and got[7]["transcript"] == "a"
    assert got[1]["transcript"] is None and got[1]["news"] is None
    assert list(model.staging(edge_raw).columns) == schemas.STAGING_COLUMNS


def test_fact_and_kpi_on_edge_rows(spark, edge_raw):
    m = model.model(edge_raw.where("comic_id <= 6"))
    got = {r["comic_id"]: r for r in m.collect()}
    expected = {
        1: (1316, 3.99, 35), 2: (3403, 7.23, 0), 3: (3855, 8.52, 0),
        4: (8885, 6.57, 15), 5: (3148, 7.44, None), 6: (6433, 8.88, 5),
    }
    for cid, (views, score, cost) in expected.items():
        assert (got[cid]["views"], got[cid]["review_score"], got[cid]["cost_eur"]) == (views, score, cost)
    kpi = aggregates.kpi_summary(m).first().asDict()
    # The mean score is exactly 7.105, so it also checks half-up rounding.
    assert kpi == {
        "total_comics": 6, "avg_views": 4506.67, "avg_review_score": 7.11,
        "total_cost_eur": 55.0, "avg_cost_eur": 11.0,
    }
    vpe = {r["comic_id"]: r["views_per_euro"] for r in topk.fact_views_per_euro(m).collect()}
    assert vpe == {1: 37.6, 2: None, 3: None, 4: 592.33, 5: None, 6: 1286.6}


def test_dim_and_fact_build(spark, edge_raw):
    dim = model.dim_build(model.staging(edge_raw))
    assert dim.columns == schemas.DIM_COLUMNS
    fact = model.fact_build(dim)
    assert fact.columns == schemas.FACT_COLUMNS
    again = model.fact_build(model.dim_build(model.staging(edge_raw)))
    assert sorted(fact.collect()) == sorted(again.collect())


def test_dedup_is_idempotent_and_partition_independent(spark, data_dir):
    raw = spark.read.schema(schemas.RAW).parquet(f"{data_dir}/odd/raw_comics.parquet")
    once = dedup_latest(raw)
    twice = dedup_latest(once)
    shuffled = dedup_latest(raw.repartition(13, F.rand(3)))
    a = sorted(once.collect())
    assert a == sorted(twice.collect())
    assert a == sorted(shuffled.collect())
    assert once.count() == raw.select("comic_id").distinct().count()


def test_half_up_rounding_of_means(spark):
    from panelsmith.functions.measures import rounded_ratio

    df = spark.createDataFrame(
        [(23, 40), (-23, 40), (1, 8), (5, 2), (0, 3), (7, 0)], "s bigint, n bigint"
    )
    got = [r[0] for r in df.select(rounded_ratio(F.col("s"), F.col("n"))).collect()]
    assert got == [0.58, -0.58, 0.13, 2.5, 0.0, None]


def test_refreshed_reports_one_row_per_comic(spark, data_dir):
    from panelsmith import jobs

    root = f"{data_dir}/sf0.01"
    kpi = jobs.refreshed_kpi_summary(spark, root).first()
    ids = spark.read.parquet(f"{root}/raw_comics.parquet").select("comic_id").distinct().count()
    assert kpi["total_comics"] == ids
    years = jobs.refreshed_yearly_summary(spark, root).collect()
    assert sum(r["total_comics"] for r in years) == ids
    assert [r["publish_year"] for r in years] == sorted(r["publish_year"] for r in years)
    top = jobs.refreshed_top_by_views(spark, root).collect()
    assert len(top) == 5
    assert [r["views"] for r in top] == sorted((r["views"] for r in top), reverse=True)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_narrow_model_reads_agree_with_full_model(spark, data_dir, scale):
    raw = spark.read.schema(schemas.RAW).parquet(f"{data_dir}/{scale}/raw_comics.parquet")
    full = {r["comic_id"]: r for r in model.model(raw).collect()}
    for columns in range(1, len(model.TIE_ORDER)):
        kept = ["comic_id", "views", "review_score", "cost_eur", "title_letter_count", "title"]
        narrow = model.model(raw, columns).collect()
        assert len(narrow) == len(full)
        for r in narrow:
            assert all(r[c] == full[r["comic_id"]][c] for c in kept), (columns, r["comic_id"])


def test_refreshed_kpi_reads_only_id_time_and_title(spark, data_dir):
    from panelsmith import jobs

    plan = jobs.refreshed_kpi_summary(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    schema_part = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema_part.startswith("struct<comic_id:bigint,title:string,fetched_at:timestamp>")


def test_top_pairs_skips_rows_without_a_partner(spark):
    from panelsmith.operators.topk import top_pairs

    # Made-up sides: only ids divisible by 97 have a partner, so the best
    # driving rows mostly have none.
    driving = spark.range(1, 5001).select(F.col("id").alias("comic_id"), (F.col("id") * 3).alias("v"))
    partner = spark.range(1, 5001).where("id % 97 = 0").select(
        F.col("id").alias("comic_id"), F.lit("p").alias("t")
    )
    expected = [(i * 3, "p") for i in sorted(range(97, 5001, 97), reverse=True)[:5]]
    got = top_pairs(driving, partner, [F.col("v").desc()], 5, ["v", "t"])
    assert [tuple(r) for r in got.collect()] == expected
    none = top_pairs(driving, partner.limit(0), [F.col("v").desc()], 5, ["v", "t"])
    assert none.count() == 0


def test_ties_on_fetch_time_are_broken_by_raw_title(spark):
    rows = [raw_row(1, "a ", EARLY), raw_row(1, " b", EARLY)]
    staged = model.staging(spark.createDataFrame(rows, schemas.RAW)).collect()
    assert [r["title"] for r in staged] == ["b"]


def test_distinct_estimate_ignores_order_and_partitioning(spark, data_dir):
    raw = spark.read.schema(schemas.RAW).parquet(f"{data_dir}/sf0.01/raw_comics.parquet")
    base = aggregates.approx_distinct(raw).first()["distinct_ids"]
    for parts in (1, 7, 31):
        shuffled = raw.repartition(parts, F.rand(parts)).sortWithinPartitions(F.rand(1))
        assert aggregates.approx_distinct(shuffled).first()["distinct_ids"] == base
    doubled = raw.unionByName(raw)
    assert aggregates.approx_distinct(doubled).first()["distinct_ids"] == base


def test_results_do_not_depend_on_ansi_mode(spark, data_dir):
    from panelsmith import jobs

    root = f"{data_dir}/odd"
    picked = (jobs.kpi_summary, jobs.views_per_euro, jobs.feed_fetch, jobs.refreshed_kpi_summary,
              jobs.yearly_summary, jobs.check_report)

    def snapshot():
        return {j.__name__: sorted(str(tuple(r)) for r in j(spark, root).collect()) for j in picked}

    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = snapshot()
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert snapshot() == strict
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_means_leave_out_nan_scores(spark):
    from panelsmith.operators.aggregates import kpi_summary

    rows = [(1, 10, float("nan"), 5), (2, 20, 2.0, 5), (3, None, None, None)]
    fact = spark.createDataFrame(rows, "comic_id long, views long, review_score double, cost_eur long")
    assert kpi_summary(fact).first()["avg_review_score"] == 2.0
