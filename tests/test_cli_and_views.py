"""The command-line runner, SQL views and a key that holds a third of all rows."""

import datetime as dt

from panelsmith import schemas
from panelsmith.__main__ import main
from panelsmith.operators import aggregates, checks
from panelsmith.plans import model
from panelsmith.session import register_views


def test_report_command(spark, data_dir, workdir):
    out = f"{workdir}/kpi"
    assert main(["report", "kpi_summary", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_gate_command_fails_on_dirty_tables(spark, data_dir):
    assert main(["gate", f"{data_dir}/odd"]) == 1


def test_sql_views(spark, data_dir):
    names = register_views(spark, f"{data_dir}/sf0.01")
    assert "stg_comics" in names
    staged = spark.sql("SELECT count(*) AS n FROM stg_comics").first()["n"]
    ids = spark.sql("SELECT count(DISTINCT comic_id) AS n FROM raw_comics").first()["n"]
    assert staged == ids
    joined = spark.sql(
        "SELECT count(*) AS n FROM comic_dim d JOIN comic_metrics f ON d.comic_id = f.comic_id"
    ).first()["n"]
    assert joined > 0


def test_hot_key_keeps_results_whole(spark):
    """One comic id holds a third of all rows, fetched at many times."""
    t0 = dt.datetime(2024, 1, 1)
    hot = [
        (7, 1, 1, 2020, f"Take {i}", None, None, None, None, None, None, dt.date(2020, 1, 1),
         t0 + dt.timedelta(seconds=i), "u", "{}")
        for i in range(3000)
    ]
    cold = [
        (i, 1, 1, 2020, f"Comic {i}", None, None, None, None, None, None, dt.date(2020, 1, 1), t0, "u", "{}")
        for i in range(8, 6008)
    ]
    raw = spark.createDataFrame(hot + cold, schemas.RAW).repartition(16)
    staged = model.staging(raw)
    assert staged.count() == 6001
    assert staged.where("comic_id = 7").first()["title"] == "Take 2999"
    dim = model.dim_build(staged)
    doubled = dim.unionByName(dim.where("comic_id = 7"))
    fact = model.fact_build(dim).unionByName(model.fact_build(dim).where("comic_id = 7"))
    report = {(r["suite"], r["check_name"]): r["failed_records"] for r in checks.check_report(doubled, fact).collect()}
    assert report[("dim", "duplicate_comic_id")] == 1
    assert report[("relationship", "invalid_cost_logic")] == 0
    years = aggregates.yearly_summary(doubled, fact).collect()
    assert years[0]["total_comics"] == 6000 + 4


def test_top_k_with_a_key_repeated_on_both_sides(spark):
    """3,000 fact rows and 3,000 dimension rows share one id: a plain join
    would build 9 million pairs; the report joins only its bounded
    candidates."""
    from panelsmith.operators import topk

    hot_fact = [(7, 9999, 5.0, 10)] * 3000
    cold_fact = [(i, i % 9000, 5.0, 10) for i in range(8, 6008)]
    fact = spark.createDataFrame(hot_fact + cold_fact, schemas.FACT).repartition(8)
    d = dt.date(2020, 1, 1)
    hot_dim = [(7, "Hot", None, None, None, None, None, None, d, 2020, 1, 1, 2)] * 3000
    cold_dim = [(i, f"C{i}", None, None, None, None, None, None, d, 2020, 1, 1, 1) for i in range(8, 6008)]
    dim = spark.createDataFrame(hot_dim + cold_dim, schemas.DIM).repartition(8)
    got = topk.top_by_views(dim, fact).collect()
    assert [(r["title"], r["views"]) for r in got] == [("Hot", 9999)] * 5
