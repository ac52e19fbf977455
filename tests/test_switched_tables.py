"""Catalog tables that are replaced at once."""

import uuid

import pytest
from pyspark.sql import functions as F

from panelsmith import schemas
from panelsmith.operators import aggregates, checks, joins
from panelsmith.plans import ingest, model
from panelsmith.sources import tables


@pytest.fixture
def raw(spark, data_dir):
    return tables.read_raw(spark, f"{data_dir}/odd/raw_comics.parquet")


def new_table(workdir):
    return tables.SwitchedTable(f"t_{uuid.uuid4().hex}", f"{workdir}/it's here")


def test_readers_see_the_old_rows_or_the_new_ones(spark, workdir):
    table = new_table(workdir)
    assert tables.replace_table(spark.range(5), table) == 5
    started = table.read(spark)
    old = table.location(spark)
    assert tables.replace_table(spark.range(10, 13), table) == 3
    assert sorted(r["id"] for r in table.read(spark).collect()) == [10, 11, 12]
    assert started.count() == 5 and table.location(spark) != old  # a running query keeps its files
    assert tables.replace_table(spark.range(0), table) == 0 and table.read(spark).count() == 0
    with pytest.raises(ValueError, match="other columns"):
        tables.replace_table(spark.range(2).withColumn("more", F.lit(1)), table)


def test_a_stopped_replacement_changes_nothing(spark, workdir):
    table = new_table(workdir)
    tables.replace_table(spark.range(100), table)
    failing = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        tables.replace_table(failing, table)
    assert table.read(spark).count() == 100


def test_refresh_switches_both_tables_once_both_are_written(spark, workdir, raw, monkeypatch):
    dim, fact = new_table(workdir), new_table(workdir)
    first = model.refresh_model(raw.where("comic_id < 100"), dim, fact)
    build = model.fact_build

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(model, "fact_build", stop)
    with pytest.raises(RuntimeError):
        model.refresh_model(raw, dim, fact)
    assert dim.read(spark).count() == fact.read(spark).count() == first.dim_rows
    monkeypatch.setattr(model, "fact_build", build)
    result = model.refresh_model(raw, dim, fact)
    assert dim.read(spark).count() == fact.read(spark).count() == result.dim_rows == raw.select("comic_id").distinct().count()
    assert dim.read(spark).columns == schemas.DIM_COLUMNS and result.report.count() == 12


def test_compaction_and_loads_of_a_switched_raw_table(spark, workdir, raw):
    table = new_table(workdir)
    tables.replace_table(raw.union(raw.limit(7)), table)
    before, after = ingest.compact_raw(spark, table).first()
    assert (before, after) == (raw.count() + 7, raw.distinct().count())
    ingest.append_raw(spark, table.location(spark), raw.limit(2))
    spark.catalog.refreshTable(table.name)
    assert table.read(spark).count() == after + 2


def test_bucketed_tables_are_joined_and_checked_without_a_shuffle(spark, workdir, raw):
    dim, fact = (tables.SwitchedTable(f"t_{uuid.uuid4().hex}", f"{workdir}/{name}", buckets=4) for name in ("dim", "fact"))
    for part in (raw.where("comic_id < 300"), raw):  # created, then switched
        result = model.refresh_model(part, dim, fact)
    plain = [tables.read_table(spark, table.location(spark), schema) for table, schema in ((dim, schemas.DIM), (fact, schemas.FACT))]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = joins.star_join(dim.read(spark), fact.read(spark))
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert sorted(joined.collect(), key=str) == sorted(joins.star_join(*plain).collect(), key=str)
        assert joined.count() == result.dim_rows == raw.select("comic_id").distinct().count()
        # Only the last step, which brings a few figures together, is left of the shuffles.
        for report in (checks.relationship_checks, lambda fact, dim: aggregates.yearly_summary(dim, fact)):
            plan = report(fact.read(spark), dim.read(spark))._jdf.queryExecution().executedPlan().toString()
            assert "hashpartitioning(comic_id" not in plan
            assert sorted(report(fact.read(spark), dim.read(spark)).collect()) == sorted(report(plain[1], plain[0]).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    names = [table.name for table in spark.catalog.listTables() if table.name.startswith((dim.name, fact.name))]
    assert sorted(names) == sorted([dim.name, fact.name])
