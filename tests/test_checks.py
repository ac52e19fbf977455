"""The twelve checks on dirty rows, on clean rows and on empty tables."""

import datetime as dt

import pytest

from panelsmith import schemas
from panelsmith.operators import checks, joins
from panelsmith.operators.aggregates import duplicate_keys


def _dim(spark, rows):
    full = [
        (cid, title, None, None, None, None, None, None, date, 2020, 1, 1, letters)
        for cid, title, date, letters in rows
    ]
    return spark.createDataFrame(full, schemas.DIM)


@pytest.fixture
def dirty(spark):
    d = dt.date
    dim_rows = (
        [(1, "a", d(2020, 1, 1), 1)]
        + [(2, "bb", d(2020, 1, 2), 2)] * 3
        + [(None, "c", d(2020, 1, 3), 1)] * 2
        + [(3, None, None, None), (4, "d", d(2020, 1, 4), -1)]
    )
    fact_rows = [
        (1, 0, 1.00, 5), (1, 10000, 10.00, 5), (2, 10001, 0.99, 11), (3, None, None, 7),
        (4, -1, 10.01, -5), (9, 5, 5.00, 5), (None, 5, 5.00, 5),
    ]
    return _dim(spark, dim_rows), spark.createDataFrame(fact_rows, schemas.FACT)


def as_dict(df):
    return {r["check_name"]: r["failed_records"] for r in df.collect()}


def test_dim_suite(dirty):
    dim, _ = dirty
    assert as_dict(checks.dim_checks(dim)) == {
        "null_comic_id": 2, "duplicate_comic_id": 2, "null_published_date": 1,
        "null_title": 1, "invalid_title_letter_count": 1,
    }


def test_fact_suite(dirty):
    _, fact = dirty
    assert as_dict(checks.fact_checks(fact)) == {
        "null_comic_id": 1, "duplicate_comic_id": 1, "invalid_views": 2,
        "invalid_review_score": 2, "invalid_cost_eur": 1,
    }


def test_relationship_suite(dirty):
    dim, fact = dirty
    assert as_dict(checks.relationship_checks(fact, dim)) == {
        "fact_row_missing_in_dim": 2, "invalid_cost_logic": 3,
    }
    orphans = sorted(joins.orphan_rows(fact, dim).collect(), key=lambda r: (r[0] is None, r[0]))
    assert [r["comic_id"] for r in orphans] == [9, None]
    mismatches = joins.rule_mismatch_rows(fact, dim).collect()
    assert sorted((r["comic_id"], r["cost_eur"], r["title_letter_count"]) for r in mismatches) == [
        (2, 11, 2)
    ] * 3


def test_duplicate_keys_lists_null_as_one_key(dirty):
    dim, _ = dirty
    got = {r["comic_id"]: r["cnt"] for r in duplicate_keys(dim).collect()}
    assert got == {2: 3, None: 2}


def test_report_on_empty_tables_has_twelve_zero_rows(spark):
    empty_dim = spark.createDataFrame([], schemas.DIM)
    empty_fact = spark.createDataFrame([], schemas.FACT)
    rows = checks.check_report(empty_dim, empty_fact).collect()
    assert len(rows) == 12
    assert all(r["failed_records"] == 0 for r in rows)
    assert {r["suite"] for r in rows} == {"dim", "fact", "relationship"}
    assert checks.enforce(checks.check_report(empty_dim, empty_fact))


def test_gate_reports_every_failure_then_raises(dirty):
    dim, fact = dirty
    report = checks.check_report(dim, fact)
    failing = checks.failing_checks(report).collect()
    assert len(failing) == 12
    with pytest.raises(checks.QualityGateFailed) as err:
        checks.enforce(report)
    assert len(err.value.failures) == 12


def test_null_values_pass_range_and_rule_checks(spark):
    dim = _dim(spark, [(1, "x", dt.date(2020, 1, 1), None)])
    fact = spark.createDataFrame([(1, None, None, None)], schemas.FACT)
    assert all(v == 0 for v in as_dict(checks.check_report(dim, fact)).values())
