"""Scheduled and one-off runs that chain loading, gating, refresh and checks.

A run returns what it produced (a report DataFrame) together with its
verdict; ``raise_for_failure`` turns a failed verdict into an exception after
the report has been produced, so one run shows every failure.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators import checks
from ..sources import feed as feedsrc
from ..sources import tables
from . import ingest, model

LOADED = "loaded"
NOTHING_NEW = "nothing_new"
LOAD_FAILED = "load_failed"


class RunFailed(RuntimeError):
    """A run ended in failure; ``report`` holds what it produced first."""


@dataclass
class GateVerdict:
    rows_loaded: int
    reason: str
    passed: bool

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.rows_loaded, self.reason, self.passed)],
            "rows_loaded bigint, reason string, passed boolean",
        )


def freshness_gate(load: ingest.IncrementalResult) -> GateVerdict:
    """Pass only when the strict load succeeded and loaded at least one row."""
    if load.outcome == ingest.FAILED:
        return GateVerdict(0, LOAD_FAILED, False)
    if load.rows_loaded == 0:
        return GateVerdict(0, NOTHING_NEW, False)
    return GateVerdict(load.rows_loaded, LOADED, True)


@dataclass
class RunResult:
    report: DataFrame
    failures: list = field(default_factory=list)
    reason: str | None = None

    @property
    def passed(self) -> bool:
        return self.reason is None and not self.failures

    def raise_for_failure(self) -> DataFrame:
        if self.reason is not None:
            raise RunFailed(self.reason)
        if self.failures:
            raise checks.QualityGateFailed(self.failures)
        return self.report


def _empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.CHECK_REPORT)


def _refresh_and_check(
    spark: SparkSession, raw_path: str, dim_path: str | tables.SwitchedTable, fact_path: str | tables.SwitchedTable
) -> RunResult:
    refreshed = model.refresh_model(tables.read_raw(spark, raw_path), dim_path, fact_path)
    try:
        refreshed.raise_for_failures()
        failures = []
    except checks.QualityGateFailed as failed:
        failures = failed.failures
    return RunResult(refreshed.report, failures)


def scheduled_run(
    spark: SparkSession,
    raw_path: str,
    feed: DataFrame,
    dim_path: str | tables.SwitchedTable,
    fact_path: str | tables.SwitchedTable,
    head_url: str = feedsrc.HEAD_URL,
) -> RunResult:
    """Strict load, freshness gate, then (only after a pass) rebuild of the
    dimension and fact from the extended raw table and all twelve checks.
    A failed gate rebuilds nothing and reports no rows."""
    load = ingest.incremental_load(spark, raw_path, feed, head_url)
    verdict = freshness_gate(load)
    if not verdict.passed:
        return RunResult(_empty_report(spark), reason=f"freshness gate: {verdict.reason}")
    return _refresh_and_check(spark, raw_path, dim_path, fact_path)


def backfill_and_refresh(
    spark: SparkSession,
    raw_path: str,
    feed: DataFrame,
    rejects_path: str,
    dim_path: str | tables.SwitchedTable,
    fact_path: str | tables.SwitchedTable,
    head_url: str = feedsrc.HEAD_URL,
) -> RunResult:
    """First historical load: backfill every missing id (writing the reject
    table), then rebuild and check the model on the extended raw table."""
    ingest.backfill_load(spark, raw_path, feed, rejects_path, head_url)
    return _refresh_and_check(spark, raw_path, dim_path, fact_path)


@dataclass
class PollResult:
    attempts: int
    load: ingest.IncrementalResult
    verdict: GateVerdict

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [
                (
                    self.attempts,
                    self.load.outcome,
                    self.load.latest_loaded_before_run,
                    self.load.latest_api_comic_id,
                    self.load.rows_loaded,
                    self.verdict.passed,
                )
            ],
            "poll_attempts int, outcome string, latest_loaded_before_run bigint, "
            "latest_api_comic_id bigint, rows_loaded bigint, passed boolean",
        )


# Polling window of the scheduled run: a strict load every 30 minutes, at most
# 24 attempts.
POLL_INTERVAL_SECONDS = 1800
POLL_ATTEMPTS = 24


def poll_and_load(
    spark: SparkSession,
    raw_path: str,
    read_feed: Callable[[], DataFrame],
    interval_seconds: float = POLL_INTERVAL_SECONDS,
    max_attempts: int = POLL_ATTEMPTS,
    sleep: Callable[[float], None] = time.sleep,
    head_url: str = feedsrc.HEAD_URL,
) -> PollResult:
    """Run the strict load until it loads new comics or the window ends.

    ``read_feed`` re-reads the landed feed on every attempt, so fetches that
    land between polls are seen. A failed strict load stops polling at once:
    retrying cannot repair it. There is no sleep after the last attempt.
    """
    load = None
    for attempt in range(1, max_attempts + 1):
        load = ingest.incremental_load(spark, raw_path, read_feed(), head_url)
        verdict = freshness_gate(load)
        if verdict.passed or load.outcome == ingest.FAILED:
            return PollResult(attempt, load, verdict)
        if attempt < max_attempts:
            sleep(interval_seconds)
    return PollResult(max_attempts, load, freshness_gate(load))


# The schedule, in half hours since 1970 (UTC): runs start at 09:00 on Monday,
# Wednesday and Friday.
_DAY, _START, _RUN_DAYS = 48, 18, (0, 2, 4)


def polling_backtest(feed: DataFrame, raw: DataFrame, head_url: str = feedsrc.HEAD_URL) -> DataFrame:
    """What the polling schedule would have found on the landed head polls: one
    row per run with ``run_at``, ``polls`` (reads of the feed head), ``outcome``
    and ``new_ids``.

    A run reads the head every 30 minutes until it exceeds the mark, which
    starts at raw's largest id and rises to each head found. Polls are reduced
    to one head per half hour first, so what is ordered and folded after that
    grows with the calendar only, not with the feed.
    """
    width = POLL_INTERVAL_SECONDS * 1_000_000
    polls = feedsrc.counted_polls(feed, head_url).where("num is not null and fetched_at is not null")
    moment = F.unix_micros("fetched_at")
    slot = F.call_function("div", moment + width - 1, F.lit(width).cast("bigint"))  # the first read that sees the poll
    heads = polls.groupBy(slot.alias("slot")).agg(
        F.max("num").alias("head"), F.min(moment).alias("first"), F.max(moment).alias("last")
    )
    day = F.explode(F.expr(f"sequence(first div {width * _DAY}, last div {width * _DAY})"))
    runs = (
        heads.agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .where("first is not null")
        .select("first", "last", day.alias("day"))
        .where(F.pmod(F.col("day") + 3, F.lit(7)).isin(*_RUN_DAYS))  # day 0 was a Thursday
        .withColumn("run", F.col("day") * _DAY + _START)
        .where((F.col("run") * width).between(F.col("first"), F.col("last")))
    )
    reads = runs.select("run", F.explode(F.expr(f"sequence(run, run + {POLL_ATTEMPTS - 1})")).alias("slot"))
    known = heads.select("slot", "head", F.lit(None).cast("bigint").alias("run"))
    so_far = Window.orderBy("slot").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = known.unionByName(reads.withColumn("head", F.lit(None).cast("bigint"))).withColumn("head", F.max("head").over(so_far))
    per_run = seen.where("run is not null").groupBy("run").agg(F.sort_array(F.collect_list("head")).alias("heads"))
    folded = F.expr(f"""
        aggregate(
          array_sort(runs),
          struct({ingest.loaded_mark(raw)}L AS mark, cast(array() AS array<struct<run: bigint, polls: bigint, new_ids: bigint>>) AS found),
          (state, r) -> struct(
            coalesce(try_element_at(filter(r.heads, h -> h > state.mark), 1), state.mark) AS mark,
            concat(state.found, array(struct(
              r.run AS run,
              cast(least(size(filter(r.heads, h -> h <= state.mark)) + 1, {POLL_ATTEMPTS}) AS bigint) AS polls,
              coalesce(try_element_at(filter(r.heads, h -> h > state.mark), 1) - state.mark, 0L) AS new_ids
            ))) AS found
          ),
          state -> state.found
        )""")
    return per_run.agg(F.collect_list(F.struct("run", "heads")).alias("runs")).select(F.inline(folded)).select(
        F.timestamp_seconds(F.col("run") * POLL_INTERVAL_SECONDS).alias("run_at"),
        "polls",
        F.when(F.col("new_ids") > 0, LOADED).otherwise(NOTHING_NEW).alias("outcome"),
        "new_ids",
    )


def _gate_sql():
    from .ingest import INCREMENTAL_LOAD_SQL

    return f"""
SELECT CASE WHEN outcome = 'failed' THEN 0 ELSE rows_loaded END AS rows_loaded,
       CASE WHEN outcome = 'failed' THEN 'load_failed'
            WHEN rows_loaded = 0 THEN 'nothing_new' ELSE 'loaded' END AS reason,
       outcome <> 'failed' AND rows_loaded > 0 AS passed
FROM ({INCREMENTAL_LOAD_SQL})
"""


# Reference SQL (DuckDB) over ``raw_comics`` and ``feed_fetches``.
FRESHNESS_GATE_SQL = _gate_sql()


def live_feed(
    spark: SparkSession,
    raw_path: str,
    landing_path: str,
    base_url: str,
    timeout: float | None = None,
) -> Callable[[], DataFrame]:
    """A feed reader for :func:`poll_and_load` that fetches as it polls.

    Each call polls the feed head, fetches every id above the loaded mark up
    to that head, lands all attempts once in ``landing_path`` and returns the
    landed table. Pass ``head_url=fetcher.head_url(base_url)`` to the poll.
    """
    from ..sources import fetcher

    wait = fetcher.DEFAULT_TIMEOUT if timeout is None else timeout

    def read() -> DataFrame:
        fetcher.land_attempts(fetcher.fetch_head(spark, base_url, wait), landing_path)
        landed = tables.read_feed(spark, landing_path)
        head = ingest.latest_feed_id(landed, fetcher.head_url(base_url))
        mark = ingest.loaded_mark(tables.raw_before_load(spark, raw_path))
        if head > mark:
            pending = ingest.pending_ids(spark, mark, head)
            fetcher.land_attempts(fetcher.fetch_comics(pending, base_url, wait), landing_path)
        return tables.read_feed(spark, landing_path)

    return read
