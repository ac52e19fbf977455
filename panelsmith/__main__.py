"""Command-line runner.

    python -m panelsmith report NAME TABLES_DIR [--out PATH] [--show N]
    python -m panelsmith scheduled-run TABLES_DIR
    python -m panelsmith backfill-and-refresh TABLES_DIR
    python -m panelsmith refresh TABLES_DIR
    python -m panelsmith gate TABLES_DIR
    python -m panelsmith poll-and-refresh TABLES_DIR --base-url URL [--interval S] [--attempts N]

``poll-and-refresh`` fetches from a live feed: it polls the head every
``--interval`` seconds, at most ``--attempts`` times, lands the attempts in the
table directory's feed table, loads strictly, then rebuilds and checks the
model. ``report`` runs one read-only job (see ``panelsmith.jobs``) and shows it or
writes it as Parquet. The run commands work on the tables under TABLES_DIR in
place and exit with status 1 after printing the report when the run fails
(freshness gate or a data-quality check), so a scheduler sees the failure.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .operators import checks
from .plans import model, runs
from .session import build_session
from .sources import tables

REPORTS = {
    name: fn
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
}


def _paths(root: str) -> dict[str, str]:
    return {
        name: tables.table_path(root, name)
        for name in (tables.FEED_TABLE, tables.RAW_TABLE, tables.DIM_TABLE, tables.FACT_TABLE)
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panelsmith")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one read-only job")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("tables_dir")
    rep.add_argument("--out", help="write the result as Parquet here")
    rep.add_argument("--show", type=int, default=20, help="rows to print")
    for command, text in (
        ("scheduled-run", "strict load, freshness gate, rebuild and checks"),
        ("backfill-and-refresh", "fill every missing id, then rebuild and check"),
        ("refresh", "rebuild dimension and fact from raw, then check"),
        ("gate", "run the twelve checks on the stored tables"),
    ):
        sub.add_parser(command, help=text).add_argument("tables_dir")
    poll = sub.add_parser("poll-and-refresh", help="poll a live feed, load, rebuild, check")
    poll.add_argument("tables_dir")
    poll.add_argument("--base-url", required=True)
    poll.add_argument("--interval", type=float, default=runs.POLL_INTERVAL_SECONDS)
    poll.add_argument("--attempts", type=int, default=runs.POLL_ATTEMPTS)
    args = parser.parse_args(argv)
    spark = build_session()

    if args.command == "report":
        df = REPORTS[args.name](spark, args.tables_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0

    p = _paths(args.tables_dir)
    if args.command == "poll-and-refresh":
        from .sources import fetcher

        read = runs.live_feed(spark, p[tables.RAW_TABLE], p[tables.FEED_TABLE], args.base_url)
        polled = runs.poll_and_load(
            spark, p[tables.RAW_TABLE], read, args.interval, args.attempts,
            head_url=fetcher.head_url(args.base_url),
        )
        polled.as_frame(spark).show(truncate=False)
        if not polled.verdict.passed:
            print(f"run failed: freshness gate: {polled.verdict.reason}", file=sys.stderr)
            return 1
        refreshed = model.refresh_model(
            tables.read_raw(spark, p[tables.RAW_TABLE]), p[tables.DIM_TABLE], p[tables.FACT_TABLE]
        )
        refreshed.report.orderBy("suite", "check_name").show(20, truncate=False)
        try:
            refreshed.raise_for_failures()
        except checks.QualityGateFailed as failed:
            print(f"run failed: {failed}", file=sys.stderr)
            return 1
        return 0
    feed = tables.read_feed(spark, p[tables.FEED_TABLE])
    if args.command == "scheduled-run":
        result = runs.scheduled_run(spark, p[tables.RAW_TABLE], feed, p[tables.DIM_TABLE], p[tables.FACT_TABLE])
    elif args.command == "backfill-and-refresh":
        rejects = tables.table_path(args.tables_dir, "backfill_rejects")
        result = runs.backfill_and_refresh(
            spark, p[tables.RAW_TABLE], feed, rejects, p[tables.DIM_TABLE], p[tables.FACT_TABLE]
        )
    elif args.command == "refresh":
        refreshed = model.refresh_model(
            tables.read_raw(spark, p[tables.RAW_TABLE]), p[tables.DIM_TABLE], p[tables.FACT_TABLE]
        )
        result = runs.RunResult(refreshed.report)
        try:
            refreshed.raise_for_failures()
        except checks.QualityGateFailed as failed:
            result.failures = failed.failures
    else:
        report = checks.check_report(
            tables.read_dim(spark, p[tables.DIM_TABLE]), tables.read_fact(spark, p[tables.FACT_TABLE])
        )
        result = runs.RunResult(report)
        try:
            checks.enforce(report)
        except checks.QualityGateFailed as failed:
            result.failures = failed.failures
    result.report.orderBy("suite", "check_name").show(20, truncate=False)
    try:
        result.raise_for_failure()
    except (runs.RunFailed, checks.QualityGateFailed) as failed:
        print(f"run failed: {failed}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
