"""Fetching the feed: one HTTP GET per comic id, run in Spark tasks.

The feed serves ``<base>/<id>/info.0.json`` for every comic and
``<base>/info.0.json`` for the newest one. Attempts are fetched inside
``mapInPandas`` tasks over an id DataFrame; the partition count times the
per-task concurrency caps the requests in flight, and every attempt becomes a
row of the landed table's schema. Because a retried task would fetch again and see a different
clock, attempts are written to the landing table once with
:func:`land_attempts`; loaders read that table, never the live fetch.

``file://`` URLs are read as a feed whose missing files answer 404.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from . import tables

# Ship this module's code with the fetch tasks, so that executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Seconds to wait for a response before the attempt counts as failed.
DEFAULT_TIMEOUT = 30.0

# Requests each fetch task keeps in flight.
DEFAULT_CONCURRENCY = 4

# Answer for a missing file of a ``file://`` feed.
_NOT_FOUND = "<html><body>404 Not Found</body></html>"


def comic_url(base_url: str, comic_id: int) -> str:
    return f"{base_url.rstrip('/')}/{comic_id}/info.0.json"


def head_url(base_url: str) -> str:
    return f"{base_url.rstrip('/')}/info.0.json"


def _get(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """(status, body, transport error) of one GET. Local files are opened
    directly, which takes a tenth of the time of a request."""
    try:
        if url.startswith("file:///") and "#" not in url:
            with open(urllib.request.url2pathname(url.removeprefix("file://")), "rb") as file:
                return 200, file.read().decode("utf-8", errors="replace"), None
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return status, response.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace"), None
    except urllib.error.URLError as err:
        if url.startswith("file:") and isinstance(err.reason, FileNotFoundError):
            return 404, _NOT_FOUND, None
        return None, None, str(err.reason)
    except FileNotFoundError:
        return 404, _NOT_FOUND, None
    except (TimeoutError, OSError) as err:
        return None, None, str(err) or type(err).__name__


_TASK_BITS, _SEQUENCE_BITS = 16, 6


def _attempt_ids(partition: int):
    """Time-ordered 64-bit attempt ids: milliseconds in the high bits, then the
    task, then a sequence within the millisecond. Polls of the head have task 0
    and comics the partition plus one. A task that uses up a millisecond's
    sequence goes on in the next one, so it never gives an id twice."""
    if partition + 1 >= 1 << _TASK_BITS:
        raise ValueError(f"attempt ids have room for {(1 << _TASK_BITS) - 1} partitions of requests")
    last = 0

    def next_id(at_seconds: float, is_head: bool = False) -> int:
        nonlocal last
        last = max(last + 1, int(at_seconds * 1000) << _SEQUENCE_BITS)
        millis, sequence = last >> _SEQUENCE_BITS, last & ((1 << _SEQUENCE_BITS) - 1)
        if millis >= 1 << 41:
            raise OverflowError("the clock is beyond the range of attempt ids")
        task = 0 if is_head else partition + 1
        return (millis << (_TASK_BITS + _SEQUENCE_BITS)) | (task << _SEQUENCE_BITS) | sequence

    return next_id


def _utc_micros(seconds: float) -> pd.Timestamp:
    return pd.Timestamp(int(round(seconds * 1_000_000)), unit="us", tz="UTC")


def _fetcher(base_url: str, timeout: float, clock: Callable[[], float], concurrency: int):
    # Captured as plain values, so the task needs nothing of the package.
    columns = [f.name for f in schemas.FEED_FETCHES.fields]

    def one(requested: int | None):
        url = head_url(base_url) if requested is None else comic_url(base_url, requested)
        sent = clock()
        status, body, error = _get(url, timeout)
        return requested, url, sent, clock(), status, body, error

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        next_id = _attempt_ids(ctx.partitionId() if ctx else 0)
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            # Threads only pay where requests wait for an answer.
            each = map if base_url.startswith("file:///") else pool.map
            for batch in batches:
                wanted = [None if pd.isna(v) else int(v) for v in batch["requested_id"]]
                rows = [
                    (next_id(sent, requested is None), requested, url, _utc_micros(sent), _utc_micros(landed),
                     status, body, error)
                    for requested, url, sent, landed, status, body, error in each(one, wanted)
                ]
                frame = pd.DataFrame(rows, columns=columns)
                frame["requested_id"] = frame["requested_id"].astype("Int64")
                frame["http_status"] = frame["http_status"].astype("Int32")
                yield frame

    return fetch


def fetch_comics(
    ids: DataFrame,
    base_url: str,
    timeout: float = DEFAULT_TIMEOUT,
    clock: Callable[[], float] = time.time,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """One attempt per row of ``ids`` (column ``comic_id``), as rows of the
    landed table. Each task keeps at most ``concurrency`` requests in flight,
    so the feed sees at most partitions x concurrency at once. Lazy; the
    requests run when the result is written."""
    requests = ids.select(F.col("comic_id").cast("bigint").alias("requested_id"))
    return requests.mapInPandas(
        _fetcher(base_url, timeout, clock, concurrency), schemas.FEED_FETCHES
    )


def fetch_head(
    spark: SparkSession,
    base_url: str,
    timeout: float = DEFAULT_TIMEOUT,
    clock: Callable[[], float] = time.time,
) -> DataFrame:
    """One poll of the latest-comic endpoint (requested_id NULL)."""
    poll = spark.createDataFrame([(None,)], "requested_id bigint")
    return poll.mapInPandas(_fetcher(base_url, timeout, clock, 1), schemas.FEED_FETCHES)


def land_attempts(attempts: DataFrame, landing_path: str) -> int:
    """Append fetched attempts to the landing table in one write, so each
    request is made once; returns the attempts landed."""
    return tables.append_rows(attempts, landing_path)
