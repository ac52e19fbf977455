"""The live feed as a data source: ``spark.read`` and ``spark.readStream`` of
format ``comic_feed`` request comics and give rows of the landed table.

Options:

* ``url``: address that the feed is served under (needed)
* ``first``: least comic id to request (1)
* ``last``: greatest id of a batch read (the id that the feed announces)
* ``landed``: greatest id that an earlier run of a stream has landed (none)
* ``idsPerPartition``: ids that one task requests (500; 10,000 from local files,
  which take less time than starting a task)
* ``concurrency``, ``timeout``: requests in flight per task, seconds per request

A stream's offset is the newest announced id, so every id is requested by one
micro-batch. The poll that announced it is a row of the same micro-batch. Each
action on a batch read, and each retried task, requests its ids again: write the
rows once and read those.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .. import schemas
from .fetcher import DEFAULT_CONCURRENCY, DEFAULT_TIMEOUT, _fetcher

# Ship this module's code with the read tasks, so that executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "comic_feed"


class Requests(InputPartition):
    """Comics to request, from ``first`` to ``last``."""

    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


class Poll(InputPartition):
    """A poll of the head that was already made."""

    def __init__(self, attempt: pd.DataFrame):
        self.attempt = attempt


def announced_id(attempt: pd.DataFrame) -> int | None:
    """The id that a poll of the head announces; None if it failed or its
    answer names no integer."""
    [(status, body)] = attempt[["http_status", "body"]].itertuples(index=False, name=None)
    if pd.isna(status) or status != 200:
        return None
    try:
        return int(str(json.loads(body)["num"]))
    except (ValueError, KeyError, TypeError):
        return None


class FeedRequests:
    """What batch and stream reads share: options, polls and requests."""

    def __init__(self, options: dict[str, str], schema: StructType):
        if not options.get("url"):
            raise ValueError("set the option url to the address of the feed")
        self.url = options["url"]
        self.first = int(options.get("first", 1))
        self.last = int(options["last"]) if "last" in options else None
        self.landed = int(options.get("landed", self.first - 1))
        self.size = int(options.get("idsPerPartition", 10_000 if self.url.startswith("file:///") else 500))
        self.concurrency = int(options.get("concurrency", DEFAULT_CONCURRENCY))
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT))
        self.schema = to_arrow_schema(schema)

    def attempts(self, ids: list[int | None]) -> Iterator[pd.DataFrame]:
        from time import time

        wanted = pd.DataFrame({"requested_id": pd.array(ids, "Int64")})
        return _fetcher(self.url, self.timeout, time, self.concurrency)(iter([wanted]))

    def poll(self) -> pd.DataFrame:
        [attempt] = self.attempts([None])
        return attempt

    def requests(self, first: int, last: int) -> list[InputPartition]:
        return [Requests(start, min(start + self.size - 1, last)) for start in range(first, last + 1, self.size)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if isinstance(partition, Poll):
            found = [partition.attempt]
        else:
            found = self.attempts(list(range(partition.first, partition.last + 1)))
        for frame in found:
            yield pa.RecordBatch.from_pandas(frame, self.schema, preserve_index=False)


class FeedReader(FeedRequests, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        if self.last is not None:
            return self.requests(self.first, self.last) or [Requests(1, 0)]
        attempt = self.poll()
        newest = announced_id(attempt)
        if newest is None:
            raise ValueError(f"the feed at {self.url} announces no newest comic")
        return [Poll(attempt), *self.requests(self.first, newest)]


class FeedStreamReader(FeedRequests, DataSourceStreamReader):
    """The offset never falls: neither a failed poll nor one that announces an
    older comic makes a later micro-batch request an id again."""

    def __init__(self, options: dict[str, str], schema: StructType):
        super().__init__(options, schema)
        self.newest, self.announcement = self.landed, None

    def initialOffset(self) -> dict:
        return {"id": self.first - 1}

    def latestOffset(self) -> dict:
        attempt = self.poll()
        found = announced_id(attempt)
        if found is not None and found > self.newest:
            self.newest, self.announcement = found, attempt
        return {"id": self.newest}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # A restart may repeat the last micro-batch before it polls.
        self.newest = max(self.newest, end["id"])
        if end["id"] <= start["id"]:
            return []
        polls = [Poll(self.announcement)] if self.announcement is not None else []
        return [*polls, *self.requests(start["id"] + 1, end["id"])]


class ComicFeed(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return StructType.fromJson(_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        return FeedReader(self.options, schema)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return FeedStreamReader(self.options, schema)


_SCHEMA = schemas.FEED_FETCHES.jsonValue()


def register(spark: SparkSession) -> None:
    """Make the format ``comic_feed`` known to a session."""
    spark.dataSource.register(ComicFeed)
