"""Uniform shuffle of a table into shards of exactly chosen sizes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from .draws import matrix_row
from .numbering import with_total_before

#: Rows that one task permutes at a time after the exchange.
BIN_ROWS = 500_000


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (the row's place in its shard,
    gapless from 0); every assignment of rows to places is equally likely.

    Shard sizes differ by one row at most. A random matrix with hypergeometric
    counts says how many rows each input partition sends to each shard; each
    partition deals its rows in random order by its row of the matrix; after
    the exchange the shard is permuted again, in bins of random keys.

    Rows may hold NULLs and repeat; each copy gets its own place. An empty
    table gives an empty result. Existing columns named ``shard``, ``slot``,
    ``_part``, ``_key`` and ``_bin`` are replaced or dropped. The rows are
    checkpointed once, so that a lost executor cannot change their places;
    select only the columns to be carried.
    """
    rows = rows.drop("shard", "slot", "_part", "_key", "_bin")
    held = rows.withColumn("_part", F.spark_partition_id()).checkpoint()
    counted = held.groupBy("_part").count().orderBy("_part").collect()
    parts = {row["_part"]: i for i, row in enumerate(counted)}
    sizes = np.array([row["count"] for row in counted], np.int64)
    total = int(sizes.sum())
    targets = np.full(shards, total // shards, np.int64)
    targets[: total % shards] += 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, labels, keys, done = None, None, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if part != (part := batch.column("_part")[0].as_py()):
                rng = np.random.default_rng([seed, 1, parts[part]])
                counts, _ = matrix_row(sizes, targets, parts[part], seed)
                labels = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), counts))
                keys, done = rng.integers(0, 2**62, len(labels)), 0
            span = slice(done, done + batch.num_rows)
            done += batch.num_rows
            yield batch.append_column("shard", pa.array(labels[span])).append_column("_key", pa.array(keys[span]))

    dealt = held.mapInArrow(deal, StructType([*held.schema, StructField("shard", IntegerType()), StructField("_key", LongType())]))
    bins = 1 + total // shards // BIN_ROWS
    binned = dealt.withColumn("_bin", F.pmod(F.col("_key"), F.lit(bins)))
    return with_total_before(binned, "slot", "_bin", ["_key"], ["shard"]).drop("_part", "_key", "_bin")
