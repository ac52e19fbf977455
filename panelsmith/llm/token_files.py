"""Token-id tables: whole documents as word-aligned coded segments in Parquet."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import simple8b
from .tokens import worker_encoder

#: A segment is closed once it holds this many ids.
SEGMENT_IDS = 250_000

_SEGMENT = (
    "part int, first long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "words binary, block_starts binary, escaped binary"
)
_SEGMENT_NAMES = [field.split()[0] for field in _SEGMENT.split(", ")]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode ``docs`` (doc_id, text), append ``end_id`` to each and write the
    ids in ascending doc_id order (NULL first) to a new table at ``path``.

    A missing or empty text is the end id alone; rows with the same doc_id all
    stay, in any order. Spark commits the files, so a lost executor leaves no
    partial ones.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, first = worker_encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0

        def close() -> pa.RecordBatch:
            words, starts, escaped = simple8b.encode(np.concatenate(held))
            columns = [
                pa.array([part], pa.int32()),
                pa.array([first], pa.int64()),
                pa.array([size], pa.int64()),
                pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([[len(ids) for ids in held]], pa.list_(pa.int64())),
                pa.array([words.astype("<u8").tobytes()], pa.binary()),
                pa.array([starts.astype("<i8").tobytes()], pa.binary()),
                pa.array([escaped.astype("<u8").tobytes()], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=_SEGMENT_NAMES)

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                coded = encode(some.column("text"))
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), coded, strict=True):
                    doc_ids.append(doc_id)
                    held.append(np.append(ids, np.uint32(end_id)))
                    size += len(ids) + 1
                    if size >= SEGMENT_IDS:
                        yield close()
                        first, doc_ids, held, size = first + size, [], [], 0
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, _SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """Documents of a token table: doc_id, start (ids of all documents before
    it), n_tokens, ids_crc32 (of its ids as little-endian 32-bit integers) and,
    with ``keep_ids``, the ids. Only one total per file reaches the driver."""
    table = spark.read.schema(_SEGMENT).parquet(path)
    totals = table.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    ends = np.cumsum([row["n"] for row in totals], dtype=np.int64)
    begin = {row["part"]: int(end) - row["n"] for row, end in zip(totals, ends, strict=True)}

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                parts = [np.frombuffer(row[name], kind) for name, kind in (("words", "<u8"), ("block_starts", "<i8"), ("escaped", "<u8"))]
                ids = simple8b.decode(*parts, row["n_ids"]).astype("<u4")
                lengths = np.array(row["lengths"], np.int64)
                starts = np.cumsum(lengths) - lengths
                spans = [ids[start : start + n] for start, n in zip(starts.tolist(), row["lengths"], strict=True)]
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + begin[row["part"]] + row["first"]),
                    pa.array(lengths),
                    pa.array([crc32(span) for span in spans], pa.int64()),
                ]
                if keep_ids:
                    columns.append(pa.array([span.astype(np.int32) for span in spans], pa.list_(pa.int32())))
                names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names[: len(columns)])

    return table.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * keep_ids)
