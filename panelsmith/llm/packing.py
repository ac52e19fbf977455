"""Pack documents into token sequences of a fixed capacity."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .numbering import with_total_before
from .tokens import worker_encoder

CAPACITY = 2048


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, keep_ids: bool = False
) -> DataFrame:
    """Encode each document, append ``end_id`` and cut it into pieces.

    Only documents longer than ``capacity`` are cut: all pieces but the first
    are full. A missing or empty text is the end id alone. Returns doc_id,
    piece, start (the document's ids before it), length, ids_crc32 (of the ids
    as little-endian 32-bit integers) and, with ``keep_ids``, the ids.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text")), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                ends = range(first, len(ids) + 1, capacity)
                for piece, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
                    row = (doc_id, piece, start, end - start, crc32(ids[start:end]))
                    rows.append((*row, ids[start:end].astype(np.int32)) if keep_ids else row)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _exact_fill(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``."""

    def pair(total: int) -> tuple[int, int] | None:
        small = np.arange(total // 2, 0, -1)
        fits = (counts[small] > 0) & (counts[total - small] > (small * 2 == total))
        return (total - int(small[k]), int(small[k])) if len(small) and fits[k := int(fits.argmax())] else None

    if counts[gap] > 0:
        return (gap,)
    if found := pair(gap):
        return found
    for longest in (np.flatnonzero(counts[: gap - 1]))[::-1].tolist():
        if longest * 3 < gap:
            break
        counts[longest] -= 1
        found = pair(gap - longest)
        counts[longest] += 1
        if found:
            return (longest, *found)
    return None


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many such sequences there are.

    ``counts[n]`` is the number of pieces of length n. From the longest down,
    a length is completed exactly by one, two or three others, as often as all
    of them are available. What finds no exact complement goes, longest first,
    into the sequence with the smallest room that holds it. The work depends
    on the capacity, not on the number of pieces.
    """
    counts, plan = counts.astype(np.int64), []
    rest = np.zeros_like(counts)
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            fill = _exact_fill(counts, capacity - length) if length < capacity else ()
            counts[length] += 1
            if fill is None:
                rest[length], counts[length] = counts[length], 0
                break
            used = (length, *fill)
            times = min(int(counts[n]) // used.count(n) for n in used)
            for n in used:
                counts[n] -= times
            plan.append((used, times))
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        left = int(rest[length])
        while left:
            room = min((r for r in rooms if r >= length), default=capacity)
            group = rooms.get(room)
            used, bins = group.pop() if group else ((), left)
            if group == []:
                del rooms[room]
            each = min(room // length, left)
            taken = min(bins, left // each)
            if used and bins > taken:
                rooms.setdefault(room, []).append((used, bins - taken))
            rooms.setdefault(room - each * length, []).append((used + (length,) * each, taken))
            left -= each * taken
    return plan + [group for groups in rooms.values() for group in groups]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the piece's place in its sequence,
    gapless from 0) to a table with ``doc_id``, ``piece`` and ``length``.

    Lengths must lie in 1..capacity. Only the count of each length reaches the
    driver; every piece finds its place from its rank among those of its
    length. The pieces are checkpointed once, so that ranks stay the same if an
    executor is lost. An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    held = pieces.withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for row in held.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]

    starts, ranks, first = [], np.zeros(capacity + 1, np.int64), 0
    for used, times in plan_sequences(counts, capacity):
        offset = 0
        for length in used:
            starts.append((length, int(ranks[length]), first, offset))
            ranks[length] += times
            offset += length
        first += times
    places = np.array(sorted(starts), np.int64).reshape(-1, 4)
    keys = (places[:, 0] << 48) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            found = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, side="right") - 1
            sequence = places[found, 2] + rank - places[found, 1]
            yield batch.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(places[found, 3]))

    ranked = with_total_before(held, "_rank", "_part", ["doc_id", "piece"], ["length"])
    return ranked.mapInArrow(place, StructType([*ranked.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])).drop("_part", "_rank")
