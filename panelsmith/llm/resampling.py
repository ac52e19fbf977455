"""Draw documents whose words are distributed like those of a target corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .numbering import in_sorted_chunks, with_total_before

#: Words of the longest features, and the buckets that features are hashed to.
MOST_WORDS, BUCKETS = 3, 10_000
_TEXTS = 2000
_DESCRIBED = "doc_id long, n_words long, buckets binary"
# A-Z become a-z; ASCII characters other than letters and digits become spaces.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _appending(size: int) -> np.ndarray:
    """What ``size`` more bytes do to a CRC, apart from the CRC of these bytes:
    a table for each of its four bytes, whose entries are combined by XOR."""
    zeros = bytes(size)
    bits = [crc32(zeros, 1 << bit) ^ crc32(zeros) for bit in range(32)]
    tables = np.zeros((4, 256), np.uint32)
    for bit, value in enumerate(bits):
        table, half = tables[bit // 8], 1 << bit % 8
        table[half : 2 * half] = table[:half] ^ np.uint32(value)
    return tables


class WordDictionary:
    """An automaton over distinct words, each between two spaces, that finds
    every word of a text in one scan. A word carries its CRC, and the CRC and
    length of a space and itself, from which those of longer runs follow."""

    def __init__(self, words: list[bytes]) -> None:
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, word in enumerate(words):
            self._automaton.add_word(f" {word.decode('latin-1')} ", i)
        self._automaton.make_automaton()
        self._alone = np.array([crc32(word) for word in words], np.uint32)
        self._after = np.array([crc32(b" " + word) for word in words], np.uint32)
        sizes, self._size = np.unique([len(word) + 1 for word in words], return_inverse=True)
        self._appending = np.stack([_appending(size) for size in sizes.tolist()])

    def buckets(self, text: bytes) -> np.ndarray:
        """Bucket of every run of 1 to MOST_WORDS words of a text that holds
        words of the dictionary with single spaces between them."""
        found = np.array([i for _, i in self._automaton.iter(f" {text.decode('latin-1')} ")], np.int64)
        run = self._alone[found]
        out = [run]
        for words in range(1, MOST_WORDS):
            last = found[words:]
            before, size = run[: len(last)], self._size[last]
            run = self._after[last]
            for byte in range(4):
                run = run ^ self._appending[size, byte, (before >> np.uint32(8 * byte)) & np.uint32(255)]
            out.append(run)
        return np.concatenate(out) % BUCKETS


def feature_buckets(texts: list[str | None]) -> list[tuple[int, np.ndarray]]:
    """Number of words of each text, and the bucket of each of its features."""
    split = [(text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split() for text in texts]
    words = sorted(set().union(*split))
    if not words:
        return [(0, np.empty(0, np.int64))] * len(texts)
    dictionary = WordDictionary(words)
    return [(len(found), dictionary.buckets(b" ".join(found))) for found in split]


def pack(buckets: np.ndarray) -> bytes:
    """Buckets in ascending order as steps of one byte; a step of 255 or more
    is some bytes of 255 and the rest."""
    steps = np.diff(np.sort(buckets), prepend=0)
    out = np.full(int((steps // 255 + 1).sum()), 255, np.uint8)
    out[np.cumsum(steps // 255 + 1) - 1] = steps % 255
    return out.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The buckets that ``pack`` was given, in ascending order."""
    steps = np.frombuffer(data, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS):
            some = batch.slice(start, _TEXTS)
            found = feature_buckets(some.column("text").to_pylist())
            columns = [pa.array([n for n, _ in found], pa.int64()), pa.array([pack(b) for _, b in found], pa.binary())]
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), *columns], names=["doc_id", "n_words", "buckets"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for data in batch.column("buckets").to_pylist():
            total += np.bincount(unpack(data), minlength=BUCKETS)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])


def bucket_counts(described: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket. Each task counts for
    itself; one number per bucket reaches the driver."""
    counts = np.zeros(BUCKETS, np.int64)
    for row in described.select("buckets").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's shares in target and
    source, with one added to every count, rounded down."""
    s, t = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(source.tolist(), target.tolist(), strict=True)])


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of ``docs`` (doc_id, text) that have at
    least ``least_words`` words, without replacement, with odds by how much
    likelier their features are in ``target`` (text) than in ``docs``.

    Returns doc_id, n_features, weight (sum of the features' gains), score (the
    weight and a Gumbel variable that the seed and doc_id decide) and rank (from
    1 by descending score, ties to the smaller doc_id; NULL if not drawn) for
    every row. A missing or empty text has no features and weight 0. A repeated
    doc_id is drawn as often as its rows come; a missing one counts as an empty
    name, before all others. An empty ``docs`` gives no rows, and an empty
    ``target`` makes all features of a frequency equally likely.
    """
    described = docs.select("doc_id", "text").mapInArrow(_describe, _DESCRIBED).checkpoint()  # texts are scanned once
    wanted = target.select(F.lit(0).cast("long").alias("doc_id"), "text").mapInArrow(_describe, _DESCRIBED)
    gains = bucket_gains(bucket_counts(described), bucket_counts(wanted))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [unpack(data) for data in batch.column("buckets").to_pylist()]
            columns = [pa.array([len(b) for b in found], pa.int64()), pa.array([int(gains[b].sum()) for b in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["doc_id", "n_words", "n_features", "weight"])

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    weighed = described.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    eligible = F.col("n_words") >= least_words
    order = [(~eligible).alias("short"), (-F.col("score")).alias("minus"), F.col("doc_id")]
    held = in_sorted_chunks(scored.select("*", *order[:2]), "short", "minus", "doc_id")
    drawn = held.where(eligible).count() * percent // 100
    ranked = with_total_before(held, "place", "_chunk", ["short", "minus", "doc_id"])
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
