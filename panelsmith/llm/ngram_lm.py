"""Katz backoff language model over counts of word n-grams. Texts stay in chunks
of numbered words; n-grams travel to their counts and back in packed columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import word_hashes

#: Words of the longest n-grams.
ORDER = 3
#: n-grams whose history is more frequent are counted in many tasks.
FREQUENT = 1_000_000
_END = np.array([1], np.uint64)  # no word hashes to this in practice
_CHUNK_TOKENS = 2_000_000
_BUCKET_TOKENS = 2_000_000
_IDS = np.int64(2**31)  # more than there are word numbers
_ANSWER = "chunk long, bucket int, counts binary, rest binary, past array<long>, sums array<double>"


def discounts(times: dict[int, int]) -> list[float]:
    """Good-Turing discount of counts 1 to 5, as Katz rescales it, given how
    many n-grams have each count from 1 to 6; where these are too few to give
    one between 0 and 1, half a count."""
    n = [0, *(times.get(r, 0) for r in range(1, 7))]
    common = 6 * n[6] / n[1] if n[1] else 1.0
    out = []
    for r in range(1, 6):
        value = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common < 1 else 0.0
        out.append(value if 0 < value < 1 else (r - 0.5) / r)
    return out


def pack(**columns: np.ndarray | pa.Array) -> bytes:
    """Columns of equal length as one compressed Arrow stream. The first bytes
    of all numbers lie together, then the second ones, as this compresses
    better; of ascending hashes, the differences are kept."""
    parts = {}
    for name, values in columns.items():
        if isinstance(values, pa.Array):
            parts[name] = values
            continue
        values = np.diff(values, prepend=np.uint64(0)) if values.dtype == np.uint64 else values
        planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize)
        parts |= {f"{name}/{values.dtype.str}/{i}": pa.array(np.ascontiguousarray(plane)) for i, plane in enumerate(planes.T)}
    batch, sink = pa.RecordBatch.from_pydict(parts), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> dict[str, np.ndarray | pa.Array]:
    batch, planes, out = pa.ipc.open_stream(data).read_next_batch(), {}, {}
    for name, column in zip(batch.schema.names, batch.columns, strict=True):
        name, *kind = name.split("/")
        if kind:
            planes.setdefault((name, kind[0]), []).append(column.to_numpy())
        else:
            out[name] = column
    for (name, kind), found in planes.items():
        values = np.stack(found, axis=1).reshape(-1).view(kind)
        out[name] = np.cumsum(values) if values.dtype == np.uint64 else values
    return out


def distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows of the numbers in ``columns``, sorted: the place of one
    occurrence of each, and for every occurrence the number of its row and of
    its row without the last column."""
    past = place = np.zeros(len(columns[0]), np.int64)
    first = place[:0]
    for column in columns:
        past, keys = place, place * _IDS + column
        order = np.argsort(keys)
        keys = keys[order]
        new = np.append(np.ones(len(keys[:1]), bool), keys[1:] != keys[:-1])
        first, place = order[new], np.empty(len(keys), np.int64)
        place[order] = np.cumsum(new) - 1
    return first, place, past


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in groups, as numbers of the group's distinct words."""
    ids, learn, held, size, count = [], [], [], 0, 0

    def close() -> pa.RecordBatch:
        words, tokens, times = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        by = np.argsort(-times, kind="stable").astype(np.int32)  # frequent words get small numbers
        docs = pack(doc_id=pa.array(ids, pa.int64()), learn=np.array(learn, bool), size=np.array([len(h) for h in held]))
        row = [(TaskContext.get().partitionId() << 32) + count, size, docs, pack(token=np.argsort(by).astype(np.int32)[tokens]), pack(word=words, times=times.astype(np.int32))]
        return pa.RecordBatch.from_arrays([pa.array([value]) for value in row], names=["chunk", "size", "docs", "tokens", "words"])

    for batch in batches:
        for doc_id, text, learns in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "learn")), strict=True):
            held.append(np.append(word_hashes(text), _END))
            ids.append(doc_id)
            learn.append(learns)
            size += len(held[-1])
            if size >= _CHUNK_TOKENS:
                yield close()
                ids, learn, held, size, count = [], [], [], 0, count + 1
    if held:
        yield close()


class _Level:
    """What the model knows of the n-grams of one length: the totals over all
    texts, the discounts, and the sums of the frequent histories."""

    def __init__(self, answers: DataFrame) -> None:
        sums = answers.where("past is not null").groupBy("past").agg(*(F.sum(F.col("sums")[i]) for i in range(8))).collect()
        found = {tuple(row[0]): list(row[1:]) for row in sums}
        self.times = found.pop((), [0.0] * 8)
        self.frequent = {past: values[:6] for past, values in found.items()}
        self.total, self.types = int(self.times[7]), int(self.times[6])
        self.unknown = min(max(self.times[0] / self.total, 1 / (self.total + 1)), 0.5) if self.total else 1.0
        self.factors = np.array([0.0, *discounts(dict(enumerate(self.times[:6], 1))), 1.0])

    def seen(self, n: np.ndarray, past: np.ndarray, order: int) -> np.ndarray:
        """Share of n-grams with a count in the counts of their histories."""
        if order == 1:
            return n / max(self.total, 1) * (1 - self.unknown)
        return n * self.factors[np.minimum(n, 6)] / (past + 1.0)

    def weight(self, past: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """What each history leaves to the words not seen after it, over their
        share in the shorter n-grams, so that its probabilities sum to one."""
        lost = sums[:, :5] @ (np.arange(1, 6) * (1 - self.factors[1:6]))
        return np.where(past > 0, (1 + lost) / (past + 1.0) / np.maximum(1 - sums[:, 5], 1e-12), 1.0)


class _Chunk:
    """The tokens of a chunk with what was found so far: for each length, the
    count of the n-gram that a token closes, and whether the n-gram is also in
    texts that are not learnt from; and the token's probability."""

    def __init__(self, row: dict, levels: list[_Level], buckets: int, frequent: int) -> None:
        docs, words = unpack(row["docs"]), unpack(row["words"])
        self.buckets, self.frequent, self.doc_id, self.sizes = buckets, frequent, docs["doc_id"], docs["size"]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.learn = np.repeat(docs["learn"], self.sizes)
        self.inside = (np.arange(len(self.learn)) - np.repeat(self.starts, self.sizes)).astype(np.int32)
        self.hashes, by = words["word"], np.argsort(-words["times"], kind="stable").astype(np.int32)
        self.tokens = by[unpack(row["tokens"])["token"]]
        self.n, self.past, self.elsewhere, self.p = [], [], np.empty(0, bool), np.empty(0)
        for order, level in enumerate(levels, 1):
            self.read(order, level, row[f"found{order}"])

    def deal(self, order: int) -> None:
        """Find the distinct n-grams to ask for, by bucket. A bucket holds all
        with the same history, unless that is frequent.

        An n-gram has a count of one, and needs no asking, if its history or its
        end has, and no text that is not learnt from has the history.
        """
        size = len(self.tokens)
        if order == 1:
            self.past.append(np.zeros(size, np.int64))
            self.at, columns = np.arange(size), [self.tokens]
            first, self.place, _ = distinct(columns)
            self.words = [self.hashes]
            bucket = self.hashes % np.uint64(self.buckets)
        else:
            self.past = [self.past[-1], np.where(self.inside > 0, np.roll(self.n[-1], 1), self.documents)]
            once = self.learn & (self.inside > 0) & ~np.roll(self.elsewhere, 1) & ((self.past[-1] == 1) | (self.n[-1] == 1))
            self.at = np.flatnonzero(~once)
            columns = [np.where(self.inside >= back, np.roll(self.tokens, back), self.end)[self.at] for back in range(order - 1, -1, -1)]
            first, self.place, _ = distinct([*columns[1:], columns[0]])
            self.words = [column[first] for column in columns]
            often, key = self.past[-1][self.at[first]] > self.frequent, np.zeros(len(first), np.uint64)
            for i, column in enumerate(self.words):
                mixed = (key ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                key = np.where((i < order - 1) | often, mixed ^ (mixed >> np.uint64(32)), key)
            bucket = key % np.uint64(self.buckets)
        by = np.argsort(bucket.astype(np.int32), kind="stable")
        self.words, self.first, self.bucket = [column[by] for column in self.words], self.at[first[by]], bucket[by]
        back = np.empty(len(by), np.int32)
        back[by] = np.arange(len(by))
        self.place = back[self.place]

    def asked(self, order: int) -> Iterator[tuple[int, bytes, int]]:
        """The distinct n-grams of each bucket, with their counts here and what
        gives the last word's share after the shorter history; and how many
        were not asked for."""
        self.deal(order)
        learn, size = self.learn[self.at], len(self.first)
        columns = {f"word{i}": column if order == 1 else column.astype(np.int32) for i, column in enumerate(self.words)}
        columns |= {"n": np.bincount(self.place, learn, size).astype(np.int32), "elsewhere": np.bincount(self.place, ~learn, size) > 0}
        if order > 1:
            columns |= {"lower": self.n[-1][self.first], "lower_past": self.past[-2][self.first], "frequent": self.past[-1][self.first] > self.frequent}
        cuts, once = [0, *(np.flatnonzero(np.diff(self.bucket)) + 1).tolist(), size], len(self.tokens) - len(self.at)
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield int(self.bucket[start]), pack(**{name: column[start:end] for name, column in columns.items()}), once
            once = 0

    def read(self, order: int, level: _Level, found: list[dict]) -> None:
        """Take the counts that came back, in the order in which they were asked."""
        self.deal(order)
        found = sorted(found, key=lambda part: part["bucket"])
        parts = [unpack(part["counts"]) for part in found]
        counts, elsewhere = (np.concatenate([part[name] for part in parts]) for name in ("n", "elsewhere"))
        n, other = np.ones(len(self.tokens), np.int64), np.zeros(len(self.tokens), bool)
        n[self.at], other[self.at] = counts[self.place], elsewhere[self.place]
        p = level.seen(n, self.past[-1], order)
        if order == 1:
            self.tokens = np.concatenate([part["id"] for part in parts]).astype(np.int32)[self.place]
            self.end, self.documents = self.tokens[self.sizes[0] - 1], n[self.sizes[0] - 1]
            p[n == 0] = level.unknown
        else:
            new = np.flatnonzero(counts == 0)
            sums = np.concatenate([np.stack(list(unpack(part["rest"]).values()), axis=1) for part in found])
            past = self.past[-1][self.first[new]]
            for i in np.flatnonzero(past > self.frequent):
                sums[i] = level.frequent[tuple(int(column[new[i]]) for column in self.words[:-1])]
            weight = np.ones(len(counts))
            weight[new] = level.weight(past, sums)
            at = self.at[n[self.at] == 0]
            p[at] = weight[self.place[n[self.at] == 0]] * self.p[at]
        self.n.append(n)
        self.elsewhere, self.p = other, p


def _kept_by_chunk(rows: DataFrame) -> DataFrame:
    """Checkpoint rows dealt by chunk, so that later joins leave them in place.
    Of an adaptive plan, a checkpoint forgets how its rows are dealt."""
    conf, name = rows.sparkSession.conf, "spark.sql.adaptive.enabled"
    adaptive = conf.get(name)
    conf.set(name, "false")
    try:
        return rows.repartition(int(conf.get("spark.sql.shuffle.partitions")), "chunk").checkpoint()
    finally:
        conf.set(name, adaptive)


def _counted(order: int, below: _Level | None, buckets: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Add up the n-grams of a bucket and answer every chunk that asked: with
    the counts and, for n-grams without one, the sums of their histories."""

    def count(key: tuple, table: pa.Table) -> pa.Table:
        bucket, any_chunk = key[0].as_py(), table.column("chunk")[0].as_py()
        asked = [unpack(data) for data in table.column("asked").to_pylist()]
        held = {name: np.concatenate([part[name] for part in asked]) for name in asked[0]}
        words = [held[f"word{i}"] for i in range(order)]
        if order == 1:
            words = [np.unique(words[0], return_inverse=True)[1]]
        first, place, past = distinct(words)
        n = np.bincount(place, held["n"], len(first)).astype(np.int64)
        elsewhere = np.bincount(place, held["elsewhere"], len(first)) > 0
        totals = np.array([*((n == r).sum() for r in range(1, 7)), (n > 0).sum(), n.sum()], float)
        totals[0] += sum(table.column("once").to_pylist())
        rows = [(any_chunk, bucket, None, None, [], totals.tolist())]
        if order == 1:  # frequent words get small numbers
            ids = np.empty(len(n), np.int64)
            ids[np.argsort(-n, kind="stable")] = np.arange(len(n)) * buckets + bucket
        else:
            history = past[first]
            lower = below.seen(held["lower"][first], held["lower_past"][first], order - 1)
            sums = np.stack([np.bincount(history, value) for value in [*((n == r) for r in range(1, 6)), np.where(n > 0, lower, 0.0)]], axis=1)
            often = np.flatnonzero(held["frequent"][first])
            for i in often[np.unique(history[often], return_index=True)[1]]:
                rows.append((any_chunk, bucket, None, None, [int(column[first[i]]) for column in words[:-1]], [*sums[history[i]].tolist(), 0.0, 0.0]))
        start = 0
        for chunk, part in zip(table.column("chunk").to_pylist(), asked, strict=True):
            some = slice(start, start := start + len(part["n"]))
            found, rest = {"n": n[place[some]], "elsewhere": elsewhere[place[some]]}, None
            if order == 1:
                found["id"] = ids[place[some]]
            else:
                of_new = sums[past[some][found["n"] == 0]]
                rest = pack(**{f"sum{i}": column for i, column in enumerate(of_new.T)})
            rows.append((chunk, bucket, pack(**found), rest, None, None))
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.float64())]
        names = ["chunk", "bucket", "counts", "rest", "past", "sums"]
        return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return count


def score_documents(docs: DataFrame, order: int = ORDER, frequent: int = FREQUENT) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text, learn) by a model
    learnt from all documents with ``learn`` true.

    Words without a training count are one unknown word, which has the share of
    the words seen once. An end token closes each text; a missing or empty text
    is the end alone. A seen n-gram has its discounted share of its history's
    count plus one. What is left goes to the words not seen after the history,
    in proportion to their probability after the history without its first word.

    Returns doc_id, n_tokens, n_known (tokens with a training count),
    train_tokens, base_score (the unigram model with 0.1 added to each count)
    and score, both as log10. Only totals and the sums of histories that occur
    over ``frequent`` times reach the driver.
    """
    docs = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    chunks = _kept_by_chunk(docs.mapInArrow(_chunks, "chunk long, size long, docs binary, tokens binary, words binary"))
    buckets = (chunks.agg(F.sum("size")).first()[0] or 0) // _BUCKET_TOKENS + 1
    levels: list[_Level] = []

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                [row] = batch.slice(i, 1).to_pylist()
                number, asked, once = zip(*_Chunk(row, levels, buckets, frequent).asked(len(levels) + 1), strict=True)
                columns = [pa.array([row["chunk"]] * len(number)), pa.array(number, pa.int32()), pa.array(asked, pa.binary()), pa.array(once)]
                yield pa.RecordBatch.from_arrays(columns, names=["chunk", "bucket", "asked", "once"])

    for n in range(1, order + 1):
        asked = chunks.mapInArrow(ask, "chunk long, bucket int, asked binary, once long")
        answers = _kept_by_chunk(asked.groupBy("bucket").applyInArrow(_counted(n, levels[-1] if levels else None, buckets), _ANSWER))
        found = answers.where("past is null").groupBy("chunk").agg(F.collect_list(F.struct("bucket", "counts", "rest")).alias(f"found{n}"))
        chunks = chunks.join(found, "chunk")
        levels = [*levels, _Level(answers)]
    words = levels[0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = _Chunk(batch.slice(i, 1).to_pylist()[0], levels, buckets, frequent)
                base = np.log10((chunk.n[0] + 0.1) / (words.total + 0.1 * (words.types + 1)))
                known, base, found = (np.add.reduceat(values, chunk.starts) for values in ((chunk.n[0] > 0).astype(np.int64), base, np.log10(chunk.p)))
                columns = [chunk.doc_id, chunk.sizes, known, np.full(len(known), words.total), base, found]
                yield pa.RecordBatch.from_arrays([pa.array(column) if isinstance(column, np.ndarray) else column for column in columns], names=names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return chunks.mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
