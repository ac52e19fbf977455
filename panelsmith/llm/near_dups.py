"""Near-duplicate documents by an inverted join on MinHash coordinates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .draws import least_matches
from .text import shingle_set

SIMILARITY = 0.75
COORDINATES = 256
#: Coordinates whose values are posted. A pair at the threshold agrees on none
#: of them with a chance of 0.25 ** 12; the other lists are never merged.
POSTED = 12
#: Chance that a pair at the threshold collides on too few coordinates.
MISSED = 1e-6
#: Sets of up to this many shingles are compared themselves, larger ones by
#: their signatures.
SMALL = 256
#: Members of a posting list that one task compares with as many others.
BLOCK_ROWS = 2048

_FACTORS = np.random.default_rng(3).integers(1, 2**62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Which 16-bit values one set holds; clear but while it is compared.
_HELD = np.zeros(2**16 + 1, bool)


def marks(shingles: np.ndarray) -> bytes:
    """What a set is compared by: its posted coordinates in full, its size, one
    byte of each coordinate to count collisions with, unless no set that is
    compared by these can be similar to it, and 16 bits of each shingle of a
    small set."""
    posted = (shingles * _FACTORS[:POSTED, None]).min(axis=1)
    parts = [posted, np.array([len(shingles)], np.int64)]
    if len(shingles) >= SIMILARITY * SMALL:
        short, rest = (shingles >> np.uint64(32)).astype(np.uint32), _FACTORS[POSTED:].astype(np.uint32)
        low = np.full(len(rest), 2**32 - 1, np.uint32)
        for start in range(0, len(short), 1024):
            np.minimum(low, (short[start : start + 1024] * rest[:, None]).min(axis=1), out=low)
        parts += [posted.astype(np.uint8), low.astype(np.uint8)]
    if len(shingles) <= SMALL:
        parts.append(shingles.astype(np.uint16))
    return b"".join(part.tobytes() for part in parts)


class MarkedSets:
    """Sets of one place of comparison, read from their marks."""

    def __init__(self, marks: list[bytes]) -> None:
        heads = np.array([np.frombuffer(mark, np.uint64, POSTED + 1) for mark in marks]).reshape(-1, POSTED + 1)
        self.posted, self.sizes = heads[:, :POSTED], heads[:, POSTED].astype(np.int64)
        self._near = np.zeros((len(marks), COORDINATES), np.uint8)
        self._few = np.full((len(marks), self.sizes.max(initial=0, where=self.sizes <= SMALL)), 2**16)
        for i, (mark, size) in enumerate(zip(marks, self.sizes.tolist(), strict=True)):
            rest = mark[(POSTED + 1) * 8 :]
            if size >= SIMILARITY * SMALL:
                self._near[i], rest = np.frombuffer(rest, np.uint8, COORDINATES), rest[COORDINATES:]
            if size <= SMALL:
                self._few[i, :size] = np.frombuffer(rest, np.uint16)
        self._needed = least_matches(COORDINATES, SIMILARITY, MISSED)

    def similarity(self, a: int, others: np.ndarray) -> np.ndarray:
        """Estimated similarity of set ``a`` and each of ``others``; 0 for those
        that are not similar enough. Small sets are never underestimated."""
        found, size, sizes = np.zeros(len(others)), self.sizes[a], self.sizes[others]
        larger = np.maximum(sizes, size)
        fits = np.minimum(sizes, size) >= SIMILARITY * larger
        whole, coded = np.flatnonzero(fits & (larger <= SMALL)), np.flatnonzero(fits & (larger > SMALL))
        if len(whole):
            _HELD[self._few[a, :size]] = True
            common = np.minimum(_HELD[self._few[others[whole]]].sum(axis=1), np.minimum(sizes[whole], size))
            _HELD[self._few[a, :size]] = False
            share = common / (sizes[whole] + size - common)
            found[whole] = np.where(share >= SIMILARITY, share, 0)
        if len(coded):
            matches = (self._near[others[coded]] == self._near[a]).sum(axis=1)
            found[coded] = np.where(matches >= self._needed, matches / COORDINATES, 0)
        return found


def _node(shingles: bytes) -> int | None:
    """Signed 64-bit name of a set; none for the empty set."""
    return xxhash.xxh3_64_intdigest(shingles) - 2**63 if shingles else None


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, marked = [], [], []
        for text in batch.column("text").to_pylist():
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            nodes.append(_node(shingles.tobytes()))
            marked.append(marks(shingles) if len(shingles) else None)
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(marked, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "node", "marks"])


def _post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([np.frombuffer(mark, np.uint64, POSTED) for mark in batch.column("marks").to_pylist()])
        values = values.reshape(-1, POSTED) * np.uint64(16) + np.arange(POSTED, dtype=np.uint64)
        columns = [np.repeat(batch.column("node").to_numpy(), POSTED), values.reshape(-1).view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["node", "posting"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``cell`` together, from rows sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if held and held[-1].column("cell")[0].as_py() != cells[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def candidate_pairs(members: DataFrame, every: bool) -> DataFrame:
    """Pairs (a, b) of nodes that share a posting and are similar by their marks,
    from rows (posting, size, node, marks, component).

    A list is cut into blocks of bounded size; two blocks are compared in one
    place. With ``every``, all blocks are compared, and all pairs from different
    components returned, each from its first common posting only. Otherwise each
    block is compared with itself and the list's first block, and each node
    paired with the most similar one and with the one that is similar to most.
    That connects a group of copies by pairs in proportion to its size.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            nodes, own, groups = (table.column(name).to_numpy() for name in ("node", "own", "component"))
            sets = MarkedSets(table.column("marks").to_pylist())
            same = table.column("low")[0] == table.column("high")[0]
            left = np.flatnonzero(own == own.min())
            right = left if same else np.flatnonzero(own != own.min())
            posting = table.column("posting")[0].as_py() % 16
            found, popular, best = [], np.zeros(len(nodes), np.int64), []
            for a in left.tolist():
                others = right[right > a] if same and every else right[right != a]
                if every:
                    others = others[groups[others] != groups[a]]
                if not len(others):
                    continue
                similarity = sets.similarity(a, others)
                hits = others[similarity > 0]
                if not len(hits):
                    continue
                if every:
                    hits = hits[(sets.posted[hits] == sets.posted[a]).argmax(axis=1) == posting]
                    found.append((np.full(len(hits), a), hits))
                else:
                    popular[hits] += 1
                    best.append((a, int(others[similarity.argmax()]), hits))
            if best:
                pairs = [(a, b) for a, b, _ in best]
                for a, _, hits in best:
                    pairs.append((a, int(hits[popular[hits].argmax()])))
                found = [tuple(np.array(pairs).T)]
            if found:
                a, b = (nodes[np.concatenate(side)] for side in zip(*found, strict=True))
                low, high = np.unique([np.minimum(a, b), np.maximum(a, b)], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], names=["a", "b"])

    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    rows = members.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    others = F.sequence(F.lit(0), blocks - 1)
    if not every:
        others = F.when(F.col("own") == 0, others).otherwise(F.array(F.lit(0), F.col("own")))
    rows = rows.withColumn("other", F.explode(others))
    rows = rows.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    rows = rows.withColumn("cell", F.xxhash64("posting", "low", "high")).drop("other", "size")
    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long").distinct()


def pack_shingles(shingles: np.ndarray) -> bytes:
    """The upper 40 bits of each hash. Two different shingles of a pair of texts
    agree in them about once in a million pairs of a thousand words each."""
    return shingles.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpack_shingles(data: pa.Scalar) -> np.ndarray:
    packed = np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, 5)
    return np.pad(packed, ((0, 0), (0, 3))).view(">u8").reshape(-1).astype(np.uint64)


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text) for text in batch.column("text").to_pylist()]
        nodes = pa.array([_node(shingles.tobytes()) for shingles in sets], pa.int64())
        own = pc.equal(nodes, batch.column("node"))  # a repeated doc_id may have other texts too
        yield pa.RecordBatch.from_arrays([nodes, pa.array(map(pack_shingles, sets), pa.binary())], names=["node", "shingles"]).filter(own)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
            x, y = unpack_shingles(left), unpack_shingles(right)
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(both >= SIMILARITY * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_shingles, component_id (the
    smallest doc_id that links lead to, itself included) and kept.

    Two texts are linked if their sets of five-word shingles have a Jaccard
    similarity of at least 0.75, confirmed on the full sets. A text of one to
    four words is one shingle; one without words links with nothing. Texts
    with equal sets are one node, named by a 64-bit hash. Repeated rows share a
    component; a row without doc_id is kept if its component has no doc_id.
    """
    described = docs.select("doc_id", "text").mapInArrow(_describe, "doc_id long, n_shingles long, node long, marks binary").checkpoint()
    nodes = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("head"), F.first("marks").alias("marks"))
    posted = nodes.select("node", "marks").mapInArrow(_post, "node long, posting long")
    shared = posted.groupBy("posting").agg(F.count("node").alias("size")).where("size > 1")
    members = posted.join(shared, "posting").join(nodes.select("node", "marks"), "node").checkpoint()

    pairs = candidate_pairs(members.withColumn("component", F.col("node")), every=False).checkpoint()

    def members_of(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()

    def shingle_sets(pool: DataFrame) -> DataFrame:
        owners = nodes.join(pool, "node").select("node", "head")
        texts = docs.select("doc_id", "text").join(owners, F.expr("doc_id <=> head"))
        return texts.mapInArrow(_shingles, "node long, shingles binary").dropDuplicates(["node"]).checkpoint()

    def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
        return pairs.join(left, "a").join(right, "b").mapInArrow(_similar, "a long, b long").checkpoint()

    sets = shingle_sets(members_of(pairs))
    links = confirmed(pairs, sets)
    groups = connected_components(links)
    joined = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = joined.groupBy("posting").agg((F.min("component") != F.max("component")).alias("split")).where("split")
    pairs = candidate_pairs(joined.join(split.select("posting"), "posting"), every=True).checkpoint()
    # The first search may have paired a text with none, so that it has no set yet.
    missing = members_of(pairs).join(sets, "node", "left_anti")
    more = confirmed(pairs, sets.union(shingle_sets(missing)))
    groups = connected_components(groups.toDF("a", "b").union(more))  # the first groups are stars already
    heads = nodes.select("node", "head").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = heads.groupBy("component").agg(F.min("head").alias("component_id"))
    named = heads.join(first, "component").select("node", "component_id")
    out = described.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    out = out.select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with
    the smallest doc_id, and one of each group of rows that repeat an id and
    its text. All columns stay."""
    kept = near_duplicates(docs).where("kept").groupBy(F.col("doc_id").alias("_kept_id")).agg(F.count("*").alias("_rows")).checkpoint()

    def rows_of(ids: DataFrame) -> DataFrame:
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept_id"]), "left_semi")

    # Only texts of repeated ids are compared with each other.
    return rows_of(kept.where("_rows = 1")).unionByName(rows_of(kept.where("_rows > 1")).dropDuplicates(["doc_id", "text"]))
