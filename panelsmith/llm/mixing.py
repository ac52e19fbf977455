"""Mix sources to target weights by drawing fixed-length blocks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .draws import matrix_row, permuted
from .numbering import with_total_before
from .text import WORD_PATTERN, word_starts

#: Words of a block, the unit that the mix draws.
BLOCK_WORDS = 128
#: Blocks of an output shard.
SHARD_BLOCKS = 8192
#: A source is never repeated more often than this.
MOST_REPEATS = 3
#: Rows of a source that one task numbers.
_CHUNK_ROWS = 100_000


def n_words(text: Column) -> Column:
    """Words of a text; 0 for a missing one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``size``, ``row`` and ``chunk`` as ``mix_blocks`` takes them. Rows are
    ordered by a hash of doc_id and text, so a mix does not depend on how the
    table is cut into files and partitions; a second number tells copies apart."""
    chunks = 1 + docs.count() // _CHUNK_ROWS
    place = F.xxhash64("doc_id", "text")
    row = F.struct(place.alias("place"), F.monotonically_increasing_id().alias("copy"))
    return docs.withColumns({"size": n_words(F.col("text")), "row": row, "chunk": F.pmod(place, F.lit(chunks))})


def capped_targets(sizes: Sequence[int], weights: Sequence[float], repeats: float = MOST_REPEATS) -> list[float]:
    """Share the total of ``sizes`` by weight; a target stops at ``repeats``
    times its source's size and its excess is shared again among the others."""
    targets, left, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > repeats * sizes[i]}
        for i in full or free:
            targets[i] = float(repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def source_targets(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """One row per source of ``docs`` (source, size): its index by code point
    (NULL last), its size and its target, with weights repeating ``cycle``.
    Sources are few; only their totals reach the driver."""
    found = {row["source"]: row["size"] for row in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(found, key=lambda name: (name is None, name or ""))
    weights = [cycle[i % len(cycle)] for i in range(len(names))]
    targets = capped_targets([found[name] for name in names], weights)
    rows = [(i, name, found[name], target) for i, (name, target) in enumerate(zip(names, targets, strict=True))]
    return docs.sparkSession.createDataFrame(rows, "source_id int, source string, source_size long, target double")


def mix_blocks(docs: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 29) -> DataFrame:
    """Pieces of documents in the order of the mixed output.

    With a column ``text``, each text is cut in one pass, and a piece carries its
    own words only. ``docs`` has ``source``, ``size`` (words), ``row`` (a number that stays the
    same when the table is read again), ``chunk`` (a part of bounded size) and
    any columns to carry; ``sources`` comes from ``source_targets``.
    The documents of a source, end to end, are cut into blocks. Each output
    shard draws its blocks per source from a multinomial law conditioned on
    the sources' totals, so the totals meet the targets to a block. The
    source's n-th draw takes the block that a pseudorandom permutation gives
    n; a source that is used up starts again with another permutation, so no
    block is taken more than once more than another.

    Returns the carried columns with ``source_id``, ``start`` (the document's
    place in its source), ``shard``, ``slot``, and the words ``low`` to
    ``high`` of the document. Texts without words are never taken; sources
    without words neither.
    """
    spark = docs.sparkSession
    stats = [row.asDict() for row in sources.where("source_size > 0").orderBy("source_id").collect()]
    ids = np.array([row["source_id"] for row in stats], np.int32)
    blocks = np.array([-(-row["source_size"] // block_words) for row in stats], np.int64)
    draws = np.array([round(n * row["target"] / row["source_size"]) for n, row in zip(blocks, stats, strict=True)], np.int64)
    total = int(draws.sum())
    sizes = np.full(-(-total // SHARD_BLOCKS), SHARD_BLOCKS, np.int64)
    if total % SHARD_BLOCKS:
        sizes[-1] = total % SHARD_BLOCKS

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                counts, before = matrix_row(sizes, draws, shard, seed)
                source = np.repeat(np.arange(len(counts)), counts)
                turn = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts) + before[source]
                key = (turn // blocks[source] * len(blocks) + source) * 1_000_003 + seed
                block = permuted(turn % blocks[source], blocks[source], key)
                slot = np.random.default_rng([seed, 2, shard]).permutation(len(source))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(source), shard)), pa.array(slot), pa.array(ids[source]), pa.array(block)],
                    names=["shard", "slot", "source_id", "block"],
                )

    slots = spark.range(len(sizes)).mapInArrow(draw, "shard long, slot long, source_id int, block long")
    known = sources.select("source_id", F.col("source").alias("_source"))
    placed = docs.where("size > 0").join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = with_total_before(placed, "start", "chunk", ["row"], ["source_id"], F.col("size"))
    cut = _text_pieces(placed, block_words) if "text" in docs.columns else _numbered_pieces(placed, block_words)
    # There are as many blocks as there is text, so neither side is ever broadcast.
    return cut.join(slots.hint("merge"), ["source_id", "block"]).drop("block")


def _numbered_pieces(placed: DataFrame, block_words: int) -> DataFrame:
    """A row per document and block of its source that it lies in, with the words
    ``low`` to ``high`` of the document in that block."""
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.withColumn("block", F.explode(F.sequence(first, last)))
    begin = F.col("block") * block_words - F.col("start")
    return pieces.withColumns({"low": F.greatest(begin, F.lit(0)), "high": F.least(begin + block_words, F.col("size"))})


def _text_pieces(placed: DataFrame, block_words: int) -> DataFrame:
    """As ``_numbered_pieces``, with ``text`` cut to these words."""

    @F.pandas_udf("array<struct<block:long,low:long,high:long,text:string>>")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([cut_at_blocks(*row, block_words) for row in zip(texts, starts, strict=True)], dtype=object)

    others = [name for name in placed.columns if name != "text"]
    return placed.select(*others, F.inline(cut("text", "start")))


def cut_at_blocks(text: str, start: int, block_words: int) -> list[dict]:
    """The pieces of a text whose first word is number ``start`` of its source."""
    data = text.encode("utf-8", "surrogatepass")
    places = word_starts(data)
    size, pieces = len(places) - 1, []
    places[0] = 0  # white space before the first word belongs to it
    for block in range(start // block_words, (start + size - 1) // block_words + 1):
        low, high = max(block * block_words - start, 0), min((block + 1) * block_words - start, size)
        piece = data[places[low] : places[high]].decode("utf-8", "surrogatepass")
        pieces.append({"block": block, "low": low, "high": high, "text": piece})
    return pieces


def mix_documents(docs: DataFrame, block_words: int = 1024) -> DataFrame:
    """``docs`` mixed to the sources' targets: a row per piece that the mix
    takes, with the document's columns, ``text`` cut to the piece and
    ``n_chars``, where there is such a column, to its length.

    Most documents lie in one block and stay whole. Texts without words are not
    taken; neither is anything from an empty table.
    """
    others = [name for name in docs.columns if name != "text"]
    rows = numbered(docs.select(F.struct(*others).alias("doc"), "doc_id", "source", "text")).drop("doc_id")
    pieces = mix_blocks(rows, source_targets(rows.select("source", "size")), block_words)
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return pieces.select(*[changed[name].alias(name) if name in changed else F.col("doc")[name].alias(name) for name in docs.columns])
