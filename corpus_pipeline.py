"""From raw documents to packed training sequences.

Each stage gets all documents that the one before it kept and returns a
DataFrame that is written before the next stage reads it, so a failed run loses
one stage at most and no plan spans two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.llm import mixing, near_dups, packing, passages, quality
from panelsmith.llm.jobs import read_documents, shared_path
from panelsmith.llm.tokens import tokenizer_content

#: Documents that score less are rejected.
LEAST_QUALITY = 0.3


def reject_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality model, learnt from the labelled ones
    among them, scores at 0.3 or more."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(model.column(F.col("text")) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its shingles."""
    return near_dups.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that another document holds too, but
    for one occurrence."""
    return passages.remove_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out sources to meet their target weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2,048. Each piece carries
    its ids: in order of offset, those of one sequence_id are the sequence."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_content(None, "byte_bpe_50k.json"), keep_ids=True))


STAGES = [
    ("quality_classifier", reject_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table directory. Stage tables go
    to new folders under ``spark.checkpoint.dir``."""
    docs = read_documents(spark, tables_dir)
    for _, stage in STAGES:
        path = shared_path(spark)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
