"""Ready-made jobs over a table directory: (spark, tables_dir) to a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import clustering, mixing, near_dups, ngram_lm, packing, passages, quality, resampling, sharding, token_files
from . import topk_index, url_rules, vector_dups
from .tokens import tokenizer_content


#: Which hosts and paths to take pages from.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def shared_path(spark: SparkSession) -> str:
    """A new path in the folder that ``spark.checkpoint.dir`` names, which the
    driver and all executors share."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{folder.rstrip('/')}/{uuid.uuid4()}"


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's place in a uniform shuffle into shards whose row counts
    differ by one at most. A missing text counts as no bytes."""
    docs = read_documents(spark, tables_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    placed = sharding.shuffle_into_shards(docs, shards)
    return placed.select(*docs.columns, "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2,048."""
    tokenizer = tokenizer_content(tokenizer_dir, "byte_bpe_50k.json")
    return packing.pack_pieces(packing.token_pieces(read_documents(spark, tables_dir), tokenizer))


def token_file_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to files and report them as read back."""
    path = shared_path(spark)
    token_files.write_token_files(read_documents(spark, tables_dir), path, tokenizer_content(tokenizer_dir, "word_bpe_49k.json"))
    return token_files.read_token_files(spark, path)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3,
    repeating, takes; no document more than three times."""
    docs = mixing.numbered(read_documents(spark, tables_dir)).select("doc_id", "source", "size", "row", "chunk").checkpoint()
    sources = mixing.source_targets(docs)
    pieces = mixing.mix_blocks(docs, sources)
    taken = pieces.groupBy("row").agg(F.sum(F.col("high") - F.col("low")).alias("taken"))
    named = sources.withColumnRenamed("source", "_source")
    return (
        docs.join(taken, "row", "left")
        .join(F.broadcast(named), F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k best partners of every fiftieth vector by the integer inner
    product of components scaled by 256 and rounded down."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = vectors.where("vec_id is not null").select("vec_id", values.alias("values"))
    return topk_index.search(vectors, vectors.where(F.col("vec_id") % every == 0), k)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and cosine >= 0.98."""
    found = vector_dups.link_near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = quality.fit_quality(docs.where(~held_out), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their shingles."""
    return near_dups.near_duplicates(read_documents(spark, tables_dir))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; a tenth of the ids is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scored = ngram_lm.score_documents(read_documents(spark, tables_dir).withColumn("learn", ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document repeats from another."""
    return passages.shared_passages(read_documents(spark, tables_dir)).drop("row")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five percent of the documents, drawn by how much they resemble the
    benchmark texts, with the weights and scores of all."""
    return resampling.resample(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules allow each page; pages without a rule are allowed."""
    rules = F.inline(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in URL_RULES.items())))
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return url_rules.judge_urls(pages, spark.range(1).select(rules)).drop("url")


def vector_clusters(spark: SparkSession, tables_dir: str, dims: int = 64) -> DataFrame:
    """Eight clusters of the embeddings, with components scaled by 1,024 and
    rounded down. Vectors that are NULL, of another length, or hold NULL or
    non-finite components take no part."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(
        (F.size("embedding") == dims) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    return clustering.cluster_vectors(vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("values")))
