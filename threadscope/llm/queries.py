"""The corpus jobs over a folder of Parquet tables (`documents`, `benchmark`, `pages`, `labels`),
with production parameters. Each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm import (
    bpe,
    decontamination,
    exact_dedup,
    ngram_join,
    resampling,
    sharding,
    token_files,
    toxicity,
    url_filter,
    vector_search,
    warc,
)
from threadscope.session import fresh_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = decontamination.contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", items.alias("items_sha256"), "contaminated"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by its lexical features."""
    return url_filter.url_verdicts(read(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is kept out of training to measure
    accuracy on."""
    documents = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(documents, read(spark, folder, "labels").where(~held_out))
    scores = toxicity.toxicity(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's tokens, read back from token files."""
    path = fresh_path(spark, "token-files")
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    token_files.write_token_files(read(spark, folder, "documents"), path, tokenizer)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The capture history of all pages, read back from the archives written for them."""
    path = fresh_path(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), path)
    return warc.capture_history(warc.capture_runs(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured_at",
    )


def training_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and place of every document in the shuffled training order, read from the shards."""
    path = fresh_path(spark, "shards")
    sharding.write_shards(read(spark, folder, "documents"), path, shards)
    text = F.coalesce("record.text", F.lit(""))
    return sharding.read_shards(spark, path).select(
        "record.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        sharding.shard_of(F.col("record.doc_id"), shards + 1).alias("grown_shard"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return bpe.encode_and_decode(read(spark, folder, "documents"), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document among those sharing its word 5-grams."""
    return ngram_join.similar_documents(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the greatest inner product with each of every hundredth vector."""
    vectors = vector_search.scaled_vectors(read(spark, folder, "embeddings"))
    return vector_search.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of one document in twenty, weighted towards the benchmark's word n-grams."""
    return resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
