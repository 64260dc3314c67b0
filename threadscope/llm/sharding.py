"""Shuffle a corpus into training shards with a two-pass external shuffle.

The first pass scatters records with seeded hashes into buckets small enough for memory; the
second shuffles each bucket (`shuffle` draws a seeded Fisher-Yates permutation) and writes it.
A document's shard depends on its doc_id and the number of shards alone: of the hashes of
(doc_id, shard) the highest wins, so one more shard takes documents only into itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.llm.common import starts


def shard_of(doc_id: Column, shards: int, seed: int = 0) -> Column:
    """The shard, from 0, whose hash with this doc_id is the highest. Null is an id like any
    other."""
    draws = [
        F.struct(F.xxhash64(F.lit(seed), F.lit(shard), doc_id), F.lit(shard).alias("shard"))
        for shard in range(shards)
    ]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def write_shards(
    docs: DataFrame, path: str, shards: int = 8, bucket_bytes: int = 16 << 20, seed: int = 0
) -> None:
    """Write all columns of `docs` under `path` as rows (shard, bucket, place, record): the
    order of training is by bucket and place within a shard.

    Buckets average `bucket_bytes` of text whatever the corpus size; hashing doc_ids spreads
    large sources and groups of copies over all of them. Rows that repeat a doc_id fall into one
    bucket, null and empty texts are records like others, and an empty table writes none."""
    total = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    record = F.struct(*[docs[name] for name in docs.columns])
    shard = shard_of(docs["doc_id"], shards, seed)
    bucket = F.pmod(F.xxhash64(F.lit(seed + 1), docs["doc_id"]), F.lit(buckets))
    scattered = docs.select(
        (shard * buckets + bucket).cast("int").alias("bucket"),
        docs["doc_id"].alias("sort_id"),
        record.alias("record"),
    ).repartitionById(shards * buckets, "bucket")
    # A bucket is gathered in doc_id order first, so that a rerun draws the same permutation.
    gathered = scattered.groupBy("bucket").agg(
        F.sort_array(F.collect_list(F.struct("sort_id", F.xxhash64("record").alias("tie"), "record"))).alias("records")
    )
    in_shard = F.floor(F.col("bucket") / buckets).cast("int").alias("shard")
    gathered.select(
        in_shard, "bucket", F.posexplode(F.shuffle("records", F.lit(seed))).alias("place", "drawn")
    ).select("shard", "bucket", "place", "drawn.record").write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The written records with `slot`, their gapless place in the shard from 0."""
    written = spark.read.parquet(path)
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("n_records"))
    first = F.min("start").over(Window.partitionBy("shard"))
    begins = starts(sizes, "shard", "bucket", "n_records").select(
        F.col("shard").alias("in_shard"),
        F.col("bucket").alias("in_bucket"),
        (F.col("start") - first).alias("bucket_start"),
    )
    same = (F.col("shard") == F.col("in_shard")) & (F.col("bucket") == F.col("in_bucket"))
    return written.join(begins, same).select(
        "shard", (F.col("bucket_start") + F.col("place")).alias("slot"), "record"
    )

