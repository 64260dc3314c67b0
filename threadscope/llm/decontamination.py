"""Benchmark decontamination: find benchmark passages inside training documents.

A document is contaminated where it holds a window of `length` consecutive words of a benchmark
item. Looking up every window of every document is not needed: whichever `length` words match,
one of the document's short seeds taken at a fixed stride lies inside them. So only those seeds
are looked up in a broadcast hash table of all the benchmark's seeds, and each hit is verified
by comparing the words around it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.llm.common import once, without, words
from threadscope.session import materialise

#: Seed value that every document emits once, so that clean documents stay in the result.
_EVERY_DOCUMENT = 0


def _seed_shape(length: int) -> tuple[int, int]:
    """Words per seed and stride between seeds: any `length` words of a document hold one
    whole seed as long as the two add up to at most length + 1."""
    seed = (length + 1) // 2
    return seed, length + 1 - seed


def _hash(array: Column, start: Column, seed: int, length: int) -> Column:
    return F.xxhash64(F.lit(length), F.slice(array, start, seed))


def benchmark_seeds(benchmark: DataFrame, length: int) -> DataFrame:
    """Every seed of every item with up to the rest of a window of words on each side. An item
    of fewer than `length` words is one window by itself."""
    items = materialise(
        benchmark.select(
            benchmark["item_id"].cast("string").alias("item_id"),
            words(benchmark["text"]).alias("item_words"),
        ).where("size(item_words) > 0"),
        "benchmark-words",
    )
    size = F.size("item_words")
    sized = items.withColumn("length", F.least(size, F.lit(length)))
    parts = []
    for span in [row[0] for row in sized.select("length").distinct().collect()] or [length]:
        seed, _ = _seed_shape(span)
        rest = span - seed
        parts.append(
            sized.where(F.col("length") == span)
            .withColumn("at", F.explode(F.sequence(F.lit(1), size - seed + 1)))
            .select(
                _hash(F.col("item_words"), F.col("at"), seed, span).alias("seed"),
                F.col("length"),
                F.lit(seed).alias("seed_words"),
                "item_id",
                F.slice("item_words", F.col("at"), seed).alias("middle"),
                F.reverse(
                    F.slice(
                        "item_words",
                        F.greatest(F.col("at") - rest, F.lit(1)),
                        F.least(F.col("at") - 1, F.lit(rest)),
                    )
                ).alias("before"),
                F.slice("item_words", F.col("at") + seed, rest).alias("after"),
            )
        )
    return materialise(reduce(DataFrame.union, parts), "benchmark-seeds")


def _document_seeds(array: Column, span: int) -> Column:
    """Places and hashes of a document's strided seeds for windows of `span` words."""
    seed, stride = _seed_shape(span)
    last = F.size(array) - seed + 1
    places = F.sequence(F.lit(1), F.greatest(last, F.lit(1)), F.lit(stride))
    found = F.transform(
        places, lambda at: F.struct(at.alias("at"), _hash(array, at, seed, span).alias("seed"))
    )
    return F.when(last >= 1, found).otherwise(F.slice(found, 1, 0))


def _equal_words(left: Column, right: Column) -> Column:
    """How many leading words two arrays share."""
    same = F.zip_with(left, right, lambda a, b: F.coalesce(a == b, F.lit(False)))
    first_other = F.array_position(same, F.lit(False))
    return F.when(first_other == 0, F.size(same)).otherwise(first_other - 1).cast("int")


def contamination(
    docs: DataFrame, benchmark: DataFrame, length: int = 10, max_broadcast_seeds: int = 500_000
) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside a matching window), n_items,
    item_ids (sorted as strings), contaminated and hit_words (their places, from 1).

    Null and empty texts have no words and no hits, and so do null or empty items; repeated
    doc_ids are taken as one document and an item_id that repeats counts once. Passages of an item
    without an item_id are hits like any other, but n_items and item_ids leave it out. The table of seeds
    is broadcast in blocks of at most `max_broadcast_seeds` rows, one pass over the documents
    for each, so its size stays bounded for any benchmark. Other columns are ignored."""
    seeds = benchmark_seeds(benchmark, length)
    spans = [row[0] for row in seeds.select("length").distinct().collect()]
    blocks = max(1, math.ceil(seeds.count() / max_broadcast_seeds))

    marker_seed = F.struct(F.lit(0).alias("at"), F.lit(_EVERY_DOCUMENT).cast("long").alias("seed"))

    def with_seeds(array: Column) -> Column:
        found = [_document_seeds(array, span) for span in sorted(spans)]
        return F.struct(
            array.alias("words"), F.concat(F.array(marker_seed), *found).alias("seeds")
        )

    marker = seeds.sparkSession.range(1).select(
        F.lit(_EVERY_DOCUMENT).cast("long").alias("seed"), F.lit(True).alias("is_marker")
    )
    hits = []
    for block in range(blocks):
        table = seeds.where(F.pmod("seed", F.lit(blocks)) == block).withColumn("is_marker", F.lit(False))
        if not block:
            table = table.unionByName(marker, allowMissingColumns=True)
        at = F.col("place.at")
        before = _equal_words(
            F.reverse(F.slice("words", F.greatest(at - F.size("before"), F.lit(1)), F.least(F.size("before"), at - 1))),
            F.col("before"),
        )
        after = _equal_words(F.slice("words", at + F.col("seed_words"), F.greatest(F.size("after"), F.lit(0))), F.col("after"))
        passage = F.struct(
            (at - before).alias("first"), (at + F.col("seed_words") + after - 1).alias("last")
        )
        # An array to explode rather than a filter, which Spark would move into the join: it would
        # then copy all words of a document for each of its seeds, found or not.
        found = F.when(F.col("is_marker"), F.array(F.lit(None).cast("struct<first:int,last:int>"))).when(
            F.slice("words", at, F.coalesce("seed_words", F.lit(0))) == F.col("middle"),
            F.filter(F.array(passage), lambda p: p["last"] - p["first"] + 1 >= F.col("length")),
        )
        hits.append(
            docs.select(docs["doc_id"], once(words(docs["text"]), with_seeds).alias("doc"))
            .select("doc_id", F.col("doc.words").alias("words"), F.explode_outer("doc.seeds").alias("place"))
            .join(F.broadcast(table), F.col("place.seed") == F.col("seed"))
            .select(
                "doc_id",
                F.when(F.col("is_marker"), F.size("words")).alias("n_words"),
                "item_id",
                F.explode(found).alias("span"),
            )
        )
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))
    return (
        reduce(DataFrame.union, hits)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.collect_set("span").alias("spans"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("hit_words", F.array_distinct(places))
        .select(
            "doc_id",
            "n_words",
            F.size("hit_words").cast("long").alias("n_hit"),
            F.size("item_ids").cast("long").alias("n_items"),
            "item_ids",
            (F.size("hit_words") > 0).alias("contaminated"),
            "hit_words",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """`docs` without the documents that hold a benchmark window, all columns unchanged.
    Rows are dropped by doc_id, as `common.without` says."""
    leaked = contamination(docs, benchmark, length).where("contaminated").select("doc_id")
    return without(docs, materialise(leaked, "contaminated"))
