"""Approximate answers in one pass with bounded memory per group.

Each estimate is a mergeable sketch built by Spark's own aggregate functions, so it is
combined inside every task before the shuffle and a community holding a third of all rows
costs one sketch, not a third of the data, at the reducer:

* distinct authors: theta sketches (exact up to their nominal entries, then a small
  relative error);
* heavy hitters: the frequent-items sketch behind `approx_top_k`;
* score quantiles: KLL sketches (exact while a group holds fewer items than `k`);
* author-set similarity: one-permutation MinHash signatures, of which equal bins are counted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.operators.activity import K
from threadscope.operators.overlap import pair_counts
from threadscope.session import materialise

# Separator between id and name inside one heavy-hitter item; ids never contain it.
_ITEM_SEPARATOR = "\u0001"


#: Sketches of one group are first merged in so many parts, by input task, then the parts. With one
#: step, a community in every task would send a sketch from each to a single reducer.
MERGE_PARTS = 256


def _in_parts(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_part", F.spark_partition_id() % MERGE_PARTS)


def _author_sketch(lg_nom_entries: int) -> Column:
    # Sketches skip empty strings, but an empty name is an author like any other.
    return F.theta_sketch_agg(F.concat(F.lit("_"), "author"), lg_nom_entries).alias("_sketch")


def _merged_estimate(lg_nom_entries: int) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg("_sketch", lg_nom_entries)).alias("n_authors_est")


def approx_distinct_authors_by_subreddit(comments: DataFrame, lg_nom_entries: int = 12) -> DataFrame:
    """Estimated distinct non-null authors per community (exact up to 2**lg entries)."""
    parts = _in_parts(comments).groupBy(*K, "_part").agg(_author_sketch(lg_nom_entries))
    return parts.groupBy(*K).agg(_merged_estimate(lg_nom_entries))


def approx_distinct_authors_by_date(typed: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct authors and exact comments per UTC date."""
    parts = _in_parts(typed).groupBy("date", "_part").agg(
        _author_sketch(lg_nom_entries), F.count(F.lit(1)).alias("n_comments")
    )
    return parts.groupBy("date").agg(
        _merged_estimate(lg_nom_entries), F.sum("n_comments").alias("n_comments")
    )


def approx_top_subreddits(comments: DataFrame, k: int = 10, error: float = 0.001) -> DataFrame:
    """The most-commented communities from a frequent-items sketch with error `error * N`."""
    tracked = max(10_000, 1 << math.ceil(math.log2(4.0 / error)))
    item = F.concat(F.col("subreddit_id"), F.lit(_ITEM_SEPARATOR), F.col("subreddit"))
    parts = _in_parts(comments.select(item.alias("_item"))).groupBy("_part").agg(
        F.expr(f"approx_top_k_accumulate(_item, {tracked})").alias("_sketch")
    )
    top = parts.agg(F.expr(f"approx_top_k_combine(_sketch, {tracked})").alias("_sketch")).select(
        F.expr(f"approx_top_k_estimate(_sketch, {k + 10})").alias("_top")
    )
    rows = top.select(F.inline("_top")).select(
        F.substring_index("item", _ITEM_SEPARATOR, 1).alias("subreddit_id"),
        F.expr(f"substr(item, instr(item, '{_ITEM_SEPARATOR}') + 1)").alias("subreddit"),
        F.col("count").cast("bigint").alias("n_comments_est"),
    )
    # At most k + 10 rows reach this window.
    order = Window.orderBy(F.desc("n_comments_est"), "subreddit", "subreddit_id")
    return (
        rows.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("rank", "subreddit_id", "subreddit", "n_comments_est")
    )


def score_quantiles_by_subreddit(typed: DataFrame, k: int = 1024) -> DataFrame:
    """Approximate 50th, 90th and 99th score percentiles per community (KLL, rank error well
    under 1% at k=1024; exact for communities with fewer than k comments)."""
    parts = _in_parts(typed).groupBy(*K, "_part").agg(
        F.count(F.lit(1)).alias("n_comments"), F.kll_sketch_agg_bigint("score", k).alias("_sketch")
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("_sketch", k), F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    )
    return parts.groupBy(*K).agg(F.sum("n_comments").alias("n_comments"), quantiles.alias("_q")).select(
        *K,
        "n_comments",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def minhash_signatures(comments: DataFrame, n_bins: int = 512) -> DataFrame:
    """One-permutation MinHash: per community name and bin, the least author hash.

    Every author is hashed once; its bin is the hash modulo `n_bins`. The minimum per
    (name, bin) is a partial aggregate, so each task ships at most `n_bins` values per
    community. Bins a small community never fills stay absent.
    """
    h = F.xxhash64("author")
    return (
        comments.where(F.col("author").isNotNull())
        .select("subreddit", F.pmod(h, F.lit(n_bins)).cast("int").alias("bin"), h.alias("h"))
        .groupBy("subreddit", "bin")
        .agg(F.min("h").alias("h"))
    )


def approx_subreddit_similarity(comments: DataFrame, min_jaccard: float = 0.1, n_bins: int = 512) -> DataFrame:
    """Estimated Jaccard similarity of author sets for pairs of community names.

    The estimate is the part of two signatures' bins that hold the same minimum, among bins filled
    in either. Equal minima are counted by the same split self-join as the exact overlap. It meets at
    most `n_bins` authors per community, whatever the size of the archive, and a minimum shared by
    very many communities is spread over several tasks."""
    sigs = materialise(minhash_signatures(comments, n_bins), "signatures")
    matches = pair_counts(sigs.select("subreddit", "h"), "h", "subreddit")
    filled = sigs.groupBy("subreddit").agg(F.collect_list("bin").alias("bins"))
    filled_a = filled.select(F.col("subreddit").alias("subreddit_a"), F.col("bins").alias("bins_a"))
    filled_b = filled.select(F.col("subreddit").alias("subreddit_b"), F.col("bins").alias("bins_b"))
    either = F.size(F.array_union("bins_a", "bins_b"))
    return (
        possible_pairs(matches, sigs, min_jaccard)
        .join(filled_a, "subreddit_a")
        .join(filled_b, "subreddit_b")
        .select("subreddit_a", "subreddit_b", (F.col("n") / either).alias("jaccard_est"))
        .where(F.col("jaccard_est") >= min_jaccard)
    )


def possible_pairs(matches: DataFrame, sigs: DataFrame, min_jaccard: float) -> DataFrame:
    """The rows of `matches` (subreddit_a, subreddit_b, n equal minima) that can reach `min_jaccard`.

    The number of bins in the larger signature alone rules most pairs out, so only the others ever
    carry their lists of bins through a join."""
    sizes = sigs.groupBy("subreddit").agg(F.count(F.lit(1)).alias("size"))
    for side in ("a", "b"):
        # One short row per community.
        side_sizes = sizes.select(F.col("subreddit").alias(f"subreddit_{side}"), F.col("size").alias(f"_{side}"))
        matches = matches.join(F.broadcast(side_sizes), f"subreddit_{side}")
    return matches.where(F.col("n") >= min_jaccard * F.greatest("_a", "_b")).select("subreddit_a", "subreddit_b", "n")


APPROX_DISTINCT_EXACT_SQL = (
    "SELECT subreddit_id, subreddit, count(DISTINCT author) AS n_authors FROM comments GROUP BY 1, 2"
)
