"""Shared-author reports against DuckDB, hand-worked pairs and the wide-author split."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.test_activity import GOLDEN, GOLDEN_SCHEMA
from threadscope.operators import overlap, pair_tally
from threadscope.plans import jobs
from threadscope.sources.tables import typed_comments

CASES = [
    (jobs.subreddit_overlap, overlap.SUBREDDIT_OVERLAP_SQL),
    (jobs.subreddit_overlap_all, overlap.SUBREDDIT_OVERLAP_ALL_SQL),
    (jobs.top_subreddit_pairs, overlap.TOP_SUBREDDIT_PAIRS_SQL),
    (jobs.subreddit_overlap_jaccard, overlap.SUBREDDIT_OVERLAP_JACCARD_SQL),
    (jobs.valuable_authors, overlap.VALUABLE_AUTHORS_SQL),
    (jobs.author_breadth_histogram, overlap.AUTHOR_BREADTH_HISTOGRAM_SQL),
    (jobs.overlap_neighbours_top_k, overlap.OVERLAP_NEIGHBOURS_TOP_K_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_golden_pairs_in_order(spark):
    typed = typed_comments(spark.createDataFrame(GOLDEN, GOLDEN_SCHEMA))
    rows = [tuple(r) for r in overlap.subreddit_overlap(typed).collect()]
    assert rows == [(2, "beta", "alpha"), (1, "alpha", "Zeta"), (1, "beta", "Zeta")]


def test_split_of_wide_authors_is_exact(spark):
    # Made-up memberships: one author in 300 communities, others in a few.
    wide = spark.range(300).select(
        F.lit("wide").alias("author"), F.format_string("c%03d", "id").alias("subreddit")
    )
    narrow = spark.range(900).select(
        F.format_string("u%d", F.col("id") % 97).alias("author"),
        F.format_string("c%03d", (F.col("id") * 7) % 300).alias("subreddit"),
    )
    members = wide.unionByName(narrow).distinct()
    split = overlap.pair_counts(members, "author", "subreddit", block_size=16)
    whole = overlap.pair_counts(members, "author", "subreddit", block_size=10**9)
    a = sorted(tuple(r) for r in split.collect())
    b = sorted(tuple(r) for r in whole.collect())
    assert a == b
    by_author: dict[str, set[str]] = {}
    for author, subreddit in members.collect():
        by_author.setdefault(author, set()).add(subreddit)
    brute: dict[tuple[str, str], int] = {}
    for names in by_author.values():
        for x in names:
            for y in names:
                if x > y:
                    brute[(x, y)] = brute.get((x, y), 0) + 1
    assert a == sorted((x, y, n) for (x, y), n in brute.items())


def test_no_cartesian_product_in_plan(spark, sf_small):
    plan = jobs.subreddit_overlap(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_pairs_are_shuffled_by_number_and_once(spark, sf_small):
    # As with a catalog of communities too large for Spark to broadcast by itself.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.subreddit_overlap_jaccard(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Communities meet by slices of numbers; the pairs themselves are never shuffled.
    assert "REPARTITION_BY_NUM" in plan and "MapInArrow" in plan and "hashpartitioning(_a#" not in plan
    assert "hashpartitioning(subreddit_a#" not in plan and "hashpartitioning(subreddit_b#" not in plan


def test_join_tasks_are_cut_by_pairs(spark, monkeypatch):
    # Made-up memberships: few rows, many pairs.
    members = spark.range(400).select(F.lit("wide").alias("author"), F.format_string("c%03d", "id").alias("subreddit"))
    monkeypatch.setattr(overlap, "PAIRS_PER_TASK", 1000)
    pairs = overlap.pair_counts(members, "author", "subreddit", block_size=16)
    assert "_slice#" in (plan := pairs._jdf.queryExecution().executedPlan().toString())
    assert ", 80), REPARTITION_BY_NUM" in plan
    assert pairs.count() == 400 * 399 // 2


def test_new_pair_counts_add_up_to_the_whole(spark):
    # Made-up memberships arriving in two rounds, with one wide author.
    first = [("w", f"c{i:02d}") for i in range(0, 30, 2)] + [("u", "c01"), ("u", "c02"), ("v", "c03")]
    second = [("w", f"c{i:02d}") for i in range(1, 30, 2)] + [("u", "c03"), ("v", "c04"), ("x", "c05")]
    schema = "author string, subreddit string"
    before = spark.createDataFrame(first, schema)
    new = spark.createDataFrame(second, schema)
    everything = before.unionByName(new)
    old_pairs = overlap.pair_counts(before, "author", "subreddit", block_size=4)
    gained = overlap.new_pair_counts(new, everything, "author", "subreddit", block_size=4)
    total = old_pairs.unionByName(gained).groupBy("subreddit_a", "subreddit_b").sum("n")
    direct = overlap.pair_counts(everything, "author", "subreddit")
    assert sorted(map(tuple, total.collect())) == sorted(map(tuple, direct.collect()))


def test_pair_counts_merge_over_many_chunks(spark, monkeypatch):
    # Made-up memberships: every author in a third of 60 communities, so each pair recurs many times.
    ids = spark.range(60 * 90).select((F.col("id") % 60).alias("c"), (F.col("id") / 60).cast("int").alias("a"))
    members = ids.where("(c + a) % 3 = 0").select(
        F.format_string("u%02d", "a").alias("author"), F.format_string("c%02d", "c").alias("subreddit")
    )
    lists = members.groupBy("author").agg(F.collect_set("subreddit").alias("own")).collect()
    expected = Counter((x, y) for _, own in lists for x in own for y in own if x > y)
    task = pair_tally.tally(60, weighted=False, by=None)
    monkeypatch.setattr(pair_tally, "CHUNK", 100)
    numbers = [sorted(int(name[1:]) for name in own) for _, own in lists]
    batch = pa.RecordBatch.from_pydict({"_own": pa.array(numbers), "_part": pa.array(numbers)})
    counted = {(f"c{r['_a']:02d}", f"c{r['_b']:02d}"): r["n"] for out in task([batch]) for r in out.to_pylist()}
    assert counted == expected
    found = {(r.subreddit_a, r.subreddit_b): r.n for r in overlap.pair_counts(members, "author", "subreddit").collect()}
    assert found == expected


def test_closest_items_are_the_first_of_all_pairs(spark):
    # Made-up memberships with many ties.
    members = spark.createDataFrame(
        [(f"u{a}", f"c{c:02d}") for a in range(40) for c in range(20) if (a * c + a) % 7 < 3], "author string, subreddit string"
    )
    counted: dict[str, list[tuple[int, str]]] = {}
    for x, y, n in overlap.pair_counts(members, "author", "subreddit").collect():
        counted.setdefault(x, []).append((-n, y))
        counted.setdefault(y, []).append((-n, x))
    expected = {(name, other, -n) for name, pairs in counted.items() for n, other in sorted(pairs)[:4]}
    closest = overlap.closest_items(members, "author", "subreddit", 4)
    assert "MapInArrow" in (plan := closest._jdf.queryExecution().executedPlan().toString()) and "Window" not in plan
    assert sorted(map(tuple, closest.collect())) == sorted(expected)
