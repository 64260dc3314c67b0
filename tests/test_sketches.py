"""Sketch-based estimates checked against exact answers within their stated error."""

from __future__ import annotations

import pytest

from threadscope.operators import sketches
from threadscope.plans import jobs


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_distinct_authors_estimates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {
        (r.subreddit_id, r.subreddit): r.n_authors
        for r in jobs.distinct_authors_by_subreddit(spark, data_dir).collect()
    }
    est = {
        (r.subreddit_id, r.subreddit): r.n_authors_est
        for r in jobs.approx_distinct_authors_by_subreddit(spark, data_dir).collect()
    }
    assert set(exact) == set(est)
    close = 0
    for key, n in exact.items():
        e = est[key]
        if n <= 100:
            assert e == n, key
        assert abs(e - n) <= 0.15 * n
        close += abs(e - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_empty_author_names_count(spark):
    rows = spark.createDataFrame(
        [("t5_a", "a", author) for author in ("", "x", None, "")],
        "subreddit_id string, subreddit string, author string",
    )
    (got,) = sketches.approx_distinct_authors_by_subreddit(rows).collect()
    assert got.n_authors_est == 2


def test_distinct_authors_by_date(spark, sf_small):
    got = jobs.approx_distinct_authors_by_date(spark, sf_small).collect()
    from pyspark.sql import functions as F

    typed = jobs._typed(spark, sf_small)
    exact = {
        r.date: (r.a, r.n)
        for r in typed.groupBy("date")
        .agg(F.count_distinct("author").alias("a"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert len(got) == len(exact)
    for r in got:
        a, n = exact[r.date]
        assert r.n_comments == n
        assert abs(r.n_authors_est - a) <= 0.05 * a


def test_top_subreddits_within_error(spark, sf_small):
    counts = sorted(
        ((r.n_comments, r.subreddit, r.subreddit_id) for r in
         jobs._typed(spark, sf_small).groupBy("subreddit_id", "subreddit").count()
         .withColumnRenamed("count", "n_comments").collect()),
        reverse=True,
    )
    n_rows = sum(c[0] for c in counts)
    got = jobs.approx_top_subreddits(spark, sf_small).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    exact = {(sid, name): n for n, name, sid in counts}
    eps = 0.001 * n_rows
    for r in got:
        assert abs(r.n_comments_est - exact[(r.subreddit_id, r.subreddit)]) <= eps
    kth = counts[9][0]
    listed = {(r.subreddit_id, r.subreddit) for r in got}
    for n, name, sid in counts:
        if n > kth + 2 * eps:
            assert (sid, name) in listed


def test_score_quantiles_rank_error(spark, sf_small):
    import numpy as np

    typed = jobs._typed(spark, sf_small)
    scores = {}
    for r in typed.select("subreddit_id", "subreddit", "score").collect():
        scores.setdefault((r.subreddit_id, r.subreddit), []).append(r.score)
    for r in jobs.score_quantiles_by_subreddit(spark, sf_small).collect():
        s = np.sort(np.array(scores[(r.subreddit_id, r.subreddit)]))
        n = len(s)
        assert r.n_comments == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(s.tolist())
            exact = s[int(np.ceil(q * n)) - 1]
            if n <= 100:
                assert v == exact
            lo = np.searchsorted(s, v, side="left")
            hi = np.searchsorted(s, v, side="right")
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_similarity_estimates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {
        (r.subreddit_a, r.subreddit_b): r.jaccard
        for r in jobs.subreddit_overlap_jaccard(spark, data_dir).collect()
    }
    got = {
        (r.subreddit_a, r.subreddit_b): r.jaccard_est
        for r in jobs.approx_subreddit_similarity(spark, data_dir).collect()
    }
    assert got, "no pairs listed"
    within = sum(abs(est - exact.get(p, 0.0)) <= 0.05 for p, est in got.items())
    assert within >= 0.95 * len(got)
    for p in got:
        assert exact.get(p, 0.0) >= 0.05
    strong = [p for p, j in exact.items() if j >= 0.15]
    if strong:
        assert sum(p in got for p in strong) >= 0.9 * len(strong)


def test_pairs_without_enough_equal_minima_are_dropped_before_bins_are_joined(spark):
    # Made-up signatures: "a" fills 4 bins, "b" 10 and "c" 4.
    sizes = {"a": 4, "b": 10, "c": 4}
    sigs = spark.createDataFrame([(s, i, i) for s, n in sizes.items() for i in range(n)], "subreddit string, bin int, h long")
    matches = spark.createDataFrame([("b", "a", 4), ("c", "a", 2), ("c", "b", 5)], "subreddit_a string, subreddit_b string, n long")
    possible = sketches.possible_pairs(matches, sigs, 0.5)
    assert sorted(map(tuple, possible.collect())) == [("c", "a", 2), ("c", "b", 5)]
