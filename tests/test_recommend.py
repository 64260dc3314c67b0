"""Suggested communities: their laws, planted groups and the hit rate on hidden communities."""

from __future__ import annotations

from collections import defaultdict

import pytest

from threadscope.operators import recommend
from threadscope.plans import jobs


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_everyone_gets_ten_new_communities_or_all_that_remain(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    written, names = defaultdict(set), set()
    for author, name in spark.read.parquet(f"{data_dir}/comments.parquet").select("author", "subreddit").collect():
        if name is not None:
            names.add(name)
            if author not in (None, "[deleted]"):
                written[author].add(name)
    got = defaultdict(list)
    for r in jobs.recommend_communities(spark, data_dir).collect():
        got[r.author].append((r["rank"], r.subreddit, r.score))
    assert set(got) == {author for author, own in written.items() if own != names}
    for author, rows in got.items():
        rows.sort()
        assert [rank for rank, *_ in rows] == list(range(1, min(10, len(names - written[author])) + 1))
        suggested = {name for _, name, _ in rows}
        assert len(suggested) == len(rows) and suggested <= names - written[author]
        scores = [score for *_, score in rows]
        assert scores == sorted(scores, reverse=True)


def test_own_group_comes_first(spark):
    # Made-up groups: "a" has 8 communities and few authors, "b" 8 with five times as many.
    rows = [(f"{g}-{n}", f"{g}{(n + i) % 8}") for g, size in (("a", 40), ("b", 200)) for n in range(size) for i in range(4)]
    comments = spark.createDataFrame(rows + [("[deleted]", "quiet")], "author string, subreddit string")
    got = recommend.recommend_communities(comments, k=4).collect()
    assert len(got) == 4 * 240 and all(r.subreddit[0] == r.author[0] for r in got)


def test_hidden_communities_are_found_as_often_as_popular_ones(spark, sf_small):
    rates = recommend.hit_rates(spark.read.parquet(f"{sf_small}/comments.parquet")).first()
    assert rates.n_authors > 1000 and rates.hit_rate >= 0.9 * rates.popular_hit_rate > 0


def test_empty_archive(spark):
    assert recommend.recommend_communities(spark.createDataFrame([], "author string, subreddit string")).collect() == []
