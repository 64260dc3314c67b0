"""Graph analyses and models checked against brute-force computations on the same data."""

from __future__ import annotations

import numpy as np
import pytest

from threadscope.operators import graph
from threadscope.plans import jobs
from threadscope.session import materialise


def _pairs(spark, data_dir, threshold=100):
    from threadscope.operators.overlap import subreddit_overlap

    return [tuple(r) for r in subreddit_overlap(jobs._typed(spark, data_dir), threshold).collect()]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_components_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, a, b in _pairs(spark, data_dir):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[str, list[str]] = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.subreddit: (r.component, r.component_size) for r in jobs.overlap_components(spark, data_dir).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # Made-up path graph n0 - n1 - ... - n39 plus a separate pair.
    names = [f"n{i:02d}" for i in range(40)]
    rows = [(a, b, 1) for a, b in zip(names, names[1:])] + [("x", "y", 1)]
    rows += [(b, a, w) for a, b, w in rows]
    edges = spark.createDataFrame(rows, "src string, dst string, weight long")
    got = {r.subreddit: r.component for r in graph.connected_components(edges).collect()}
    assert all(got[n] == "n00" for n in names) and got["y"] == "x"


def test_pagerank_matches_dense_solution(spark, sf_small):
    pairs = _pairs(spark, sf_small)
    nodes = sorted({n for _, a, b in pairs for n in (a, b)})
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for n, a, b in pairs:
        w[index[a], index[b]] = w[index[b], index[a]] = n
    transition = w / w.sum(axis=1, keepdims=True)
    d = 0.85
    size = len(nodes)
    rank = np.linalg.solve(np.eye(size) - d * transition.T, np.full(size, (1 - d) / size))
    got = {r.subreddit: (r.rank, r.degree) for r in jobs.overlap_pagerank(spark, sf_small).collect()}
    assert set(got) == set(nodes)
    for n in nodes:
        assert got[n][0] == pytest.approx(rank[index[n]], rel=1e-6)
        assert got[n][1] == int((w[index[n]] > 0).sum())
    assert sum(v[0] for v in got.values()) == pytest.approx(1.0, rel=1e-6)


@pytest.mark.parametrize("job, step", [("connected_components", "proposed-components"), ("weighted_pagerank", "ranks")])
def test_rounds_never_shuffle_edges(spark, monkeypatch, job, step):
    # As with a graph too large for Spark to broadcast anything of it by itself.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = []

    def stored(frame, name):
        if name == step:
            plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return materialise(frame, name)

    monkeypatch.setattr(graph, "materialise", stored)
    edges = spark.createDataFrame([(1, 2, 3), (2, 1, 3), (2, 3, 1), (3, 2, 1)], "src long, dst long, weight long")
    try:
        assert getattr(graph, job)(edges).count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plans and all("BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans)


def test_planted_clusters_are_found(spark):
    from threadscope.operators.graph import overlap_communities_clustering

    # Three groups of communities with authors of their own, and one author present everywhere.
    rows = [("everywhere", f"{g}{i}", 500) for g in "abc" for i in range(8)]
    rows += [(f"{g}-{n}", f"{g}{k}", 101) for g in "abc" for n in range(40) for k in range(8) if k != n % 8]
    rows += [("bridge", "a1", 200), ("bridge", "b1", 200), (None, "a1", 200), ("quiet", "a1", 100), ("quiet", "c1", 100)]
    typed = spark.createDataFrame(rows, "author string, subreddit string, score long")
    got = {r.subreddit: (r.cluster, r.cluster_size) for r in overlap_communities_clustering(typed).collect()}
    groups = {g: {got[f"{g}{i}"] for i in range(8)} for g in "abc"}
    assert all(len(found) == 1 for found in groups.values())
    assert len(set.union(*groups.values())) == 3 and {size for _, size in got.values()} == {8}


def test_communities_without_high_scores_get_a_cluster(spark):
    from threadscope.operators.graph import overlap_communities_clustering

    # Made-up groups "a" and "b" share high-scoring authors; "a-quiet" shares only others with "a",
    # and the communities of "q" share only such authors among themselves.
    rows = [(f"{g}-{n}", f"{g}{k}", 101) for g in "ab" for n in range(9) for k in range(4)]
    rows += [(f"a-{n}", "a-quiet", 1) for n in range(9)] + [("b-0", "a-quiet", 1)]
    rows += [(f"q-{n}", f"q{k}", 1) for n in range(9) for k in range(3)] + [("alone", "single", 500)]
    typed = spark.createDataFrame(rows, "author string, subreddit string, score long")
    found = {}
    for r in overlap_communities_clustering(typed).collect():
        found.setdefault((r.cluster, r.cluster_size), set()).add(r.subreddit)
    groups = [{"a0", "a1", "a2", "a3", "a-quiet"}, {"b0", "b1", "b2", "b3"}, {"q0", "q1", "q2"}]
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, groups))
    assert all(size == len(names) for (_, size), names in found.items())


def test_every_community_with_shared_authors_is_clustered(spark, sf_small):
    expected = {name for _, *pair in _pairs(spark, sf_small, None) for name in pair}
    rows = jobs.overlap_communities_clustering(spark, sf_small).collect()
    assert len(rows) == len(expected) and {r.subreddit for r in rows} == expected


def test_forecast_matches_level_times_weekday_factor(spark, sf_small):
    import pandas as pd

    daily = jobs.daily_activity_filled(spark, sf_small).toPandas()
    daily["date"] = pd.to_datetime(daily["date"])
    # The archive ends early on its last date.
    last = daily["date"].max() - pd.Timedelta(days=1)
    daily = daily[(daily.date <= last) & (daily.date > last - pd.Timedelta(days=28))]
    daily["wd"] = daily["date"].dt.isocalendar().day
    site = daily.groupby("wd").n_comments.mean() / daily.n_comments.mean()
    expected = {}
    for (sid, name), g in daily.groupby(["subreddit_id", "subreddit"]):
        level = g[g.date > last - pd.Timedelta(days=14)].n_comments.mean()
        for ahead in range(1, 8):
            day = last + pd.Timedelta(days=ahead)
            same = g[g.wd == day.isocalendar()[2]].n_comments
            factor = (same.sum() + 100 * site[day.isocalendar()[2]]) / (g.n_comments.mean() * len(same) + 100)
            expected[(sid, name, day.date())] = level * factor
    rows = jobs.daily_activity_forecast(spark, sf_small).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert r.forecast_n == pytest.approx(expected[(r.subreddit_id, r.subreddit, r.date)], rel=1e-9, abs=1e-9)


def test_profile_clusters(spark, sf_small):
    rows = jobs.hourly_profile_clusters(spark, sf_small).collect()
    typed = jobs._typed(spark, sf_small).select("subreddit_id", "subreddit", "hour").toPandas()
    site = typed.groupby("hour").size() / len(typed)
    site = site.reindex(range(24), fill_value=0.0)
    assert len(rows) == typed.groupby(["subreddit_id", "subreddit"]).ngroups
    for r in rows:
        own = typed[(typed.subreddit_id == r.subreddit_id) & (typed.subreddit == r.subreddit)]
        share = (own.groupby("hour").size() / len(own)).reindex(range(24), fill_value=0.0)
        assert r.n_comments == len(own)
        assert r.distance_from_site == pytest.approx(0.5 * (share - site).abs().sum(), abs=1e-9)
        assert r.peak_hour == int(np.argmax(share.to_numpy()))
    assert {r.cluster for r in rows} <= set(range(4))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_components_match_expected_sql(spark, request, folder):
    from tests.helpers import assert_same_rows

    data_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.overlap_components(spark, data_dir), data_dir, graph.OVERLAP_COMPONENTS_SQL)


def test_known_clusters_vote_once(spark, monkeypatch):
    # Made-up graph: a and b keep their clusters; c, d and e decide, e only through d.
    pairs = [("a", "c", 2.0), ("b", "c", 1.0), ("b", "d", 3.0), ("c", "d", 1.0), ("d", "e", 1.0), ("a", "b", 9.0)]
    edges = spark.createDataFrame(pairs + [(y, x, w) for x, y, w in pairs], "src string, dst string, weight double")
    known = spark.createDataFrame([("a", "A"), ("b", "B")], "subreddit string, cluster string")
    stored = {}

    def store(frame, name):
        stored[name] = materialise(frame, name)
        return stored[name]

    monkeypatch.setattr(graph, "materialise", store)
    found = {r.subreddit: r.cluster for r in graph.label_propagation(edges, known).collect()}
    assert found == {"a": "A", "b": "B", "c": "A", "d": "B", "e": "B"}
    # What every round reads: edges between communities that still decide.
    assert {(r.src, r.dst) for r in stored["cluster-edges"].collect()} == {("c", "d"), ("d", "c"), ("d", "e"), ("e", "d")}
