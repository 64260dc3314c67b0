"""The threshold algorithm against scoring every pair."""

import math
import random

import numpy as np

from threadscope.llm.vector_search import SortedLists, scaled_vectors, top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def expected(rows, k, is_query):
    """Made-up rows with unique ids; a shorter vector ends in zeros."""
    sound = {
        i: [math.floor(1024 * x) for x in v]
        for i, v, _ in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for q in filter(is_query, sound):
        scores = [(-sum(a * b for a, b in zip(sound[q], v)), i) for i, v in sound.items() if i != q]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def found(spark, rows, k, is_query, **options):
    vectors = scaled_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = top_k(vectors.where(is_query), vectors, k, **options)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted(tuple(r) for r in got.collect())


def test_equals_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.uniform(-1, 1)]) for _ in range(6)], "x") for i in range(300)]
    rows += [(300 + i, rows[20][1], None) for i in range(40)]  # ties
    rows += [(400, None, "x"), (401, [None] * 6, "x"), (410, [math.nan] * 6, "x"), (420, [math.inf] * 6, "x")]
    rows += [(None, [0.5] * 6, "x"), (430, [0.0] * 6, "x"), (440, [0.5, -0.5], "x"), (450, [], "x")]
    for k in (1, 10):
        want = expected(rows, k, lambda i: i % 10 == 0)
        assert found(spark, rows, k, "vec_id % 10 = 0") == want
        assert found(spark, rows, k, "vec_id % 10 = 0", max_queries=7, tasks=3) == want


def test_few_rows_and_none(spark):
    rows = [(0, [1.0, 0.0], "x"), (1, [0.5, 0.5], "x"), (1, [0.5, 0.25], "x")]
    assert found(spark, rows, 10, "vec_id = 0") == [(0, 1, 1, 512 * 1024)]
    assert found(spark, rows[:1], 10, "vec_id = 0") == []
    assert found(spark, [], 10, "vec_id = 0") == []


def test_walk_ends_before_the_last_row():
    rng = np.random.default_rng(1)
    matrix = rng.integers(-50, 50, (5000, 4))
    matrix[17] = 1000
    lists, scored = SortedLists(np.arange(5000), matrix), []
    score = lists.scores
    lists.scores = lambda rows, query: (scored.append(len(rows)), score(rows, query))[1]
    ids, scores = lists.best(-1, np.array([3, 1, 2, 5]), 1, None)
    assert (ids.tolist(), scores.tolist()) == ([17], [11_000])
    assert sum(scored) < 100
