"""Threads, trending words, newcomers and restated reports against DuckDB and made-up cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import assert_same_rows
from threadscope.operators import activity, events, overlap, threads, words
from threadscope.plans import jobs, restated
from threadscope.sources.tables import typed_comments

CASES = [
    (jobs.karma_by_subreddit_hour, activity.KARMA_BY_SUBREDDIT_HOUR_SQL),
    (jobs.subreddit_overlap_by_day, overlap.SUBREDDIT_OVERLAP_BY_DAY_SQL),
    (jobs.event_newcomer_retention, events.EVENT_NEWCOMER_RETENTION_SQL),
    (jobs.thread_trees, threads.THREAD_TREES_SQL),
    (jobs.trending_words, words.TRENDING_WORDS_SQL),
    (jobs.restated_reports, restated.RESTATED_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_threads_of_any_depth_and_circles(spark):
    # A made-up chain of 10,000 replies, circles of 1, 2 and 3 with answers hanging from them, and
    # an exchange whose first comment is missing.
    links = [("c0", "t3_x")] + [(f"c{i}", f"t1_c{i - 1}") for i in range(1, 10_001)]
    links += [("self", "t1_self"), ("a", "t1_b"), ("b", "t1_a"), ("below", "t1_a"), ("lower", "t1_below")]
    links += [("x", "t1_y"), ("y", "t1_z"), ("z", "t1_x"), ("orphan", "t1_gone"), ("answer", "t1_orphan"), ("C0", "t3_x")]
    rows = [(id, parent, 2) for id, parent in links] + [("c5", "t3_old", 1), ("answer", "t1_orphan", 2)]
    got = threads.thread_trees(spark.createDataFrame(rows, "id string, parent_id string, retrieved_on long"))
    found = {r.id: tuple(r)[1:] for r in got.collect()}
    assert len(found) == len(links) == got.count()
    assert all(found[f"c{i}"] == ("c0", i, True, int(i < 10_000), 10_000 - i) for i in range(10_001))
    for name, n_replies in {"self": 1, "a": 2, "b": 1, "below": 1, "lower": 0, "x": 1, "y": 1, "z": 1}.items():
        assert found[name] == (None, None, None, n_replies, None)
    assert found["orphan"] == ("orphan", 0, False, 1, 1) and found["answer"] == ("orphan", 1, False, 0, 0)
    assert found["C0"] == ("C0", 0, True, 0, 0)


def test_threads_of_an_empty_archive(spark):
    assert threads.thread_trees(spark.createDataFrame([], "id string, parent_id string, retrieved_on long")).collect() == []


def test_words_keep_accents_and_marks(spark):
    # Made-up comments: one word bursts on the second day, in both cases and with a combining mark.
    day = 86400
    rows = [(f"a{i}", str(i % 10 * day), "plain words résumé resume", 1) for i in range(200)]
    rows += [(f"b{i}", f" {day + i}", body, 1) for i, body in enumerate(["ÉTOILE étoile!", "Étoile", "café_x"] * 10)]
    rows += [(f"c{i}", str(day), "[deleted]", 1) for i in range(50)]
    frame = spark.createDataFrame(rows, "id string, created_utc string, body string, retrieved_on long")
    got = {r.word: r for r in words.trending_words(frame).collect()}
    assert set(got) == {"étoile", "café", "x"}
    assert (got["étoile"].date, got["étoile"].n_comments) == (dt.date(1970, 1, 2), 20)
    assert abs(got["étoile"].expected - 20 * 50 / 230) < 1e-9


def test_newcomers_at_the_edges_of_their_windows(spark):
    day, event = 86400, 1_000_000
    first = {"before": event - 1, "at": event, "last": event + 3 * day - 1, "after": event + 3 * day}
    rows = [("i", "s", name, str(t), "1") for name, t in first.items()]
    # The first two come back a second too early or at the last second, the third a second too late.
    rows += [("i", "s", "before", str(event - 1 + 3 * day), "1"), ("i", "s", "at", str(event + 14 * day), "1")]
    rows += [("i", "s", "last", str(first["last"] + 14 * day + 1), "1"), ("i", "s", "after", str(first["after"] + 3 * day + 1), "1")]
    rows += [("i", "s", "late", str(event + 10 * day), "1"), ("i", "other", "end", str(event + 18 * day), "1")]
    typed = typed_comments(spark.createDataFrame(rows, "subreddit_id string, subreddit string, author string, created_utc string, score string"))
    schedule = spark.createDataFrame([("s", event)] * 2, "subreddit string, event_utc long")
    got = {r.from_event: tuple(r)[3:] for r in events.event_newcomer_retention(typed, schedule).collect()}
    assert got == {True: (2, 1, 0.5), False: (2, 1, 0.5)}


def test_repeats_never_change_restated_values(spark, sf_tiny, scratch_dir):
    for table in ("comments", "rescans"):
        rows = spark.read.parquet(f"{sf_tiny}/{table}.parquet")
        rows.union(rows).write.parquet(f"{scratch_dir}/{table}.parquet")
    values = lambda folder, output: {
        tuple(r)[:5]: r.restated for r in jobs.restated_reports(spark, folder, output).where("restated is not null").collect()
    }
    once = values(sf_tiny, f"{scratch_dir}/once")
    assert once == values(scratch_dir, f"{scratch_dir}/twice")
    lines = {r.value for r in spark.read.text(f"{scratch_dir}/once/total_by_hour").collect()}
    assert lines == {f"({key[1]},{n})" for key, n in once.items() if key[0] == "total_by_hour"}


def test_reports_are_restated_without_the_texts(spark, sf_tiny, scratch_dir, monkeypatch):
    states = []
    monkeypatch.setattr(restated, "restated_reports", lambda comments, state, outputs: states.append(state))
    jobs.restated_reports(spark, sf_tiny, scratch_dir)
    assert states[0].columns == ["subreddit_id", "subreddit", "author", "created_utc", "score"]
    assert states[0].count() == spark.read.parquet(f"{sf_tiny}/comments.parquet").select("id").distinct().count()
