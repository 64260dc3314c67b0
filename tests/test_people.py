"""Reply network, visits and event spillover against DuckDB and made-up cases."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows
from threadscope.operators import events, people
from threadscope.plans import jobs

CASES = [
    (jobs.reply_network, people.REPLY_NETWORK_SQL),
    (jobs.author_sessions, people.AUTHOR_SESSIONS_SQL),
    (jobs.event_spillover, events.EVENT_SPILLOVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def _comments(spark, rows):
    return spark.createDataFrame(
        rows, "id string, author string, subreddit string, created_utc string, parent_id string, retrieved_on long"
    )


def test_visits_run_on_over_hours(spark):
    # Made-up comments: "long" writes every half hour for two days, "late" waits a second longer.
    rows = [(f"l{i:03d}", "long", "ab"[i % 2], str(i * 1800), "t3_x", 1) for i in range(96)]
    rows += [(f"s{i}", "late", "a", f" {i * 1801}", "t3_x", 1) for i in range(3)]
    rows += [("s0", "late", "a", "0", "t3_x", 1), ("gone", "[deleted]", "a", "5", "t3_x", 1), ("none", None, "a", "5", "t3_x", 1)]
    # Three comments of one second, in the order of their ids, and one whose author left since.
    rows += [("t2", "tie", "b", "3599", "t3_x", 1), ("t1", "tie", "a", "3599", "t3_x", 1), ("t3", "tie", "b", "3600", "t3_x", 1)]
    rows += [("left", "tie", "c", "3601", "t3_x", 1), ("left", "[deleted]", "c", "3601", "t3_x", 2)]
    got = sorted(tuple(r) for r in people.author_sessions(_comments(spark, rows)).collect())
    assert got == [("late", i * 1801, i * 1801, 1, 1, 0) for i in range(3)] + [
        ("long", 0, 95 * 1800, 96, 2, 95),
        ("tie", 3599, 3600, 3, 2, 1),
    ]


def test_replies_in_both_directions_and_to_oneself(spark):
    rows = [("1", "ann", "x", "0", "t3_1", 1), ("2", "bob", "x", "1", "t1_1", 1), ("3", "bob", "y", "2", "t1_1", 1)]
    rows += [("4", "ann", "x", "3", "t1_2", 1), ("5", "ann", "x", "4", "t1_4", 1), ("6", "Bob", "x", "5", "t1_missing", 1)]
    rows += [("7", "cy", "x", "5", "t1_5", 1), ("7", "cy", "x", "5", "t1_5", 1), ("8", "[deleted]", "x", "5", "t1_5", 1)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in people.reply_network(_comments(spark, rows)).collect()}
    assert got == {("bob", "ann"): (2, 2, 1), ("ann", "bob"): (1, 1, 2), ("ann", "ann"): (1, 1, 1), ("cy", "ann"): (1, 1, 0)}


@pytest.mark.parametrize("job", [people.reply_network, people.author_sessions])
def test_empty_archive(spark, job):
    assert job(_comments(spark, [])).collect() == []
