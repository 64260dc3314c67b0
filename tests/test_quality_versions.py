"""Quality checks, version reduction, the rescan merge and the date-partitioned load."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows
from threadscope.operators import quality, versions
from threadscope.plans import jobs
from threadscope.sources.tables import read_comments, read_rescans

CASES = [
    (jobs.validate_comments, quality.VALIDATE_COMMENTS_SQL),
    (jobs.duplicate_comment_report, quality.DUPLICATE_COMMENT_REPORT_SQL),
    (jobs.subreddit_name_conflicts, quality.SUBREDDIT_NAME_CONFLICTS_SQL),
    (jobs.unknown_subreddits, quality.UNKNOWN_SUBREDDITS_SQL),
    (jobs.late_comments, quality.LATE_COMMENTS_SQL),
    (jobs.latest_comment_versions, versions.LATEST_COMMENT_VERSIONS_SQL),
    (jobs.comments_upsert, versions.COMMENTS_UPSERT_SQL),
    (jobs.partition_comments_by_date, versions.PARTITION_COMMENTS_BY_DATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_merge_is_idempotent_and_touches_only_known_ids(spark, sf_small, scratch_dir):
    path = f"{scratch_dir}/state"
    versions.create_state_table(read_comments(spark, sf_small), path)
    rescans = read_rescans(spark, sf_small)
    versions.merge_rescans(spark, path, rescans)
    once = sorted(tuple(r) for r in versions.read_state(spark, path).collect())
    versions.merge_rescans(spark, path, rescans)
    twice = sorted(tuple(r) for r in versions.read_state(spark, path).collect())
    assert once == twice
    n_ids = read_comments(spark, sf_small).select("id").distinct().count()
    assert len(once) == n_ids


def test_quarantine_names_the_failing_field(spark):
    # Made-up rows: one good, one with a bad score, one with no community name.
    rows = [
        ("a", "t5_x", "x", "u", " 1425168000", "3"),
        ("b", "t5_x", "x", "u", "1425168000", "2.5"),
        ("c", "t5_x", None, "u", "1425168000", "1"),
    ]
    df = spark.createDataFrame(
        rows, "id string, subreddit_id string, subreddit string, author string, created_utc string, score string"
    )
    good, bad = quality.split_valid(df)
    assert [(r.id, r.created_utc, r.score) for r in good.collect()] == [("a", 1425168000, 3)]
    assert sorted((r.id, r.failed_field) for r in bad.collect()) == [("b", "score"), ("c", "subreddit")]


def test_quarantine_split_in_one_pass(spark, scratch_dir):
    # Made-up rows: one good, one with a bad score, one with no community id.
    rows = [
        ("a", "t5_x", "x", "u", " 1425168000", "3"),
        ("b", "t5_x", "x", "u", "1425168000", "12x"),
        ("c", None, "x", "u", "1425168000", "1"),
    ]
    df = spark.createDataFrame(
        rows, "id string, subreddit_id string, subreddit string, author string, created_utc string, score string"
    )
    path = f"{scratch_dir}/split"
    quality.quarantine_comments(df, path)
    good = quality.read_good(spark, path)
    assert [(r.id, r.created_utc, r.score) for r in good.collect()] == [("a", 1425168000, 3)]
    bad = quality.read_bad(spark, path)
    assert sorted((r.id, r.failed_field, r.score) for r in bad.collect()) == [
        ("b", "score", "12x"), ("c", "subreddit_id", "1")
    ]
