"""Activity reports against DuckDB queries stating the expected results, hand-worked rows and invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from threadscope.operators import activity
from threadscope.plans import jobs
from threadscope.sources.tables import typed_comments

CASES = [
    (jobs.comments_by_subreddit, activity.COMMENTS_BY_SUBREDDIT_SQL),
    (jobs.busy_subreddit_days, activity.BUSY_SUBREDDIT_DAYS_SQL),
    (jobs.busy_subreddit_hours, activity.BUSY_SUBREDDIT_HOURS_SQL),
    (jobs.karma_by_hour, activity.KARMA_BY_HOUR_SQL),
    (jobs.busy_total_by_day, activity.BUSY_TOTAL_BY_DAY_SQL),
    (jobs.total_by_hour, activity.TOTAL_BY_HOUR_SQL),
    (jobs.total_by_day, activity.TOTAL_BY_DAY_SQL),
    (jobs.total_comments, activity.TOTAL_COMMENTS_SQL),
    (jobs.total_by_date, activity.TOTAL_BY_DATE_SQL),
    (jobs.top_subreddits, activity.TOP_SUBREDDITS_SQL),
    (jobs.focus_daily, activity.FOCUS_DAILY_SQL),
    (jobs.focus_hourly, activity.FOCUS_HOURLY_SQL),
    (jobs.subreddit_day_hour_cube, activity.SUBREDDIT_DAY_HOUR_CUBE_SQL),
    (jobs.karma_by_subreddit, activity.KARMA_BY_SUBREDDIT_SQL),
    (jobs.busiest_hour_by_subreddit, activity.BUSIEST_HOUR_BY_SUBREDDIT_SQL),
    (jobs.subreddit_daily_share, activity.SUBREDDIT_DAILY_SHARE_SQL),
    (jobs.daily_top_subreddits, activity.DAILY_TOP_SUBREDDITS_SQL),
    (jobs.distinct_authors_by_subreddit, activity.DISTINCT_AUTHORS_BY_SUBREDDIT_SQL),
    (jobs.score_histogram, activity.SCORE_HISTOGRAM_SQL),
    (jobs.placeholder_author_share, activity.PLACEHOLDER_AUTHOR_SHARE_SQL),
    (jobs.comments_per_subscriber, activity.COMMENTS_PER_SUBSCRIBER_SQL),
    (jobs.karma_by_day, activity.KARMA_BY_DAY_SQL),
    (jobs.busy_subreddit_dates, activity.BUSY_SUBREDDIT_DATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


# Made-up comments for the test: quoted and bare numbers, hour and day edges, two months,
# scores of 100 and 101, a negative score, a placeholder author and one name with two ids.
GOLDEN = [
    ("t5_a", "alpha", "ann", "1333238400", "101"),
    ("t5_a", "alpha", "ann", "1333241999", "150"),
    ("t5_a", "alpha", "bob", "1333324799", "100"),
    ("t5_a", "alpha", "[deleted]", "1335830400", "200"),
    ("t5_b", "beta", "ann", "1333242000", "120"),
    ("t5_b", "beta", "bob", "1333324800", "300"),
    ("t5_b", "beta", "[deleted]", "1333328400", "101"),
    ("t5_z", "Zeta", "ann", "1333411200", "500"),
    ("t5_a2", "alpha", "cy", " 1333242000\t", "-7"),
]
GOLDEN_SCHEMA = "subreddit_id string, subreddit string, author string, created_utc string, score string"


@pytest.fixture()
def golden(spark):
    return typed_comments(spark.createDataFrame(GOLDEN, GOLDEN_SCHEMA))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_golden_reports_in_order(golden):
    grain = activity.activity_grain(golden)
    assert _rows(activity.comments_by_subreddit(grain)) == [
        (4, "alpha"), (3, "beta"), (1, "Zeta"), (1, "alpha")
    ]
    assert _rows(activity.busy_subreddit_days(grain, 2)) == [(1, 4, "alpha")]
    assert _rows(activity.busy_subreddit_hours(grain, 2)) == [(0, 3, "alpha")]
    assert _rows(activity.karma_by_hour(grain)) == [(0, 1251), (1, 214), (23, 100)]
    assert _rows(activity.busy_total_by_day(grain, 2)) == [(1, 4), (2, 2)]
    assert _rows(activity.total_by_hour(grain)) == [(0, 5), (1, 3), (23, 1)]


def test_cube_gives_same_reports_as_rows(golden):
    rows = activity.activity_grain(golden)
    cube = activity.day_hour_cube(golden)
    for report in (
        activity.comments_by_subreddit,
        activity.karma_by_hour,
        activity.total_by_hour,
        lambda g: activity.busy_subreddit_days(g, 1),
        lambda g: activity.busy_total_by_day(g, 2),
        lambda g: activity.busy_subreddit_hours(g, 1),
    ):
        assert _rows(report(rows)) == _rows(report(cube))


def test_threshold_boundaries(spark):
    # Made-up communities holding exactly 999, 1000, 1001, 1250 and 1251 comments.
    sizes = [999, 1000, 1001, 1250, 1251]
    frames = [
        spark.range(n).select(
            F.lit(f"t5_{n}").alias("subreddit_id"),
            F.lit(f"s{n}").alias("subreddit"),
            F.lit("u").alias("author"),
            F.lit("1333238400").alias("created_utc"),
            F.lit("1").alias("score"),
        )
        for n in sizes
    ]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    grain = activity.activity_grain(typed_comments(df))
    assert _rows(activity.busy_subreddit_days(grain)) == [
        (1, 1251, "s1251"), (1, 1250, "s1250"), (1, 1001, "s1001")
    ]
    assert _rows(activity.busy_subreddit_hours(grain)) == [(0, 1251, "s1251")]
    assert _rows(activity.busy_total_by_day(grain)) == [(1, 4502)]
    assert _rows(activity.karma_by_hour(grain)) == [(0, 5501)]


def test_invalid_number_fails_naming_field(spark):
    # A made-up row whose score is not an integer.
    df = spark.createDataFrame([("t5_a", "a", "u", "1333238400", "1.0")], GOLDEN_SCHEMA)
    with pytest.raises(Exception, match="score"):
        activity.karma_by_hour(activity.activity_grain(typed_comments(df))).collect()


def test_utc_buckets_ignore_session_zone(spark, golden):
    before = _rows(activity.total_by_hour(activity.activity_grain(golden)))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = _rows(activity.total_by_hour(activity.activity_grain(golden)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_busy_dates_keep_months_apart(spark):
    # Made-up comments: two on 1 March and two on 1 February, one community.
    rows = [("t5_a", "a", "u", t, "1") for t in ("1425168000", "1425168001", "1422748800", "1422748801")]
    typed = typed_comments(spark.createDataFrame(rows, GOLDEN_SCHEMA))
    assert _rows(activity.busy_subreddit_days(activity.activity_grain(typed), 3)) == [(1, 4, "a")]
    assert _rows(activity.busy_subreddit_dates(typed, 3)) == []
    assert len(_rows(activity.busy_subreddit_dates(typed, 1))) == 2


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [jobs.comments_by_subreddit, jobs.karma_by_hour, jobs.busy_total_by_day, jobs.total_by_date],
    ids=lambda j: j.__name__,
)
def test_plans_stay_in_the_jvm_and_prune_columns(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "body" not in plan.split("ReadSchema:")[1].split("\n")[0]
