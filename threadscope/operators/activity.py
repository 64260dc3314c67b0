"""Activity reports: comments per community, day of month and hour of day, and score totals.

All reports roll up one grain, `(subreddit_id, subreddit, day, hour)` with a comment count
and a score sum. A report can be computed straight from typed comments (each row is a grain
row with count 1) or from a pre-aggregated cube, which is how the batch job shares one scan
between its seven reports. Thresholds are applied only after rolling up to a report's own
grain, so pre-aggregation never changes a result.

Every aggregation here is a partial-then-final hash aggregate: a community holding a third
of all rows is combined map-side before the shuffle, so no task sees its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.operators.sql_common import with_typed
from threadscope.sources.tables import COMMUNITY

K = list(COMMUNITY)

# Defaults of the project's batch job.
DAY_THRESHOLD = 1000
HOUR_THRESHOLD = 1250


def activity_grain(typed: DataFrame) -> DataFrame:
    """One grain row per comment: community, day, hour, count 1 and its score."""
    return typed.select(
        *K,
        "day",
        "hour",
        F.lit(1).cast("bigint").alias("n_comments"),
        F.col("score").alias("karma"),
    )


def day_hour_cube(typed: DataFrame) -> DataFrame:
    """Comment count and score sum per community, day of month and hour of day."""
    return (
        activity_grain(typed)
        .groupBy(*K, "day", "hour")
        .agg(F.sum("n_comments").alias("n_comments"), F.sum("karma").alias("karma"))
    )


def subreddit_day_hour_cube(typed: DataFrame) -> DataFrame:
    """The shared grain as a report: one row per community, day and hour with comments."""
    return day_hour_cube(typed).select(*K, "day", "hour", "n_comments", "karma")


def _counts(grain: DataFrame, keys: Sequence[str]) -> DataFrame:
    return grain.groupBy(*keys).agg(F.sum("n_comments").alias("n_comments"))


def comments_by_subreddit(grain: DataFrame) -> DataFrame:
    """Comments per (id, name), largest first; the id groups rows but is not output."""
    return (
        _counts(grain, K)
        .select("n_comments", "subreddit")
        .orderBy(F.desc("n_comments"), "subreddit")
    )


def busy_subreddit_days(grain: DataFrame, day_threshold: int = DAY_THRESHOLD) -> DataFrame:
    """Community-days (day of month) with strictly more than `day_threshold` comments."""
    return (
        _counts(grain, [*K, "day"])
        .where(F.col("n_comments") > day_threshold)
        .select("day", "n_comments", "subreddit")
        .orderBy("day", F.desc("n_comments"), "subreddit")
    )


def busy_subreddit_hours(grain: DataFrame, hour_threshold: int = HOUR_THRESHOLD) -> DataFrame:
    """Community-hours pooled over all days with strictly more than `hour_threshold`."""
    return (
        _counts(grain, [*K, "hour"])
        .where(F.col("n_comments") > hour_threshold)
        .select("hour", "n_comments", "subreddit")
        .orderBy("hour", F.desc("n_comments"), "subreddit")
    )


def karma_by_hour(grain: DataFrame) -> DataFrame:
    """Signed score sum per UTC hour of day, in 64 bits."""
    # At most 24 rows: sorted in one task, without a sampling pass for range bounds.
    return grain.groupBy("hour").agg(F.sum("karma").alias("karma")).coalesce(1).orderBy("hour")


def karma_by_subreddit_hour(grain: DataFrame) -> DataFrame:
    """Comments, score sum and mean score per community and UTC hour of day, all days pooled:
    at which hours a community's comments earn the most."""
    sums = [F.sum(name).alias(name) for name in ("n_comments", "karma")]
    mean = F.col("karma") / F.col("n_comments")
    return grain.groupBy(*K, "hour").agg(*sums).withColumn("mean_score", mean)


def busy_total_by_day(grain: DataFrame, day_threshold: int = DAY_THRESHOLD) -> DataFrame:
    """Per day of month, comments in community-days with at least `day_threshold`.

    This is the project's daily "total": quiet communities are left out on purpose, and
    the threshold is inclusive here while `busy_subreddit_days` is strict.
    """
    return (
        _counts(grain, [*K, "day"])
        .where(F.col("n_comments") >= day_threshold)
        .groupBy("day")
        .agg(F.sum("n_comments").alias("n_comments"))
        .coalesce(1)
        .orderBy("day")
    )


def total_by_hour(grain: DataFrame) -> DataFrame:
    """All comments per UTC hour of day (at most 24 rows, sorted in one task)."""
    return _counts(grain, ["hour"]).coalesce(1).orderBy("hour")


def total_by_day(grain: DataFrame) -> DataFrame:
    """All comments per UTC day of month, with no community threshold (at most 31 rows)."""
    return _counts(grain, ["day"]).coalesce(1).orderBy("day")


def total_comments(typed: DataFrame) -> DataFrame:
    """One row: all comments, distinct comment ids and distinct (id, name) communities."""
    return typed.agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_distinct("id").alias("n_ids"),
        F.count_distinct(*K).alias("n_communities"),
    )


def span_dates(daily: DataFrame, column: str = "date") -> DataFrame:
    """Every calendar date from the earliest to the latest value of `column`.

    The span comes from a global min/max (one row), so the generated frame has one row per
    date of the span and no join is needed to build it.
    """
    return daily.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("date")
    )


def total_by_date(typed: DataFrame) -> DataFrame:
    """All comments per UTC calendar date, zero-filled between the first and last date."""
    per_date = _counts(activity_grain_by_date(typed), ["date"])
    zeros = span_dates(per_date).withColumn("n_comments", F.lit(0).cast("bigint"))
    return (
        per_date.unionByName(zeros)
        .groupBy("date")
        .agg(F.sum("n_comments").alias("n_comments"))
        .orderBy("date")
    )


def activity_grain_by_date(typed: DataFrame) -> DataFrame:
    """Grain rows keyed by calendar date instead of day of month."""
    return typed.select(*K, "date", "hour", F.lit(1).cast("bigint").alias("n_comments"))


def top_subreddits(grain: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` rows of `comments_by_subreddit`, with their rank."""
    top = comments_by_subreddit(grain).limit(n)
    order = Window.orderBy(F.desc("n_comments"), "subreddit")
    # The window sees at most n rows: the limit is planned as a top-n before it.
    return top.select(
        F.row_number().over(order).alias("rank"), "n_comments", "subreddit"
    ).orderBy("rank")


def _chosen(typed: DataFrame, names: DataFrame | Sequence[str]) -> DataFrame:
    """Rows whose community name is one of `names` (exact, case-sensitive).

    A list becomes an IN filter pushed into the scan. A frame of names (such as the
    schedule's communities) is a semi-join, broadcast where Spark finds it small.
    """
    if isinstance(names, DataFrame):
        wanted = names.select("subreddit").where(F.col("subreddit").isNotNull()).distinct()
        return typed.join(wanted, "subreddit", "left_semi")
    return typed.where(F.col("subreddit").isin(list(names)))


def focus_daily(typed: DataFrame, names: DataFrame | Sequence[str]) -> DataFrame:
    """Comments per day of month for the chosen communities."""
    return (
        _chosen(typed, names)
        .groupBy(*K, "day")
        .agg(F.count(F.lit(1)).alias("n_comments"))
        .select(*K, "day", "n_comments")
        .orderBy("subreddit", "subreddit_id", "day")
    )


def focus_hourly(typed: DataFrame, names: DataFrame | Sequence[str]) -> DataFrame:
    """Comments per hour of day, pooled over all days, for the chosen communities."""
    return (
        _chosen(typed, names)
        .groupBy(*K, "hour")
        .agg(F.count(F.lit(1)).alias("n_comments"))
        .select(*K, "hour", "n_comments")
        .orderBy("subreddit", "subreddit_id", "hour")
    )


def karma_by_subreddit(typed: DataFrame) -> DataFrame:
    """Comments, score sum, mean score and negative-score comments per community."""
    return typed.groupBy(*K).agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.sum("score").alias("karma"),
        (F.sum("score") / F.count(F.lit(1))).alias("mean_score"),
        F.count(F.when(F.col("score") < 0, 1)).alias("n_negative"),
    )


def busiest_hour_by_subreddit(typed: DataFrame) -> DataFrame:
    """Each community's busiest hour of day (earliest on ties) and its share of comments."""
    per_hour = typed.groupBy(*K, "hour").agg(F.count(F.lit(1)).alias("n"))
    # min of (-count, hour) picks the largest count, then the smallest hour.
    peak = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("hour").alias("hour")))
    return (
        per_hour.groupBy(*K)
        .agg(peak.alias("peak"), F.sum("n").alias("n_comments"))
        .select(
            *K,
            F.col("peak.hour").alias("peak_hour"),
            (-F.col("peak.neg_n")).alias("peak_n"),
            "n_comments",
            ((-F.col("peak.neg_n")) / F.col("n_comments")).alias("peak_share"),
        )
    )


def subreddit_daily_share(typed: DataFrame) -> DataFrame:
    """Each community's share of all comments on each UTC calendar date."""
    per_cell = typed.groupBy(*K, "date").agg(F.count(F.lit(1)).alias("n_comments"))
    # A date partition holds one row per community active that date.
    day_total = F.sum("n_comments").over(Window.partitionBy("date"))
    return per_cell.select(
        *K,
        "date",
        "n_comments",
        day_total.alias("day_total"),
        (F.col("n_comments") / day_total).alias("share"),
    )


def daily_top_subreddits(typed: DataFrame, n: int = 10) -> DataFrame:
    """The `n` most commented communities of each UTC date, ranked without shared ranks."""
    per_cell = typed.groupBy("date", *K).agg(F.count(F.lit(1)).alias("n_comments"))
    order = Window.partitionBy("date").orderBy(
        F.desc("n_comments"), "subreddit", "subreddit_id"
    )
    # rank <= n over row_number is planned as a per-group limit applied before the shuffle.
    return (
        per_cell.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("date", "rank", *K, "n_comments")
    )


def distinct_authors_by_subreddit(typed: DataFrame) -> DataFrame:
    """Exact comments and distinct non-null authors per community."""
    return typed.groupBy(*K).agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_distinct("author").alias("n_authors"),
    )


def score_histogram(typed: DataFrame) -> DataFrame:
    """Comments by score sign and number of digits, with the range and count above 100."""
    digits = F.length(F.abs(F.col("score")).cast("string"))
    bucket = F.when(F.col("score") == 0, F.lit(0)).otherwise(
        F.signum(F.col("score")).cast("int") * digits
    )
    return (
        typed.withColumn("bucket", bucket.cast("int"))
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.count(F.when(F.col("score") > 100, 1)).alias("n_above_100"),
        )
    )


def placeholder_author_share(comments: DataFrame) -> DataFrame:
    """Share of each community's comments by the `[deleted]` placeholder or no author."""
    n = F.count(F.lit(1))
    placeholder = F.count(F.when(F.col("author") == "[deleted]", 1))
    missing = F.count(F.when(F.col("author").isNull(), 1))
    return comments.groupBy(*K).agg(
        n.alias("n_comments"),
        placeholder.alias("n_placeholder"),
        missing.alias("n_null_author"),
        ((placeholder + missing) / n).alias("share"),
    )


def comments_per_subscriber(communities: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments per thousand subscribers for every catalogued community."""
    counts = comments.groupBy("subreddit_id").agg(F.count(F.lit(1)).alias("n_comments"))
    n = F.coalesce(F.col("n_comments"), F.lit(0).cast("bigint"))
    subs = F.col("subscribers")
    return communities.join(counts, "subreddit_id", "left").select(
        "subreddit_id",
        "subreddit",
        "subscribers",
        n.alias("n_comments"),
        F.when(subs.isNotNull() & (subs != 0), n * 1000 / subs).alias("per_1000"),
    )


# Expected results as DuckDB queries over the raw tables, used by the tests.
COMMENTS_BY_SUBREDDIT_SQL = with_typed(
    "SELECT count(*) AS n_comments, subreddit FROM cb GROUP BY subreddit_id, subreddit"
)
BUSY_SUBREDDIT_DAYS_SQL = with_typed(
    "SELECT dom AS day, count(*) AS n_comments, subreddit FROM cb "
    "GROUP BY subreddit_id, subreddit, dom HAVING count(*) > 1000"
)
BUSY_SUBREDDIT_HOURS_SQL = with_typed(
    "SELECT hod AS hour, count(*) AS n_comments, subreddit FROM cb "
    "GROUP BY subreddit_id, subreddit, hod HAVING count(*) > 1250"
)
KARMA_BY_SUBREDDIT_HOUR_SQL = with_typed(
    "SELECT subreddit_id, subreddit, hod AS hour, count(*) AS n_comments, CAST(sum(s) AS BIGINT) AS karma, "
    "sum(s) / count(*) AS mean_score FROM cb GROUP BY 1, 2, 3"
)
KARMA_BY_HOUR_SQL = with_typed(
    "SELECT hod AS hour, CAST(sum(s) AS BIGINT) AS karma FROM cb GROUP BY hod"
)
BUSY_TOTAL_BY_DAY_SQL = with_typed(
    "SELECT dom AS day, CAST(sum(n) AS BIGINT) AS n_comments FROM cells "
    "WHERE n >= 1000 GROUP BY dom",
    "cells AS (SELECT subreddit_id, subreddit, dom, count(*) AS n FROM cb GROUP BY 1, 2, 3)",
)
TOTAL_BY_HOUR_SQL = with_typed(
    "SELECT hod AS hour, count(*) AS n_comments FROM cb GROUP BY hod"
)
TOTAL_BY_DAY_SQL = with_typed(
    "SELECT dom AS day, count(*) AS n_comments FROM cb GROUP BY dom"
)
TOTAL_COMMENTS_SQL = with_typed(
    "SELECT count(*) AS n_comments, count(DISTINCT id) AS n_ids, "
    "count(DISTINCT (subreddit_id, subreddit)) AS n_communities FROM cb"
)
TOTAL_BY_DATE_SQL = with_typed(
    "SELECT g.d AS date, CAST(coalesce(n, 0) AS BIGINT) AS n_comments "
    "FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM cb) g "
    "LEFT JOIN (SELECT d, count(*) AS n FROM cb GROUP BY d) x ON g.d = x.d"
)
TOP_SUBREDDITS_SQL = with_typed(
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, subreddit) AS INTEGER) AS rank, "
    "n AS n_comments, subreddit FROM per ORDER BY rank LIMIT 10",
    "per AS (SELECT count(*) AS n, subreddit FROM cb GROUP BY subreddit_id, subreddit)",
)
FOCUS_DAILY_SQL = with_typed(
    "SELECT subreddit_id, subreddit, dom AS day, count(*) AS n_comments FROM cb "
    "WHERE subreddit IN (SELECT subreddit FROM schedule) GROUP BY 1, 2, 3"
)
FOCUS_HOURLY_SQL = with_typed(
    "SELECT subreddit_id, subreddit, hod AS hour, count(*) AS n_comments FROM cb "
    "WHERE subreddit IN (SELECT subreddit FROM schedule) GROUP BY 1, 2, 3"
)
SUBREDDIT_DAY_HOUR_CUBE_SQL = with_typed(
    "SELECT subreddit_id, subreddit, dom AS day, hod AS hour, count(*) AS n_comments, "
    "CAST(sum(s) AS BIGINT) AS karma FROM cb GROUP BY 1, 2, 3, 4"
)
KARMA_BY_SUBREDDIT_SQL = with_typed(
    "SELECT subreddit_id, subreddit, count(*) AS n_comments, CAST(sum(s) AS BIGINT) AS karma, "
    "sum(s) / count(*) AS mean_score, count(*) FILTER (WHERE s < 0) AS n_negative "
    "FROM cb GROUP BY 1, 2"
)
BUSIEST_HOUR_BY_SUBREDDIT_SQL = with_typed(
    "SELECT subreddit_id, subreddit, CAST(arg_min(hod, (-n, hod)) AS INTEGER) AS peak_hour, "
    "max(n) AS peak_n, sum(n)::BIGINT AS n_comments, max(n) / sum(n) AS peak_share "
    "FROM ph GROUP BY 1, 2",
    "ph AS (SELECT subreddit_id, subreddit, hod, count(*) AS n FROM cb GROUP BY 1, 2, 3)",
)
SUBREDDIT_DAILY_SHARE_SQL = with_typed(
    "SELECT subreddit_id, subreddit, d AS date, n AS n_comments, "
    "CAST(sum(n) OVER (PARTITION BY d) AS BIGINT) AS day_total, n / sum(n) OVER (PARTITION BY d) AS share "
    "FROM (SELECT subreddit_id, subreddit, d, count(*) AS n FROM cb GROUP BY 1, 2, 3)"
)
DAILY_TOP_SUBREDDITS_SQL = with_typed(
    "SELECT d AS date, CAST(rank AS INTEGER) AS rank, subreddit_id, subreddit, n AS n_comments "
    "FROM (SELECT *, row_number() OVER (PARTITION BY d ORDER BY n DESC, subreddit, subreddit_id) AS rank "
    "FROM (SELECT d, subreddit_id, subreddit, count(*) AS n FROM cb GROUP BY 1, 2, 3)) WHERE rank <= 10"
)
DISTINCT_AUTHORS_BY_SUBREDDIT_SQL = (
    "SELECT subreddit_id, subreddit, count(*) AS n_comments, count(DISTINCT author) AS n_authors "
    "FROM comments GROUP BY 1, 2"
)
SCORE_HISTOGRAM_SQL = with_typed(
    "SELECT CAST(CASE WHEN s = 0 THEN 0 ELSE sign(s) * length(CAST(abs(s) AS VARCHAR)) END AS INTEGER) AS bucket, "
    "count(*) AS n_comments, min(s) AS min_score, max(s) AS max_score, "
    "count(*) FILTER (WHERE s > 100) AS n_above_100 FROM cb GROUP BY 1"
)
PLACEHOLDER_AUTHOR_SHARE_SQL = (
    "SELECT subreddit_id, subreddit, count(*) AS n_comments, "
    "count(*) FILTER (WHERE author = '[deleted]') AS n_placeholder, "
    "count(*) FILTER (WHERE author IS NULL) AS n_null_author, "
    "(count(*) FILTER (WHERE author = '[deleted]') + count(*) FILTER (WHERE author IS NULL)) / count(*) AS share "
    "FROM comments GROUP BY 1, 2"
)
COMMENTS_PER_SUBSCRIBER_SQL = (
    "SELECT k.subreddit_id, k.subreddit, k.subscribers, coalesce(x.n, 0)::BIGINT AS n_comments, "
    "CASE WHEN k.subscribers IS NULL OR k.subscribers = 0 THEN NULL "
    "ELSE coalesce(x.n, 0) * 1000 / k.subscribers END AS per_1000 "
    "FROM communities k LEFT JOIN (SELECT subreddit_id, count(*) AS n FROM comments GROUP BY 1) x "
    "ON k.subreddit_id = x.subreddit_id"
)


def karma_by_day(grain: DataFrame) -> DataFrame:
    """Signed score sum per UTC day of month (months merge), the daily companion of
    `karma_by_hour`; at most 31 rows, sorted in one task."""
    return grain.groupBy("day").agg(F.sum("karma").alias("karma")).coalesce(1).orderBy("day")


def busy_subreddit_dates(typed: DataFrame, day_threshold: int = DAY_THRESHOLD) -> DataFrame:
    """Community and calendar-date cells with strictly more than `day_threshold` comments.

    Unlike `busy_subreddit_days`, dates of different months never merge, so late comments
    from the previous month cannot lift a day of the archive's month over the threshold.
    """
    return (
        typed.groupBy(*K, "date")
        .agg(F.count(F.lit(1)).alias("n_comments"))
        .where(F.col("n_comments") > day_threshold)
        .select("date", "n_comments", *K)
        .orderBy("date", F.desc("n_comments"), "subreddit", "subreddit_id")
    )


KARMA_BY_DAY_SQL = with_typed(
    "SELECT dom AS day, CAST(sum(s) AS BIGINT) AS karma FROM cb GROUP BY dom"
)
BUSY_SUBREDDIT_DATES_SQL = with_typed(
    "SELECT d AS date, count(*) AS n_comments, subreddit_id, subreddit FROM cb "
    "GROUP BY subreddit_id, subreddit, d HAVING count(*) > 1000"
)
