"""How people behave in the archive: whom they answer, and how they come and go.

Both jobs look at each comment once, by its latest record, and leave out comments without an author
and those of `[deleted]`, a name that many closed accounts share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.columns import require_int64, utc_hour_number
from threadscope.operators.sql_common import with_typed
from threadscope.operators.versions import latest_versions
from threadscope.session import materialise

SHARED_NAME = "[deleted]"


def by_a_person(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("author").isNotNull() & (F.col("author") != SHARED_NAME))


def reply_network(comments: DataFrame) -> DataFrame:
    """One row per author and author answered: n_replies, n_subreddits (names they were written in)
    and n_returned, the answers in the opposite direction.

    Answers are counted per unordered pair of authors, so one grouping knows both directions."""
    latest = materialise(
        by_a_person(latest_versions(comments, ("id", "parent_id", "author", "subreddit"))), "authored-comments"
    )
    answered = latest.select(F.col("id").alias("answered_id"), F.col("author").alias("answered_author"))
    answers = (
        latest.where(F.startswith("parent_id", F.lit("t1_")))
        .withColumn("answered_id", F.expr("substring(parent_id, 4)"))
        .join(answered, "answered_id")
        .select(
            F.least("author", "answered_author").alias("a"),
            F.greatest("author", "answered_author").alias("b"),
            (F.col("author") <= F.col("answered_author")).alias("a_answers"),
            "subreddit",
        )
    )
    per_subreddit = answers.groupBy("a", "b", "subreddit").agg(
        F.count_if("a_answers").alias("by_a"), F.count_if(~F.col("a_answers")).alias("by_b")
    )
    # count() of a condition's value leaves out a null name, as a distinct count does.
    pairs = per_subreddit.groupBy("a", "b").agg(
        F.sum("by_a").alias("by_a"),
        F.sum("by_b").alias("by_b"),
        F.count(F.when(F.col("by_a") > 0, F.col("subreddit"))).alias("places_a"),
        F.count(F.when(F.col("by_b") > 0, F.col("subreddit"))).alias("places_b"),
    )

    def direction(author: str, answered_author: str, n: str, places: str, returned):
        return F.struct(
            F.col(author).alias("author"),
            F.col(answered_author).alias("answered_author"),
            F.col(n).alias("n_replies"),
            F.col(places).alias("n_subreddits"),
            returned.alias("n_returned"),
        )

    # Someone who answers themselves returns their own answers.
    returned = F.when(F.col("a") == F.col("b"), F.col("by_a")).otherwise(F.col("by_b"))
    both = F.array(
        direction("a", "b", "by_a", "places_a", returned), direction("b", "a", "by_b", "places_b", F.col("by_a"))
    )
    return pairs.select(F.inline(both)).where(F.col("n_replies") > 0)


def author_sessions(comments: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each author's visits: comments that follow one another by at most `gap_minutes`.

    Per visit: start_utc, end_utc, n_comments, n_subreddits, and n_moves, the comments written in
    another community than the one before.

    One account may write a large part of the archive, so no task gets all comments of an author.
    Visits are found within each hour first. One row per author and hour then says whether the hour
    goes on with an earlier visit, and with which."""
    latest = latest_versions(comments, ("id", "author", "created_utc", "subreddit"))
    timed = by_a_person(latest).withColumn("at", require_int64("created_utc", "created_utc"))
    in_hour = Window.partitionBy("author", "hour").orderBy("at", "id")
    gap = F.lit(gap_minutes * 60)
    follows = F.col("at") - F.col("previous_at") <= gap
    local = materialise(
        timed.withColumn("hour", utc_hour_number("at"))
        .withColumn("previous_at", F.lag("at").over(in_hour))
        .withColumn("previous_subreddit", F.lag("subreddit").over(in_hour))
        .withColumn("began", F.max(F.when(F.coalesce(follows, F.lit(False)), None).otherwise(F.col("at"))).over(in_hour))
        .select(
            "author",
            "hour",
            "at",
            "id",
            "subreddit",
            "began",
            F.col("previous_at").isNull().alias("opens_hour"),
            (follows & ~F.col("subreddit").eqNullSafe(F.col("previous_subreddit"))).alias("moved"),
        ),
        "visits-by-hour",
    )
    hours = local.groupBy("author", "hour").agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.max("began").alias("last_began"),
        F.max_by("subreddit", F.struct("at", "id")).alias("last_subreddit"),
    )
    by_hour = Window.partitionBy("author").orderBy("hour")
    goes_on = F.coalesce(F.col("first_at") - F.lag("last_at").over(by_hour) <= gap, F.lit(False))
    # The visit at the end of an hour began in that hour, unless the hour is one piece of a longer one.
    began_here = F.when(~F.col("goes_on") | (F.col("last_began") > F.col("first_at")), F.col("last_began"))
    earlier = (
        hours.withColumn("goes_on", goes_on)
        .withColumn("came_from", F.lag("last_subreddit").over(by_hour))
        .withColumn("began_here", began_here)
        .withColumn("began_before", F.last("began_here", ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1)))
        .where("goes_on")
        .select("author", "hour", "first_at", "came_from", "began_before")
    )
    stitched = F.col("began") == F.col("first_at")
    moved_on = F.col("opens_hour") & stitched & ~F.col("subreddit").eqNullSafe(F.col("came_from"))
    return (
        local.join(earlier, ["author", "hour"], "left")
        .select(
            "author",
            F.when(stitched, F.col("began_before")).otherwise(F.col("began")).alias("start_utc"),
            "at",
            "subreddit",
            (F.coalesce("moved", F.lit(False)) | F.coalesce(moved_on, F.lit(False))).alias("moved"),
        )
        .groupBy("author", "start_utc", "subreddit")
        .agg(F.max("at").alias("end_utc"), F.count(F.lit(1)).alias("n"), F.count_if("moved").alias("n_moves"))
        .groupBy("author", "start_utc")
        .agg(
            F.max("end_utc").alias("end_utc"),
            F.sum("n").alias("n_comments"),
            F.count("subreddit").alias("n_subreddits"),
            F.sum("n_moves").alias("n_moves"),
        )
    )


_PEOPLE_CTE = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM cb)
  WHERE rn = 1 AND author IS NOT NULL AND author <> '[deleted]')
"""

REPLY_NETWORK_SQL = with_typed(
    """
SELECT n.*, coalesce(r.n_replies, 0) AS n_returned
FROM net n LEFT JOIN net r ON n.author = r.answered_author AND n.answered_author = r.author
""",
    _PEOPLE_CTE,
    "net AS (SELECT l.author, p.author AS answered_author, count(*) AS n_replies, "
    "count(DISTINCT l.subreddit) AS n_subreddits FROM latest l JOIN latest p ON l.parent_id = 't1_' || p.id GROUP BY 1, 2)",
)

AUTHOR_SESSIONS_SQL = with_typed(
    """
SELECT author, min(t) AS start_utc, max(t) AS end_utc, count(*) AS n_comments, count(DISTINCT subreddit) AS n_subreddits,
       count(*) FILTER (WHERE NOT fresh AND subreddit IS DISTINCT FROM before) AS n_moves
FROM (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY author ORDER BY t, id) AS visit FROM marked)
GROUP BY author, visit
""",
    _PEOPLE_CTE,
    "marked AS (SELECT author, id, t, subreddit, lag(subreddit) OVER w AS before, "
    "coalesce(t - lag(t) OVER w > 30 * 60, true) AS fresh FROM latest WINDOW w AS (PARTITION BY author ORDER BY t, id))",
)
