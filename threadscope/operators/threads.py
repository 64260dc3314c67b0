"""Discussions rebuilt from the flat archive: each comment's thread root, depth and replies.

Comments form a forest by their parents. Following parents one step at a time would take as many
rounds as the deepest exchange has replies. Here every comment holds a pointer to an ancestor, and
each round replaces it by that ancestor's own pointer, so the reach doubles: 10,000 replies in a
row take 14 rounds. The same rounds count descendants, as each comment passes what it has counted
so far to the ancestor it points at. Comments whose pointer has reached the root, and that nobody
below still points at, leave the working table, which shrinks quickly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.operators.versions import latest_versions
from threadscope.session import materialise


def reply_links(comments: DataFrame) -> DataFrame:
    """One row per comment id, by its latest record: id, parent (the comment it answers, null if
    it answers none or the archive lacks it), and for both whether they open a thread."""
    latest = materialise(
        latest_versions(comments, ("id", "parent_id")).select(
            "id",
            F.when(F.startswith("parent_id", F.lit("t1_")), F.substring("parent_id", 4, 1 << 30)).alias("answered"),
            F.coalesce(F.startswith("parent_id", F.lit("t3_")), F.lit(False)).alias("opens_thread"),
        ),
        "reply-links",
    )
    parents = latest.select(F.col("id").alias("parent"), F.col("opens_thread").alias("parent_opens_thread"))
    answers = latest.where("answered is not null").join(parents, F.col("answered") == F.col("parent"))
    answers = answers.select(F.col("id").alias("answer"), "parent", "parent_opens_thread")
    return latest.join(answers, F.col("id") == F.col("answer"), "left").select(
        "id", "parent", "opens_thread", "parent_opens_thread"
    )


def _doubled(state: DataFrame, reach: int) -> DataFrame:
    """Pointers of length `reach` lengthened by their target's, and counts passed up along them."""
    points_on = F.col("steps") == reach
    # A comment at its root meets itself, which changes nothing and keeps the join even.
    target = F.when(points_on, F.col("top")).otherwise(F.col("id"))
    above = state.select(
        F.col("id").alias("above_id"),
        F.col("top").alias("above_top"),
        F.col("steps").alias("above_steps"),
        F.col("complete").alias("above_complete"),
    )
    below = state.where(points_on).groupBy(F.col("top").alias("below_id")).agg(F.sum("n_nodes").alias("n_below"))
    return (
        state.join(above, target == F.col("above_id"))
        .join(below, F.col("id") == F.col("below_id"), "left")
        .select(
            "id",
            F.col("above_top").alias("top"),
            F.when(points_on, F.col("steps") + F.col("above_steps")).otherwise(F.col("steps")).alias("steps"),
            F.col("above_complete").alias("complete"),
            F.coalesce("n_replies", "n_below", F.lit(0)).alias("n_replies"),
            (F.col("n_nodes") + F.coalesce("n_below", F.lit(0))).alias("n_nodes"),
        )
    )


def thread_trees(comments: DataFrame) -> DataFrame:
    """One row per comment id: root_id (the comment that began its exchange), depth below it,
    complete (whether the root answers the thread itself, not a comment that the archive lacks),
    n_replies (direct answers) and n_descendants.

    A comment without a parent in the archive is its own root. Where parents run in a circle, only
    n_replies is known and the rest is null."""
    state = materialise(
        reply_links(comments).select(
            "id",
            F.coalesce("parent", "id").alias("top"),
            F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("steps"),
            F.coalesce("parent_opens_thread", "opens_thread").alias("complete"),
            F.lit(None).cast("long").alias("n_replies"),
            F.lit(1).cast("long").alias("n_nodes"),
        ),
        "thread-pointers",
    )
    done, reach, before = [], 1, None
    while True:
        pointing = state.where(F.col("steps") == reach).count()
        # Of the comments below a root, the highest ones arrive in every round. When none does,
        # those left run in circles.
        if pointing in (0, before):
            break
        before, reach = pointing, 2 * reach
        moved = materialise(_doubled(state, reach // 2), "thread-pointers")
        wanted = moved.where(F.col("steps") == reach).select(F.col("top").alias("wanted_id")).distinct()
        needed = (F.col("steps") == reach) | F.col("wanted_id").isNotNull()
        marked = materialise(
            moved.join(wanted, F.col("id") == F.col("wanted_id"), "left").withColumn("needed", needed).drop("wanted_id"),
            "thread-pointers",
        )
        done.append(marked.where("not needed").drop("needed").withColumn("circles", F.lit(False)))
        state = marked.where("needed").drop("needed")
    last = state.withColumn("circles", F.col("steps") == reach)
    known = ~F.col("circles")
    return reduce(DataFrame.unionByName, done, last).select(
        "id",
        F.when(known, F.col("top")).alias("root_id"),
        F.when(known, F.col("steps")).cast("int").alias("depth"),
        F.when(known, F.col("complete")).alias("complete"),
        F.coalesce("n_replies", F.lit(0)).cast("long").alias("n_replies"),
        F.when(known, F.col("n_nodes") - 1).alias("n_descendants"),
    )


# Walks every tree from its root down, and every comment's ancestors up, one step at a time.
THREAD_TREES_SQL = """
WITH RECURSIVE latest AS (SELECT id, arg_max(parent_id, retrieved_on) AS parent_id FROM comments GROUP BY id),
link AS (
  SELECT l.id, p.id AS parent, starts_with(l.parent_id, 't3_') AS opens
  FROM latest l LEFT JOIN latest p ON l.parent_id = 't1_' || p.id),
down AS (
  SELECT id, id AS root_id, 0 AS depth, opens AS complete FROM link WHERE parent IS NULL
  UNION ALL SELECT l.id, d.root_id, d.depth + 1, d.complete FROM down d JOIN link l ON l.parent = d.id),
up AS (
  SELECT id, id AS above FROM link
  UNION SELECT u.id, l.parent FROM up u JOIN link l ON u.above = l.id WHERE l.parent IS NOT NULL),
replies AS (SELECT parent, count(*) AS n FROM link WHERE parent IS NOT NULL GROUP BY parent),
below AS (SELECT above, count(*) - 1 AS n FROM up GROUP BY above)
SELECT l.id, d.root_id, CAST(d.depth AS INTEGER) AS depth, d.complete, coalesce(r.n, 0) AS n_replies,
       CASE WHEN d.id IS NOT NULL THEN b.n END AS n_descendants
FROM link l LEFT JOIN down d ON l.id = d.id LEFT JOIN replies r ON l.id = r.parent JOIN below b ON l.id = b.above
"""
