"""Communities that an author may like, judging by where others write who share some of theirs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.operators.overlap import closest_items
from threadscope.operators.people import by_a_person
from threadscope.session import materialise

#: Authors with the site's ordinary habits that every community is taken to have besides its own, so
#: that a few shared authors of a small one don't outweigh what most people like.
ORDINARY_AUTHORS = 5
#: Communities kept beside each one, those sharing most authors with it.
NEIGHBOURS = 50


def _memberships(comments: DataFrame) -> DataFrame:
    return by_a_person(comments).where("subreddit is not null").select("author", "subreddit").distinct()


def _popularity(members: DataFrame, names: DataFrame) -> DataFrame:
    """Authors of every community in `names`, 0 where it has none to count."""
    none = names.select("subreddit", F.lit(0).alias("n"))
    return members.select("subreddit", F.lit(1).alias("n")).unionByName(none).groupBy("subreddit").agg(F.sum("n").alias("n_authors"))


def _habits(members: DataFrame) -> DataFrame:
    """Each author's communities as one sorted array, `own`; at most one entry per community."""
    return members.groupBy("author").agg(F.array_sort(F.collect_set("subreddit")).alias("own"))


def _popular(habits: DataFrame, popularity: DataFrame, k: int) -> DataFrame:
    """The k communities with most authors that each author of `habits` hasn't written in."""
    # One name per community of the site: a catalog, which doesn't grow with the comments.
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("n_authors")).alias("n"), "subreddit")))
    by_size = popularity.agg(F.transform(ordered, lambda c: c["subreddit"])).scalar()
    # Among the first k + n communities at least k are none of the author's n.
    others = F.array_except(F.slice(by_size, F.lit(1), F.size("own") + k), F.col("own"))
    return habits.select("author", F.explode(F.slice(others, 1, k)).alias("subreddit"))


def suggestions(members: DataFrame, names: DataFrame, k: int) -> DataFrame:
    """The k best communities of `names` for each author of `members` (distinct author, subreddit).

    A community's score adds up, over those the author writes in, the part of their authors who
    also write in the suggested one."""
    popularity = materialise(_popularity(members, names), "community-authors")
    neighbours = (
        closest_items(members, "author", "subreddit", NEIGHBOURS)
        .groupBy(F.col("subreddit_a").alias("subreddit"))
        .agg(F.collect_list(F.struct(F.col("subreddit_b").alias("subreddit"), "n")).alias("near"))
    )
    size = F.col("n_authors") + ORDINARY_AUTHORS
    communities = materialise(
        popularity.join(neighbours, "subreddit", "left").select(
            "subreddit",
            (ORDINARY_AUTHORS / size).alias("ordinary"),
            F.transform("near", lambda c: F.struct(c["subreddit"].alias("subreddit"), (c["n"] / size).alias("part"))).alias("near"),
        ),
        "near-communities",
    )
    people = materialise(_habits(members), "author-habits")
    first = materialise(people.groupBy("own").agg(F.min("author").alias("author")), "distinct-habits")
    # The author's own community comes first in each list: it carries the weight of ordinary habits.
    own = F.array(F.struct("subreddit", F.lit(0.0).alias("part"), F.col("ordinary").alias("own")))
    near = F.transform("near", lambda c: F.struct(c["subreddit"].alias("subreddit"), c["part"].alias("part"), F.lit(None).cast("double").alias("own")))
    habits = first.select("author", F.explode("own").alias("subreddit"))
    found = habits.join(communities, "subreddit").select("author", F.inline(F.concat(own, F.coalesce(near, F.array()))))
    popular = _popular(first, popularity, k).select("author", "subreddit", F.lit(0.0).alias("part"), F.lit(None).cast("double").alias("own"))
    scored = found.unionByName(popular).groupBy("author", "subreddit").agg(F.sum("part").alias("part"), F.max("own").alias("own"))
    # An author has at most one row per community here.
    weighted = scored.withColumn("ordinary", F.sum("own").over(Window.partitionBy("author"))).where("own is null")
    n_people = people.agg(F.count(F.lit(1))).scalar()
    liking = popularity.select("subreddit", (F.col("n_authors") / n_people).alias("liking"))
    best = Window.partitionBy("author").orderBy(F.desc("score"), "subreddit")
    chosen = (
        weighted.join(liking, "subreddit")
        .select("author", "subreddit", (F.col("part") + F.col("ordinary") * F.col("liking")).alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select(F.col("author").alias("first_author"), "subreddit", "rank", "score")
    )
    alike = people.join(first.select("own", F.col("author").alias("first_author")), "own")
    return alike.select("author", "first_author").join(chosen, "first_author").select("author", "subreddit", "rank", "score")


def recommend_communities(comments: DataFrame, k: int = 10) -> DataFrame:
    """For each author the k communities that suit them best and that they haven't written in, or
    all that remain if fewer: author, subreddit, rank from 1, score."""
    members = materialise(_memberships(comments), "memberships")
    return suggestions(members, comments.where("subreddit is not null").select("subreddit").distinct(), k)


def hit_rates(comments: DataFrame, k: int = 10, seed: int = 1) -> DataFrame:
    """How often one community hidden from every author with at least two is suggested to them:
    n_authors, hit_rate, and popular_hit_rate if all got the largest communities new to them."""
    members = materialise(_memberships(comments), "memberships")
    drawn = F.min_by("subreddit", F.xxhash64("author", "subreddit", F.lit(seed)))
    hidden = materialise(
        members.groupBy("author").agg(drawn.alias("subreddit"), F.count(F.lit(1)).alias("n")).where("n >= 2").drop("n"),
        "hidden-memberships",
    )
    rest = materialise(members.join(hidden, ["author", "subreddit"], "left_anti"), "memberships")
    names = members.select("subreddit").distinct()
    suggested = suggestions(rest, names, k).select("author", "subreddit", F.lit(1).alias("suggested"))
    popular = _popular(_habits(rest), _popularity(rest, names), k).select("author", "subreddit", F.lit(1).alias("popular"))
    joined = hidden.join(suggested, ["author", "subreddit"], "left").join(popular, ["author", "subreddit"], "left")
    return joined.agg(
        F.count(F.lit(1)).alias("n_authors"),
        (F.count("suggested") / F.count(F.lit(1))).alias("hit_rate"),
        (F.count("popular") / F.count(F.lit(1))).alias("popular_hit_rate"),
    )
