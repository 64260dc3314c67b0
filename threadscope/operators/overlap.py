"""Authors shared between communities.

A membership is a distinct (author, community name) pair. Two communities overlap by the
authors holding a membership in both, found by a self-join of memberships on the author.
An author in k communities yields k(k-1)/2 pairs, so there are far more pairs than memberships.

`pair_counts` therefore never shuffles pairs. Communities are dealt into slices, one per task, and
an author's list of communities goes once to every slice that holds one of them. The slice's task
forms the pairs of its own communities and counts them to the end. A placeholder account or a bot
present in most communities is spread over all slices that way. Nothing is capped or sampled.
Communities are numbered for this and named again at its end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.operators.pair_tally import tally
from threadscope.operators.sql_common import with_typed
from threadscope.session import materialise

# Default score threshold of the project's shared-author report.
SCORE_THRESHOLD = 100
# Memberships that meet in one row or join slice; a key wider than this is split.
BLOCK_SIZE = 512
# Different pairs whose counts one task holds, on average.
PAIRS_PER_TASK = 2_000_000


def counted_rows(typed: DataFrame, score_threshold: int | None) -> DataFrame:
    """Rows with an author, and with score strictly above the threshold when one is given."""
    rows = typed.where(F.col("author").isNotNull())
    if score_threshold is not None:
        rows = rows.where(F.col("score") > score_threshold)
    return rows


def memberships(typed: DataFrame, score_threshold: int | None = SCORE_THRESHOLD) -> DataFrame:
    """Distinct (author, subreddit) pairs of counted rows; communities are names."""
    return counted_rows(typed, score_threshold).select("author", "subreddit").distinct()


def pair_counts(
    members: DataFrame,
    key: str,
    item: str,
    block_size: int = BLOCK_SIZE,
    shares: bool = False,
    by: str | None = None,
) -> DataFrame:
    """Count keys shared by each pair of items: (subreddit_a > subreddit_b, n).

    With `shares`, a key of k items counts 1 / (k - 1) for each of its pairs instead of 1, so
    each of its items gives away one key in all, however wide the key is. With `by`, a column of
    `members`, only memberships of equal `by` meet, and their counts are kept apart by it.

    `members` must hold distinct (key, item) rows, or (by, key, item). Pairs are oriented with the greater
    item first (binary, i.e. code-point order), so self-pairs and mirror images never
    appear.
    """
    pairs, names = numbered_pair_counts(members, key, item, block_size, shares, by)
    return named_pairs(pairs, names, item).select(*([by] if by else []), "subreddit_a", "subreddit_b", "n")


def numbered_pair_counts(
    members: DataFrame,
    key: str,
    item: str,
    block_size: int = BLOCK_SIZE,
    shares: bool = False,
    by: str | None = None,
    closest: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """`pair_counts` by number, (`_a` > `_b`, n), and the table (item, `_number`) that names them.

    With `closest`, pairs are listed from both ends, and for each `_a` only that many: those with the
    greatest n, and of equal ones those whose `_b` comes first by name."""
    keys = [by, key] if by else [key]
    members, names = numbered(members, item)
    # A list holds at most one number per item.
    lists = members.dropna(subset=keys).groupBy(*keys).agg(
        F.collect_list("_number").alias("_items"), F.count(F.lit(1)).alias("_width")
    )
    # A key with one member forms no pair; most authors comment in a single community.
    lists = materialise(lists.where(F.col("_width") >= 2), "shared-keys")
    n_items = names.count()
    n_slices = _slices(lists, n_items, apart=by is not None)

    def slice_of(number: Column) -> Column:
        return F.pmod(number, F.lit(n_slices)).cast("int")

    dealt = lists.select("*", F.explode(F.array_distinct(F.transform("_items", slice_of))).alias("_slice"))
    own = F.filter("_items", lambda number: slice_of(number) == F.col("_slice"))
    starts = F.sequence(F.lit(1), F.size("_items"), F.lit(block_size))
    parts = F.transform(starts, lambda start: F.slice("_items", start, F.lit(block_size)))
    share = [(1 / (F.col("_width") - 1)).alias("_share")] if shares else []
    sent = dealt.select(*keys[:-1], *share, "_slice", own.alias("_own"), F.explode(parts).alias("_part"))
    kept_apart = f"{by} {members.schema[by].dataType.simpleString()}, " if by else ""
    schema = f"{kept_apart}_a bigint, _b bigint, n {'double' if shares else 'bigint'}"
    count = tally(n_items, weighted=shares, by=by, closest=closest)
    return sent.repartitionById(n_slices, "_slice").mapInArrow(count, schema), names


def _slices(lists: DataFrame, n_items: int, apart: bool) -> int:
    """How many tasks it takes to hold the counts of all pairs that occur in `lists`."""
    width = F.col("_width").cast("double")
    different = lists.agg(F.sum(width * (width - 1) / 2)).first()[0] or 0
    if not apart:
        # However many keys there are, they share no more pairs than the items form.
        different = min(different, n_items * (n_items - 1) / 2)
    return max(1, math.ceil(different / PAIRS_PER_TASK))


def closest_items(members: DataFrame, key: str, item: str, k: int) -> DataFrame:
    """The k items that share most keys with each item: (subreddit_a, subreddit_b, n). The other
    pairs never leave the tasks that count them."""
    pairs, names = numbered_pair_counts(members, key, item, closest=k)
    return named_pairs(pairs, names, item).select("subreddit_a", "subreddit_b", "n")


def cut_by_pairs(
    sized: DataFrame, left: DataFrame, right: DataFrame, on: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Both sides of the join of memberships, in enough partitions for the pairs that they form.

    Memberships are few and short beside their pairs: cut by bytes read, a handful of tasks would
    have to hold the counts of all."""
    formed = sized.agg(F.sum(F.col("_width") - 1)).first()[0] or 0
    n_tasks = max(1, -(-formed // (2 * PAIRS_PER_TASK)))
    if n_tasks == 1:
        return left, right
    return left.repartition(n_tasks, *on), right.repartition(n_tasks, *on)


def numbered(members: DataFrame, item: str) -> tuple[DataFrame, DataFrame]:
    """`members` with a `_number` in place of the item, and the table (item, `_number`).

    Numbers count from 0 without gaps and rise with the names in binary order, so pairs can be oriented, grouped and shuffled by
    them: there are far more pairs than names, and two numbers take a fraction of two names."""
    members = materialise(members, "memberships")
    ordered = members.select(item).where(F.col(item).isNotNull()).distinct().orderBy(item)
    placed = ordered.select(item, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id"))
    placed = materialise(placed, "ordered-names")
    parts = placed.groupBy("_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted names: what the partitions before it hold.
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    offsets = parts.select("_part", (before - F.col("_first")).alias("_offset"))
    numbers = placed.join(F.broadcast(offsets), "_part").select(item, (F.col("_id") + F.col("_offset")).alias("_number"))
    names = materialise(numbers, "numbered-names")
    return members.join(names, item, "left").drop(item), names


def named_pairs(pairs: DataFrame, names: DataFrame, item: str) -> DataFrame:
    """`pairs` of numbers (`_a`, `_b`) with the names `subreddit_a` and `subreddit_b`."""
    # One short row per community: sending it to every task spares a shuffle of all pairs.
    for side in ("a", "b"):
        side_names = names.select(F.col("_number").alias(f"_{side}"), F.col(item).alias(f"subreddit_{side}"))
        pairs = pairs.join(F.broadcast(side_names), f"_{side}")
    return pairs.drop("_a", "_b")


def new_pair_counts(
    new: DataFrame, everything: DataFrame, key: str, item: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Pairs gained when the memberships in `new` are added: (subreddit_a, subreddit_b, n).

    `everything` holds all distinct memberships including `new`. A key's new pairs are
    those with at least one new member: new with old, counted once each, and new with new,
    counted once per unordered pair. Adding these counts to the previous pair counts gives
    the counts over `everything` without joining the old memberships with themselves
    again. Wide keys are split over tasks as in `pair_counts`.
    """
    flagged = everything.join(
        new.select(key, item).withColumn("_new", F.lit(True)), [key, item], "left"
    ).withColumn("_new", F.coalesce(F.col("_new"), F.lit(False)))
    flagged, names = numbered(flagged, item)
    sized = flagged.withColumn("_width", F.count(F.lit(1)).over(Window.partitionBy(key)))
    sized = sized.where(F.col("_width") >= 2).withColumn(
        "_slices", F.greatest(F.lit(1), F.ceil(F.col("_width") / F.lit(block_size))).cast("int")
    )
    left = sized.where(F.col("_new")).select(
        key,
        F.col("_number").alias("_x"),
        F.pmod(F.xxhash64("_number"), F.col("_slices")).cast("int").alias("_slice"),
    )
    right = sized.select(
        key,
        F.col("_number").alias("_y"),
        F.col("_new").alias("_y_new"),
        F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"),
    )
    left, right = cut_by_pairs(sized.where("_new"), left, right, [key, "_slice"])
    joined = left.join(right, [key, "_slice"]).where(
        (F.col("_x") != F.col("_y")) & (~F.col("_y_new") | (F.col("_x") > F.col("_y")))
    )
    pairs = (
        joined.select(F.greatest("_x", "_y").alias("_a"), F.least("_x", "_y").alias("_b"))
        .groupBy("_a", "_b")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return named_pairs(pairs, names, item).select("subreddit_a", "subreddit_b", "n")


def subreddit_overlap(typed: DataFrame, score_threshold: int | None = SCORE_THRESHOLD) -> DataFrame:
    """Per pair of names, authors with a comment above the threshold in each; largest first."""
    pairs, names = numbered_pair_counts(memberships(typed, score_threshold), "author", "subreddit")
    # Stored, because a sort reads its input twice. Numbers order like names and compare faster.
    pairs = materialise(pairs, "shared-authors").withColumns({"_greater": F.col("_a"), "_smaller": F.col("_b")})
    named = named_pairs(pairs, names, "subreddit").orderBy(F.desc("n"), "_greater", "_smaller")
    return named.select(F.col("n").alias("n_authors"), "subreddit_a", "subreddit_b")


def subreddit_overlap_all(typed: DataFrame) -> DataFrame:
    """Shared authors for every pair of names with no score filter, exact and uncapped."""
    return subreddit_overlap(typed, None)


def subreddit_overlap_by_day(typed: DataFrame, score_threshold: int = SCORE_THRESHOLD) -> DataFrame:
    """Per UTC date and pair of names, authors with a comment above the threshold in each of the
    two on that date, to see whether overlap rises around events."""
    members = counted_rows(typed, score_threshold).select("date", "author", "subreddit").distinct()
    pairs = pair_counts(members, "author", "subreddit", by="date")
    return pairs.select("date", "subreddit_a", "subreddit_b", F.col("n").alias("n_authors"))


def top_subreddit_pairs(
    typed: DataFrame, n: int = 10, score_threshold: int = SCORE_THRESHOLD
) -> DataFrame:
    """The first `n` rows of `subreddit_overlap`, with their rank."""
    top = subreddit_overlap(typed, score_threshold).limit(n)
    order = Window.orderBy(F.desc("n_authors"), "subreddit_a", "subreddit_b")
    # At most n rows reach this window.
    return top.select(
        F.row_number().over(order).alias("rank"), "n_authors", "subreddit_a", "subreddit_b"
    ).orderBy("rank")


def subreddit_overlap_jaccard(
    typed: DataFrame, score_threshold: int | None = None
) -> DataFrame:
    """Shared authors, author-set sizes and Jaccard similarity per pair of names."""
    members = memberships(typed, score_threshold)
    sizes = members.groupBy("subreddit").agg(F.count(F.lit(1)).alias("size"))
    pairs = pair_counts(members, "author", "subreddit")
    size_a = sizes.select(F.col("subreddit").alias("subreddit_a"), F.col("size").alias("n_a"))
    size_b = sizes.select(F.col("subreddit").alias("subreddit_b"), F.col("size").alias("n_b"))
    return (
        # One row per community, so the pairs need no shuffle of their own.
        pairs.join(F.broadcast(size_a), "subreddit_a")
        .join(F.broadcast(size_b), "subreddit_b")
        .select(
            "subreddit_a",
            "subreddit_b",
            F.col("n").alias("n_shared"),
            "n_a",
            "n_b",
            (F.col("n") / (F.col("n_a") + F.col("n_b") - F.col("n"))).alias("jaccard"),
        )
    )


def valuable_authors(
    typed: DataFrame, score_threshold: int = SCORE_THRESHOLD, min_communities: int = 2
) -> DataFrame:
    """Authors with counted comments in at least `min_communities` community names."""
    return (
        counted_rows(typed, score_threshold)
        .groupBy("author")
        .agg(
            F.count_distinct("subreddit").alias("n_communities"),
            F.count(F.lit(1)).alias("n_comments"),
        )
        .where(F.col("n_communities") >= min_communities)
    )


def author_breadth_histogram(typed: DataFrame, score_threshold: int | None = None) -> DataFrame:
    """Authors per breadth (distinct names) and the community pairs each breadth generates."""
    breadth = (
        memberships(typed, score_threshold)
        .groupBy("author")
        .agg(F.count(F.lit(1)).alias("breadth"))
    )
    return (
        breadth.groupBy("breadth")
        .agg(F.count(F.lit(1)).alias("n_authors"))
        .select(
            "breadth",
            "n_authors",
            (F.col("n_authors") * F.col("breadth") * (F.col("breadth") - 1) / 2)
            .cast("bigint")
            .alias("n_pairs"),
        )
    )


def overlap_edges(typed: DataFrame, score_threshold: int | None = SCORE_THRESHOLD) -> DataFrame:
    """The overlap pairs as undirected weighted edges, listed once from each end."""
    pairs = pair_counts(memberships(typed, score_threshold), "author", "subreddit")
    forward = pairs.select(
        F.col("subreddit_a").alias("src"), F.col("subreddit_b").alias("dst"), F.col("n").alias("weight")
    )
    backward = pairs.select(
        F.col("subreddit_b").alias("src"), F.col("subreddit_a").alias("dst"), F.col("n").alias("weight")
    )
    return forward.unionByName(backward)


def overlap_neighbours_top_k(
    typed: DataFrame, k: int = 5, score_threshold: int = SCORE_THRESHOLD
) -> DataFrame:
    """Each community's `k` neighbours sharing the most authors above the threshold."""
    edges = overlap_edges(typed, score_threshold)
    order = Window.partitionBy("src").orderBy(F.desc("weight"), "dst")
    return (
        edges.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            F.col("src").alias("subreddit"),
            "rank",
            F.col("dst").alias("neighbour"),
            F.col("weight").alias("n_authors"),
        )
    )


_MEMBERS_CTE = (
    "m AS (SELECT DISTINCT author, subreddit FROM cb WHERE author IS NOT NULL{cond})"
)
_PAIRS = (
    "SELECT count(*) AS n_authors, a.subreddit AS subreddit_a, b.subreddit AS subreddit_b "
    "FROM m a JOIN m b ON a.author = b.author AND a.subreddit > b.subreddit GROUP BY 2, 3"
)

SUBREDDIT_OVERLAP_SQL = with_typed(_PAIRS, _MEMBERS_CTE.format(cond=" AND s > 100"))
SUBREDDIT_OVERLAP_ALL_SQL = with_typed(_PAIRS, _MEMBERS_CTE.format(cond=""))
SUBREDDIT_OVERLAP_BY_DAY_SQL = with_typed(
    "SELECT a.d AS date, a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, count(*) AS n_authors "
    "FROM m a JOIN m b ON a.d = b.d AND a.author = b.author AND a.subreddit > b.subreddit GROUP BY 1, 2, 3",
    "m AS (SELECT DISTINCT d, author, subreddit FROM cb WHERE author IS NOT NULL AND s > 100)",
)
TOP_SUBREDDIT_PAIRS_SQL = with_typed(
    "SELECT CAST(row_number() OVER (ORDER BY n_authors DESC, subreddit_a, subreddit_b) AS INTEGER) AS rank, "
    "n_authors, subreddit_a, subreddit_b FROM p ORDER BY rank LIMIT 10",
    _MEMBERS_CTE.format(cond=" AND s > 100"),
    "p AS (" + _PAIRS + ")",
)
SUBREDDIT_OVERLAP_JACCARD_SQL = with_typed(
    "SELECT p.subreddit_a, p.subreddit_b, p.n_authors AS n_shared, x.n AS n_a, y.n AS n_b, "
    "p.n_authors / (x.n + y.n - p.n_authors) AS jaccard FROM p "
    "JOIN sz x ON x.subreddit = p.subreddit_a JOIN sz y ON y.subreddit = p.subreddit_b",
    _MEMBERS_CTE.format(cond=""),
    "p AS (" + _PAIRS + ")",
    "sz AS (SELECT subreddit, count(*) AS n FROM m GROUP BY 1)",
)
VALUABLE_AUTHORS_SQL = with_typed(
    "SELECT author, count(DISTINCT subreddit) AS n_communities, count(*) AS n_comments "
    "FROM cb WHERE author IS NOT NULL AND s > 100 GROUP BY 1 HAVING count(DISTINCT subreddit) >= 2"
)
AUTHOR_BREADTH_HISTOGRAM_SQL = (
    "SELECT breadth, count(*) AS n_authors, "
    "CAST(count(*) * breadth * (breadth - 1) / 2 AS BIGINT) AS n_pairs "
    "FROM (SELECT author, count(DISTINCT subreddit) AS breadth FROM comments "
    "WHERE author IS NOT NULL GROUP BY 1) GROUP BY breadth"
)
OVERLAP_NEIGHBOURS_TOP_K_SQL = with_typed(
    "SELECT subreddit, CAST(rank AS INTEGER) AS rank, neighbour, n_authors FROM ("
    "SELECT src AS subreddit, dst AS neighbour, w AS n_authors, "
    "row_number() OVER (PARTITION BY src ORDER BY w DESC, dst) AS rank FROM e) WHERE rank <= 5",
    _MEMBERS_CTE.format(cond=" AND s > 100"),
    "p AS (" + _PAIRS + ")",
    "e AS (SELECT subreddit_a AS src, subreddit_b AS dst, n_authors AS w FROM p "
    "UNION ALL SELECT subreddit_b, subreddit_a, n_authors FROM p)",
)
