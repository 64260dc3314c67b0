"""Graph analyses of the community-overlap graph: connected components, weighted
PageRank and label-propagation clusters.

Nodes are community names and edges the overlap pairs (shared high-scoring authors), with
the shared-author count as weight. The graph has at most one node per community, but each
algorithm is still a loop of DataFrame joins and grouped aggregates run by the cluster,
never collected to the Spark driver. Communities are numbered for it and named again at the end.
Components and PageRank store the edges once, those into a node together, and send the state, one
short row per community, to them: no round shuffles edges. Every few rounds the state is stored in
the shared checkpoint folder so lineage stays short and a lost executor costs only the rounds
since then. The Spark driver only reads one number per round to decide whether the loop has converged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.operators.overlap import SCORE_THRESHOLD, memberships, numbered_pair_counts, pair_counts
from threadscope.operators.sql_common import TYPED_COMMENTS_CTE
from threadscope.session import materialise, settled


def overlap_graph(
    typed: DataFrame, score_threshold: int | None = SCORE_THRESHOLD, min_shared: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Directed edge list (src, dst, weight) of community numbers, each undirected edge listed both
    ways, and the table (subreddit, `_number`) that names them. Numbers rise with the names."""
    pairs, names = numbered_pair_counts(memberships(typed, score_threshold), "author", "subreddit")
    # One pass over the pairs, as counting them is most of the work.
    ends = [F.struct(F.col(x).alias("src"), F.col(y).alias("dst")) for x, y in (("_a", "_b"), ("_b", "_a"))]
    edges = pairs.where(F.col("n") >= min_shared).select(F.explode(F.array(*ends)).alias("e"), F.col("n").alias("weight"))
    return edges.select("e.src", "e.dst", "weight"), names


def _named(nodes: DataFrame, names: DataFrame, *columns: str) -> DataFrame:
    """`nodes` with names in place of the numbers in `columns`."""
    for column in columns:
        named = names.select(F.col("_number").alias(column), F.col("subreddit").alias("_name"))
        nodes = nodes.join(named, column).drop(column).withColumnRenamed("_name", column)
    return nodes


def connected_components(edges: DataFrame) -> DataFrame:
    """(subreddit, component): each node labelled with the smallest name or number reachable.

    Min-label propagation with pointer jumping: a node takes the smallest label among
    itself, its neighbours and its label's label, which roughly halves long chains every
    round.
    """
    edges = materialise(edges.select("src", "dst").repartition("dst"), "component-edges")
    nodes = edges.select(F.col("dst").alias("subreddit")).distinct()
    labels = materialise(nodes.withColumn("component", F.col("subreddit")), "components")
    while True:
        from_neighbours = edges.join(
            F.broadcast(labels.withColumnRenamed("subreddit", "src")), "src"
        ).select(F.col("dst").alias("subreddit"), "component")
        proposed = materialise(
            labels.withColumn("_old", F.col("component"))
            .unionByName(from_neighbours, allowMissingColumns=True)
            .groupBy("subreddit")
            .agg(F.min("component").alias("component"), F.max("_old").alias("_old")),
            "proposed-components",
        )
        parents = proposed.select(
            F.col("subreddit").alias("component"), F.col("component").alias("_grand")
        )
        jumped = materialise(
            proposed.join(parents, "component", "left").select(
                "subreddit", F.least("component", F.coalesce("_grand", "component")).alias("component"), "_old"
            ),
            "components",
        )
        labels = jumped.drop("_old")
        if jumped.where(F.col("component") != F.col("_old")).isEmpty():
            return labels


def overlap_components(
    typed: DataFrame, score_threshold: int = SCORE_THRESHOLD, min_shared: int = 1
) -> DataFrame:
    """Connected components of the overlap graph with their sizes."""
    edges, names = overlap_graph(typed, score_threshold, min_shared)
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    sized = _named(labels.join(sizes, "component"), names, "subreddit", "component")
    return sized.select("subreddit", "component", "component_size")


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_rounds: int = 1000,
    check_every: int = 10,
) -> DataFrame:
    """(subreddit, rank, degree) by power iteration on the weighted random walk.

    The graph is undirected and every node has an edge, so every node receives flow each
    round and no rank mass dangles. Every `check_every` rounds the ranks are stored
    and the loop stops once no rank moved by more than `tolerance` of its value over the
    last round (an error is raised if `max_rounds` do not suffice); the remaining error is then below about 6 * `tolerance` relative.
    """
    edges = materialise(edges.select("src", "dst", "weight").repartition("dst"), "walk-edges")
    # Every edge is listed both ways, so what enters a node is what leaves it.
    nodes = materialise(
        edges.groupBy(F.col("dst").alias("subreddit")).agg(
            F.sum("weight").alias("_w_out"), F.count(F.lit(1)).alias("degree")
        ),
        "walk-nodes",
    )
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("subreddit", F.lit(None).cast("double").alias("rank"), "degree")
    teleport = (1.0 - damping) / n_nodes
    out_weight = nodes.select(F.col("subreddit").alias("src"), "_w_out")
    walk = materialise(
        edges.join(F.broadcast(out_weight), "src").select("src", "dst", (F.col("weight") / F.col("_w_out")).alias("p")),
        "walk",
    )

    def step(ranks: DataFrame) -> DataFrame:
        return (
            walk.join(F.broadcast(ranks.withColumnRenamed("subreddit", "src")), "src")
            .groupBy(F.col("dst").alias("subreddit"))
            .agg((F.lit(teleport) + F.lit(damping) * F.sum(F.col("rank") * F.col("p"))).alias("rank"))
        )

    ranks = nodes.select("subreddit", F.lit(1.0 / n_nodes).alias("rank"))
    for i in range(1, max_rounds + 1):
        if i % check_every:
            ranks = step(ranks)
            continue
        previous = materialise(ranks, "ranks")
        ranks = materialise(step(previous), "ranks")
        delta = (
            ranks.join(previous.withColumnRenamed("rank", "_old"), "subreddit")
            .agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")))
            .first()[0]
        )
        if delta is not None and delta < tolerance:
            return ranks.join(nodes, "subreddit").select("subreddit", "rank", "degree")
    raise RuntimeError(f"ranks still change after {max_rounds} rounds")


def overlap_pagerank(
    typed: DataFrame, score_threshold: int = SCORE_THRESHOLD, damping: float = 0.85
) -> DataFrame:
    """Centrality of each community in the weighted shared-author graph."""
    edges, names = overlap_graph(typed, score_threshold)
    return _named(weighted_pagerank(edges, damping), names, "subreddit").select("subreddit", "rank", "degree")


def label_propagation(
    edges: DataFrame, known: DataFrame | None = None, max_rounds: int = 500
) -> DataFrame:
    """(subreddit, cluster) by weighted label propagation.

    A node prefers the label with the greatest total edge weight among its neighbours, and its
    own where that is as good. Each round a changing half of the nodes adopts what it prefers
    (all at once, neighbours could swap labels for ever), until every node has it. Nodes in
    `known` (subreddit, cluster) keep their cluster and the others may join it. An error is
    raised if `max_rounds` do not suffice.
    """
    edges = edges.select("src", "dst", "weight")
    if known is not None:
        # Only the other nodes need their neighbours' votes.
        edges = edges.join(known, F.col("dst") == F.col("subreddit"), "left_anti")
    fixed = None
    if known is not None:
        # Known nodes vote alike in every round, so their many edges are added up only once.
        votes = edges.join(known.withColumnRenamed("subreddit", "src"), "src")
        fixed = materialise(votes.groupBy("dst", "cluster").agg(F.sum("weight").alias("weight")), "known-votes")
    others = edges.select(F.col("dst").alias("subreddit")).distinct().withColumn("cluster", F.col("subreddit"))
    if known is not None:
        edges = edges.join(known, F.col("src") == F.col("subreddit"), "left_anti")
    edges = materialise(edges, "cluster-edges")
    # A checkpoint would keep the planner's estimate of the labels' size, which is squared with
    # every round until its digits fill the memory; a stored table has its real size.
    labels = materialise(others, "cluster-labels")
    for i in range(max_rounds):
        votes = edges.join(labels.withColumnRenamed("subreddit", "src"), "src").select("dst", "cluster", "weight")
        votes = votes if fixed is None else votes.unionByName(fixed)
        votes = votes.groupBy(F.col("dst").alias("subreddit"), "cluster").agg(F.round(F.sum("weight"), 9).alias("_w"))
        current = labels.withColumnRenamed("cluster", "_old")
        rank = F.struct(-F.col("_w"), F.col("cluster") != F.col("_old"), F.col("cluster").alias("c"))
        preferred = votes.join(current, "subreddit").groupBy("subreddit", "_old").agg(F.min(rank).alias("_b"))
        moves = F.pmod(F.xxhash64("subreddit", F.lit(i)), F.lit(2)) == 0
        updated = materialise(
            preferred.select(
                "subreddit",
                F.when(moves, F.col("_b.c")).otherwise(F.col("_old")).alias("cluster"),
                (F.col("_b.c") != F.col("_old")).alias("_wants"),
            ),
            "cluster-labels",
        )
        labels = updated.drop("_wants")
        if updated.where("_wants").isEmpty():
            return labels if known is None else labels.unionByName(known)
    raise RuntimeError(f"clusters still change after {max_rounds} rounds")


def _shared_author_edges(typed: DataFrame, score_threshold: int | None) -> DataFrame:
    """Edges (src, dst, weight) both ways, where an author counts less for each pair the more
    communities they write in."""
    pairs = settled(
        pair_counts(memberships(typed, score_threshold), "author", "subreddit", shares=True)
    )
    forth = pairs.select(F.col("subreddit_a").alias("src"), F.col("subreddit_b").alias("dst"), F.col("n").alias("weight"))
    back = forth.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    return forth.union(back)


def overlap_communities_clustering(
    typed: DataFrame, score_threshold: int | None = SCORE_THRESHOLD
) -> DataFrame:
    """Clusters of communities sharing many authors, with cluster sizes: one row for every
    community that shares an author with another.

    Authors of comments above `score_threshold` form the first clusters, as those of all comments
    would tie nearly everything together. The communities without such a shared author then join
    these clusters, or form their own, by the authors of all comments. An author's weight is
    spread over their communities, so a placeholder account or a bot present everywhere does not
    tie all communities into one cluster.
    """
    labels = label_propagation(_shared_author_edges(typed, score_threshold))
    if score_threshold is not None:
        labels = label_propagation(_shared_author_edges(typed, None), known=labels)
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster").select("subreddit", "cluster", "cluster_size")


# Expected components, as a DuckDB transitive closure over the score > 100 overlap pairs.
OVERLAP_COMPONENTS_SQL = (
    "WITH RECURSIVE "
    + TYPED_COMMENTS_CTE.strip()
    + """,
m AS (SELECT DISTINCT author, subreddit FROM cb WHERE author IS NOT NULL AND s > 100),
p AS (SELECT DISTINCT a.subreddit AS x, b.subreddit AS y FROM m a JOIN m b
      ON a.author = b.author AND a.subreddit > b.subreddit),
e AS (SELECT x AS u, y AS v FROM p UNION SELECT y, x FROM p),
r(u, v) AS (SELECT u, v FROM e UNION SELECT r.u, e.v FROM r JOIN e ON r.v = e.u)
SELECT u AS subreddit, min(v) AS component, count(DISTINCT v) AS component_size
FROM r GROUP BY u
"""
)
