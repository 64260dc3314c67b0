"""Prefix trie of conversations by truncation peeling.

A conversation is the path of its turns' digests, each of which covers all turns before it, so
equal prefixes have equal digests. Equal conversations merge first. Sorted in descending order,
the others lie with every prefix behind its extensions, and are peeled in blocks: from the
greatest depth upwards, conversations that end there join the nodes that survive from below, the
last turn is stripped, and what is now equal is regrouped, adding up its values. Each node is
complete when it is found, but for the few whose conversations lie in several blocks; these are
added up afterwards. The number of jobs does not depend on the longest conversation.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.session import materialise

#: Bytes of a turn's digest.
_SIZE = 16
_NODE = (
    "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_chars long"
)


def conversation_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) with one array of (digest, n_chars) for each conversation, in the order of
    `turn`, nulls first; turns with equal numbers follow in the order of their digests.

    A null role or text is empty; rows without conv_id are left out. Only digests are gathered,
    some 30 bytes for each turn of a conversation."""
    role, text = (F.coalesce(turns[name], F.lit("")) for name in ("role", "text"))
    # The role's size keeps its end apart from the text.
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)
    return (
        turns.where(turns["conv_id"].isNotNull())
        .select(
            turns["conv_id"].cast("long").alias("conv_id"),
            F.struct(
                turns["turn"].alias("turn"),
                F.unhex(F.md5(whole)).alias("digest"),
                F.length(text).alias("n_chars"),
            ).alias("at"),
        )
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("at"), _by_turn).alias("turns"))
        .select("conv_id", F.transform("turns", lambda x: F.struct(x["digest"], x["n_chars"])).alias("turns"))
    )


def _by_turn(x: Column, y: Column) -> Column:
    def compared(a: Column, b: Column) -> Column:
        return F.when(a < b, -1).when(a > b, 1)

    first = F.when(x["turn"].isNull() & y["turn"].isNotNull(), -1).when(
        x["turn"].isNotNull() & y["turn"].isNull(), 1
    )
    return F.coalesce(first, compared(x["turn"], y["turn"]), compared(x["digest"], y["digest"]), F.lit(0))


def _paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, chars): the digests of all prefixes, one behind the other, and the turns'
    numbers of characters."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, chars = [], []
            for turns in batch["turns"].to_pylist():
                last, path = b"", []
                for turn in turns:
                    last = hashlib.md5(last + turn["digest"]).digest()
                    path.append(last)
                paths.append(b"".join(path))
                chars.append([turn["n_chars"] for turn in turns])
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(paths, pa.binary()), pa.array(chars, pa.list_(pa.int32()))],
                ["conv_id", "path", "chars"],
            )

    return conversations.mapInArrow(chain, "conv_id long, path binary, chars array<int>")


def _last_node(path: Column) -> Column:
    return F.substring(path, F.greatest(F.length(path) - _SIZE + 1, F.lit(1)), F.lit(_SIZE))


def _shared_depth(left: bytes, right: bytes) -> int:
    """Turns that two paths share: equal digests at one depth mean equal ones above it."""
    depths = range(1, min(len(left), len(right)) // _SIZE + 1)
    part = lambda path, depth: path[(depth - 1) * _SIZE : depth * _SIZE]
    return bisect_left(depths, True, key=lambda depth: part(left, depth) != part(right, depth))


def _sorted_runs(distinct: DataFrame) -> DataFrame:
    """Add `shared`, the turns shared with the row before in descending order of paths."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            shared = []
            for path in batch["path"].to_pylist():
                shared.append(None if before is None else _shared_depth(before, path))
                before = path
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shared, pa.int32())], [*batch.schema.names, "shared"]
            )

    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = materialise(
        distinct.repartitionByRange(tasks, F.desc("path"))
        .sortWithinPartitions(F.desc("path"))
        .withColumn("place", F.monotonically_increasing_id())
        .mapInArrow(compare, "path binary, chars array<int>, conv_id long, n long, place long, shared int"),
        "trie-runs",
    ).withColumn("run", F.shiftright("place", 33))
    # The first row of a run follows the last of the run before; there is one row for each run.
    ends = runs.groupBy("run").agg(F.max("path").alias("first"), F.min("path").alias("last"))
    ends = ends.withColumn("before", F.lag("last").over(Window.orderBy("run")))

    def compare_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["before"].to_pylist(), batch["first"].to_pylist())
            shared = [-1 if x is None else _shared_depth(x, y) for x, y in pairs]
            yield pa.RecordBatch.from_arrays([batch["run"], pa.array(shared, pa.int32())], ["of_run", "edge"])

    edges = ends.select("run", "first", "before").mapInArrow(compare_ends, "of_run long, edge int")
    edges = materialise(edges, "trie-edges")
    return runs.join(F.broadcast(edges), F.col("run") == F.col("of_run")).select(
        "path", "chars", "conv_id", "n", "place", F.coalesce("shared", "edge").alias("shared")
    )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches where a row does not follow the one before it in the order of all rows, as
    happens where a task reads several files."""
    for batch in batches:
        place = batch["place"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(place) != 1) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


def _peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each block of conversations in descending order. What a node of several blocks
    counts only once is counted where it begins."""
    for batch in _neighbours(batches):
        path, chars = batch["path"], batch["chars"]
        sizes = np.diff(chars.offsets.to_numpy())
        first = np.cumsum(sizes) - sizes
        digests = np.frombuffer(b"".join(path.to_pylist()), f"S{_SIZE}") if sizes.any() else np.empty(0, f"S{_SIZE}")
        raw = digests.tobytes()
        counted = chars.flatten().to_numpy()
        shared, conv_id, n = (batch[k].to_numpy() for k in ("shared", "conv_id", "n"))
        # Survivors: first row, members, smallest member, leaves, saved characters, begins here.
        alive = np.empty((6, 0), np.int64)
        by_size = np.argsort(sizes, kind="stable")
        edges = np.searchsorted(sizes[by_size], np.arange(sizes.max() + 2))
        for depth in range(int(sizes.max()), -1, -1):
            ended = by_size[edges[depth] : edges[depth + 1]]
            leaf = shared[ended] < depth
            zeros = np.zeros(len(ended), np.int64)
            joined = np.concatenate([alive, [ended, n[ended], conv_id[ended], leaf, zeros, zeros]], axis=1)
            joined = joined[:, np.argsort(joined[0], kind="stable")]
            at = joined[0]
            starts = np.flatnonzero(np.r_[True, shared[at[1:]] < depth])
            row, begins = at[starts], (shared[at[starts]] < depth).astype(np.int64)
            members = np.add.reduceat(joined[1], starts)
            place = first[row] + depth - 1
            length = counted[place].astype(np.int64) if depth else np.zeros(len(row), np.int64)
            alive = np.stack(
                [
                    row,
                    members,
                    np.minimum.reduceat(joined[2], starts),
                    np.add.reduceat(joined[3], starts),
                    np.add.reduceat(joined[4], starts) + (members - begins) * length,
                    begins,
                ]
            )
            name = lambda places: [raw[p * _SIZE : (p + 1) * _SIZE] for p in places.tolist()]
            nodes = name(place) if depth else [b""] * len(row)
            parents = name(place - 1) if depth > 1 else [b"" if depth else None] * len(row)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(nodes, pa.binary()),
                    pa.array(parents, pa.binary()),
                    pa.array(np.full(len(row), depth)),
                    pa.array(alive[2]),
                    pa.array(members),
                    pa.array(np.add.reduceat(joined[5], starts)),
                    pa.array(alive[3]),
                    pa.array(alive[4]),
                ],
                ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"],
            )


def _end_digests(ends: DataFrame, span: int = 1024) -> DataFrame:
    """(node, ends_sha256) for all nodes where conversations end: the digest of their ids in
    ascending order. The ids of one node are joined in pieces of at most `span` and pass through
    the digest as a stream, so a task never holds all ids of a node."""
    pieces = (
        ends.groupBy("node", F.floor(F.col("conv_id") / span).alias("piece"))
        .agg(F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "piece")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            nodes, digests = [], []
            for of_node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if of_node == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    nodes.append(node)
                    digests.append(state.hexdigest())
                node, state = of_node, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["end_node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["end_node", "ends_sha256"])

    return pieces.select("node", "ids").mapInArrow(digest, "end_node binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of `conversations` (as `conversation_turns`
    gives them, conv_id unique), the empty one included: conv_id (the smallest conversation that
    begins so), depth, parent_conv_id (the parent's conv_id, null for the root), n_convs,
    n_children, n_leaves (childless nodes below or at it), saved_chars (characters that need not be
    processed again when each node is processed once, summed over its subtree) and ends_sha256
    (SHA-256 of the ids of the conversations that end there, ascending, joined by commas).

    Conversations without turns end at the root. An empty table gives no rows."""
    paths = materialise(_paths(conversations), "conversation-paths")
    ends = paths.select("conv_id", _last_node(F.col("path")).alias("node"))
    classes = ends.groupBy("node").agg(F.min("conv_id").alias("first_id"), F.count("*").alias("n"))
    distinct = paths.join(classes, F.col("conv_id") == F.col("first_id")).select("path", "chars", "conv_id", "n")
    found = _sorted_runs(distinct).mapInArrow(_peel, _NODE)
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    nodes = materialise(
        found.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums), "trie-nodes"
    )
    parents = nodes.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id"))
    none = hashlib.sha256(b"").hexdigest()
    return (
        nodes.join(parents, F.col("parent") == F.col("parent_node"), "left")
        .join(materialise(_end_digests(ends), "trie-ends"), F.col("node") == F.col("end_node"), "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_chars",
            F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
        )
    )
