"""The trie against following every conversation turn by turn."""

import hashlib
import random
from collections import defaultdict

from threadscope.llm.prefix_trie import conversation_turns, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, n_convs string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]


def expected(rows):
    talks = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            talks[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple((role, text) for _, role, text in sorted(t, key=lambda x: x[0])) for c, t in talks.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for c, path in sorted(paths.items()):
        ends[path].append(str(c))
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        leaves[path] = sum(leaves[x] for x in children[path]) or 1
        saved[path] = own + sum(saved[x] for x in children[path])
    digest = lambda path: hashlib.sha256(",".join(ends[path]).encode()).hexdigest()
    return sorted(
        (
            (
                min(m), len(path), min(members[path[:-1]]) if path else None, len(m),
                len(children[path]), leaves[path], saved[path], digest(path),
            )
            for path, m in members.items()
        ),
        key=str,
    )


def found(frame):
    got = prefix_trie(conversation_turns(frame))
    assert got.columns == COLUMNS
    return sorted(map(tuple, got.collect()), key=str)


def made_up(seed, n):
    """Made-up chat turns from a small vocabulary, so that many conversations begin alike."""
    rng = random.Random(seed)
    rows = []
    for c in range(n):
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            text = rng.choice(["yes", "yes", "yes", "no 日本", "", None])
            rows.append((c * 3 % 1009, turn or None, rng.choice(["user", "user", None]), text, "x"))
    rng.shuffle(rows)
    return rows


def test_equals_following_each_conversation(spark):
    rows = made_up(1, 600)
    rows += [(2000 + i, 0, "user", "yes", "x") for i in range(300)]  # one large group of equal ones
    rows += [(3000, i, "user", "yes", "x") for i in range(400)] + [(None, 0, "user", "lost", "x")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(7)
    want = expected(rows)
    assert found(frame) == want
    # Small batches spread nodes over many blocks, and small files mix them in a task.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert found(frame) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_role_and_text_stay_apart(spark):
    # Made-up turns whose role and text give the same characters when put together.
    rows = [(1, 0, "ab", "c", None), (2, 0, "a", "bc", None), (3, 0, None, "abc", None)]
    assert len(found(spark.createDataFrame(rows, SCHEMA))) == 4


def test_turnless_conversations_and_empty_table(spark):
    frame = spark.createDataFrame([(1, 0, "user", "hi", None)], SCHEMA)
    turns = conversation_turns(frame)
    turnless = turns.selectExpr("conv_id + 1 as conv_id", "slice(turns, 1, 0) as turns")
    got = {r.depth: r for r in prefix_trie(turns.union(turnless)).collect()}
    assert (got[0].n_convs, got[0].ends_sha256) == (2, hashlib.sha256(b"2").hexdigest())
    assert (got[1].n_convs, got[1].parent_conv_id) == (1, 1)
    assert found(frame.limit(0)) == []
