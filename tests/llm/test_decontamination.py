"""Contaminated words against a search of every window."""

import random
import re

import pytest

from threadscope.llm.decontamination import contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def split(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(docs, items, length=10):
    out = {}
    for doc_id, text in docs:
        found, hit, ids = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            n = min(length, len(item))
            for i in range(len(item) - n + 1 if n else 0):
                for j in range(len(found) - n + 1):
                    if found[j : j + n] == item[i : i + n]:
                        hit |= set(range(j, j + n))
                        ids.add(str(item_id))
        out[doc_id] = (len(found), len(hit), len(ids), sorted(ids), bool(hit))
    return out


def tables(seed):
    rng = random.Random(seed)
    some = lambda n: [rng.choice("The of AND Été ünd x1 9 ob ka".split()) for _ in range(n)]
    items = [(i, " ".join(some(n))) for i, n in enumerate([14, 25, 10, 11, 3, 2, 40, 60])]
    items += [(90, None), (91, ""), (92, "... !"), (3, items[3][1]), (99, items[1][1])]
    docs = [(0, None), (1, ""), (2, "-- .")]
    for i in range(3, 60):
        text = some(rng.randrange(1, 40))
        for _ in range(rng.randrange(3)):
            piece = split(rng.choice(items)[1])
            cut = rng.randrange(len(piece) + 1)
            text += piece[cut : cut + rng.randrange(8, 30)] + some(rng.randrange(5))
        docs.append((i, ", ".join(text)))
    return docs, items


@pytest.mark.parametrize("seed,limit", [(1, 500_000), (2, 40)])
def test_every_window_is_found(spark, seed, limit):
    docs, items = tables(seed)
    frame = spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = contamination(frame, bench, max_broadcast_seeds=limit).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.item_ids, r.contaminated) for r in got} == expected(docs, items)
    left = drop_contaminated(frame, bench)
    assert left.columns == frame.columns
    assert {r.doc_id for r in left.collect()} == {k for k, v in expected(docs, items).items() if not v[4]}


def test_items_without_an_id_are_found(spark):
    docs = spark.createDataFrame([(1, "x a b c y"), (2, "x y"), (3, "d e a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a b c"), (7, "d e")], "item_id int, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination(docs, items).collect()}
    assert got == {1: (5, 3, [], True), 2: (2, 0, [], False), 3: (5, 5, ["7"], True)}
    assert [r.doc_id for r in drop_contaminated(docs, items).collect()] == [2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert [(r.n_words, r.contaminated) for r in contamination(docs, none).collect()] == [(2, False)]
    assert contamination(docs.limit(0), none).collect() == []


def test_words_are_compared_only_where_a_seed_is_found(spark):
    docs = spark.createDataFrame([(1, "x a b c y")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a b c")], "item_id int, text string")
    plan = contamination(docs, items)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "HashJoin" in line]
    # With a comparison of words as its condition, the join would copy a document for each of its seeds.
    assert len(joins) == 1 and "slice(" not in joins[0] and "words#" not in joins[0]
