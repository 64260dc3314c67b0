"""Links and classes against comparing all pairs of small documents."""

import random
import re

import numpy as np

from threadscope.llm.ngram_join import drop_similar, least_matches, similar_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(docs):
    sets = {doc_id: grams(text) for doc_id, text, *_ in docs}
    links = {a: {b for b, y in sets.items() if a != b and x and len(x & y) >= 0.8 * len(x | y)} for a, x in sets.items()}
    out = {}
    for a in sets:
        seen, todo = {a}, [a]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[a] = (min(seen), len(links[a]))
    return out


def made_up(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(500)]
    bases = [[rng.choice(vocabulary) for _ in range(rng.choice([3, 20, 80, 300]))] for _ in range(12)]
    docs = [(0, None, "x"), (1, "", "x"), (2, "?!", None), (3, "one", "x"), (4, "One.", "x")]
    for i in range(5, n):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        docs.append((i * 17 % 10_007, " ".join(words), "root"))
    return docs


def test_no_link_is_lost(spark):
    docs = made_up(1, 400)
    frame = spark.createDataFrame(docs, "doc_id long, text string, root string").repartition(4)
    for block in (512, 15):
        got = similar_documents(frame, block_docs=block).collect()
        assert {r.doc_id: (r.class_id, r.n_links) for r in got} == expected(docs)
    left = drop_similar(frame)
    assert left.columns == frame.columns
    assert {r.doc_id for r in left.collect()} == {k for k, (c, _) in expected(docs).items() if k == c}


def test_empty_table_and_missing_ids(spark):
    frame = spark.createDataFrame([(None, "a b c")], "doc_id long, text string")
    assert [tuple(r)[:3] for r in similar_documents(frame).collect()] == [(None, None, 0)]
    assert similar_documents(frame.limit(0)).collect() == []


def test_pruning_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(0)
    for compared in (24, 120, 240):
        matches = rng.binomial(compared, 0.8, 100_000)
        assert (matches < least_matches(compared, 0.8, 1e-6)).mean() < 1e-4
