"""Segments against trying every range of words; scores of made-up documents."""

import random
import time

import pytest

from threadscope.llm.toxicity import COST, Model, drop_toxic, fit, segments, toxicity


def test_best_segment_is_the_best_range():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randrange(1, 25)
        hits = [(i, rng.choice([0.25, 1.0, 2.5])) for i in range(n) if rng.random() < 0.4]
        scores = [dict(hits).get(i, -COST) for i in range(n)]
        ranges = [sum(scores[a:b]) for a in range(n) for b in range(a + 1, n + 1)]
        found = segments(hits)
        assert all(abs(sum(scores[a : b + 1]) - s) < 1e-9 for a, b, s in found)
        assert all(x[1] < y[0] for x, y in zip(found, found[1:]))
        if hits:
            assert abs(max(s for *_, s in found) - max(ranges)) < 1e-9


def test_long_texts_take_linear_time():
    hits = [(3 * i, 1.0 - i * 1e-7) for i in range(160_000)]
    start = time.process_time()
    assert len(segments(hits)) > 100_000
    assert time.process_time() - start < 5


def test_texts_without_words_score_as_clean():
    model = Model({"vile": 3.0})
    assert model.score(*model.passages("")) < 0.5 < model.score(*model.passages("a Vile, vile b"))


@pytest.fixture(scope="module")
def judged(spark):
    # Made-up documents: "Ärger" and "vile" stand for insults.
    rng = random.Random(7)
    text = lambda insult: " ".join(
        w for i in range(60) for w in ([rng.choice(insult)] if insult and i % 9 == 3 else []) + [f"w{rng.randrange(400)}"]
    )
    docs = [(i, text(["Ärger", "VILE"] if i % 4 == 0 else None), "x", 1) for i in range(400)]
    docs += [(1000 + i, text(["ärger", "ÄRGER"]), None, None) for i in range(20)]
    docs += [(2000, None, "x", 1), (2001, "", "x", 1), (None, "w1 w2", "x", 1), (2002, text(None) * 300, "x", 1)]
    schema = "doc_id long, text string, score string, toxic int"
    labels = [(i, int(i % 4 == 0), "x") for i in range(400)] + [(5000, 1, "x"), (3, None, "x"), (None, 1, "x")]
    return spark.createDataFrame(docs, schema), spark.createDataFrame(labels, "doc_id long, toxic int, text string")


def test_accented_capitals_count_like_small_letters(judged):
    docs, labels = judged
    model = fit(docs, labels)
    assert {"ärger", "vile"} <= set(model.scores)
    found = {r.doc_id: r for r in toxicity(docs, model).collect()}
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found.values())
    toxic = {doc_id for doc_id, r in found.items() if r.predicted}
    assert toxic == {*range(0, 400, 4), *range(1000, 1020)}
    left = drop_toxic(docs, labels)
    assert left.columns == docs.columns and left.count() == docs.count() - len(toxic)


def test_nothing_to_learn_from(judged):
    docs, labels = judged
    for some_docs, some_labels in ((docs, labels.limit(0)), (docs.limit(0), labels), (docs, labels.where("toxic = 0"))):
        scores = toxicity(some_docs, fit(some_docs, some_labels)).select("predicted").distinct().collect()
        assert [r.predicted for r in scores] in ([], [0])
