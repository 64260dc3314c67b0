"""Toxicity scores from maximum-scoring segments of token log-odds.

A labelled sample gives every word a log-odds of standing in a toxic document, under a Dirichlet
prior that pulls rare words to the base rate. One linear scan finds all maximal segments of a
text whose words add up to more than the ordinary words between them cost. How high segments
rise by chance in clean text of the same length follows an extreme-value law; each segment counts
by how far it lies beyond that, and a logistic curve turns the sum into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.llm.common import freed, text_groups, without
from threadscope.session import materialise

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: What an ordinary word costs a segment, and the log-odds that a listed word must exceed.
COST, LEAST = 0.5, 1.5

Segment = tuple[int, int, float]


def segments(hits: list[tuple[int, float]]) -> list[Segment]:
    """All maximal scoring segments (first place, last place, score) of a text whose words
    score -COST except at `hits` (place, score), in one pass over the hits."""
    # First, last, sum before, sum with it, and the nearest earlier one with a lower sum before.
    found: list[tuple[int, int, float, float, int]] = []
    total, after = 0.0, 0
    for place, score in hits:
        total -= COST * (place - after)
        first, last, low, high = place, place, total, total + score
        total, after = high, place + 1
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= high:
                found.append((first, last, low, high, k))
                break
            first, _, low, _, earlier = found[k]
            del found[k:]
            k = earlier
    return [(first, last, high - low) for first, last, low, high, _ in found]


def lowered_words(text: str) -> list[str]:
    """Words of a text in lower case, accented letters included; training and scoring share it."""
    return _WORD.findall(text.lower())


class Model:
    """Word scores, the chance law of segments and the logistic curve; a few thousand numbers."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.decay, self.rate = 1.0, 1e-6
        self.offset, self.slope = -2.0, 1.0

    def passages(self, text: str) -> tuple[int, list[Segment]]:
        found = lowered_words(text)
        scores = self.scores
        return len(found), segments([(i, scores[w]) for i, w in enumerate(found) if w in scores])

    def evidence(self, n_words: int, passages: list[Segment]) -> float:
        """Sum over segments of -log(expected number of such segments in clean text)."""
        expected = math.log(self.rate * max(n_words, 1))
        return sum(max(0.0, self.decay * score - expected) for *_, score in passages)

    def score(self, n_words: int, passages: list[Segment]) -> float:
        level = self.offset + self.slope * min(self.evidence(n_words, passages), 50.0)
        return 1 / (1 + math.exp(-level))

    def calibrate(self, sample: list[tuple[int, list[Segment], int]]) -> None:
        """Fit the chance law on the clean texts of `sample` and the curve on all of it."""
        clean = [(n, s) for n, found, toxic in sample if not toxic for *_, s in found or [(0, 0, 0.0)]]
        chance = [s for _, s in clean if s]
        n_clean = sum(n for n, _, toxic in sample if not toxic)
        self.decay = (len(chance) + 1) / (sum(chance) + 1)
        self.rate = (len(chance) + 1) / (n_clean + 1)
        x = np.array([min(self.evidence(n, found), 50.0) for n, found, _ in sample])
        y = np.array([toxic for *_, toxic in sample], float)
        design, fit = np.c_[np.ones(len(x)), x], np.array([-2.0, 0.5])
        for _ in range(50):  # ridge-regularised Newton steps
            p = 1 / (1 + np.exp(-design @ fit))
            slope = design.T @ (y - p) - 0.1 * (fit - [-2.0, 0.5])
            curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
            fit = fit + np.clip(np.linalg.solve(curve, slope), -1, 1)
        self.offset, self.slope = float(fit[0]), max(0.0, float(fit[1]))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct pairs of a word and the one before it."""
    for rows, group in (x for batch in batches for x in text_groups(batch)):
        pairs, toxic = [], []
        for text, label in zip(group, rows["toxic"].to_pylist()):
            found = lowered_words(text)
            pairs += set(zip(found, [None, *found]))
            toxic += [label] * (len(pairs) - len(toxic))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([word for word, _ in pairs], pa.string()),
                pa.array([before for _, before in pairs], pa.string()),
                pa.array(toxic, pa.int32()),
            ],
            ["word", "before", "toxic"],
        )


def fit(
    docs: DataFrame, labels: DataFrame, max_training_docs: int = 40_000, prior: float = 4.0
) -> Model:
    """Learn from at most `max_training_docs` of the labelled documents, chosen by a hash of
    doc_id; a quarter of them is held back from the word scores to calibrate. A word counts once
    for each different word before it, so a text with thousands of copies, or a line that many
    documents share, weighs no more than one. `prior` is the Dirichlet prior's weight in such
    counts."""
    draw = F.xxhash64("label_id")
    sample = materialise(
        labels.where("toxic is not null and doc_id is not null")
        .select(labels["doc_id"].alias("label_id"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(draw, "label_id")
        .limit(max_training_docs)
        .withColumn("calibrates", F.pmod(F.xxhash64(F.lit(1), "label_id"), F.lit(4)) == 0),
        "toxicity-labels",
    )
    labelled = materialise(
        docs.select(docs["doc_id"], docs["text"])
        .join(F.broadcast(sample), F.col("doc_id") == F.col("label_id"))
        .select("text", "toxic", "calibrates"),
        "toxicity-sample",
    )
    learning = labelled.where("not calibrates").select("text", "toxic")
    counted = materialise(
        learning.mapInArrow(freed(_contexts), "word string, before string, toxic int")
        .groupBy("word", "before")
        .agg(F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("clean"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "toxicity-words",
    )
    n_toxic, n_clean = counted.agg(F.sum("toxic"), F.sum("clean")).first()
    base = ((n_toxic or 0) + 1) / ((n_toxic or 0) + (n_clean or 0) + 2)
    odds = (F.col("toxic") + prior * base) / (F.col("clean") + prior * (1 - base))
    scored = counted.select("word", (F.log(odds) - math.log(base / (1 - base))).alias("score"))
    model = Model({r.word: r.score - LEAST for r in scored.where(F.col("score") > LEAST).collect()})

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group in (x for batch in batches for x in text_groups(batch)):
            found = [model.passages(text) for text in group]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([n for n, _ in found], pa.int64()),
                    pa.array([[s for *_, s in x] for _, x in found], pa.list_(pa.float64())),
                    rows["toxic"],
                ],
                ["n_words", "scores", "toxic"],
            )

    rows = (
        labelled.where("calibrates")
        .select("text", "toxic")
        .mapInArrow(measured, "n_words long, scores array<double>, toxic int")
        .collect()
    )
    if rows:
        model.calibrate([(r.n_words, [(0, 0, s) for s in r.scores], r.toxic) for r in rows])
    return model


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document: doc_id, score (0 to 1), predicted (1 from 0.5 on) and passages
    (first and last word from 0, score), the toxic segments found.

    Null and empty texts have no passages and the score of a clean text. Repeated rows get equal
    scores; only doc_id and text are read."""
    passage = pa.list_(
        pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())])
    )
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("score", T.DoubleType()),
            T.StructField("predicted", T.IntegerType()),
            T.StructField(
                "passages", T._parse_datatype_string("array<struct<first:int,last:int,score:double>>")
            ),
        ]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, group in text_groups(batch):
                found = [model.passages(text) for text in group]
                scores = [model.score(*x) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"],
                        pa.array(scores, pa.float64()),
                        pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                        pa.array(
                            [[dict(zip(("first", "last", "score"), p)) for p in x] for _, x in found],
                            passage,
                        ),
                    ],
                    schema.names,
                )

    return docs.select(docs["doc_id"], docs["text"]).mapInArrow(freed(judge), schema)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without the documents predicted toxic, all columns unchanged. Rows are dropped by
    doc_id, as `common.without` says."""
    toxic = toxicity(docs, fit(docs, labels)).where("predicted = 1").select("doc_id")
    return without(docs, materialise(toxic, "toxic-documents"))
