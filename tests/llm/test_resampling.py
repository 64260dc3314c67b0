"""The draw against computing every feature, weight and rank in plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from threadscope.llm.resampling import joined_crc, resample

SCHEMA = "doc_id long, text string, score string, rank int"


def features(text):
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(upper, upper.lower())))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def expected(docs, target, percent, min_words):
    rows = [(doc_id, *features(text)) for doc_id, text, *_ in docs]
    corpus = Counter(x for _, _, found in rows for x in found)
    wanted = Counter(x for text in target for x in features(text)[1])
    s, t = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
    out = []
    for doc_id, n_words, found in rows:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, None, n_words])
    able = sorted((r for r in out if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


def made_up(n):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(80)] + ["Ärger", "naïve", "ÉTÉ", "日本", "Don't"]
    docs = [(i * 7, " ".join(rng.choices(words, k=rng.choice([1, 5, 19, 20, 21, 60]))), "x", 1) for i in range(n)]
    return docs + [(5, None, None, None), (6, "", "x", 1), (8, "?! --", "x", 1), (None, docs[9][1] + " w1" * 20, "x", 1)]


def test_equals_plain_python(spark):
    docs, target = made_up(400), ["w1 w2 w3 Ärger w1 w2", None, "", "w5 " * 30]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(5)
    benchmark = spark.createDataFrame([(str(i), text) for i, text in enumerate(target)], "item_id string, text string")
    for percent, min_words in ((5, 20), (100, 1), (50, 0), (0, 20)):
        got = resample(frame, benchmark, percent, min_words)
        assert sorted(map(tuple, got.collect()), key=str) == expected(docs, target, percent, min_words)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b c " * 10, None, None)] * 9 + [(2, "a b", None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = resample(frame, frame.limit(0), percent=50).collect()
    # Four of nine equal rows are drawn.
    assert sorted(r.rank for r in got if r.rank) == [1, 2, 3, 4] and len(got) == 10
    assert resample(frame.limit(0), frame).collect() == []


def test_joined_crc():
    rng = random.Random(1)
    pairs = [(rng.randbytes(rng.randrange(9)), rng.randbytes(rng.choice([0, 1, 7, 300, 70_000]))) for _ in range(60)]
    left, right = (np.array([zlib.crc32(x) for x in side], np.uint32) for side in zip(*pairs))
    joined = joined_crc(left, right, np.array([len(y) for _, y in pairs]))
    assert joined.tolist() == [zlib.crc32(x + y) for x, y in pairs]
