"""Exact duplicates against a dictionary of normalised texts."""

import hashlib
import re

from threadscope.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, kept string, digest long"


def rows():
    texts = [None, "", " ", "a b", "a  b", "a\t\n b", "A b", "x " * 30_000, "x " * 30_000, "a b"]
    return [(i * 7 % 101, t, "clash", 5) for i, t in enumerate(texts * 9)] + [(None, "a b", None, None), (None, "alone", None, None)]


def expected(data):
    groups = {}
    for doc_id, text, *_ in data:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = min(known) if known else None
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def test_groups_match_a_dictionary_of_texts(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    for rounds, runs in ((1, 4), (2, 9), (3, 8)):
        got = sorted(map(tuple, exact_duplicates(docs, rounds, runs).collect()), key=str)
        assert got == expected(rows())


def test_dropping_keeps_one_document_and_every_column(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r[0] for r in expected(rows()) if r[3]} | {None}


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
