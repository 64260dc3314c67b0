"""Clean a corpus for training: drop toxic documents, exact and near copies and documents that
hold benchmark passages, then encode what is left."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm import bpe, decontamination, exact_dedup, ngram_join, toxicity
from threadscope.llm.common import GIVEN_ID, with_own_ids
from threadscope.llm.queries import read
from threadscope.session import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.drop_toxic(with_own_ids(docs), read(spark, folder, "labels"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return ngram_join.drop_similar(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    if GIVEN_ID in docs.columns:
        docs = docs.withColumn("doc_id", F.col(GIVEN_ID))
    return bpe.encode_and_decode(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("similar documents", drop_similar),
    ("benchmark contamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Doc_id, token ids and decoded text of every document that passes all stages. Each stage's
    result is written to the shared folder and read again by the next.

    Every row is judged by itself, whether its doc_id is missing or repeated: a text goes only if it
    is toxic, contaminated, or a copy or near copy of one that stays."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
