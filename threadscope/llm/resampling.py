"""Importance resampling towards a target distribution.

Word n-grams are hashed into buckets. How much more frequent a bucket is in the target texts than
in the corpus is its gain, and a document's weight is the sum of its features' gains. Noise that
depends on nothing but the document's id turns the greatest scores into a weighted random draw
without replacement. The draw needs no global sort: counting jobs over the stored scores bisect
for the score, and among its ties for the id, at which enough documents lie ahead; only the drawn
rows are then partitioned by range and ranked.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.llm.common import Remembered, starts, text_groups
from threadscope.session import materialise

#: UTF-8 words: digits, letters lower-cased in ASCII only, and everything beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_LAST_ID = (1 << 63) - 1


def _appending_zeros() -> np.ndarray:
    """Tables [k, i, byte] of what 2 ** k zero bytes behind a text make of its CRC's byte i."""
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    step = np.zeros((4, 256), np.uint32)
    step[0] = one
    for i in range(1, 4):
        step[i] = np.arange(256, dtype=np.uint32) << np.uint32(8 * (i - 1))
    tables = [step]
    while len(tables) < 32:
        tables.append(np.stack([_applied(tables[-1], row) for row in tables[-1]]))
    return np.stack(tables)


def _applied(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    out = table[0][crc & 0xFF]
    for i in range(1, 4):
        out = out ^ table[i][(crc >> np.uint32(8 * i)) & 0xFF]
    return out


_ZEROS = _appending_zeros()


def joined_crc(left: np.ndarray, right: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """CRC-32 of each pair of texts put together, from their own CRCs and the second's size."""
    out = left.copy()
    for k in range(int(right_size.max(initial=0)).bit_length()):
        longer = (right_size >> k & 1).astype(bool)
        out[longer] = _applied(_ZEROS[k], out[longer])
    return out ^ right


def _word_crcs(words: list[bytes]) -> list[tuple[int, int, int]]:
    return [(zlib.crc32(word), zlib.crc32(b" " + word), len(word) + 1) for word in words]


def feature_buckets(words: list[bytes], known: Remembered, longest: int, buckets: int) -> np.ndarray:
    """Bucket of every run of 1 to `longest` words, joined by a space: its CRC-32 modulo
    `buckets`."""
    if not words:
        return np.empty(0, np.uint16)
    crcs = known.results(set(words))
    run, spaced, size = np.array([crcs[word] for word in words], np.int64).T
    run, spaced = run.astype(np.uint32), spaced.astype(np.uint32)
    found = [run]
    for length in range(1, min(longest, len(words))):
        run = joined_crc(run[:-1], spaced[length:], size[length:])
        found.append(run)
    return (np.concatenate(found) % np.uint32(buckets)).astype(np.uint16)


def hashed_features(docs: DataFrame, longest: int = 3, buckets: int = 10_000) -> DataFrame:
    """(doc_id, n_words, features) with the features' buckets as 16-bit integers in a binary, for
    at most 65,536 buckets. Null texts have no words."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(_word_crcs)
        for rows, texts in (group for batch in batches for group in text_groups(batch)):
            words = [_WORD.findall(text.encode().lower()) for text in texts]
            found = [feature_buckets(x, known, longest, buckets).tobytes() for x in words]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(map(len, words), pa.int64()), pa.array(found, pa.binary())],
                ["doc_id", "n_words", "features"],
            )

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return texts.mapInArrow(hash_texts, "doc_id long, n_words long, features binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket over all rows. Tasks send their sums, `buckets` rows at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch["features"]:
                total += np.bincount(np.frombuffer(features.as_buffer(), np.uint16), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = hashed.select("features").mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed frequencies, rounded down."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = (
        float((here + 1) * (s + n)) / float((there + 1) * (t + n))
        for here, there in zip(target.tolist(), corpus.tolist())
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _weights(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x.as_buffer(), np.uint16) for x in batch["features"]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["n_words"],
                    pa.array([len(x) for x in found], pa.int64()),
                    pa.array([int(gains[x].sum()) for x in found], pa.int64()),
                ],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    return hashed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """Standard Gumbel noise in thousandths, rounded down, from the seed and doc_id alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))


def _bisect(rows: DataFrame, value: str, needed: int, ways: int = 16) -> tuple[int, int]:
    """The smallest `cut` such that at least `needed` rows have `value` <= cut, and how many lie
    below it. Every counting job narrows the range to one of `ways` parts."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    below = 0
    while low < high:
        cuts = sorted({low + (high - low) * i // ways for i in range(1, ways)} - {high})
        counts = rows.agg(*(F.count_if(F.col(value) <= cut) for cut in cuts)).first()
        for cut, count in zip(cuts, counts):
            if count >= needed:
                high = cut
                break
            low, below = cut + 1, count
    return low, below


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    longest: int = 3,
    buckets: int = 10_000,
) -> DataFrame:
    """One row per row of `docs`: doc_id, n_features, weight, score and rank. Drawn are the
    `percent` percent, rounded down, of the documents with at least `min_words` words that have
    the greatest scores, ties to the smaller doc_id; the others have no rank.

    Null and empty texts have no features and weight 0. A row without doc_id is scored like any
    other and comes last among ties. Rows that repeat a doc_id are drawn each by itself. An empty
    table gives no rows, and an empty target equal gains wherever the corpus has equal counts.
    Other columns are ignored."""
    hashed = materialise(hashed_features(docs, longest, buckets), "hashed-features")
    gains = bucket_gains(
        bucket_counts(hashed, buckets),
        bucket_counts(hashed_features(target.select(F.lit(0).alias("doc_id"), target["text"]), longest, buckets), buckets),
    )
    scored = materialise(
        _weights(hashed, gains)
        .withColumn("score", F.col("weight") + _noise(seed))
        # Ascending in the order of the draw.
        .withColumns({"behind": -F.col("score"), "tie": F.coalesce("doc_id", F.lit(_LAST_ID))}),
        "resampling-scores",
    )
    columns = ["doc_id", "n_features", "weight", "score"]
    able = scored.where(F.col("n_words") >= min_words)
    wanted = percent * able.count() // 100
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    cut, ahead = _bisect(able, "behind", wanted)
    last, _ = _bisect(able.where(F.col("behind") == cut), "tie", wanted - ahead)
    drawn = (F.col("n_words") >= min_words) & (
        (F.col("behind") < cut) | ((F.col("behind") == cut) & (F.col("tie") <= last))
    )
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["behind", "tie", "n_features"]
    # The number that Spark gives each row names its partition and its place therein.
    place = F.monotonically_increasing_id()
    ranked = materialise(
        scored.where(drawn)
        .repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order)
        .select(*columns, F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("place")),
        "resampling-ranks",
    )
    before = starts(ranked.groupBy("part").agg(F.count("*").alias("n"), F.lit(0).alias("block")), "part", "block", "n")
    before = before.select(F.col("part").alias("of_part"), "start")
    rank = F.col("start") + F.col("place") + 1
    ranked = ranked.join(before, F.col("part") == F.col("of_part")).select(
        # Equal rows at the cut are interchangeable; as many as wanted are drawn.
        *columns, F.when(rank <= wanted, rank).alias("rank")
    )
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
