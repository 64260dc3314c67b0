"""Similarity join of documents on their word 5-grams, with Bayesian pruning of candidates.

Documents with equal sets of 5-grams are one class, however many copies there are. MinHash bands
connect classes that may be similar, and each connected group is compared inside tasks, a large
one in blocks. There MinHash values are compared a few at a time: a pair is dropped once the
posterior probability that its Jaccard similarity reaches the threshold falls below a tolerance,
and what is left is verified exactly. Only counts and a spanning tree of the links leave a task.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.llm.common import Remembered, freed, without
from threadscope.session import materialise

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: 40 bands of 6 values miss a pair of similarity 0.8 with a probability of 5 in a million.
BANDS, ROWS = 40, 6
_CHUNK = 24
_DRAW = np.random.default_rng(5)
_FACTORS = (_DRAW.integers(1, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _DRAW.integers(0, 1 << 32, BANDS * ROWS, np.uint32)[:, None]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_words(words: list[str]) -> np.ndarray:
    digests = b"".join([hashlib.blake2b(word.encode(), digest_size=8).digest() for word in words])
    return np.frombuffer(digests, np.uint64)


def shingles(text: str, size: int, known: Remembered) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams; a shorter text is one n-gram."""
    words = _WORD.findall(text.lower())
    if not words:
        return np.empty(0, np.uint64)
    hashes = known.results(set(words))
    hashed = np.array([hashes[word] for word in words], np.uint64)
    size = min(size, len(hashed))
    total = np.zeros(len(hashed) - size + 1, np.uint64)
    for k in range(size):
        total = _mixed(total + hashed[k : k + len(total)] + np.uint64(k + 1))
    return np.unique(total)


def minhash(hashes: np.ndarray) -> np.ndarray:
    """BANDS * ROWS MinHash values, over pieces of long texts to bound memory."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 4096):
        least = np.minimum(least, (_FACTORS * low[k : k + 4096] + _SHIFTS).min(axis=1))
    return least


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values among `compared` that keep the posterior probability of reaching
    `threshold` (uniform prior) at `tolerance` or more."""
    total = 0.0
    for matches in range(compared + 1):
        total += (
            math.comb(compared + 1, matches)
            * threshold**matches
            * (1 - threshold) ** (compared + 1 - matches)
        )
        if total >= tolerance:
            return matches
    return compared


def similar_pairs(
    sets: list[np.ndarray], pairs: tuple[np.ndarray, np.ndarray], threshold: float, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Those of `pairs` (places in `sets`) whose Jaccard similarity reaches `threshold`."""
    left, right = pairs
    sizes = np.array([len(x) for x in sets])
    # Sets whose sizes differ too much cannot be similar.
    close = np.minimum(sizes[left], sizes[right]) >= threshold * np.maximum(sizes[left], sizes[right])
    left, right = left[close], right[close]
    if not len(left):
        return left, right
    signatures = np.array([minhash(x) for x in sets])
    matches = np.zeros(len(left), np.int32)
    for start in range(0, BANDS * ROWS, _CHUNK):
        part = signatures[:, start : start + _CHUNK]
        for k in range(0, len(left), 100_000):
            span = slice(k, k + 100_000)
            matches[span] += (part[left[span]] == part[right[span]]).sum(axis=1)
        kept = matches >= least_matches(start + _CHUNK, threshold, tolerance)
        left, right, matches = left[kept], right[kept], matches[kept]
    # Exact sizes of the intersections, from bit maps over the hashes that two sets share.
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, place, count = np.unique(every, return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    held = count[place] > 1
    column, owner = shared[place[held]], owner[held]
    common = np.zeros(len(left), np.int64)
    for start in range(0, int((count > 1).sum()), 1 << 15):
        inside = (column >= start) & (column < start + (1 << 15))
        bits = np.zeros((len(sets), 1 << 15), bool)
        bits[owner[inside], column[inside] - start] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        for k in range(0, len(left), 4096):
            span = slice(k, k + 4096)
            common[span] += np.bitwise_count(packed[left[span]] & packed[right[span]]).sum(axis=1, dtype=np.int64)
    real = common >= threshold * (sizes[left] + sizes[right] - common) - 1e-9
    return left[real], right[real]


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node connected with each, by passing smaller roots along the
    edges (a, b) and following roots of roots until none changes."""
    both = materialise(
        edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), "edges"
    )
    roots = materialise(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), "roots")
    while True:
        offered = both.join(roots, F.col("a") == F.col("node")).groupBy("b").agg(F.min("root").alias("offer"))
        lower = roots.join(offered, F.col("node") == F.col("b")).select(
            "node", F.col("root").alias("old"), F.least("root", "offer").alias("next")
        )
        of_root = roots.select(F.col("node").alias("next_node"), F.col("root").alias("next_root"))
        moved = materialise(
            lower.join(of_root, F.col("next") == F.col("next_node"), "left").select(
                "node", F.coalesce("next_root", "next").alias("root"), "old"
            ),
            "roots",
        )
        roots = moved.select("node", "root")
        if moved.where("root != old").isEmpty():
            return roots


def similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    size: int = 5,
    tolerance: float = 1e-6,
    block_docs: int = 512,
) -> DataFrame:
    """One row per document: doc_id, class_id (smallest doc_id reachable over links), n_links
    (other documents with a similarity of at least `threshold`) and n_copies (documents with the same
    n-grams, itself included).

    Words are lower-cased; a text of fewer than `size` words is one n-gram, and texts without
    words, null ones included, link to nothing and are their own class. A row without doc_id has
    no class. Rows that repeat a doc_id count as copies of it. Other columns are ignored."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(_hash_words)
        for batch in batches:
            digests, bands = [], []
            for text in batch["text"]:
                found = shingles(text.as_py() or "", size, known)
                digests.append(hashlib.sha256(found.tobytes()).digest() if len(found) else None)
                keys = minhash(found).reshape(BANDS, ROWS).astype(np.uint64)
                mixed = np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    mixed = _mixed(mixed * np.uint64(31) + keys[:, k] + np.uint64(1))
                bands.append(mixed.view(np.int64))
            values = pa.array(np.concatenate(bands) if bands else np.empty(0, np.int64))
            ends = pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(digests, pa.binary()), pa.ListArray.from_arrays(ends, values)],
                ["doc_id", "digest", "bands"],
            )

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    signed = materialise(
        texts.mapInArrow(freed(sign), "doc_id long, digest binary, bands array<long>"), "signatures"
    )
    classes = materialise(
        signed.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("weight")),
        "ngram-classes",
    )
    keys = signed.join(classes.select(F.col("node").alias("of_node")).distinct(), F.col("doc_id") == F.col("of_node"))
    keys = keys.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("b"), F.explode("bands").alias("key"))
    buckets = materialise(
        keys.groupBy(F.col("key").alias("bucket")).agg(F.min("b").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "ngram-buckets",
    )
    # A document is tied to the first documents of all its buckets, BANDS at most. One edge leads to
    # the smallest of them and one from there to each other, which most documents of a group share.
    heads = keys.join(buckets, F.col("key") == F.col("bucket")).groupBy("b").agg(F.collect_set("a").alias("heads"))
    tied = heads.select(F.array_min("heads").alias("a"), F.explode(F.array_append("heads", F.col("b"))).alias("b"))
    candidates = components(tied)
    sizes = candidates.groupBy(F.col("root").alias("of_root")).agg(F.count("*").alias("n_nodes"))
    blocks = F.ceil(F.col("n_nodes") / block_docs).cast("int")
    members = materialise(
        candidates.join(sizes, F.col("root") == F.col("of_root"))
        .join(classes.select(F.col("node").alias("of_node"), "weight"), F.col("node") == F.col("of_node"))
        .select("node", "root", "weight", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block")),
        "ngram-members",
    )

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        first, second = key[1].as_py(), key[2].as_py()
        known = Remembered(_hash_words)
        sets = [shingles(text.as_py() or "", size, known) for text in table["text"]]
        nodes, weights = table["node"].to_numpy(), table["weight"].to_numpy()
        block = table["block"].to_numpy()
        if first == second:
            pairs = np.triu_indices(len(sets), 1)
        else:
            left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
            pairs = np.repeat(left, len(right)), np.tile(right, len(left))
        left, right = similar_pairs(sets, pairs, threshold, tolerance)
        links = np.zeros(len(sets), np.int64)
        np.add.at(links, left, weights[right])
        np.add.at(links, right, weights[left])
        roots = np.arange(len(sets))
        while True:  # smallest place that each set is linked to, directly or not
            lower = roots.copy()
            np.minimum.at(lower, left, roots[right])
            np.minimum.at(lower, right, roots[left])
            lower = lower[lower]
            if (lower == roots).all():
                break
            roots = lower
        linked = links > 0
        return pa.table({"a": nodes[roots][linked], "b": nodes[linked], "links": links[linked]})

    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = (
        texts.join(members, F.col("doc_id") == F.col("node"))
        .dropDuplicates(["node"])
        .select("node", "text", "root", "weight", "block", other.alias("other"))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    found = materialise(
        spread.select("root", "low", "high", "node", "text", "weight", "block")
        .groupBy("root", "low", "high")
        .applyInArrow(compare, "a long, b long, links long"),
        "ngram-links",
    )
    linked = found.groupBy(F.col("b").alias("link_node")).agg(F.sum("links").alias("links"))
    joined = components(found.select("a", "b")).select(F.col("node").alias("root_node"), "root")
    result = materialise(
        classes.join(linked, F.col("node") == F.col("link_node"), "left")
        .join(joined, F.col("node") == F.col("root_node"), "left")
        .select(
            F.col("digest").alias("of_digest"),
            F.coalesce("root", "node").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            "weight",
        )
        .where("n_links > 0"),
        "ngram-result",
    )
    return signed.join(result, F.col("digest") == F.col("of_digest"), "left").select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("weight", F.lit(1)).cast("long").alias("n_copies"),
    )


def drop_similar(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """`docs` with one document left of each class of similar ones, all columns unchanged.
    Rows are dropped by doc_id, as `common.without` says."""
    dropped = similar_documents(docs, threshold).where("doc_id != class_id").select("doc_id")
    return without(docs, materialise(dropped, "similar-documents"))
