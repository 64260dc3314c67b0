"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.session import materialise

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Everything in ASCII that is neither a digit nor a lower-case letter separates words.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` evaluated a single time, however often `use` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """Words of a text as an array: A-Z lower-cased, digits, letters and non-ASCII kept."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, WORD_BREAK), "")


#: Where `with_own_ids` keeps the doc_id that a row came with.
GIVEN_ID = "given_doc_id"


def with_own_ids(docs: DataFrame) -> DataFrame:
    """`docs` with a doc_id that no other row has, so that rows can be dropped by it; the column
    `given_doc_id` keeps the id that each came with.

    Most rows keep theirs, and so does one row of each repeated id. The others, and rows without
    an id, get numbers counting down from the largest of 64 bits, so they count as the last."""
    shared = materialise(
        docs.groupBy(F.col("doc_id").alias("shared_id")).agg(F.count("*").alias("n")).where("n > 1 or shared_id is null"),
        "shared-ids",
    )
    is_shared = F.col("doc_id").eqNullSafe(F.col("shared_id"))
    given = F.col("doc_id").cast("long")
    own = docs.join(shared, is_shared, "left_anti").withColumns({GIVEN_ID: given, "doc_id": given})
    # Stored, because a row's number could differ when it is computed again.
    numbered = materialise(
        docs.join(shared, is_shared, "left_semi").withColumns(
            {GIVEN_ID: given, "doc_id": F.lit((1 << 63) - 1) - F.monotonically_increasing_id()}
        ),
        "documents-with-shared-ids",
    )
    first = numbered.where(F.col(GIVEN_ID).isNotNull()).groupBy(F.col(GIVEN_ID).alias("kept_id")).agg(F.max("doc_id").alias("first"))
    renamed = numbered.join(first, F.col("doc_id") == F.col("first"), "left")
    renamed = renamed.withColumn("doc_id", F.coalesce("kept_id", "doc_id")).drop("kept_id", "first")
    return own.unionByName(renamed)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`docs` less all rows whose doc_id is in the first column of `ids`, whatever their texts;
    those without a doc_id stay. Call `with_own_ids` first where ids repeat or are missing. Spark broadcasts `ids` when its stored size is small and
    joins by shuffle otherwise."""
    dropped = ids.select(F.col(ids.columns[0]).alias("dropped_doc_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_doc_id"], "left_anti")


def starts(blocks: DataFrame, part: str, order: str, size: str) -> DataFrame:
    """Add `start`, the sum of `size` over all earlier blocks in (part, order).

    A prefix scan in two levels: over the parts' totals (one row per part), then inside each
    part, so no task sees more than one part's blocks or one row per part."""
    totals = blocks.groupBy(part).agg(F.sum(size).alias("part_size"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col(part).alias("scanned_part"),
        F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start"),
    )
    inside = Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.join(totals, F.col(part) == F.col("scanned_part"))
        .withColumn("start", F.col("part_start") + F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .drop("scanned_part", "part_start")
    )


def text_groups(
    batch: pa.RecordBatch, max_chars: int = 500_000
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch with a `text` column into runs of rows of at most `max_chars` characters (one
    longer text stays alone) with their texts, null as empty. This bounds the memory that
    splitting texts into words takes."""
    for first in range(0, batch.num_rows, 256):
        part = batch.slice(first, 256)
        texts = [text or "" for text in part["text"].to_pylist()]
        start, size = 0, 0
        for i, text in enumerate(texts):
            if i > start and size + len(text) > max_chars:
                yield part.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text)
        yield part.slice(start), texts[start:]


def freed(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """`task` for `mapInArrow`, giving unused Arrow memory back when it ends. A Python worker
    outlives its tasks, and would hold that memory while other stages need it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return run


class Remembered:
    """Results for words seen lately: at most `2 * size` plus those of one group of texts. Words
    that go on being used survive when the older half is forgotten."""

    def __init__(self, make: Callable[[list[str]], Iterable], size: int = 100_000):
        self.make, self.size = make, size
        self.recent, self.older = {}, {}

    def results(self, words: set[str]) -> dict:
        """A dictionary that holds the result of each of `words`."""
        if len(self.recent) > self.size:
            self.recent, self.older = {}, self.recent
        recent, older = self.recent, self.older
        unseen = []
        for word in words.difference(recent):
            if word in older:
                recent[word] = older[word]
            else:
                unseen.append(word)
        recent.update(zip(unseen, self.make(unseen)))
        return recent
