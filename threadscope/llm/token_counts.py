"""Token counts per document from flat token files without an index.

The files are one long array of ids in which an end id closes each document. Blocks of the array
are searched for the end id at once; where a document runs over block borders, prefix scans over
the blocks (where each starts, and where the last end before it lies) join its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.llm.common import starts
from threadscope.session import materialise


def token_counts(
    spark: SparkSession, path: str, end_id: int = 0, id_bytes: int = 2, block_ids: int = 1 << 20
) -> DataFrame:
    """One row per document in the files under `path`, in the order of their names: file (the path
    of the one that holds its end), start (ids before the document in the whole array) and n_tokens
    (with the end id). Every file counts but those whose names begin with `_` or a dot.

    Ids behind the last end id are an unfinished document and give no row; neighbouring end ids
    are documents of one token; empty files and folders give none. A file's size must be a
    multiple of `id_bytes`."""
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    files = files.select(F.col("path").alias("file"), "content")
    names = ["file", "block", "n_ids", "place"]

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"].to_pylist(), batch["content"]):
                ids = np.frombuffer(content.as_buffer(), f"<u{id_bytes}")
                for block, start in enumerate(range(0, len(ids), block_ids)):
                    held = ids[start : start + block_ids]
                    found = np.flatnonzero(held == end_id)
                    # A block without any end still takes part in the scan, by a row without place.
                    places = pa.array(found, pa.int64()) if len(found) else pa.array([None], pa.int64())
                    columns = [pa.array(np.full(len(places), x), pa.int64()) for x in (block, len(held))]
                    yield pa.RecordBatch.from_arrays([pa.repeat(file, len(places)), *columns, places], names)

    found = materialise(
        files.mapInArrow(ends, "file string, block long, n_ids long, place long"), "token-ends"
    )
    blocks = found.groupBy("file", "block").agg(
        F.first("n_ids").alias("n_ids"), F.max("place").alias("last")
    )
    blocks = starts(blocks, "file", "block", "n_ids").withColumn("end", F.col("start") + F.col("last"))
    # The last end before a block lies in its own file, or else in the nearest file with one.
    parts = blocks.groupBy("file").agg(F.max("end").alias("file_end"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("file").alias("in_file"), F.max("file_end").over(before).alias("earlier"))
    inside = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = materialise(
        blocks.join(parts, F.col("file") == F.col("in_file")).select(
            F.col("file").alias("of_file"),
            F.col("block").alias("of_block"),
            F.col("start").alias("block_start"),
            F.coalesce(F.max("end").over(inside), "earlier", F.lit(-1)).alias("previous_end"),
        ),
        "token-blocks",
    )
    same = (F.col("file") == F.col("of_file")) & (F.col("block") == F.col("of_block"))
    in_block = Window.partitionBy("file", "block").orderBy("place")
    previous = F.coalesce(F.lag("end").over(in_block), "previous_end")
    return (
        found.where("place is not null")
        .join(scanned, same)
        .withColumn("end", F.col("block_start") + F.col("place"))
        .select(
            "file",
            (previous + 1).alias("start"),
            (F.col("end") - previous).alias("n_tokens"),
        )
    )
