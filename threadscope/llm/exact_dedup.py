"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition sorts the digests of its texts into a run, in which equal texts are
already one entry with their smallest doc_id. Runs then merge in rounds: `fan_in` runs whose
numbers differ in one digit exchange entries, each receiving the part of the digest space that
this digit names, and merge what they get. After the last round every run holds one part of
the digest space, complete. Each level keeps one entry per text, so a text that fills a third
of the corpus is at most `fan_in` entries in any merge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.llm.common import without
from threadscope.session import materialise

_ENTRY = "run int, digest binary, n_bytes long, keep_id long, group_size long"


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring entries of equal text in a sorted stream. Entries are equal when the
    full digest and the length both agree; the first has the smallest doc_id."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        digest, size = table["digest"].combine_chunks(), table["n_bytes"].to_numpy()
        ahead = pc.not_equal(digest[1:], digest[:-1]).to_numpy(zero_copy_only=False)
        first = np.flatnonzero(np.r_[True, ahead | (size[1:] != size[:-1])])
        counts = np.add.reduceat(table["group_size"].to_numpy(), first)
        merged = table.take(pa.array(first))
        place = merged.schema.get_field_index("group_size")
        merged = merged.set_column(place, merged.schema.field(place), pa.array(counts))
        if len(merged) > 1:
            yield from merged.slice(0, len(merged) - 1).to_batches()
        held = merged.slice(len(merged) - 1).combine_chunks().to_batches()[0]
    if held is not None:
        yield held


def _sorted_run(entries: DataFrame) -> DataFrame:
    in_order = entries.sortWithinPartitions("digest", "n_bytes", F.asc_nulls_last("keep_id"))
    return in_order.mapInArrow(_merge_sorted, _ENTRY)


def _digit(number: Column, place: int, base: int) -> Column:
    return F.floor(number / place) % base


def digest_groups(digests: DataFrame, rounds: int = 2, runs: int | None = None) -> DataFrame:
    """One row (digest, n_bytes, keep_id, group_size) per distinct text of `digests`
    (doc_id, digest, n_bytes). `runs` defaults to the session's shuffle partitions."""
    runs = runs or int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fan_in = max(2, math.ceil(runs ** (1 / rounds)))
    total = fan_in**rounds
    entries = _sorted_run(
        digests.select(
            (F.spark_partition_id() % total).alias("run"),
            "digest",
            "n_bytes",
            F.col("doc_id").cast("long").alias("keep_id"),
            F.lit(1).cast("long").alias("group_size"),
        )
    )
    home = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") % total
    for level in range(rounds):
        place = fan_in**level
        moved = F.col("run") + (_digit(home, place, fan_in) - _digit(F.col("run"), place, fan_in)) * place
        entries = _sorted_run(
            entries.withColumn("run", moved.cast("int")).repartitionById(total, "run")
        )
    return entries.drop("run")


def exact_duplicates(docs: DataFrame, rounds: int = 2, runs: int | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id (smallest doc_id with an equal text), group_size,
    kept and text_sha256.

    Null and empty texts are equal. Rows that repeat a doc_id with the same text are one
    document delivered twice and share its verdict; a null doc_id is kept only where no other
    document has the text. Other columns of `docs` are ignored; an empty table gives no rows."""
    text = normalised(docs["text"])
    digests = materialise(
        docs.select(
            docs["doc_id"],
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).cast("long").alias("n_bytes"),
        ),
        "digests",
    )
    shared = materialise(
        digest_groups(digests, rounds, runs).where("group_size > 1"), "digest-groups"
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(shared, ["digest", "n_bytes"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one document left of each group of equal texts, all columns unchanged.
    Rows are dropped by doc_id, as `common.without` says; two rows with the same doc_id and text both stay."""
    dropped = exact_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return without(docs, materialise(dropped, "exact-duplicates"))
