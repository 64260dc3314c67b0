"""Erasing what people withdrew: names of closed accounts and text of withdrawn comments.

An archive keeps older records of a comment that was deleted since. Re-fetches tell which comments and
accounts are gone, and every record that still holds their text or name is cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETED, REMOVED = "[deleted]", "[removed]"


def erase_withdrawn_content(comments: DataFrame, rescans: DataFrame) -> DataFrame:
    """Every row of `comments` with its body and author erased where they were withdrawn.

    A text is withdrawn if any record of its comment holds `[deleted]` or `[removed]` instead; the
    latter wins. An author is erased on every record of a comment that lost its author, and on all
    comments of an account that a re-fetch showed to be closed. Quotes and mentions stay."""
    gone = F.col("author") == DELETED
    marked = F.col("body").isin(DELETED, REMOVED)
    columns = ["id", "author", "body"]
    # Few records are marked, so that only these are shuffled to find one row per comment.
    signs = (
        comments.select(*columns)
        .unionByName(rescans.select(*columns))
        .where(gone | marked)
        .groupBy(F.col("id").alias("marked_id"))
        .agg(
            # `[removed]` is the greater of the two.
            F.max(F.when(marked, F.col("body"))).alias("new_body"),
            F.max(F.coalesce(gone, F.lit(False))).alias("author_gone"),
        )
    )
    refetched_without = rescans.where(gone).select("id").distinct()
    closed = (
        comments.where(F.col("author").isNotNull() & (F.col("author") != DELETED))
        .join(refetched_without, "id", "left_semi")
        .select(F.col("author").alias("closed_author"))
        .distinct()
    )
    erased = F.col("author_gone") | F.col("closed_author").isNotNull()
    values = {
        "author": F.when(erased, F.lit(DELETED)).otherwise(F.col("author")),
        "body": F.coalesce("new_body", "body"),
    }
    return (
        comments.join(signs, F.col("id") == F.col("marked_id"), "left")
        .join(closed, F.col("author") == F.col("closed_author"), "left")
        .select(*[values[c].alias(c) if c in values else F.col(c) for c in comments.columns])
    )


ERASE_WITHDRAWN_CONTENT_SQL = """
WITH records AS (SELECT id, author, body FROM comments UNION ALL SELECT id, author, body FROM rescans),
closed AS (SELECT DISTINCT c.author FROM comments c JOIN rescans r ON c.id = r.id WHERE r.author = '[deleted]')
SELECT c.* REPLACE (
  CASE WHEN c.author IN (SELECT author FROM closed WHERE author IS NOT NULL)
         OR c.id IN (SELECT id FROM records WHERE author = '[deleted]' AND id IS NOT NULL) THEN '[deleted]'
       ELSE c.author END AS author,
  CASE WHEN c.id IN (SELECT id FROM records WHERE body = '[removed]' AND id IS NOT NULL) THEN '[removed]'
       WHEN c.id IN (SELECT id FROM records WHERE body = '[deleted]' AND id IS NOT NULL) THEN '[deleted]'
       ELSE c.body END AS body)
FROM comments c
"""
