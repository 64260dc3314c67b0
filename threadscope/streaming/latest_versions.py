"""The latest version of every comment, maintained from the stream by per-batch upserts.

Each micro-batch is reduced to its newest record per id and added to a table keyed by id where
the greater `retrieved_on` wins, so an older version arriving after a newer one never replaces it
and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threadscope.operators.versions import VERSION_COLUMNS, latest_versions
from threadscope.sources.keyed_table import KeyedTable
from threadscope.streaming.common import comment_stream

SCHEMA = (
    "id string, subreddit_id string, subreddit string, author string, created_utc string, "
    "score string, body string, link_id string, parent_id string, retrieved_on bigint, edited bigint"
)


def table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, output, SCHEMA, ("id",), newest_by="retrieved_on")


def start(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        table(spark, output).write(latest_versions(batch), batch_id)

    writer = comment_stream(spark, source, max_files_per_batch).writeStream.foreachBatch(upsert)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read(spark: SparkSession, output: str) -> DataFrame:
    return table(spark, output).rows().select(*VERSION_COLUMNS)
