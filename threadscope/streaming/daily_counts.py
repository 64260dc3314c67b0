"""Comment counts per community and UTC date, kept current as comments stream in.

A streaming aggregation holds the running count per (community, date) in Spark's state
store; each micro-batch emits the cells it changed (update mode) and a `foreachBatch` sink
adds them to a keyed result table. No watermark drops late rows: every row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadscope.operators.activity import K
from threadscope.sources.keyed_table import KeyedTable
from threadscope.sources.tables import typed_comments
from threadscope.streaming.common import comment_stream, state_partitions

KEYS = [*K, "date"]
SCHEMA = "subreddit_id string, subreddit string, date date, n_comments bigint"


def table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, output, SCHEMA, tuple(KEYS))


def start(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_batch: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start the stream; `partitions` sets its state partitions (default: the session's)."""
    counts = (
        typed_comments(comment_stream(spark, source, max_files_per_batch))
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("n_comments"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table(spark, output).write(batch, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_partitions(spark, partitions):
        return writer.start()


def read(spark: SparkSession, output: str) -> DataFrame:
    return table(spark, output).rows().select(*KEYS, "n_comments")
