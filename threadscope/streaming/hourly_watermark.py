"""Comment counts and score sums per UTC calendar hour, closed after a lateness allowance.

Event time is the comment's creation time. The watermark trails the latest creation time
seen by `lateness`; an hour is emitted once, in append mode, when the watermark passes its
end, and rows arriving after their hour closed are dropped. The file sink's own log makes
the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadscope.functions.columns import hour_number_to_timestamp
from threadscope.sources.tables import typed_comments
from threadscope.streaming.common import comment_stream, state_partitions


def hourly_totals(comments: DataFrame, lateness: str = "3 hours") -> DataFrame:
    typed = typed_comments(comments).withColumn(
        "event_time", F.timestamp_seconds("created_utc")
    )
    hours = (
        typed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_comments"), F.sum("score").alias("karma"))
    )
    hour_number = F.floor(F.unix_seconds(F.col("window.start")) / F.lit(3600))
    return hours.select(
        hour_number_to_timestamp(hour_number).alias("hour_start"), "n_comments", "karma"
    )


def start(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness: str = "3 hours",
    available_now: bool = True,
    max_files_per_batch: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start the stream; `partitions` sets its state partitions (default: the session's)."""
    writer = (
        hourly_totals(comment_stream(spark, source, max_files_per_batch), lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_partitions(spark, partitions):
        return writer.start()


def read(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)
