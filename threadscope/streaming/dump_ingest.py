"""Continuous ingestion of raw JSON comment lines dropped into a watched folder.

Each arriving file holds JSON objects `{"seq": ..., "line": ...}`. The file source records
every file it has taken in the checkpoint, so a file is processed once even if it shows up
again under the same name or the job restarts. Lines are parsed with the same rules as the
batch ingestion; valid records and quarantined lines go to per-batch folders of two
tables, rewritten as a whole if a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threadscope.sources.json_lines import RECORD_COLUMNS, parse_comment_lines, rejected_lines, valid_records
from threadscope.streaming.common import MAX_FILE_AGE, write_batch

LINE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("line", T.StringType())]
)


def start(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    lines = reader.json(source)

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_comment_lines(batch).persist()
        try:
            write_batch(valid_records(parsed, ("seq",)), f"{output}/records", batch_id)
            write_batch(rejected_lines(parsed, ("seq",)), f"{output}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_records(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/records").select("seq", *RECORD_COLUMNS)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/quarantine").select("seq", "line", "reason")
