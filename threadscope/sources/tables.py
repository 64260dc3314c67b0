"""Reading the archive's Parquet tables and giving comments their typed columns.

Tables live as `<name>.parquet` under one folder (local, HDFS or object store). Readers
return lazy DataFrames; Catalyst prunes columns and pushes filters into the scan, so a job
that needs three columns of `comments` never reads comment bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions.columns import (
    parse_int64,
    require_int64,
    require_text,
    utc_date,
    utc_day_of_month,
    utc_hour,
)

# Community key used by the activity reports: id and name together.
COMMUNITY = ("subreddit_id", "subreddit")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comments")


def read_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schedule")


def read_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "communities")


def read_rescans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rescans")


def read_comment_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_dump")


def typed_comments(comments: DataFrame, strict: bool = True) -> DataFrame:
    """Comments with `created_utc` and `score` as 64-bit integers plus UTC buckets.

    Adds `date` (UTC calendar date), `day` (UTC day of month) and `hour` (UTC hour of
    day). With `strict`, a null or unparsable number fails the job naming the field;
    otherwise it becomes null. Only the columns a job uses are ever parsed.
    """
    if strict:
        created = require_int64("created_utc", "created_utc")
        score = require_int64("score", "score")
    else:
        created = parse_int64("created_utc")
        score = parse_int64("score")
    typed = comments.withColumn("created_utc", created).withColumn("score", score)
    return typed.select(
        "*",
        utc_date("created_utc").alias("date"),
        utc_day_of_month("created_utc").alias("day"),
        utc_hour("created_utc").alias("hour"),
    )


def validated_comments(comments: DataFrame) -> DataFrame:
    """Typed comments that also fail the job on a null community id or name."""
    typed = typed_comments(comments, strict=True)
    return typed.withColumn(
        "subreddit_id", require_text("subreddit_id", "subreddit_id")
    ).withColumn("subreddit", require_text("subreddit", "subreddit"))


def distinct_names(frame: DataFrame, column: str = "subreddit") -> DataFrame:
    """One row per distinct non-null value of `column`, named `subreddit`."""
    return (
        frame.where(F.col(column).isNotNull())
        .select(F.col(column).alias("subreddit"))
        .distinct()
    )
