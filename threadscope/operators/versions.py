"""Comment versions: the latest state per comment id, merging the rescan feed into a
current-state table, and a date-partitioned comments table that reloads idempotently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions.columns import parse_int64, utc_date
from threadscope.sources.keyed_table import KeyedTable

VERSION_COLUMNS = (
    "id",
    "subreddit_id",
    "subreddit",
    "author",
    "created_utc",
    "score",
    "body",
    "link_id",
    "parent_id",
    "retrieved_on",
    "edited",
)
STATE_COLUMNS = (
    "id",
    "subreddit_id",
    "subreddit",
    "author",
    "created_utc",
    "score",
    "body",
    "edited",
    "retrieved_on",
    "n_updates",
)
STATE_SCHEMA = (
    "id string, subreddit_id string, subreddit string, author string, created_utc bigint, "
    "score bigint, body string, edited bigint, retrieved_on bigint, n_updates int"
)


def latest_versions(comments: DataFrame, columns=VERSION_COLUMNS) -> DataFrame:
    """One row per id: its most recently retrieved record (columns as stored).

    Rows equal in (id, retrieved_on) are copies, so the choice is unique. `max_by` over a
    struct keeps one candidate per id in each task before the shuffle.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("retrieved_on"))
    return comments.groupBy("id").agg(latest.alias("_v")).select("_v.*")


def latest_comment_versions(comments: DataFrame) -> DataFrame:
    """Latest version per id with the number of records and distinct fetches seen."""
    latest = F.max_by(F.struct(*[F.col(c) for c in VERSION_COLUMNS]), F.col("retrieved_on"))
    return comments.groupBy("id").agg(
        latest.alias("_v"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("retrieved_on").alias("n_versions"),
    ).select("_v.*", "n_records", "n_versions")


def base_state(comments: DataFrame) -> DataFrame:
    """Current-state rows from the archive: latest version, typed numbers, no updates yet."""
    return latest_versions(comments).select(
        "id",
        "subreddit_id",
        "subreddit",
        "author",
        parse_int64("created_utc").alias("created_utc"),
        parse_int64("score").alias("score"),
        "body",
        "edited",
        "retrieved_on",
        F.lit(0).alias("n_updates"),
    )


def state_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, STATE_SCHEMA, ("id",))


def create_state_table(comments: DataFrame, path: str) -> None:
    state_table(comments.sparkSession, path).write(base_state(comments), 0)


def merge_rescans(spark: SparkSession, path: str, rescans: DataFrame) -> None:
    """Merge a rescan feed into the state table at `path`.

    An update applies when it was fetched after the row's current state. The score comes
    from the latest applied update; author, body and edited from the latest applied update
    that reports them. Exact repeats count once, ids the table lacks are ignored, and
    running the same feed again changes nothing (nothing is newer than the state anymore).
    Only the updated rows are written.

    The newest value of each field is found per id over the whole feed first (a partial
    aggregate, so one comment re-fetched a billion times costs one row per task); it
    applies exactly when it is newer than the state. Only the count of applied updates
    needs the distinct fetch times joined with the state.
    """
    feed = rescans.select("id", "retrieved_on", "score", "author", "body", "edited")
    ret = F.col("retrieved_on")

    def newest(column: str):
        reported = F.when(F.col(column).isNotNull(), ret)
        return F.max_by(F.struct(ret.alias("at"), F.col(column).alias("v")), reported)

    winners = feed.groupBy("id").agg(
        F.max_by(F.struct(ret.alias("at"), F.col("score").alias("v")), ret).alias("_score"),
        newest("author").alias("_author"),
        newest("body").alias("_body"),
        newest("edited").alias("_edited"),
    )
    table = state_table(spark, path)
    batch_id = table.next_batch()
    applied = (
        feed.select("id", "retrieved_on")
        .distinct()
        .join(table.rows(batch_id, ["retrieved_on"]).withColumnRenamed("retrieved_on", "_base"), "id")
        .where(ret > F.col("_base"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).cast("int").alias("_n"))
    )
    base = F.col("retrieved_on")

    def take(field: str, current: str):
        return F.when(F.col(field)["at"] > base, F.col(field)["v"]).otherwise(F.col(current))

    changed = table.rows(batch_id).join(winners, "id").join(applied, "id").select(
        "id",
        "subreddit_id",
        "subreddit",
        take("_author", "author").alias("author"),
        "created_utc",
        take("_score", "score").alias("score"),
        take("_body", "body").alias("body"),
        take("_edited", "edited").alias("edited"),
        F.when(F.col("_score")["at"] > base, F.col("_score")["at"]).otherwise(base).alias("retrieved_on"),
        (F.col("n_updates") + F.col("_n")).alias("n_updates"),
    )
    table.write(changed, batch_id)


def read_state(spark: SparkSession, path: str, columns: Sequence[str] = STATE_COLUMNS) -> DataFrame:
    return state_table(spark, path).rows(columns=list(columns)).select(*columns)


PARTITIONED_COLUMNS = (
    "id",
    "subreddit_id",
    "subreddit",
    "author",
    "created_utc",
    "score",
    "body",
    "link_id",
    "parent_id",
    "retrieved_on",
)


def load_partitioned_by_date(comments: DataFrame, path: str) -> None:
    """Load a batch into a table partitioned by UTC creation date.

    Reloading replaces only the dates the batch holds (dynamic partition overwrite), so
    loading the same batch twice leaves one copy. Rows are sorted by date within each task
    rather than shuffled by date, so a date holding a third of the rows is still written
    by many tasks.
    """
    created = parse_int64("created_utc")
    typed = comments.select(
        *[c for c in PARTITIONED_COLUMNS if c not in ("created_utc", "score")],
        created.alias("created_utc"),
        parse_int64("score").alias("score"),
        utc_date(created).alias("date"),
    ).select(*PARTITIONED_COLUMNS, "date")
    (
        typed.sortWithinPartitions("date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def read_partitioned_by_date(spark: SparkSession, path: str) -> DataFrame:
    schema = (
        "id string, subreddit_id string, subreddit string, author string, created_utc bigint, "
        "score bigint, body string, link_id string, parent_id string, retrieved_on bigint, date date"
    )
    return spark.read.schema(schema).parquet(path)


LATEST_COMMENT_VERSIONS_SQL = """
SELECT l.id, l.subreddit_id, l.subreddit, l.author, l.created_utc, l.score, l.body, l.link_id,
       l.parent_id, l.retrieved_on, l.edited, n.n_records, n.n_versions
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn
      FROM comments) WHERE rn = 1) l
JOIN (SELECT id, count(*) AS n_records, count(DISTINCT retrieved_on) AS n_versions FROM comments GROUP BY id) n
ON l.id = n.id
"""
COMMENTS_UPSERT_SQL = """
WITH base AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM comments)
  WHERE rn = 1),
feed AS (SELECT DISTINCT id, retrieved_on, score, author, body, edited FROM rescans),
app AS (SELECT f.* FROM feed f JOIN base b ON f.id = b.id WHERE f.retrieved_on > b.retrieved_on),
u AS (
  SELECT id, arg_max(score, retrieved_on) AS score,
         arg_max(author, retrieved_on) FILTER (WHERE author IS NOT NULL) AS author,
         arg_max(body, retrieved_on) FILTER (WHERE body IS NOT NULL) AS body,
         arg_max(edited, retrieved_on) FILTER (WHERE edited IS NOT NULL) AS edited,
         max(retrieved_on) AS retrieved_on, count(*) AS n
  FROM app GROUP BY id)
SELECT b.id, b.subreddit_id, b.subreddit, coalesce(u.author, b.author) AS author,
       CAST(trim(b.created_utc, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS created_utc,
       coalesce(u.score, CAST(trim(b.score, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT)) AS score,
       coalesce(u.body, b.body) AS body, coalesce(u.edited, b.edited) AS edited,
       coalesce(u.retrieved_on, b.retrieved_on) AS retrieved_on, CAST(coalesce(u.n, 0) AS INTEGER) AS n_updates
FROM base b LEFT JOIN u ON b.id = u.id
"""
PARTITION_COMMENTS_BY_DATE_SQL = """
SELECT id, subreddit_id, subreddit, author,
       CAST(trim(created_utc, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS created_utc,
       CAST(trim(score, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS score,
       body, link_id, parent_id, retrieved_on,
       DATE '1970-01-01' + CAST(floor(CAST(trim(created_utc, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) / 86400) AS INTEGER) AS date
FROM comments
"""
