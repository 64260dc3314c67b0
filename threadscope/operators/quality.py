"""Data-quality checks run before reporting: field validation with a quarantine, repeated
delivery, community name/id conflicts, unknown communities and comments outside the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.functions.columns import is_integer_text, parse_int64, trimmed
from threadscope.operators.activity import K
from threadscope.operators.sql_common import with_typed

TEXT_FIELDS = ("subreddit_id", "subreddit", "author")
NUMBER_FIELDS = ("created_utc", "score")
# Fields whose null or unparsable value makes a row unusable for the reports.
REQUIRED_FIELDS = ("subreddit_id", "subreddit", "created_utc", "score")


def _unparsable(field: str):
    value = F.col(field)
    return value.isNotNull() & parse_int64(value).isNull()


def validate_comments(comments: DataFrame) -> DataFrame:
    """Per field: rows, nulls, values padded with white space and unparsable numbers.

    One pass computes every count; the result is unpivoted to one row per field.
    """
    fields = (*TEXT_FIELDS, *NUMBER_FIELDS)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for field in fields:
        value = F.col(field)
        aggs.append(F.count(F.when(value.isNull(), 1)).alias(f"{field}__null"))
        aggs.append(F.count(F.when(value != trimmed(value), 1)).alias(f"{field}__untrimmed"))
        bad = _unparsable(field) if field in NUMBER_FIELDS else F.lit(False)
        aggs.append(F.count(F.when(bad, 1)).alias(f"{field}__unparsable"))
    totals = comments.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"{f}__null").alias("n_null"),
                F.col(f"{f}__untrimmed").alias("n_untrimmed"),
                F.col(f"{f}__unparsable").alias("n_unparsable"),
            )
            for f in fields
        ]
    )
    return totals.select(F.inline(rows))


def failed_field(comments: DataFrame) -> DataFrame:
    """Comments with `failed_field`: the first required field that is null or unparsable."""
    checks = []
    for field in REQUIRED_FIELDS:
        value = F.col(field)
        bad = value.isNull() | (_unparsable(field) if field in NUMBER_FIELDS else F.lit(False))
        checks.append((bad, field))
    reason = F.lit(None).cast("string")
    for bad, field in reversed(checks):
        reason = F.when(bad, F.lit(field)).otherwise(reason)
    return comments.withColumn("failed_field", reason)


def split_valid(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows with integer created_utc and score, bad rows with their failed field)."""
    marked = failed_field(comments)
    good = (
        marked.where(F.col("failed_field").isNull())
        .drop("failed_field")
        .withColumn("created_utc", parse_int64("created_utc"))
        .withColumn("score", parse_int64("score"))
    )
    bad = marked.where(F.col("failed_field").isNotNull())
    return good, bad


def quarantine_comments(comments: DataFrame, path: str) -> None:
    """Write comments split in one pass: `outcome=good` rows with integer created_utc and
    score, `outcome=bad` rows as they came with the first failing field."""
    marked = failed_field(comments)
    good = F.col("failed_field").isNull()
    outcome = F.when(good, F.lit("good")).otherwise(F.lit("bad"))
    typed = [
        F.when(good, parse_int64(f)).alias(f"{f}_int") for f in NUMBER_FIELDS
    ]
    marked.select("*", *typed, outcome.alias("outcome")).write.mode("errorifexists").partitionBy(
        "outcome"
    ).parquet(path)


def read_good(spark, path: str) -> DataFrame:
    """Good rows of a quarantine split, with created_utc and score as integers."""
    rows = spark.read.parquet(path).where(F.col("outcome") == "good")
    return rows.drop("created_utc", "score", "failed_field", "outcome").withColumnRenamed(
        "created_utc_int", "created_utc"
    ).withColumnRenamed("score_int", "score")


def read_bad(spark, path: str) -> DataFrame:
    """Bad rows of a quarantine split with the field that failed."""
    rows = spark.read.parquet(path).where(F.col("outcome") == "bad")
    return rows.drop("created_utc_int", "score_int", "outcome")


def duplicate_comment_report(comments: DataFrame) -> DataFrame:
    """Rows, ids, distinct rows, exact repeats and re-fetched versions, in one row.

    Rows with the same (id, retrieved_on) are copies of one record, so distinct rows are
    counted on those two columns instead of shuffling every column of every row.
    """
    per_fetch = comments.groupBy("id", "retrieved_on").agg(F.count(F.lit(1)).alias("_rows"))
    per_id = per_fetch.groupBy("id").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    return per_id.agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_ids"),
        F.sum("_versions").cast("bigint").alias("n_distinct_rows"),
        (F.sum("_rows") - F.sum("_versions")).cast("bigint").alias("n_exact_repeats"),
        F.count(F.when(F.col("_versions") > 1, 1)).alias("n_versioned_ids"),
        F.sum(F.col("_versions") - 1).cast("bigint").alias("n_extra_versions"),
    ).select(
        F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
        "n_ids",
        F.coalesce("n_distinct_rows", F.lit(0).cast("bigint")).alias("n_distinct_rows"),
        F.coalesce("n_exact_repeats", F.lit(0).cast("bigint")).alias("n_exact_repeats"),
        "n_versioned_ids",
        F.coalesce("n_extra_versions", F.lit(0).cast("bigint")).alias("n_extra_versions"),
    )


def subreddit_name_conflicts(comments: DataFrame) -> DataFrame:
    """Names used with several ids and ids used with several names."""
    pairs = comments.groupBy(*K).agg(F.count(F.lit(1)).alias("_n"))

    def side(kind: str, value: str, other: str) -> DataFrame:
        return (
            pairs.groupBy(value)
            .agg(
                F.count(F.lit(1)).alias("_k"),
                F.sort_array(F.collect_list(other)).alias("counterparts"),
                F.sum("_n").alias("n_comments"),
            )
            .where(F.col("_k") >= 2)
            .select(F.lit(kind).alias("kind"), F.col(value).alias("value"), "counterparts", "n_comments")
        )

    return side("name", "subreddit", "subreddit_id").unionByName(
        side("id", "subreddit_id", "subreddit")
    )


def unknown_subreddits(typed: DataFrame, communities: DataFrame) -> DataFrame:
    """Comments whose community id is missing from the catalog, per (id, name)."""
    catalog = communities.select("subreddit_id")
    return (
        typed.join(catalog, "subreddit_id", "left_anti")
        .groupBy(*K)
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.min("created_utc").alias("first_created"),
            F.max("created_utc").alias("last_created"),
        )
    )


def late_comments(typed: DataFrame) -> DataFrame:
    """Comments created outside the archive's month (the month with the most rows)."""
    month = F.trunc("date", "month")
    monthly = typed.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
    # Smallest (-count, month): the busiest month, the earlier one on a tie.
    archive_month = monthly.select(
        F.min(F.struct((-F.col("n")).alias("k"), F.col("month").alias("m")))["m"]
    ).scalar()
    return (
        typed.where(month != archive_month)
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.count_distinct("id").alias("n_ids"),
            (F.max(F.col("retrieved_on") - F.col("created_utc")) / F.lit(86400)).alias(
                "max_lag_days"
            ),
        )
    )


VALIDATE_COMMENTS_SQL = """
WITH c AS (SELECT * FROM comments),
f AS (
  SELECT 'subreddit_id' AS field, subreddit_id AS v, false AS num FROM c
  UNION ALL SELECT 'subreddit', subreddit, false FROM c
  UNION ALL SELECT 'author', author, false FROM c
  UNION ALL SELECT 'created_utc', created_utc, true FROM c
  UNION ALL SELECT 'score', score, true FROM c)
SELECT field, count(*) AS n_rows,
       count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE v <> trim(v, ' ' || chr(9) || chr(13) || chr(10))) AS n_untrimmed,
       count(*) FILTER (WHERE num AND v IS NOT NULL AND NOT (
         regexp_full_match(trim(v, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
         AND TRY_CAST(trim(v, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL)) AS n_unparsable
FROM f GROUP BY field
"""
DUPLICATE_COMMENT_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM comments),
v AS (SELECT id, count(DISTINCT retrieved_on) AS nv FROM comments GROUP BY id)
SELECT (SELECT count(*) FROM comments) AS n_rows,
       (SELECT count(DISTINCT id) FROM comments) AS n_ids,
       (SELECT count(*) FROM d) AS n_distinct_rows,
       (SELECT count(*) FROM comments) - (SELECT count(*) FROM d) AS n_exact_repeats,
       (SELECT count(*) FROM v WHERE nv > 1) AS n_versioned_ids,
       (SELECT CAST(coalesce(sum(nv - 1), 0) AS BIGINT) FROM v) AS n_extra_versions
"""
SUBREDDIT_NAME_CONFLICTS_SQL = """
WITH p AS (SELECT subreddit_id, subreddit, count(*) AS n FROM comments GROUP BY 1, 2)
SELECT 'name' AS kind, subreddit AS value, list_sort(list(subreddit_id)) AS counterparts,
       CAST(sum(n) AS BIGINT) AS n_comments FROM p GROUP BY subreddit HAVING count(*) >= 2
UNION ALL
SELECT 'id', subreddit_id, list_sort(list(subreddit)), CAST(sum(n) AS BIGINT)
FROM p GROUP BY subreddit_id HAVING count(*) >= 2
"""
UNKNOWN_SUBREDDITS_SQL = with_typed(
    "SELECT subreddit_id, subreddit, count(*) AS n_comments, min(t) AS first_created, "
    "max(t) AS last_created FROM cb WHERE subreddit_id NOT IN (SELECT subreddit_id FROM communities) "
    "GROUP BY 1, 2"
)
LATE_COMMENTS_SQL = with_typed(
    "SELECT d AS date, count(*) AS n_comments, count(DISTINCT id) AS n_ids, "
    "max(retrieved_on - t) / 86400 AS max_lag_days FROM cb "
    "WHERE date_trunc('month', d) <> (SELECT m FROM mm) GROUP BY d",
    "mm AS (SELECT date_trunc('month', d) AS m FROM cb GROUP BY 1 ORDER BY count(*) DESC, m LIMIT 1)",
)
