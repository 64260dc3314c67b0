"""Every state a comment passed through, with the times between which it held.

The history is a table that later deliveries are merged into, in any order. Beside it lie the
records it was derived from, so a merge works out anew only the comments that a delivery mentions,
and the table is the same as if everything had come at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.functions.columns import parse_int64
from threadscope.operators.sql_common import with_typed
from threadscope.sources.keyed_table import KeyedTable

#: What a full record says and a re-fetch leaves out; then what a re-fetch may leave unchanged.
_FIXED = "subreddit_id string, subreddit string, created_utc bigint"
_REPORTED = "author string, body string, edited bigint"
STATE = ("subreddit_id", "subreddit", "author", "created_utc", "score", "body", "edited")
HISTORY_COLUMNS = ("id", "valid_from", "valid_to", *STATE)


def _records(spark: SparkSession, path: str) -> KeyedTable:
    schema = f"id string, retrieved_on bigint, full boolean, score bigint, {_FIXED}, {_REPORTED}"
    return KeyedTable(spark, f"{path}/records", schema, ("id", "retrieved_on", "full"))


def _states(spark: SparkSession, path: str) -> KeyedTable:
    schema = f"id string, valid_from bigint, valid_to bigint, score bigint, {_FIXED}, {_REPORTED}, replaced boolean"
    return KeyedTable(spark, f"{path}/states", schema, ("id", "valid_from"))


def states(records: DataFrame) -> DataFrame:
    """The successive states that records of comments and of re-fetches (not `full`) lead to.

    Re-fetches before a comment's first full record, or of the same second as one, say nothing.
    Records of one second count once, so a comment has at most one row per second that it was
    fetched in, however often it was delivered."""
    values = F.struct("full", *STATE)
    seen = records.groupBy("id", "retrieved_on").agg(F.max_by(values, F.col("full")).alias("_r"))
    in_order = Window.partitionBy("id").orderBy("retrieved_on")
    full = F.col("full")

    def current(column: str, reported: Column) -> Column:
        # Wrapped, so that a null in a full record replaces an earlier value.
        wrapped = F.when(reported, F.struct(F.col(column).alias("v")))
        return F.last(wrapped, ignorenulls=True).over(in_order)["v"].alias(column)

    complete = seen.select("id", "retrieved_on", "_r.*").select(
        "id",
        "retrieved_on",
        F.max("full").over(in_order).alias("known"),
        "score",
        *[current(c, full) for c in ("subreddit_id", "subreddit", "created_utc")],
        *[current(c, full | F.col(c).isNotNull()) for c in ("author", "body", "edited")],
    )
    state = F.struct(*STATE)
    changed = complete.where("known").withColumn("_same", state.eqNullSafe(F.lag(state).over(in_order)))
    kept = changed.where(~F.col("_same")).withColumnRenamed("retrieved_on", "valid_from")
    next_one = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return kept.withColumn("valid_to", next_one).select(*HISTORY_COLUMNS)


def merge_delivery(path: str, comments: DataFrame, rescans: DataFrame) -> None:
    """Merge full records and re-fetches into the history at `path`, which the first one creates."""
    spark = comments.sparkSession
    records, history = _records(spark, path), _states(spark, path)
    delivery = history.next_batch()
    numbers = {"created_utc": parse_int64("created_utc"), "score": parse_int64("score")}
    full = comments.select("id", "retrieved_on", *STATE).withColumns(numbers).withColumn("full", F.lit(True))
    partial = rescans.select("id", "retrieved_on", "score", "author", "body", "edited").withColumn("full", F.lit(False))
    repeats = ["id", "retrieved_on", "full"]
    records.write(full.unionByName(partial, allowMissingColumns=True).dropDuplicates(repeats), delivery)

    mentioned = records.changes(delivery).select("id").distinct()
    new = states(records.rows(before=delivery + 1).join(mentioned, "id", "left_semi"))
    old = history.rows(before=delivery).where("not replaced").join(mentioned, "id", "left_semi")
    # A late record can show that a state began earlier than known; its old row is then marked.
    gone = old.select("id", "valid_from").join(new, ["id", "valid_from"], "left_anti")
    marked = new.withColumn("replaced", F.lit(False)).unionByName(
        gone.withColumn("replaced", F.lit(True)), allowMissingColumns=True
    )
    history.write(marked, delivery)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return _states(spark, path).rows().where("not replaced").select(*HISTORY_COLUMNS)


def as_of(history: DataFrame, moment: int) -> DataFrame:
    """The state of every comment known at `moment` (epoch seconds)."""
    holds = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.where(holds).select("id", *STATE)


COMMENT_HISTORY_SQL = with_typed(
    """
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       state.subreddit_id, state.subreddit, state.author, state.created_utc, state.score, state.body, state.edited
FROM (SELECT id, moment AS valid_from, state, lag(state) OVER (PARTITION BY id ORDER BY moment) AS before FROM stated)
WHERE state IS DISTINCT FROM before
""",
    "entire AS (SELECT DISTINCT id, retrieved_on AS moment, subreddit_id, subreddit, author, t, s, body, edited FROM cb)",
    "moments AS (SELECT id, moment FROM entire UNION SELECT id, retrieved_on FROM rescans)",
    "based AS (SELECT m.id, m.moment, max(e.moment) AS base FROM moments m "
    "JOIN entire e ON e.id = m.id AND e.moment <= m.moment GROUP BY 1, 2)",
    "patched AS (SELECT b.id, b.moment, b.base, arg_max(r.score, retrieved_on) AS score, "
    "arg_max(r.author, retrieved_on) AS author, arg_max(r.body, retrieved_on) AS body, "
    "arg_max(r.edited, retrieved_on) AS edited FROM based b LEFT JOIN rescans r "
    "ON r.id = b.id AND r.retrieved_on > b.base AND r.retrieved_on <= b.moment GROUP BY 1, 2, 3)",
    "stated AS (SELECT p.id, p.moment, {'subreddit_id': e.subreddit_id, 'subreddit': e.subreddit, "
    "'author': coalesce(p.author, e.author), 'created_utc': e.t, 'score': coalesce(p.score, e.s), "
    "'body': coalesce(p.body, e.body), 'edited': coalesce(p.edited, e.edited)} AS state "
    "FROM patched p JOIN entire e ON e.id = p.id AND e.moment = p.base)",
)
