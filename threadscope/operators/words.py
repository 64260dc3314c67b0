"""Words that people used unusually often on a date, to see what they reacted to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.columns import require_int64, utc_date
from threadscope.operators.sql_common import with_typed
from threadscope.operators.versions import latest_versions
from threadscope.session import materialise

#: Chance exceeds this log-likelihood ratio for one word and date in a thousand.
MIN_SCORE = 10.83
#: Bodies of withdrawn comments.
WITHDRAWN = ("[deleted]", "[removed]")
#: Letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words_by_date(comments: DataFrame) -> DataFrame:
    """(date, word, n_comments): comments of each UTC date that hold the word, however often. The
    empty word stands for all comments of the date.

    Every comment counts once, by its latest record; withdrawn ones are left out."""
    bodies = latest_versions(comments, ("id", "created_utc", "body")).where(~F.col("body").isin(*WITHDRAWN))
    found = F.array_distinct(F.regexp_extract_all(F.lower("body"), F.lit(WORD), F.lit(0)))
    return (
        bodies.select(
            utc_date(require_int64("created_utc", "created_utc")).alias("date"),
            F.explode(F.array_append(found, F.lit(""))).alias("word"),
        )
        .groupBy("date", "word")
        .agg(F.count("*").alias("n_comments"))
    )


def _surprise(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def trending_words(comments: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Words in more comments of a date than their share of all comments lets expect: date, word,
    n_comments, expected and score, the log-likelihood ratio of the table 'on that date or not' by
    'with the word or not', from `min_score` on.

    Words are lower-cased and keep their accents."""
    counts = materialise(words_by_date(comments), "words-by-date")
    dates = counts.where("word = ''").select(F.col("date").alias("of_date"), F.col("n_comments").alias("on_date"))
    # One row for each date of the archive.
    dates = dates.withColumn("in_all", F.sum("on_date").over(Window.partitionBy()))
    with_word = F.sum("n_comments").over(Window.partitionBy("word"))
    n, date, every = (F.col(name).cast("double") for name in ("n_comments", "on_date", "in_all"))
    word = F.col("with_word").cast("double")
    cells = [
        (n, word * date / every),
        (word - n, word * (every - date) / every),
        (date - n, (every - word) * date / every),
        (every - date - word + n, (every - word) * (every - date) / every),
    ]
    score = 2 * sum((_surprise(*cell) for cell in cells[1:]), _surprise(*cells[0]))
    return (
        counts.where("word != ''")
        .withColumn("with_word", with_word)
        .join(dates, F.col("date") == F.col("of_date"))
        .select("date", "word", "n_comments", cells[0][1].alias("expected"), score.alias("score"))
        .where((F.col("n_comments") > F.col("expected")) & (F.col("score") >= min_score))
    )


TRENDING_WORDS_SQL = with_typed(
    """
SELECT d AS date, word, n AS n_comments, w * dn / total AS expected, score FROM (
  SELECT *, 2 * (n * ln(n / (w * dn / total))
    + CASE WHEN w > n THEN (w - n) * ln((w - n) / (w * (total - dn) / total)) ELSE 0 END
    + CASE WHEN dn > n THEN (dn - n) * ln((dn - n) / ((total - w) * dn / total)) ELSE 0 END
    + CASE WHEN total - dn - w + n > 0
      THEN (total - dn - w + n) * ln((total - dn - w + n) / ((total - w) * (total - dn) / total)) ELSE 0 END) AS score
  FROM cells)
WHERE n > w * dn / total AND score >= 10.83
""",
    "last AS (SELECT id, arg_max(d, retrieved_on) AS d, arg_max(body, retrieved_on) AS body FROM cb GROUP BY id)",
    "kept AS (SELECT * FROM last WHERE body NOT IN ('[deleted]', '[removed]'))",
    r"used AS (SELECT DISTINCT id, d, unnest(regexp_extract_all(lower(body), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM kept)",
    "on_date AS (SELECT d, count(*) AS dn FROM kept GROUP BY d)",
    "with_word AS (SELECT word, count(*) AS w FROM used GROUP BY word)",
    "cells AS (SELECT u.d, u.word, count(*) AS n, any_value(w) AS w, any_value(dn) AS dn, "
    "(SELECT count(*) FROM kept) AS total "
    "FROM used u JOIN on_date o ON u.d = o.d JOIN with_word x ON u.word = x.word GROUP BY u.d, u.word)",
)
