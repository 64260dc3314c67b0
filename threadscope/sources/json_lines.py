"""Comment dumps as JSON lines: one JSON object per line, plain or compressed.

Dumps are dirty: numbers arrive quoted or bare, lines are cut off, blank, `null` or not an
object, and required fields go missing. Lines are read as text (Spark decompresses `.bz2`
and `.gz` transparently and splits bzip2 files between tasks) and parsed with a declared
schema in which every number is a string, so `"12"` and `12` read alike; the digits rule is
then applied explicitly. Each line becomes either a typed record or a quarantine row with
the reason, never both and never neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.functions.columns import parse_int64, trimmed

_TEXT = ("id", "subreddit_id", "subreddit", "author", "body")
_NUMBERS = ("created_utc", "score", "retrieved_on")
_CORRUPT = "_corrupt_record"

# Declared record schema: every field as text, so quoted and bare numbers both parse.
RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in (*_TEXT, *_NUMBERS)]
    + [T.StructField(_CORRUPT, T.StringType())]
)

# Fields a record must carry, in the order they are checked.
REQUIRED = ("subreddit_id", "subreddit", "created_utc", "score")

RECORD_COLUMNS = (
    "id",
    "subreddit_id",
    "subreddit",
    "author",
    "created_utc",
    "score",
    "body",
    "retrieved_on",
)


def _rejection(rec: Column, line: Column) -> Column:
    """Why a parsed line is not a valid record, or null when it is."""
    not_object = (
        line.isNull()
        | ~trimmed(line).startswith("{")
        | ~trimmed(line).endswith("}")
        | rec.isNull()
        | rec[_CORRUPT].isNotNull()
        # The parser stops behind the first object; as an array the line must have one element.
        | ~F.coalesce(F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1, F.lit(False))
    )
    reason = F.lit(None).cast("string")
    checks = []
    for field in REQUIRED:
        checks.append((rec[field].isNull(), f"missing {field}"))
        if field in ("created_utc", "score"):
            checks.append((parse_int64(rec[field]).isNull(), f"bad {field}"))
    for bad, why in reversed(checks):
        reason = F.when(bad, F.lit(why)).otherwise(reason)
    return F.when(not_object, F.lit("not a JSON object")).otherwise(reason)


def parse_comment_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse each line; keep the other input columns, add typed fields and `reason`."""
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT,
        "allowSingleQuotes": "false",
    }
    parsed = lines.withColumn("_rec", F.from_json(F.col(line), RECORD_SCHEMA, options))
    rec = F.col("_rec")
    others = [c for c in lines.columns if c != line]
    return parsed.select(
        *others,
        F.col(line).alias("line"),
        *[rec[c].alias(c) for c in _TEXT],
        parse_int64(rec["created_utc"]).alias("created_utc"),
        parse_int64(rec["score"]).alias("score"),
        parse_int64(rec["retrieved_on"]).alias("retrieved_on"),
        _rejection(rec, F.col(line)).alias("reason"),
    )


def valid_records(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*keep, *RECORD_COLUMNS)


def rejected_lines(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")


def read_comment_json(spark: SparkSession, path: str) -> DataFrame:
    """Valid records of JSON-lines files (plain or compressed) under `path`."""
    # Records end at line feeds only; a stray carriage return stays inside its line (and a
    # trailing one is trimmed), as line-delimited JSON defines.
    text = spark.read.option("lineSep", "\n").text(path)
    return valid_records(parse_comment_lines(text.withColumnRenamed("value", "line")))


def ingest_dump(dump: DataFrame, path: str) -> None:
    """Write parsed dump lines once, split into `outcome=valid` and `outcome=quarantine`.

    One pass over the input writes both outputs: valid lines keep only their typed
    columns, rejected lines keep the raw line and the reason.
    """
    parsed = parse_comment_lines(dump)
    outcome = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    (
        parsed.select(
            "seq",
            *RECORD_COLUMNS,
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
            "reason",
            outcome.alias("outcome"),
        )
        .write.mode("errorifexists")
        .partitionBy("outcome")
        .parquet(path)
    )


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The typed valid records of an ingested dump."""
    return spark.read.parquet(path).where(F.col("outcome") == "valid").select("seq", *RECORD_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected lines of an ingested dump with their reasons."""
    return spark.read.parquet(path).where(F.col("outcome") == "quarantine").select("seq", "line", "reason")


_WS = "' ' || chr(9) || chr(13) || chr(10)"


def _integer_sql(field: str) -> str:
    """DuckDB: the field as a 64-bit integer when it is a JSON integer or digit string."""
    text = f"trim(json_extract_string(line, '$.{field}'), {_WS})"
    return (
        f"CASE WHEN json_type(line, '$.{field}') IN ('BIGINT', 'UBIGINT', 'VARCHAR') "
        f"AND regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"
    )


# Expected valid records of the raw dump, as a DuckDB query over the `comment_dump` view.
INGEST_COMMENT_DUMP_SQL = f"""
WITH parsed AS (
  SELECT seq, line,
         json_valid(line) AND json_type(line) = 'OBJECT' AS is_object
  FROM comment_dump),
fields AS (
  SELECT seq,
         json_extract_string(line, '$.id') AS id,
         json_extract_string(line, '$.subreddit_id') AS subreddit_id,
         json_extract_string(line, '$.subreddit') AS subreddit,
         json_extract_string(line, '$.author') AS author,
         {_integer_sql('created_utc')} AS created_utc,
         {_integer_sql('score')} AS score,
         json_extract_string(line, '$.body') AS body,
         {_integer_sql('retrieved_on')} AS retrieved_on
  FROM parsed WHERE is_object)
SELECT seq, id, subreddit_id, subreddit, author, created_utc, score, body, retrieved_on
FROM fields
WHERE subreddit_id IS NOT NULL AND subreddit IS NOT NULL
  AND created_utc IS NOT NULL AND score IS NOT NULL
"""
