"""Tab-separated export that survives line breaks, tabs and quotes inside values.

Values holding a tab, a quote or a line break are quoted and embedded quotes doubled, so
they stay inside their field; surrounding white space is kept as is. A null is written as
an empty field and an empty string as `""`. On reading, the quoted empty field is first
mapped to a marker (a lone NUL character) and then back to the empty string, because the
CSV reader would otherwise turn both forms into null. Reading uses the declared schema and
multi-line parsing, so types come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Stand-in for a quoted empty field while reading.
_EMPTY_MARKER = "\u0000"


def write_tsv(frame: DataFrame, path: str) -> None:
    frame.write.mode("errorifexists").options(**_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    raw = (
        spark.read.schema(schema)
        .options(**_OPTIONS, emptyValue=_EMPTY_MARKER, multiLine="true", mode="FAILFAST")
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
