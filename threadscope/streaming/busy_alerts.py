"""One alert when a community's comments on a UTC date reach the busy-day threshold.

Each micro-batch is first reduced per (community, date) cell: its row count, and its
`threshold` smallest fetch times, found with a per-cell row limit that Spark applies inside
every task before the shuffle, so a cell holding a third of a batch still ships at most
`threshold` values per task. The reduced batch is merged into a keyed cell table holding
the running count, the count before the last batch that changed it, and the `threshold`
smallest fetch times seen so far, which is all that is needed to know when the count first
reached the threshold, whatever order rows arrive in.

A cell alerts in the batch that lifts its count from below the threshold to at least the
threshold. Alerts go to a folder owned by that batch and are derived from the merged table,
so a replayed batch rewrites exactly the same alerts, and a cell that already alerted can
never alert again: each alert is raised exactly once across restarts. The final fetch
time and count come from the cell table, exact even when earlier-fetched rows arrive late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadscope.operators.activity import K
from threadscope.session import materialise
from threadscope.sources.keyed_table import KeyedTable
from threadscope.sources.tables import typed_comments
from threadscope.streaming.common import comment_stream, write_batch

KEYS = [*K, "date"]
THRESHOLD = 1000

CELL_SCHEMA = (
    "subreddit_id string, subreddit string, date date, n_comments bigint, prev_n bigint, "
    "smallest array<bigint>"
)


def cell_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, CELL_SCHEMA, tuple(KEYS))


def reduce_batch(rows: DataFrame, threshold: int) -> DataFrame:
    """Per cell of one batch: its row count and its `threshold` smallest fetch times."""
    counts = rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*KEYS).orderBy("retrieved_on")
    firsts = (
        rows.select(*KEYS, "retrieved_on", F.row_number().over(order).alias("_rank"))
        .where(F.col("_rank") <= threshold)
        .groupBy(*KEYS)
        .agg(F.collect_list("retrieved_on").alias("_smallest"))
    )
    return counts.join(firsts, KEYS)


def merge_cells(cells: KeyedTable, delta: DataFrame, batch_id: int, threshold: int) -> None:
    """Add one reduced batch to the cell table."""
    none = F.lit(None)
    delta = materialise(delta, "changed-cells")
    before = cells.rows(before=batch_id, of=delta).select(
        *KEYS, F.col("n_comments").alias("_before"), none.cast("bigint").alias("_n"), "smallest"
    )
    added = delta.select(
        *KEYS, none.cast("bigint").alias("_before"), "_n", F.col("_smallest").alias("smallest")
    )
    # At most one row of the table and one of the batch meet in a cell.
    merged = before.unionByName(added).groupBy(*KEYS).agg(
        F.coalesce(F.max("_before"), F.lit(0)).alias("prev_n"),
        F.max("_n").alias("_n"),
        F.flatten(F.collect_list("smallest")).alias("_times"),
    )
    changed = merged.where(F.col("_n").isNotNull()).select(
        *KEYS,
        (F.col("prev_n") + F.col("_n")).alias("n_comments"),
        "prev_n",
        F.slice(F.array_sort("_times"), 1, threshold).alias("smallest"),
    )
    cells.write(changed, batch_id)


def start(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    threshold: int = THRESHOLD,
    available_now: bool = True,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = typed_comments(batch).select(*KEYS, "retrieved_on")
        cells = cell_table(spark, f"{output}/cells")
        merge_cells(cells, reduce_batch(rows, threshold), batch_id, threshold)
        alerts = (
            cells.changes(batch_id)
            .where((F.col("prev_n") < threshold) & (F.col("n_comments") >= threshold))
            .select(*KEYS)
        )
        write_batch(alerts, f"{output}/alerts", batch_id)

    writer = comment_stream(spark, source, max_files_per_batch).writeStream.foreachBatch(sink)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, output: str, threshold: int = THRESHOLD) -> DataFrame:
    """Every alert raised, one row per alerted cell, with the cell's final values."""
    alerts = spark.read.schema(
        "subreddit_id string, subreddit string, date date"
    ).parquet(f"{output}/alerts")
    cells = cell_table(spark, f"{output}/cells").rows().select(
        *KEYS, F.col("smallest")[threshold - 1].alias("alert_retrieved_on"), "n_comments"
    )
    return alerts.join(cells, KEYS).select(*KEYS, "alert_retrieved_on", "n_comments")
