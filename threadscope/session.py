"""Session helpers: where jobs may write intermediate tables, and a session for the CLI."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Jobs that must materialise intermediate tables or cut lineage write under this folder,
    which every executor can reach; a machine-local temporary folder would not survive
    the loss of an executor. Only a local-mode session without the setting gets a fresh
    temporary folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # A local session runs every executor on this machine, so a local folder is shared.
        folder = tempfile.mkdtemp(prefix="threadscope-")
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/threadscope/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and read it back: lineage ends here, a lost executor
    costs nothing, and the planner knows the table's real size when it joins it."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(frame: DataFrame) -> DataFrame:
    """`frame` computed once and kept in the shared folder, for plans that use it repeatedly."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint(eager=True)


def cli_session(app_name: str) -> SparkSession:
    """Session for command-line jobs; the master and resources come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
