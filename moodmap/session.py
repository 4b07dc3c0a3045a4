"""Session setup, scratch locations and small-table helpers shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sentiment labels of the hand-labelled corpus, in alphabetical order.
LABELS = ["irrelevant", "negative", "neutral", "positive"]
#: The order in which reports print the labels.
REPORT_LABELS = ["positive", "neutral", "negative", "irrelevant"]


def build_session(app_name: str = "moodmap", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job relies on.

    UTC session time, adaptive query execution (runtime broadcast choice,
    partition coalescing and skew-join splitting) and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set and the session runs in local mode is a fresh
    scratch folder created; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="moodmap-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder, unique to this call, under the shared checkpoint root."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "moodmap-out", f"{job}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str, by: tuple | list = ()) -> DataFrame:
    """Write ``df`` to a new shared folder, apart by the columns ``by``, and read it back.

    Cuts the lineage, survives lost executors, and tells the planner the
    table's real size.
    """
    path = output_dir(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_new(df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` the Parquet table at ``path`` doesn't hold yet, and return the table."""
    spark = df.sparkSession
    try:
        held = spark.read.schema(df.schema).parquet(path).select(F.struct(*key).alias("held"))
        df = df.withColumn("held", F.struct(*key)).join(held, "held", "left_anti").drop("held")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a table that is small by construction, refusing if it is not."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it must stay small")
    return rows


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
