"""Readers for the stored tables.

Every table is one Parquet file or folder named after the table inside a
base folder. Reading goes through ``spark.read.parquet`` so that filters and
column selections reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("archived_posts", "feed_messages", "sentiment_labels", "hosted_scores",
          "subscriptions", "follows", "lexicon")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


#: Partitions that ``spread`` makes of a split of the stored files, which are packed several times smaller than their rows.
PARTS_OF_SPLIT = 4


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a batch input evenly over the cluster, for work that costs more than a shuffle.

    One task reads a whole Parquet row group. A large file of few row groups
    so has nearly all its rows in few of its splits, whatever their number.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, PARTS_OF_SPLIT * df.rdd.getNumPartitions()), *df.columns)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one base folder: ``Tables(spark, d).archived_posts``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
