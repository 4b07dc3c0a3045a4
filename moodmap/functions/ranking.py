"""Dense, gap-free row numbers without funnelling rows through one task.

A window ``row_number()`` without a partition key moves every row into a
single partition. Instead rows are range-partitioned on the sort key, sorted
inside each partition and numbered there; a table of per-partition counts
(one row per partition) turns the local numbers into global ones. A hot key
spreads over as many range partitions as its size needs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmap.session import checkpointed

_LOCAL_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def ordered_index(df: DataFrame, order: list[Column], name: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order."""
    n = _partitions(df, partitions)
    # Range partitioning samples its input first; keep the input so it is computed once.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    # The ids depend on the partitioning, so fix them once in reliable storage.
    ranged = checkpointed(ranged).withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
    df.unpersist()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + local + F.lit(1))
            .drop("_pid", "_off", "_mid"))


def grouped_index(df: DataFrame, group: str, order: list[Column], name: str,
                  partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each ``group`` value following ``order``.

    The global numbering runs over ``(group, *order)``; subtracting each
    group's first number gives the number within the group. A group larger
    than one task is split across range partitions.
    """
    indexed = ordered_index(df, [F.col(group)] + order, "_gidx", partitions)
    firsts = indexed.groupBy(group).agg(F.min("_gidx").alias("_first"))
    return (indexed.join(firsts, group)
            .withColumn(name, F.col("_gidx") - F.col("_first") + F.lit(1))
            .drop("_gidx", "_first"))
