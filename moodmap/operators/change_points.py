"""Lasting changes of a session's opinion and topics, by cumulative sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmap.session import saved

SERIES = ["stream_id", "metric", "topic_id"]


def opinion_series(analyzed: DataFrame, k: int) -> DataFrame:
    """``(stream_id, metric, topic_id, seq, ts, value)`` of analysed session posts.

    ``polarity`` has a value for each positive (1) or negative (0) post, and
    ``topic_share`` one per post and topic: the post's weight for it.
    """
    none = F.lit(None)
    polarity = F.struct(F.lit("polarity").alias("metric"), none.cast("int").alias("topic_id"),
                        F.when(F.col("sentiment") == "positive", 1.0).when(F.col("sentiment") == "negative", 0.0).alias("value"))
    shares = [F.struct(F.lit("topic_share").alias("metric"), F.lit(t).alias("topic_id"),
                       F.coalesce(F.col("topics")[t]["probability"], F.lit(0.0)).alias("value")) for t in range(k)]
    return (analyzed.select("stream_id", "seq", "ts", F.explode(F.array(polarity, *shares)).alias("x"))
            .select("stream_id", "x.metric", "x.topic_id", "seq", "ts", "x.value").where("value IS NOT NULL"))


def change_points(series: DataFrame, threshold: float = 1.63, block: int = 10_000) -> DataFrame:
    """Cut each series where its level changes, then both parts likewise.

    A cut after the first k of n values scores ``|S_k - k m| / sqrt(n v)``, with
    S_k their sum and m and v the mean and variance of all n. The highest score
    (rounded to 9 places, the earliest on ties) makes a cut if it reaches
    ``threshold``. Each pass looks at all open parts of all series; running
    sums are taken in blocks of ``block`` posts and shifted by the sums of the
    blocks before, so a long series is spread over many tasks.

    Returns per cut the first value after it (seq, ts) and 100 times the mean
    value ``before``, back to the previous cut, and ``after``, on to the next.
    """
    part = [*SERIES, "start"]
    # Joins need keys without nulls.
    rows = saved(series.withColumns({"topic_id": F.coalesce("topic_id", F.lit(-1)), "start": F.lit(0).cast("long"),
                                     "block": F.floor(F.col("seq") / block)}), "change-series")
    levels = None
    while True:
        whole = rows.groupBy(*part).agg(
            F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"),
            (F.max("value") > F.min("value")).alias("varies"), F.min(F.struct("seq", "ts")).alias("first"))
        earlier = Window.partitionBy(*part).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = (rows.groupBy(*part, "block").agg(F.sum("value").alias("s"), F.count("value").alias("c"))
                  .select(*part, "block", F.coalesce(F.sum("s").over(earlier), F.lit(0.0)).alias("s"),
                          F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("c")))
        running = Window.partitionBy(*part, "block").orderBy("seq")
        sums = (rows.select(*part, "block", "seq", F.sum("value").over(running).alias("own_s"), F.count("value").over(running).alias("own_c"))
                .join(blocks, [*part, "block"]).join(whole.where("varies"), part)
                .withColumns({"k": F.col("own_c") + F.col("c"), "sum": F.col("own_s") + F.col("s")}))
        score = F.round(F.abs(F.col("sum") - F.col("k") * F.col("mean")) / F.sqrt(F.col("n") * F.col("variance")), 9)
        best = (sums.where("k < n").groupBy(*part).agg(F.min(F.struct((-score).alias("low"), "k", "seq")).alias("best"))
                .where(F.col("best.low") <= -threshold).select(*part, F.col("best.seq").alias("cut")))
        parts = saved(whole.join(best, part, "left").select(*part, "mean", "first", "cut"), "change-parts")
        final = parts.where("cut IS NULL").drop("cut")
        levels = final if levels is None else levels.union(final)
        cuts = parts.where("cut IS NOT NULL").select(*part, "cut")
        if cuts.isEmpty():
            break
        rows = saved(rows.join(cuts, part).withColumn("start", F.when(F.col("seq") > F.col("cut"), F.col("cut")).otherwise(F.col("start")))
                     .drop("cut"), "change-series")
    before = F.lag("mean").over(Window.partitionBy(*SERIES).orderBy("start"))
    return (levels.withColumn("before", 100 * before).where("before IS NOT NULL")
            .select("stream_id", "metric", F.expr("nullif(topic_id, -1)").alias("topic_id"), "first.seq", "first.ts", "before",
                    (100 * F.col("mean")).alias("after")))
