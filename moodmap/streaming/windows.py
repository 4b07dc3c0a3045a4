"""Count-window metrics on a live feed, with the window kept as versioned state.

The state holds, per session, how many posts have arrived and the posts of its
current window (at most ``size``). Posts are ordered by arrival, partition and
offset, never by batch, so any split of the feed into micro-batches ends in the
same windows. Of a batch, only each session's newest ``size`` posts are
analysed; the others can't be in the window. The new state and the batch's
metrics are written as new versions, never over older ones: a replayed batch
reads the same previous state, and readers keep one attempt per batch, so
restarts neither lose nor repeat anything.

When a session was idle for longer than ``idle_timeout_hours``, its window
starts anew with the next post, while ``last_seq`` counts on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmap.operators import analysis, windows as W
from moodmap.operators.analysis import TOPIC_MAP_TYPE, Models
from moodmap.sources import feed
from moodmap.sources.tables import spread
from moodmap.streaming.feed import batch_writer, committed_attempt, read_batches

#: The order of a session's posts.
ARRIVAL = ["arrived_at", "partition", "offset"]
WINDOW_POST = [*ARRIVAL, "sentiment", "topics"]
STATE_SCHEMA = (f"stream_id string, total bigint, posts array<struct<arrived_at: timestamp, partition: int, "
                f"offset: bigint, sentiment: string, topics: {TOPIC_MAP_TYPE}>>")
METRICS_SCHEMA = ("stream_id string, last_seq bigint, n bigint, pct_positive double, pct_negative double, "
                  "pct_neutral double, pct_irrelevant double, polarity double, topic_share map<int,double>, "
                  "topic_polarity map<int,bigint>")
METRICS_COLUMNS = ["stream_id", "last_seq", "n", "pct_positive", "pct_negative", "pct_neutral", "pct_irrelevant",
                   "polarity", "topic_share", "topic_polarity"]


def previous_state(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame:
    """The state that the batch before ``batch_id`` wrote: one row per session; empty at the start.

    Every batch writes its state as a new version and nothing is overwritten,
    so a replayed batch reads exactly the input it read the first time.
    """
    if batch_id == 0:
        return spark.createDataFrame([], STATE_SCHEMA)
    attempt = committed_attempt(spark, state_path, batch_id - 1)
    path = os.path.join(state_path, f"batch={batch_id - 1}", f"attempt={attempt}")
    return spark.read.schema(STATE_SCHEMA).parquet(path)


def newest_posts(posts: DataFrame, size: int) -> DataFrame:
    """Each session's ``size`` newest posts, with ``age`` 1 for the newest. Spark cuts before it shuffles."""
    newest = Window.partitionBy("stream_id").orderBy(*[F.desc(c) for c in ARRIVAL])
    return posts.withColumn("age", F.row_number().over(newest)).filter(F.col("age") <= size)


def since_idle(posts: DataFrame, idle_timeout_hours: float) -> DataFrame:
    """The posts since their session was last idle for longer than the timeout."""
    order = Window.partitionBy("stream_id").orderBy(*ARRIVAL)
    idle = F.expr(f"INTERVAL {int(idle_timeout_hours * 3600)} SECONDS")
    anew = F.coalesce(F.col("arrived_at") > F.lag("arrived_at").over(order) + idle, F.lit(False))
    later = order.rowsBetween(1, Window.unboundedFollowing)
    return (posts.withColumn("_anew", anew.cast("int"))
            .withColumn("_later", F.coalesce(F.sum("_anew").over(later), F.lit(0)))
            .filter("_later = 0").drop("_anew", "_later"))


def window_end_metrics(window: DataFrame, k: int) -> DataFrame:
    """Metrics of each session's current window (its last posts, already cut to size).

    The window is one group per session, so plain aggregation replaces the
    running sums of the batch job; topic weights are summed as the same
    fixed-point integers, which keeps the results identical to it.
    """
    labels = window.groupBy("stream_id").agg(
        F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("sentiment") == l).alias(l) for l in W.LABEL_ORDER])
    n = F.col("n")
    pos, neg = F.col("positive"), F.col("negative")
    base = labels.select("stream_id", "last_seq", "n",
                         *[(F.col(l) * 100.0 / n).alias(f"pct_{l}") for l in W.LABEL_ORDER],
                         F.when(pos + neg > 0, pos * 100.0 / (pos + neg)).alias("polarity"))
    fixed = F.round(F.col("t.probability") * W.FIXED_SCALE).cast("long")
    per_topic = (window.select("stream_id", "sentiment", F.explode("topics").alias("topic_id", "t"))
                 .groupBy("stream_id", "topic_id")
                 .agg(F.sum(fixed).alias("w"),
                      F.sum(F.when(F.col("sentiment") == "positive", fixed).otherwise(0)).alias("p"),
                      F.sum(F.when(F.col("sentiment") == "negative", fixed).otherwise(0)).alias("q")))
    ratio = F.col("p").cast("double") * 100.0 / (F.col("p") + F.col("q")).cast("double")
    tpol = F.when(F.col("p") + F.col("q") > 0, F.round(F.round(ratio, 9), 0)).otherwise(0.0).cast("long")
    maps = (per_topic.join(labels.select("stream_id", "n"), "stream_id")
            .groupBy("stream_id").agg(
                F.map_from_entries(F.collect_list(F.struct(
                    "topic_id", (F.col("w").cast("double") / W.FIXED_SCALE * 100.0 / F.col("n"))))).alias("topic_share"),
                F.map_from_entries(F.collect_list(F.struct("topic_id", tpol))).alias("topic_polarity")))
    return base.join(maps, "stream_id", "left").select(*METRICS_COLUMNS)


def window_metrics_stream(stream: DataFrame, models: Models, out_path: str, state_path: str, checkpoint: str,
                          size: int = 200, idle_timeout_hours: float = 720.0, trigger: dict | None = None,
                          keep=None):
    """Start the query; ``out_path`` receives one metrics row per session and batch with data."""
    spark = stream.sparkSession
    out_w = batch_writer(out_path)

    write_state = batch_writer(state_path)
    columns = ["topic", "stored_at", "partition", "offset", "text", "user_name"] if keep is None else feed.POST_COLUMNS

    def each(batch: DataFrame, batch_id: int) -> None:
        posts = feed.accepted_posts(spread(batch).transform(feed.with_parse_outcome), columns)
        if keep is not None:
            posts = keep(posts)
        posts = posts.select(F.col("topic").alias("stream_id"), F.col("stored_at").alias("arrived_at"),
                             "partition", "offset", "text", "user_name").persist()
        previous = previous_state(spark, state_path, batch_id)
        if posts.isEmpty():
            write_state(previous, batch_id)
            posts.unpersist()
            return
        totals = (posts.groupBy("stream_id").agg(F.count(F.lit(1)).alias("arrived"))
                  .join(previous.select("stream_id", "total"), "stream_id", "full")
                  .select("stream_id", F.col("arrived").isNotNull().alias("updated"),
                          (F.coalesce("total", F.lit(0)) + F.coalesce("arrived", F.lit(0))).alias("total")))
        newest = newest_posts(posts, size).withColumn("_k", F.struct("stream_id", "partition", "offset"))
        analyzed = analysis.analyze(newest, models, key="_k", extra=["stream_id", *ARRIVAL])
        both = (previous.select("stream_id", F.inline("posts"))
                .unionByName(analyzed.select("stream_id", *WINDOW_POST)))
        window = (since_idle(newest_posts(both, size), idle_timeout_hours).join(totals, "stream_id")
                  .withColumn("seq", F.col("total") - F.col("age") + 1).persist())
        out_w(window_end_metrics(window.filter("updated"), models.k), batch_id)
        # Sessions that are idle now keep their count only.
        latest = window.agg(F.max("arrived_at")).first()[0]
        idle = F.expr(f"INTERVAL {int(idle_timeout_hours * 3600)} SECONDS")
        kept = window.groupBy("stream_id").agg(F.collect_list(F.struct(*WINDOW_POST)).alias("posts"),
                                               F.max("arrived_at").alias("last"))
        kept = kept.filter(F.col("last") >= F.lit(latest) - idle)
        write_state(totals.join(kept, "stream_id", "left").select("stream_id", "total", "posts"), batch_id)
        window.unpersist()
        posts.unpersist()

    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def final_metrics(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest metrics row of every session; ``last_seq`` grows with every update."""
    rows = read_batches(spark, out_path, empty_schema=METRICS_SCHEMA)
    latest = rows.groupBy("stream_id").agg(F.max("last_seq").alias("last_seq"))
    return rows.join(latest, ["stream_id", "last_seq"]).select(*METRICS_COLUMNS)
