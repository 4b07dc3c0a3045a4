"""Streams over the stored archive: replay for backfill, and time-window counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.operators import corpus
from moodmap.sources import feed
from moodmap.sources.tables import spread
from moodmap.streaming.feed import BATCH_BYTES, batch_writer, file_stream


def replay_archive(spark: SparkSession, path: str, schema: str, out_path: str, checkpoint: str,
                   max_bytes_per_trigger: int = BATCH_BYTES):
    """Replay stored posts as a stream, a bounded amount per trigger, until caught up.

    The file sink with a checkpoint writes every row exactly once, also across
    restarts; ``trigger(availableNow=True)`` stops the query once caught up.
    """
    stream = file_stream(spark, "parquet", path, schema, max_bytes_per_trigger=max_bytes_per_trigger)
    rows = stream.select("id", "stored_at", "user_id", "lang", "text")
    return (rows.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def arrival_counts(messages: DataFrame, width: str = "1 hour") -> DataFrame:
    """Posts per session and tumbling window of arrival time."""
    posts = feed.accepted_posts(messages.transform(feed.with_parse_outcome))
    return (posts.groupBy(F.window("stored_at", width).alias("w"), F.col("topic").alias("stream_id"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("stream_id", F.col("w.start").alias("window_start"), "n"))


def fill_empty_windows(counts: DataFrame, width_hours: int = 1) -> DataFrame:
    """Every window from each session's first to its last, with 0 for gaps."""
    span = counts.groupBy("stream_id").agg(F.min("window_start").alias("a"), F.max("window_start").alias("b"))
    grid = span.select("stream_id", F.explode(F.sequence("a", "b", F.expr(f"INTERVAL {width_hours} HOURS")))
                       .alias("window_start"))
    return (grid.join(counts, ["stream_id", "window_start"], "left")
            .select("stream_id", "window_start", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def word_counts(messages: DataFrame, width: str = "1 hour") -> DataFrame:
    """Words (split on spaces, empty pieces dropped) per tumbling window of arrival time."""
    posts = feed.accepted_posts(messages.transform(feed.with_parse_outcome))
    words = posts.select("stored_at", F.explode(F.split("text", " ")).alias("word")).filter(F.col("word") != "")
    return (words.groupBy(F.window("stored_at", width).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), "word", "n"))


def topic_word_counts(messages: DataFrame, stop_words: list[str]) -> DataFrame:
    """Words without stop words of the English posts, per session and UTC day of arrival."""
    posts = corpus.filter_language(feed.accepted_posts(messages.transform(feed.with_parse_outcome)), ["en"])
    words = corpus.remove_stopwords(corpus.with_tokens(posts), stop_words)
    # An inner explode would first filter on the number of words and so tokenize every post twice.
    return (words.select(F.col("topic").alias("stream_id"), F.to_date("stored_at").alias("day"), F.explode_outer("topic_tokens").alias("word"))
            .filter(F.col("word").isNotNull()).groupBy("stream_id", "day", "word").agg(F.count(F.lit(1)).alias("n")))


def count_stream(stream: DataFrame, count: Callable[[DataFrame], DataFrame], path: str, checkpoint: str):
    """Write every micro-batch's own counts; readers add them up.

    Nothing is kept between batches, so no message comes too late to count.
    """
    write = batch_writer(path)
    return (stream.writeStream.foreachBatch(lambda batch, batch_id: write(count(spread(batch)), batch_id))
            .option("checkpointLocation", checkpoint).trigger(processingTime="1 second").start())
