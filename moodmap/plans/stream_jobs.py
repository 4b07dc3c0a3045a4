"""Streaming jobs run to completion over the stored feed and archive.

Each job starts a Structured Streaming query with a checkpoint in the shared
checkpoint folder, processes everything available (a one-second trigger for
the live jobs, ``availableNow`` for replay), stops, and returns the table the
query wrote (one attempt per micro-batch). ``out`` names the job's folder for
output and checkpoint: a job that is given the same one again resumes where it
stopped. Without it, each call starts anew in its own folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.functions.ranking import ordered_index
from moodmap.operators import trends
from moodmap.operators.corpus import lexicon_terms
from moodmap.plans.common import models, tables
from moodmap.session import output_dir
from moodmap.sources import feed
from moodmap.sources.tables import spread, table_path
from moodmap.streaming import archive as A, feed as SF, windows as SW


def _run(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return SF.read_post_stream(spark, "parquet", table_path(base_dir, "feed_messages"),
                               max_bytes_per_trigger=SF.BATCH_BYTES)


def archive_feed_posts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Append-only typed archive of every post arriving on the feed; rejects kept apart."""
    out = out or output_dir(spark, "feed_archive")
    q = SF.archive_feed(_feed_stream(spark, base_dir), os.path.join(out, "posts"), os.path.join(out, "rejects"),
                        os.path.join(out, "_checkpoint"))
    _run(q)
    return SF.read_batches(spark, os.path.join(out, "posts")).select(*feed.POST_COLUMNS)


def purge_deleted_posts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The feed archive without the posts that a delete notice names, written as a new table.

    A notice removes every copy of the post, on all topics, whenever it arrived.
    """
    out = out or output_dir(spark, "purged_archive")
    deleted = feed.deleted_post_ids(spread(tables(spark, base_dir).feed_messages))
    path = os.path.join(out, f"remaining-{uuid.uuid4().hex[:12]}")
    archive_feed_posts(spark, base_dir, os.path.join(out, "archive")).join(deleted, "id", "left_anti").write.parquet(path)
    return spark.read.parquet(path).select("topic", "partition", "offset", "id")


ANALYZED_COLUMNS = ["topic", "partition", "offset", "id", "sentiment", "topics", "text", "user_name"]


def analyze_feed_stream(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Every feed post analysed with frozen models in one-second micro-batches."""
    m = models(spark, base_dir)
    out = out or output_dir(spark, "feed_analysis")
    q = SF.analyze_feed(_feed_stream(spark, base_dir), m, os.path.join(out, "analyzed"),
                        os.path.join(out, "rejects"), os.path.join(out, "_checkpoint"))
    _run(q)
    return SF.read_batches(spark, os.path.join(out, "analyzed")).select(*ANALYZED_COLUMNS)


def emit_session_updates(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Analysed posts kept by each session's settings in force, delivered once per session."""
    t = tables(spark, base_dir)
    m = models(spark, base_dir)
    out = out or output_dir(spark, "session_updates")
    keep = SF.settings_filter(spark, table_path(base_dir, "subscriptions"), t.follows)
    q = SF.analyze_feed(_feed_stream(spark, base_dir), m, os.path.join(out, "delivered"),
                        os.path.join(out, "rejects"), os.path.join(out, "_checkpoint"), keep=keep)
    _run(q)
    rows = SF.read_batches(spark, os.path.join(out, "delivered"))
    return rows.select(F.col("topic").alias("stream_id"), "partition", "offset", "sentiment", "topics",
                       "text", "user_name")


def stream_window_metrics(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Each session's last-200 window kept in state; the final metrics per session."""
    m = models(spark, base_dir)
    out = out or output_dir(spark, "window_metrics")
    q = SW.window_metrics_stream(_feed_stream(spark, base_dir), m, os.path.join(out, "metrics"),
                                 os.path.join(out, "state"), os.path.join(out, "_checkpoint"))
    _run(q)
    return SW.final_metrics(spark, os.path.join(out, "metrics"))


def live_session_dashboard(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Route each session's posts by its settings, analyse them and keep the window charts current."""
    t = tables(spark, base_dir)
    m = models(spark, base_dir)
    out = out or output_dir(spark, "dashboard")
    keep = SF.settings_filter(spark, table_path(base_dir, "subscriptions"), t.follows)
    q = SW.window_metrics_stream(_feed_stream(spark, base_dir), m, os.path.join(out, "metrics"),
                                 os.path.join(out, "state"), os.path.join(out, "_checkpoint"), keep=keep)
    _run(q)
    return SW.final_metrics(spark, os.path.join(out, "metrics"))


def replay_archive_stream(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Stored posts replayed as a bounded stream until caught up, numbered in (stored_at, id) order."""
    out = out or output_dir(spark, "replay")
    q = A.replay_archive(spark, table_path(base_dir, "archived_posts"), SF.ARCHIVE_SCHEMA,
                         os.path.join(out, "rows"), os.path.join(out, "_checkpoint"))
    q.awaitTermination()
    rows = spark.read.parquet(os.path.join(out, "rows"))
    numbered = ordered_index(rows, [F.col("stored_at"), F.col("id")], "seq")
    return numbered.select("seq", "id", "stored_at", "user_id", "lang", "text")


def count_feed(spark: SparkSession, stream: DataFrame, count: Callable[[DataFrame], DataFrame], name: str,
               out: str | None = None) -> DataFrame:
    """The counts of all micro-batches of a feed, not yet added up."""
    out = out or output_dir(spark, name)
    _run(A.count_stream(stream, count, os.path.join(out, "counts"), os.path.join(out, "_checkpoint")))
    return SF.read_batches(spark, os.path.join(out, "counts"))


def arrival_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per session and hour of arrival, empty hours included."""
    counts = count_feed(spark, _feed_stream(spark, base_dir), A.arrival_counts, "arrival_rate")
    return A.fill_empty_windows(counts.groupBy("stream_id", "window_start").agg(F.sum("n").alias("n")))


def stream_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per hour of arrival over the feed."""
    counts = count_feed(spark, _feed_stream(spark, base_dir), A.word_counts, "stream_word_counts")
    return counts.groupBy("window_start", "word").agg(F.sum("n").alias("n"))


def rising_words(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Per session and day, the words whose share grew most against the seven days before: new subjects."""
    stops = lexicon_terms(tables(spark, base_dir).lexicon, "stop")
    counts = count_feed(spark, _feed_stream(spark, base_dir), lambda batch: A.topic_word_counts(batch, stops), "rising_words", out)
    return trends.rising_words(counts)


def publish_posts(spark: SparkSession, base_dir: str, topic: str = "replay", sink: str = "parquet",
                  options: dict | None = None) -> DataFrame:
    """Stored posts as broker messages (UTF-8 JSON, no key); written to the broker sink."""
    from moodmap.operators.corpus import distinct_posts
    from moodmap.sources.publish import post_messages, write_messages
    msgs = post_messages(distinct_posts(tables(spark, base_dir).archived_posts), topic)
    path = os.path.join(output_dir(spark, "published"), "messages")
    write_messages(msgs, sink, path, options)
    return msgs
