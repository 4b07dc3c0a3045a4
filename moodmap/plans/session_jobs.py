"""Jobs over the viewer sessions' feeds: parsing, count windows and chart series."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.functions.ranking import grouped_index
from moodmap.operators import analysis, change_points as CP, windows as W
from moodmap.plans.common import ANALYZED_SESSIONS, models, tables
from moodmap.session import append_new, checkpointed, output_dir
from moodmap.sources import feed
from moodmap.sources.tables import spread

WINDOW = 200
log = logging.getLogger(__name__)


def session_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed posts of all sessions from the raw broker messages."""
    posts, _ = feed.parse_posts(spread(tables(spark, base_dir).feed_messages))
    return posts


def parse_posts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Typed posts from the raw broker messages.

    Refused messages are appended, with the reason, to the table ``rejects`` in
    the folder ``out`` (by default a new one).
    """
    posts, rejects = feed.parse_posts(spread(tables(spark, base_dir).feed_messages))
    append_new(rejects, os.path.join(out or output_dir(spark, "parsed_posts"), "rejects"), ["topic", "partition", "offset"])
    return posts


def route_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kind of every broker message: status, a notice kind, or invalid.

    The count per kind is logged and written next to the job's other output.
    """
    kinds = feed.route_messages(spread(tables(spark, base_dir).feed_messages)).persist()
    counts = kinds.groupBy("kind").count()
    counts.write.parquet(os.path.join(output_dir(spark, "message_kinds"), "counts"))
    for r in counts.collect():
        log.info("messages of kind %s: %d", r.kind, r["count"])
    return kinds


def numbered_session_posts(posts: DataFrame) -> DataFrame:
    """Posts with ``stream_id`` = topic and ``seq`` = 1, 2, ... by (arrival, partition, offset)."""
    s = posts.withColumn("stream_id", F.col("topic"))
    return grouped_index(s, "stream_id", [F.col("stored_at"), F.col("partition"), F.col("offset")], "seq")


def analyzed_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every session post with its seq, arrival time, label and topic map."""
    key = (spark.sparkContext.applicationId, base_dir)
    if key not in ANALYZED_SESSIONS:
        m = models(spark, base_dir)
        numbered = numbered_session_posts(session_posts(spark, base_dir)).withColumn("_k", F.struct("stream_id", "seq"))
        out = analysis.analyze(numbered, m, key="_k", extra=["stream_id", "seq", "stored_at"])
        ANALYZED_SESSIONS[key] = checkpointed(out.drop("_k").withColumnRenamed("stored_at", "ts"))
    return ANALYZED_SESSIONS[key]


def _sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window sums after every post; a metric computes only the sums that it reads."""
    m = models(spark, base_dir)
    return W.rolling_sums(W.window_inputs(analyzed_sessions(spark, base_dir), m.k), WINDOW)


def window_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members of each session's last-200 window after every post."""
    seqs = numbered_session_posts(session_posts(spark, base_dir)).select("stream_id", "seq")
    return W.window_members(seqs, WINDOW)


def recent_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each session's 200 newest posts, newest first."""
    return W.recent(numbered_session_posts(session_posts(spark, base_dir)), WINDOW)


def rolling_sentiment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label percentages over each session's last 200 posts, after every post."""
    return W.sentiment_share(_sums(spark, base_dir))


def rolling_topic_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic weight per post over each session's last 200 posts."""
    return W.topic_share(_sums(spark, base_dir), models(spark, base_dir).k)


def rolling_sentiment_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and label, weight per post over each session's last 200 posts."""
    return W.sentiment_by_topic(_sums(spark, base_dir), models(spark, base_dir).k)


def rolling_polarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positives over positives plus negatives in each session's last 200 posts."""
    return W.polarity(_sums(spark, base_dir))


def rolling_topic_polarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded per-topic polarity in each session's last 200 posts."""
    return W.topic_polarity(_sums(spark, base_dir), models(spark, base_dir).k)


def metric_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling polarity changes of 25 points or more against 200 posts earlier."""
    return W.shifts(W.polarity(_sums(spark, base_dir)), WINDOW, 25.0)


def topic_share_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topics that gained or lost 5 points or more of a session's window against 200 posts earlier."""
    times = analyzed_sessions(spark, base_dir).select("stream_id", "seq", "ts")
    return W.topic_shifts(_sums(spark, base_dir), times, models(spark, base_dir).k, WINDOW, WINDOW, 5.0)


def metric_series(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Chart points per post: polarity, topic shares and topic polarities.

    Points that it lacks are appended to the table ``series`` in the folder
    ``out`` (by default a new one), which feeds the live charts; the table is
    returned.
    """
    analyzed = analyzed_sessions(spark, base_dir)
    points = W.series(_sums(spark, base_dir), analyzed.select("stream_id", "seq", "ts"), models(spark, base_dir).k)
    path = os.path.join(out or output_dir(spark, "metric_series"), "series")
    return append_new(points, path, ["stream_id", "seq", "metric", "topic_id"])


def session_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each session's polarity and topic shares changed for good, and from what level to what level."""
    return CP.change_points(CP.opinion_series(analyzed_sessions(spark, base_dir), models(spark, base_dir).k))
