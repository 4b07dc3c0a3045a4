"""Structured Streaming jobs over the broker feed and the post archive.

Sources are normalised to the broker layout ``(topic, partition, offset,
arrived_at, key, value)``: Kafka when its connector is on the classpath, or
files holding that layout (used for replay and tests).

Per-batch work runs in ``foreachBatch`` on the batch DataFrame with the same
operators as the batch jobs, so streaming and batch results agree. Every
attempt of a batch writes a new ``batch=<id>/attempt=<uuid>`` folder and
nothing is deleted; readers keep one complete attempt per batch, so a batch
replayed after a failure is delivered exactly once.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.operators import analysis, subscriptions as S
from moodmap.operators.analysis import Models
from moodmap.sources import feed
from moodmap.sources.tables import spread

FEED_SCHEMA = "topic string, partition int, offset bigint, arrived_at timestamp, key string, value string"
ARCHIVE_SCHEMA = ("id bigint, created_at string, text string, lang string, user_id bigint, user_name string, "
                  "screen_name string, in_reply_to_user_id bigint, retweeted_user_id bigint, hashtags array<string>, "
                  "mention_ids array<bigint>, urls array<string>, lon double, lat double, filter_level string, "
                  "stored_at timestamp")


#: How much of the stored files a micro-batch reads at most, if no single file is larger.
BATCH_BYTES = 256 * 1024 ** 2
#: Records of completed attempts.
COMMIT_SCHEMA = "attempt string, batch long"


def read_post_stream(spark: SparkSession, source: str = "parquet", path: str | None = None,
                     options: dict | None = None, max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A stream of broker messages ``(topic, partition, offset, arrived_at, key, value)``.

    ``source`` is ``kafka`` (options such as ``kafka.bootstrap.servers`` and
    ``subscribePattern``), ``socket`` or ``text`` (one body per line, for
    debugging; option ``topic`` names the session), or a file format holding
    the broker layout.
    """
    options = dict(options or {})
    if source in ("socket", "text"):
        # Debug sources: one JSON body per line, all on one named topic.
        topic = options.pop("topic", "debug")
        reader = spark.readStream.format(source).options(**options)
        lines = reader.load(path) if source == "text" else reader.load()
        return lines.select(F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                            F.lit(None).cast("bigint").alias("offset"), F.current_timestamp().alias("arrived_at"),
                            F.lit(None).cast("string").alias("key"), F.col("value"))
    if source == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select("topic", "partition", "offset", F.col("timestamp").alias("arrived_at"),
                          F.col("key").cast("string"), F.col("value").cast("string"))
    return file_stream(spark, source, path, FEED_SCHEMA, options, max_files_per_trigger, max_bytes_per_trigger)


def file_stream(spark: SparkSession, source: str, path: str, schema: str, options: dict | None = None,
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a folder, or over one file (its folder filtered to that name).

    A micro-batch has a cost of its own, so a bound in bytes suits folders of
    many small files better than one in files. Spark takes one of the two.
    """
    reader = spark.readStream.format(source).schema(schema).options(**dict(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.load(path)


def batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """Writes each attempt of a micro-batch into a new ``path/batch=<id>/attempt=<uuid>`` folder.

    An attempt is recorded in ``path-committed/batch=<id>`` once its write has returned.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        df.write.mode("errorifexists").format(fmt).save(os.path.join(path, f"batch={batch_id}", f"attempt={attempt}"))
        record = df.sparkSession.range(0, 1, 1, 1).select(F.lit(attempt).alias("attempt"))
        record.write.mode("append").parquet(f"{path}-committed/batch={batch_id}")
    return write


def committed_attempt(spark: SparkSession, path: str, batch_id: int) -> str:
    """The complete attempt of one batch that readers use; an error if there is none."""
    records = spark.read.schema("attempt string").parquet(f"{path}-committed/batch={batch_id}")
    return records.agg(F.max("attempt")).first()[0]


def committed_attempts(spark: SparkSession, path: str) -> DataFrame:
    """One complete attempt ``(batch, attempt)`` per batch; none before the first batch."""
    try:
        records = spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}-committed")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        records = spark.createDataFrame([], COMMIT_SCHEMA)
    return records.groupBy("batch").agg(F.max("attempt").alias("attempt"))


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The rows that ``batch_writer`` wrote for one batch."""
    return spark.read.parquet(os.path.join(path, f"batch={batch_id}", f"attempt={committed_attempt(spark, path, batch_id)}"))


def read_batches(spark: SparkSession, path: str, fmt: str = "parquet", empty_schema: str | None = None) -> DataFrame:
    """Rows written by ``batch_writer``, one complete attempt per batch.

    What a broken attempt left behind isn't recorded, so it isn't read; of a
    batch that was replayed after its output was recorded, one attempt is
    read. When no batch wrote anything yet, ``empty_schema`` (if given)
    describes the empty result.
    """
    chosen = committed_attempts(spark, path)
    if empty_schema is not None and chosen.isEmpty():
        return spark.createDataFrame([], empty_schema)
    return spark.read.format(fmt).load(path).join(chosen, ["batch", "attempt"]).drop("batch", "attempt")


def kept_outcome(batch: DataFrame, columns: list[str]) -> DataFrame:
    """The messages of a micro-batch, decoded once and kept: ``columns`` of posts, and what the reject table holds.

    Only refused messages keep their body.
    """
    outcome = spread(batch).transform(feed.with_parse_outcome)
    body = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return outcome.select(*columns, body, "reason").persist()


def archive_feed(stream: DataFrame, archive_path: str, reject_path: str, checkpoint: str,
                 trigger: dict | None = None):
    """Append every accepted post to the archive and every refused message to the reject table."""
    post_w, reject_w = batch_writer(archive_path), batch_writer(reject_path)

    def each(batch: DataFrame, batch_id: int) -> None:
        outcome = kept_outcome(batch, feed.POST_COLUMNS)
        post_w(feed.accepted_posts(outcome), batch_id)
        reject_w(feed.rejected_messages(outcome), batch_id)
        outcome.unpersist()

    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def analyze_feed(stream: DataFrame, models: Models, out_path: str, reject_path: str, checkpoint: str,
                 trigger: dict | None = None, keep: Callable[[DataFrame], DataFrame] | None = None):
    """Analyse every accepted post of every micro-batch with frozen models.

    ``keep`` optionally filters the parsed posts first (for example by the
    sessions' settings in force).
    """
    out_w, reject_w = batch_writer(out_path), batch_writer(reject_path)
    extra = ["topic", "partition", "offset", "id", "stored_at"]
    needed = [*extra, "text", "user_name"]
    columns = needed if keep is None else feed.POST_COLUMNS

    def each(batch: DataFrame, batch_id: int) -> None:
        outcome = kept_outcome(batch, columns)
        posts = feed.accepted_posts(outcome, columns)
        if keep is not None:
            # The analysis reads its posts twice, and choosing them costs more than keeping them.
            posts = keep(posts).select(*needed).persist()
        keyed = posts.withColumn("_k", F.struct("topic", "partition", "offset"))
        analyzed = analysis.analyze(keyed, models, key="_k", extra=extra)
        out_w(analyzed.drop("_k"), batch_id)
        reject_w(feed.rejected_messages(outcome), batch_id)
        posts.unpersist()
        outcome.unpersist()

    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def emit_updates(stream: DataFrame, sink: str = "parquet", path: str | None = None, checkpoint: str | None = None,
                 query_name: str | None = None, trigger: dict | None = None):
    """Deliver each micro-batch's records: idempotent per batch, or to the console / memory sinks."""
    w = stream.writeStream.trigger(**(trigger or {"processingTime": "1 second"}))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    if sink in ("console", "memory"):
        if query_name:
            w = w.queryName(query_name)
        return w.format(sink).outputMode("append").start()
    return w.foreachBatch(batch_writer(path)).start()


def settings_filter(spark: SparkSession, subscriptions_path: str, follows: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Keep posts that their session's settings in force select; settings are re-read every batch."""
    def keep(posts: DataFrame) -> DataFrame:
        subs = spark.read.parquet(subscriptions_path)
        return S.kept_by_settings(posts, subs, follows).select(*feed.POST_COLUMNS)
    return keep
