"""Encoding stored posts as broker messages, and writing them to a broker or files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def post_json(posts: DataFrame) -> "F.Column":
    """The platform's post JSON for a stored row; NULL fields are written as JSON null."""
    user = F.struct(F.col("user_id").alias("id"), F.col("user_name").alias("name"), F.col("screen_name"))
    retweeted = F.when(F.col("retweeted_user_id").isNotNull(),
                       F.struct(F.struct(F.col("retweeted_user_id").alias("id")).alias("user")))
    entities = F.struct(
        F.transform(F.coalesce("hashtags", F.array().cast("array<string>")), lambda h: F.struct(h.alias("text")))
        .alias("hashtags"),
        F.transform(F.coalesce("mention_ids", F.array().cast("array<bigint>")), lambda m: F.struct(m.alias("id")))
        .alias("user_mentions"),
        F.transform(F.coalesce("urls", F.array().cast("array<string>")), lambda u: F.struct(u.alias("url")))
        .alias("urls"))
    coords = F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(),
                    F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")))
    body = F.struct(F.col("created_at"), F.col("id").cast("string").alias("id_str"), F.col("text"), F.col("lang"),
                    user.alias("user"), F.col("in_reply_to_user_id"), retweeted.alias("retweeted_status"),
                    entities.alias("entities"), coords.alias("coordinates"), F.col("filter_level"))
    return F.to_json(body, {"ignoreNullFields": "false"})


def post_messages(posts: DataFrame, topic: str) -> DataFrame:
    """``(topic, key, id, value)``: one keyless UTF-8 JSON message per post."""
    return posts.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), "id",
                        post_json(posts).alias("value"))


def write_messages(messages: DataFrame, sink: str = "parquet", path: str | None = None,
                   options: dict | None = None) -> None:
    """Write messages to Kafka (``topic``, ``key``, ``value`` columns) or to files of that layout."""
    if sink == "kafka":
        (messages.select("topic", "key", "value").write.format("kafka").options(**(options or {})).save())
    else:
        messages.write.mode("errorifexists").format(sink).options(**(options or {})).save(path)
