"""Decoding broker messages into typed posts.

Message bodies are parsed once into Spark's ``VARIANT`` (``try_parse_json``
gives NULL for broken bodies), and fields are read from it with typed
``try_variant_get`` calls; no row-at-a-time Python runs. Works on batch and
streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Top-level keys of platform notices, in the order they are checked.
NOTICE_KEYS = ["delete", "limit", "warning", "disconnect", "event", "direct_message", "friends"]

POST_COLUMNS = ["topic", "partition", "offset", "id", "created_at", "text", "lang", "user_id", "user_name",
                "screen_name", "in_reply_to_user_id", "retweeted_user_id", "hashtags", "mention_ids", "urls",
                "lon", "lat", "filter_level", "stored_at"]


def _get(path: str, typ: str) -> Column:
    return F.expr(f"try_variant_get(_v, '{path}', '{typ}')")


def created_at_timestamp(created_at: Column) -> Column:
    """Parse the platform form ``Mon Mar 02 14:03:11 +0000 2026`` as UTC; NULL if unparseable."""
    return F.try_to_timestamp(F.substring(created_at, 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy"))


def utc_day(created_at: Column) -> Column:
    """The UTC calendar day of a time in the platform form, independent of the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(created_at_timestamp(created_at)) / 86400).cast("int"))


def with_message_kind(raw: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``_v`` (parsed body) and ``kind``.

    ``kind`` is ``invalid`` for NULL or non-object bodies, else the first
    notice key present, else ``status`` when the object has ``id`` or
    ``id_str``, else ``invalid``.
    """
    df = raw.withColumn("_v", F.try_parse_json(F.col(value)))
    # A key is looked up by itself, since a map of all keys would copy the whole body. A JSON null is a value too.
    found = [F.when(_get(f"$.{k}", "variant").isNotNull(), F.lit(k)) for k in NOTICE_KEYS]
    status = F.when(_get("$.id", "variant").isNotNull() | _get("$.id_str", "variant").isNotNull(), F.lit("status"))
    return df.withColumn("kind", F.coalesce(*found, status, F.lit("invalid")))


def route_messages(raw: DataFrame) -> DataFrame:
    """``(topic, partition, offset, kind)`` for every message."""
    return with_message_kind(raw).select("topic", "partition", "offset", "kind")


def _post_id(path: str = "$") -> Column:
    """The id of the post object at ``path``: ``id_str`` if it holds digits, else ``id``."""
    id_str = _get(f"{path}.id_str", "string")
    from_str = F.when(id_str.rlike(r"^[0-9]+$"), id_str.try_cast("bigint"))
    id_any = _get(f"{path}.id", "string")
    from_id = F.when(id_any.rlike(r"^-?[0-9]+$"), id_any.try_cast("bigint"))
    return F.coalesce(from_str, from_id)


def deleted_post_ids(raw: DataFrame) -> DataFrame:
    """Distinct ``id`` of the posts that delete notices name; notices without a usable id name none."""
    notices = with_message_kind(raw).filter(F.col("kind") == "delete")
    return notices.select(_post_id("$.delete.status").alias("id")).filter(F.col("id").isNotNull()).distinct()


def _decoded(df: DataFrame) -> DataFrame:
    text_type = F.expr("schema_of_variant(try_variant_get(_v, '$.text', 'variant'))")
    coords = _get("$.coordinates.coordinates", "array<double>")
    empty_s = F.array().cast("array<string>")
    empty_l = F.array().cast("array<bigint>")
    return df.select(
        "*",
        _post_id().alias("id"),
        F.when(text_type == "STRING", _get("$.text", "string")).alias("text"),
        created_at_timestamp(_get("$.created_at", "string")).alias("created_at"),
        _get("$.lang", "string").alias("lang"),
        _get("$.user.id", "bigint").alias("user_id"),
        _get("$.user.name", "string").alias("user_name"),
        _get("$.user.screen_name", "string").alias("screen_name"),
        _get("$.in_reply_to_user_id", "bigint").alias("in_reply_to_user_id"),
        _get("$.retweeted_status.user.id", "bigint").alias("retweeted_user_id"),
        F.coalesce(F.transform(_get("$.entities.hashtags", "array<struct<text:string>>"), lambda h: h["text"]),
                   empty_s).alias("hashtags"),
        F.coalesce(F.transform(_get("$.entities.user_mentions", "array<struct<id:bigint>>"), lambda m: m["id"]),
                   empty_l).alias("mention_ids"),
        F.coalesce(F.transform(_get("$.entities.urls", "array<struct<url:string>>"), lambda u: u["url"]),
                   empty_s).alias("urls"),
        F.try_element_at(coords, F.lit(1)).alias("lon"),
        F.try_element_at(coords, F.lit(2)).alias("lat"),
        _get("$.filter_level", "string").alias("filter_level"),
        F.col("arrived_at").alias("stored_at"))


def with_parse_outcome(raw: DataFrame) -> DataFrame:
    """Every message with its decoded post fields and ``reason`` (NULL when accepted)."""
    df = _decoded(with_message_kind(raw))
    reason = (F.when(F.col("kind") == "invalid", F.lit("not a JSON post object"))
              .when(F.col("kind") != "status", F.concat(F.lit("notice: "), F.col("kind")))
              .when(F.col("id").isNull(), F.lit("missing or invalid post id"))
              .when(F.col("text").isNull(), F.lit("text missing or not a string")))
    return df.withColumn("reason", reason)


REJECT_COLUMNS = ["topic", "partition", "offset", "value", "reason"]


def _rows_where(outcome: DataFrame, accepted: bool, cols: list[str]) -> DataFrame:
    """Rows of one outcome, split with a generator rather than a filter.

    A filter on ``reason`` would be pushed below the projection that decodes
    the body and re-parse it inside the condition; selecting through
    ``explode`` evaluates each decoded field once per message.
    """
    keep = F.col("reason").isNull() if accepted else F.col("reason").isNotNull()
    row = F.array(F.struct(*cols))
    one = F.when(keep, row).otherwise(F.slice(row, 1, 0))
    return outcome.select(F.explode(one).alias("_r")).select("_r.*")


def accepted_posts(outcome: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The accepted posts; only the fields in ``columns`` (all by default) are decoded for them."""
    return _rows_where(outcome, True, columns or POST_COLUMNS)


def rejected_messages(outcome: DataFrame) -> DataFrame:
    return _rows_where(outcome, False, REJECT_COLUMNS)


def parse_posts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into typed posts and a reject table ``(topic, partition, offset, value, reason)``."""
    df = with_parse_outcome(raw)
    return accepted_posts(df), rejected_messages(df)
