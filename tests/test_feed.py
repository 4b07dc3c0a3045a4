"""Decoding broker messages: notices, broken bodies, id forms, and the publish round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from moodmap.sources import feed
from moodmap.sources.tables import spread
from moodmap.streaming.feed import kept_outcome

# Message bodies below are made up for the test.
BODIES = [
    ('{"id": 5, "text": "a\\u00e9\\ud83d\\ude00", "created_at": "Mon Mar 02 14:03:11 +0000 2026", '
     '"user": {"id": 7, "name": "N", "screen_name": "n"}, "lang": "en"}', "status", True),
    ('{"id_str": "12", "id": "99", "text": ""}', "status", True),
    ('{"id": "7", "text": 5}', "status", False),
    ('{"id": 1.5, "text": "x"}', "status", False),
    ('{"delete": {"status": {"id": 1}}, "id": 3}', "delete", False),
    ('{"limit": {"track": 3}}', "limit", False),
    ('{"warning": {}}', "warning", False),
    ('{"disconnect": {}}', "disconnect", False),
    ('{"event": "x", "friends": []}', "event", False),
    ('{"direct_message": {}}', "direct_message", False),
    ('{"friends": [1, 2]}', "friends", False),
    ('[1, 2]', "invalid", False),
    ('{"id": 1, "text": "cut', "invalid", False),
    ('', "invalid", False),
    (None, "invalid", False),
    ('plain words', "invalid", False),
    ('{"text": "no id"}', "invalid", False),
    ('{"delete": null, "id": 3, "text": "x"}', "delete", False),
    ('{"id": null, "text": "x"}', "status", False),
    ('{}', "invalid", False),
]


def _raw(spark, bodies):
    t = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [("s", 0, i, t, None, b) for i, (b, _, _) in enumerate(bodies)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, arrived_at timestamp, "
                                       "key string, value string")


def test_kinds_and_acceptance(spark):
    raw = _raw(spark, BODIES)
    kinds = {r.offset: r.kind for r in feed.route_messages(raw).collect()}
    assert [kinds[i] for i in range(len(BODIES))] == [k for _, k, _ in BODIES]
    posts, rejects = feed.parse_posts(raw)
    accepted = {r.offset for r in posts.collect()}
    assert accepted == {i for i, (_, _, ok) in enumerate(BODIES) if ok}
    assert rejects.count() == len(BODIES) - len(accepted)
    first = posts.filter(F.col("offset") == 0).first()
    assert first.id == 5 and first.text == "aé😀" and first.user_name == "N"
    assert first.created_at == dt.datetime(2026, 3, 2, 14, 3, 11)
    assert first.hashtags == [] and first.mention_ids == [] and first.lon is None
    assert posts.filter(F.col("offset") == 1).first().id == 12


def test_rows_of_one_row_group_are_dealt_to_all_cores(spark, tmp_path):
    path, cores = str(tmp_path / "posts"), spark.sparkContext.defaultParallelism
    spark.range(0, 20_000, 1, 1).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        stored = spark.read.parquet(path)
        assert stored.rdd.getNumPartitions() >= cores
        dealt = spread(stored)
        largest = dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert largest < 20_000 / cores
    assert dealt.distinct().count() == 20_000


def test_only_refused_messages_keep_their_body(spark):
    columns = ["topic", "partition", "offset", "id", "text"]
    outcome = kept_outcome(_raw(spark, BODIES), columns)
    assert outcome.columns == [*columns, "value", "reason"]
    assert {r.offset for r in feed.accepted_posts(outcome, columns).collect()} == {i for i, (_, _, ok) in enumerate(BODIES) if ok}
    bodies = {r.offset: r.value for r in outcome.collect()}
    assert bodies == {i: None if ok else body for i, (body, _, ok) in enumerate(BODIES)}
    outcome.unpersist()
