"""Negation marks on long posts."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from moodmap.operators.corpus import mark_negation


def test_long_posts_are_marked_in_one_pass(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(30_000)), lambda i: F.when(i == 29_000, "not").otherwise("good"))
    start = time.monotonic()
    marked = spark.range(1).select(mark_negation(F.when(F.col("id") == 0, words), ["not"]).alias("m")).first().m
    assert marked == ["good"] * 28_999 + ["not"] + ["good_NEG"] * 1_000
    assert time.monotonic() - start < 20
