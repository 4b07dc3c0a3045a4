"""Splits, samples, dense numbering and metrics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodmap.functions.ranking import grouped_index, ordered_index
from moodmap.operators import evaluation as E


def test_split_exact_and_partition_independent(spark):
    # Labelled rows made up for the test.
    rows = spark.createDataFrame([(i, f"k{i % 3}", "neutral") for i in range(101)], "id bigint, keyword string, sentiment string")
    key = ["id", "keyword", "sentiment"]
    a = E.split_train_test(rows, key, 0.9, seed=7)
    b = E.split_train_test(rows.repartition(5), key, 0.9, seed=7)
    c = E.split_train_test(rows, key, 0.9, seed=8)
    ta = {r.id for r in a.filter("part = 'train'").collect()}
    assert len(ta) == 90
    assert ta == {r.id for r in b.filter("part = 'train'").collect()}
    assert ta != {r.id for r in c.filter("part = 'train'").collect()}


def test_sample_fraction_laws(spark):
    posts = spark.range(20000).select(F.col("id"))
    small = {r.id for r in E.sample_fraction(posts, 0.01, 3).collect()}
    big = {r.id for r in E.sample_fraction(posts, 0.05, 3).collect()}
    assert small <= big
    n, f = 20000, 0.01
    assert abs(len(small) - n * f) <= 4 * (n * f * (1 - f)) ** 0.5 + 1
    assert E.sample_fraction(posts, 1.0, 3).count() == n and E.sample_fraction(posts, 0.0, 3).count() == 0


def test_dense_numbering(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("a", 1), ("a", 2), ("c", 5)] * 1, "g string, v int")
    got = sorted((r.g, r.v, r.n) for r in grouped_index(df.repartition(3), "g", [F.col("v")], "n").collect())
    assert got == [("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 1, 1), ("c", 5, 1)]
    big = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x"))
    idx = ordered_index(big, [F.col("x")], "r", partitions=7).collect()
    assert all(r.r == r.x + 1 for r in idx)
    idx = ordered_index(big, [F.col("x")], "r").collect()
    assert all(r.r == r.x + 1 for r in idx)


def test_class_metrics_and_accuracy(spark):
    df = spark.createDataFrame([("positive", "positive"), ("positive", "neutral"), ("negative", "negative"),
                                ("neutral", "neutral"), ("neutral", None)], "gold string, pred string")
    acc = E.accuracy(df).first()
    assert (acc.n, acc.correct) == (5, 3)
    m = {r.sentiment: r for r in E.class_metrics(df, ["positive", "negative", "neutral"]).collect()}
    assert (m["positive"].support, m["positive"].predicted, m["positive"].correct) == (2, 1, 1)
    assert m["neutral"].precision == pytest.approx(0.5) and m["neutral"].recall == pytest.approx(0.5)
    sweep = E.threshold_sweep(spark.createDataFrame([(0.5, "positive"), (0.0, "neutral")], "compound double, gold string"),
                              [0.0, 0.4, 0.6])
    best = [r.t for r in sweep.collect() if r.best]
    assert best == [0.4]
