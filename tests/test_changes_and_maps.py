"""Change points, the topic map and score quantiles against brute force on made-up rows."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodmap.operators import analysis, change_points as CP, evaluation as E, topics as TP
from moodmap.plans import common


def plain_cuts(values: list[float], threshold: float) -> list[int]:
    n, mean, variance = len(values), np.mean(values), np.var(values)
    if min(values) == max(values):
        return []
    scores = [round(abs(sum(values[:k]) - k * mean) / math.sqrt(n * variance), 9) for k in range(1, n)]
    best = max(scores)
    if best < threshold:
        return []
    k = scores.index(best) + 1
    return plain_cuts(values[:k], threshold) + [k] + [k + c for c in plain_cuts(values[k:], threshold)]


@pytest.mark.parametrize("block", [7, 10_000])
def test_change_points_equal_plain_recursion(spark, block):
    rnd = random.Random(3)
    start = datetime.datetime(2026, 3, 2)
    series = {("a", "polarity", None): [float(rnd.random() < p) for p in [0.2] * 60 + [0.8] * 50 + [0.3] * 70],
              ("a", "topic_share", 1): [rnd.random() for _ in range(90)], ("a", "topic_share", 2): [0.5] * 40,
              ("b", "polarity", None): [0.0] * 30 + [1.0] * 30, ("c", "polarity", None): [1.0]}
    rows = [(*key, 3 * i + 1, start + datetime.timedelta(seconds=i), v) for key, values in series.items() for i, v in enumerate(values)]
    rnd.shuffle(rows)
    table = spark.createDataFrame(rows, "stream_id string, metric string, topic_id int, seq long, ts timestamp, value double")
    found = {}
    for r in CP.change_points(table, block=block).collect():
        found.setdefault((r.stream_id, r.metric, r.topic_id), []).append((r.seq, r.before, r.after))
    want = {}
    for key, values in series.items():
        cuts = plain_cuts(values, 1.63)
        edges = [0, *cuts, len(values)]
        means = [100 * np.mean(values[a:b]) for a, b in zip(edges, edges[1:])]
        if cuts:
            want[key] = [(3 * c + 1, pytest.approx(a), pytest.approx(b)) for c, a, b in zip(cuts, means, means[1:])]
    assert {k: sorted(v) for k, v in found.items()} == want
    planted = [(s - 1) / 3 for s, _, _ in found["a", "polarity", None]]
    assert all(any(abs(c - p) <= 20 for c in planted) for p in (60, 110))


def test_principal_coordinates_keep_distances():
    # Corners of a rectangle, 3 by 4.
    corners = np.array([[0, 0], [3, 0], [3, 4], [0, 4]])
    distances = np.linalg.norm(corners[:, None] - corners[None], axis=2)
    points = TP.principal_coordinates(distances)
    assert np.allclose(np.linalg.norm(points[:, None] - points[None], axis=2), distances)
    assert np.allclose(np.abs(points), [[2, 1.5]] * 4) and (points[0] > 0).all()
    assert np.allclose(TP.principal_coordinates(np.zeros((3, 3))), 0)


def test_topic_map(spark):
    # Topics 0 and 1 are alike, topic 2 has words of its own.
    weights = {0: {"a": 0.6, "b": 0.3, "c": 0.1}, 1: {"a": 0.5, "b": 0.4, "c": 0.1}, 2: {"d": 0.7, "e": 0.3}}
    ids = {t: i for i, t in enumerate("abcde")}
    model = spark.createDataFrame([(k, ids[t], t, weights[k].get(t, 0.0)) for k in weights for t in ids],
                                  "topic_id int, term_id int, term string, weight double")
    vocab = spark.createDataFrame([(i, t, 10 + i, 5) for t, i in ids.items()], "term_id int, term string, cf long, df long")
    shares = spark.createDataFrame([(0, 0.5), (1, 0.25), (2, 0.25)], "topic_id int, share double")
    rows = TP.topic_map(model, vocab, shares, 3, n=2).orderBy("topic_id").collect()
    near, far = rows[0].distances[1], rows[0].distances[2]
    assert near < 0.02 and far == pytest.approx(math.log(2)) and rows[2].distances[0] == far
    assert math.hypot(rows[0].x - rows[1].x, rows[0].y - rows[1].y) == pytest.approx(near)
    assert set(rows[2].terms) == {"d", "e"} and [r.share for r in rows] == [0.5, 0.25, 0.25]


def test_score_distribution(spark):
    rnd = random.Random(1)
    rows = [("positive" if i % 3 else "negative", rnd.gauss(i % 3, 1), None if i % 2 else 1.0) for i in range(5000)]
    rows += [("neutral", float("nan"), None), ("neutral", None, None)]
    found = E.score_distribution(spark.createDataFrame(rows, "sentiment string, score double, magnitude double"),
                                 ["score", "magnitude"]).collect()
    assert {(r.measure, r.sentiment) for r in found} == {(m, s) for m in ("score", "magnitude") for s in ("positive", "negative")}
    for r in found:
        values = [x[1] if r.measure == "score" else x[2] for x in rows if x[0] == r.sentiment]
        values = [v for v in values if v is not None]
        assert r.n == len(values) and r.value in values
        assert np.mean([v < r.value for v in values]) <= r.q + 0.01 and np.mean([v <= r.value for v in values]) >= r.q - 0.01


def test_one_pass_analysis_equals_separate_scoring(spark, small_dir):
    m, docs = common.models(spark, small_dir), common.corpus_docs(spark, small_dir)
    found = analysis.analyze(docs.select("id", "text", "user_name"), m)
    labels = {r.id: r.sentiment for r in analysis.post_sentiment(docs, m).collect()}
    assert {r.id: r.sentiment for r in found.select("id", "sentiment").collect()} == labels
    topics = {(r.id, r.topic_id): r.weight for r in analysis.post_topics(docs, m).collect()}
    mine = found.select("id", F.explode("topics").alias("topic_id", "t")).select("id", "topic_id", "t.probability", "t.terms").collect()
    assert {(r.id, r.topic_id): r.probability for r in mine} == pytest.approx(topics)
    names = {r.topic_id: r.terms for r in TP.topic_labels(m.top).collect()}
    assert all(r.terms == names[r.topic_id] for r in mine)


def test_method_duels_agree_with_plain_resampling(spark):
    rng = np.random.default_rng(2)
    gold = rng.choice(["positive", "negative"], 400)
    other = {"positive": "negative", "negative": "positive"}
    rows = [(g, g if rng.random() < 0.8 else other[g], g if rng.random() < 0.6 else None, g if rng.random() < 0.79 else other[g]) for g in gold]
    table = spark.createDataFrame(rows, "gold string, good string, bad string, fine string")
    duels, accuracies = E.method_duels(table, ["good", "bad", "fine"])
    found = {(r.method_a, r.method_b): r for r in duels.collect()}
    assert set(found) == {("bad", "fine"), ("bad", "good"), ("fine", "good")}
    right = {m: np.array([r[i] == r[0] for r in rows]) for i, m in enumerate(["good", "bad", "fine"], 1)}
    for (a, b), r in found.items():
        apart = right[a].astype(int) - right[b]
        drawn = apart[rng.integers(0, 400, (4000, 400))].mean(axis=1)
        low, high = np.quantile(drawn, [0.025, 0.975])
        assert (r.n, r.only_a, r.only_b) == (400, (apart > 0).sum(), (apart < 0).sum())
        assert abs(r.low - low) <= (high - low) / 10 + 1 / 400 and abs(r.high - high) <= (high - low) / 10 + 1 / 400
    assert found["bad", "good"].better == "good" and found["fine", "good"].better is None
    assert all(r.low < r.accuracy < r.high for r in accuracies.collect())
    empty = E.method_duels(table.limit(0), ["good", "bad"])[0].first()
    assert (empty.n, empty.difference, empty.low, empty.better) == (0, None, None, None)
