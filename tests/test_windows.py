"""Count-window metrics against the hand-computed size-3 table and a brute-force window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from moodmap.operators import windows as W
from moodmap.streaming.windows import window_end_metrics

MAP = "map<int,struct<probability:double,terms:array<string>>>"


def _analyzed(spark, rows):
    data = [("s", seq, label, {t: (w, []) for t, w in topics.items()}) for seq, label, topics in rows]
    return spark.createDataFrame(data, f"stream_id string, seq bigint, sentiment string, topics {MAP}")


# Session posts made up for the test (labels and topic weights of a size-3 window).
FIXTURE = [
    (1, "positive", {0: 0.8, 1: 0.2}),
    (2, "negative", {0: 0.5, 1: 0.5}),
    (3, "neutral", {1: 0.995}),
    (4, "irrelevant", {0: 0.25, 1: 0.75}),
    (5, "neutral", {1: 0.995}),
]


def test_size_three_window_fixture(spark):
    sums = W.rolling_sums(W.window_inputs(_analyzed(spark, FIXTURE), 2), size=3, block=3)
    share = {r.seq: r for r in W.sentiment_share(sums).collect()}
    assert [share[s].n for s in range(1, 6)] == [1, 2, 3, 3, 3]
    pol = {r.seq: r.polarity for r in W.polarity(sums).collect()}
    assert [pol[s] for s in range(1, 6)] == [100.0, 50.0, 50.0, 0.0, None]
    ts = {(r.seq, r.topic_id): r.share for r in W.topic_share(sums, 2).collect()}
    assert ts[(1, 0)] == pytest.approx(80) and ts[(1, 1)] == pytest.approx(20)
    assert ts[(2, 0)] == pytest.approx(65) and ts[(2, 1)] == pytest.approx(35)
    assert ts[(3, 0)] == pytest.approx(43.3333, abs=1e-4) and ts[(3, 1)] == pytest.approx(56.5)
    assert ts[(4, 0)] == pytest.approx(25) and ts[(4, 1)] == pytest.approx(74.8333, abs=1e-4)
    assert ts[(5, 0)] == pytest.approx(8.3333, abs=1e-4) and ts[(5, 1)] == pytest.approx(91.3333, abs=1e-4)
    tp = {(r.seq, r.topic_id): r.polarity for r in W.topic_polarity(sums, 2).collect()}
    assert [tp[(s, 0)] for s in range(1, 6)] == [100, 62, 62, 0, 0]
    assert [tp[(s, 1)] for s in range(1, 6)] == [100, 29, 29, 0, 0]


def _brute(rows, size, k):
    out = {}
    for i, (seq, _, _) in enumerate(rows):
        win = rows[max(0, i - size + 1): i + 1]
        n = len(win)
        for t in range(k):
            ws = [tm.get(t) for _, _, tm in win]
            if any(w is not None for w in ws):
                out[(seq, t)] = 100.0 * sum(w or 0.0 for w in ws) / n
    return out


@pytest.mark.parametrize("block", [7, 10, 1000])
def test_block_cut_matches_brute_force(spark, block):
    rnd = random.Random(5)
    labels = ["positive", "negative", "neutral", "irrelevant"]
    rows = []
    for seq in range(1, 61):
        topics = {t: round(rnd.random(), 3) for t in range(3) if rnd.random() < 0.6}
        rows.append((seq, rnd.choice(labels), topics))
    sums = W.rolling_sums(W.window_inputs(_analyzed(spark, rows), 3), size=7, block=block)
    got = {(r.seq, r.topic_id): r.share for r in W.topic_share(sums, 3).collect()}
    want = _brute(rows, 7, 3)
    assert set(got) == set(want)
    for key, v in want.items():
        assert got[key] == pytest.approx(v, abs=1e-9)


def test_window_members_and_recent(spark):
    seqs = spark.createDataFrame([("s", i) for i in range(1, 6)] + [("t", 1)], "stream_id string, seq bigint")
    members = W.window_members(seqs, 3).groupBy("stream_id", "at_seq").count().collect()
    assert {(r.stream_id, r.at_seq): r["count"] for r in members} == {
        ("s", 1): 1, ("s", 2): 2, ("s", 3): 3, ("s", 4): 3, ("s", 5): 3, ("t", 1): 1}
    posts = seqs.withColumn("user_name", F.lit("u")).withColumn("text", F.lit("x"))
    recent = {(r.stream_id, r.rank): r.seq for r in W.recent(posts, 2).collect()}
    assert recent == {("s", 1): 5, ("s", 2): 4, ("t", 1): 1}


def test_window_end_metrics_equal_batch(spark):
    analyzed = _analyzed(spark, FIXTURE)
    row = window_end_metrics(analyzed.filter("seq BETWEEN 2 AND 4"), 2).collect()[0]
    assert row.last_seq == 4
    assert row.n == 3 and row.pct_irrelevant == pytest.approx(100 / 3)
    assert row.topic_polarity == {0: 0, 1: 0}
    assert row.topic_share[1] == pytest.approx(74.8333, abs=1e-4)
