"""Sweeps, drift, coherence, leave-one-keyword-out accuracy and account reports on rows made up for the tests."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from moodmap.operators import bayes, evaluation as E, reports as R, topics as TP, windows as W
from moodmap.plans import model_jobs, session_jobs, topic_jobs
from moodmap.sources import feed
from tests.conftest import rows_of


def test_magnitude_sweep(spark):
    scored = spark.createDataFrame([
        ("neutral", 0.1, 0.2), ("positive", 0.5, 0.9), ("negative", -0.5, 0.2), ("negative", 0.3, 1.5),
        ("positive", None, 0.1), ("neutral", 0.1, None), ("neutral", float("nan"), 0.1)],
        "sentiment string, score double, magnitude double")
    got = [(r.t, r.correct, r.accuracy, r.best) for r in E.magnitude_sweep(scored).orderBy("t").collect()]
    # Below 0.2 nothing is neutral: two right. From 0.9 the first and third row are neutral.
    assert got == [(0.2, 2, 0.5, True), (0.9, 2, 0.5, False), (1.5, 1, 0.25, False)]
    assert E.magnitude_sweep(scored.limit(0)).count() == 0


def test_topic_shifts_report_vanished_and_new_topics(spark):
    scale = W.FIXED_SCALE
    sums = spark.createDataFrame([("s", 2, 2, 2 * scale, 0), ("s", 3, 2, scale, scale), ("s", 4, 2, 0, 2 * scale)],
                                 "stream_id string, seq bigint, n bigint, w_0 bigint, w_1 bigint")
    times = sums.select("stream_id", "seq", F.timestamp_seconds("seq").alias("ts"))
    got = W.topic_shifts(sums, times, 2, size=2, lag=2, threshold=100.0).orderBy("topic_id").collect()
    assert [(r.seq, r.topic_id, r.share, r.previous, r.change) for r in got] == \
        [(4, 0, 0.0, 100.0, -100.0), (4, 1, 100.0, 0.0, 100.0)]


def test_topic_coherence(spark):
    docs = spark.createDataFrame([(["a", "b", "a"],), (["a", "c"],), (["a"],), (["b"],), ([],)], "topic_tokens array<string>")
    lists = spark.createDataFrame([(0, ["a", "b", "c"]), (1, ["c"])], "topic_id int, terms array<string>")
    got = {r.topic_id: r.coherence for r in TP.topic_coherence(docs, lists).collect()}
    want = (math.log(2 / 3) + math.log(2 / 3) + math.log(1 / 2)) / 3
    assert got[0] == pytest.approx(want) and got[1] is None


def test_topic_coherence_leaves_posts_in_place(spark):
    """Posts meet the lists' pairs where they lie, also when the size of the pairs isn't known beforehand."""
    docs = spark.createDataFrame([(["a", "b"],), (["a"],)], "topic_tokens array<string>")
    lists = spark.createDataFrame([(0, ["a", "b"])], "topic_id int, terms array<string>")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = TP.topic_coherence(docs, lists)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    meets = [line for line in plan.splitlines() if "Join" in line and "array_contains" in line]
    assert meets and all("BroadcastHashJoin" in line for line in meets)


def test_shared_top_terms(spark):
    schema = "topic_id int, term string, weight double"
    a = spark.createDataFrame([(0, "x", 0.9), (0, "y", 0.1), (1, "z", 1.0)], schema)
    b = spark.createDataFrame([(0, "y", 0.5), (0, "x", 0.5)], schema)
    got = {(r.topic_a, r.topic_b): (r.terms_a, r.terms_b, r.shared) for r in TP.shared_top_terms(a, b, 2).collect()}
    assert got == {(0, 0): (["x", "y"], ["x", "y"], 2), (0, 1): (["x", "y"], [], 0),
                   (1, 0): (["z"], ["x", "y"], 0), (1, 1): (["z"], [], 0)}


def test_predictions_across_groups_equal_one_model_per_group(spark):
    rows = [(i % 23, "abc"[i % 3] if i % 7 else None, ["positive", "negative", "neutral"][(i * i + i // 4) % 3],
             [(i * k) % 9 for k in range(1, i % 4 + 1)]) for i in range(23)]
    rows += [(3, "b", "irrelevant", rows[3][3]), (4, "c", "negative", rows[4][3])]   # posts of two keywords
    df = spark.createDataFrame(rows, "id bigint, keyword string, sentiment string, term_ids array<int>").persist()
    vocab = spark.range(9).select(F.col("id").cast("int").alias("term_id"))
    labels = ["irrelevant", "negative", "neutral", "positive"]
    got = {(r.held.keyword, r.id): r.predicted for r in bayes.predict_across_groups(df, labels, 9, "keyword").collect()}
    want = {}
    for g in ("a", "b", "c", None):
        test = df.filter(F.col("keyword").eqNullSafe(F.lit(g)))
        train = df.join(test.select("id").distinct(), "id", "left_anti")
        model = bayes.fit_multinomial_nb(train, vocab)
        for r in bayes.predict_multinomial(test.dropDuplicates(["id"]), model).collect():
            want[(g, r.id)] = r.sentiment
    assert got == want
    alone = bayes.predict_across_groups(df.filter("keyword = 'a'"), labels, 9, "keyword").collect()
    assert alone and all(r.predicted is None for r in alone)


def test_deleted_post_ids(spark):
    # Notices made up for the test.
    bodies = ['{"delete":{"status":{"id":5,"id_str":"5","user_id":1}}}', '{"delete":{"status":{"id":"7"}}}',
              '{"delete":{"status":{"id":5}}}', '{"delete":{"status":{}}}', '{"delete":null}',
              '{"delete":{"status":{"id_str":"99999999999999999999"}}}', '{"id":9,"text":"x"}', None, "broken"]
    raw = spark.createDataFrame([(b,) for b in bodies], "value string")
    assert rows_of(feed.deleted_post_ids(raw)) == [(5,), (7,)]


def test_account_sentiment_trend(spark):
    d = datetime.date(2026, 3, 2)
    posts = spark.createDataFrame([
        (d, "positive", 1, None, 10, [10, 10, 11]),     # addresses 10 once, and 11
        (d, "negative", 2, None, None, [10]),
        (d, "positive", 10, None, None, [10]),          # its own post
        (d, "positive", 3, 10, None, [10]),             # a repost of its post
        (d, "neutral", 4, None, 11, None),
        (None, "positive", 5, None, 10, []),            # day unknown
        (d, "positive", 6, None, 99, [])],              # not a followed account
        "day date, sentiment string, user_id bigint, retweeted_user_id bigint, in_reply_to_user_id bigint, "
        "mention_ids array<bigint>")
    accounts = spark.createDataFrame([(10,), (11,)], "account_id bigint")
    assert rows_of(R.account_sentiment_trend(posts, accounts)) == [
        (10, d, 2, 1, 1, 0, 0, 50.0), (11, d, 2, 1, 0, 1, 0, 100.0)]


def test_topic_drift_and_map_laws(spark, small_dir):
    drift = topic_jobs.topic_drift(spark, small_dir).collect()
    assert len(drift) == 10
    assert sum(r.baseline_share for r in drift) == pytest.approx(1) and sum(r.current_share for r in drift) == pytest.approx(1)
    vertices = topic_jobs.topic_opinion_map(spark, small_dir).collect()
    edges = topic_jobs.topic_term_graph(spark, small_dir).count()
    for kind in ("topic", "term"):
        assert sum(r.degree for r in vertices if r.kind == kind) == edges
    assert len({r.vertex for r in vertices}) == len(vertices)


def test_topic_share_shifts_agree_with_the_shares(spark, small_dir):
    shares = {(r.stream_id, r.seq, r.topic_id): r.share for r in session_jobs.rolling_topic_share(spark, small_dir).collect()}
    for r in session_jobs.topic_share_shifts(spark, small_dir).collect():
        assert r.seq >= 400 and abs(r.change) >= 5 - 1e-9
        assert r.share == pytest.approx(shares.get((r.stream_id, r.seq, r.topic_id), 0.0))
        assert r.previous == pytest.approx(shares.get((r.stream_id, r.seq - 200, r.topic_id), 0.0))


def test_session_topic_report_laws(spark, small_dir):
    rows = model_jobs.session_topic_report(spark, small_dir).collect()
    sessions = {r.stream_id for r in rows}
    assert sessions and len(rows) == 10 * len(sessions)
    for s in sessions:
        mine = [r for r in rows if r.stream_id == s]
        assert 0.9 * mine[0].posts <= sum(r.total for r in mine) <= mine[0].posts * (1 + 1e-9)
    assert len({(r.topic_id, r.terms, r.archive_pct_posts) for r in rows}) == 10
