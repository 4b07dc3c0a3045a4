"""Laws the jobs promise, checked on the smallest stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodmap.plans import (corpus_jobs, model_jobs, sentiment_jobs, session_jobs, stream_jobs,
                           topic_jobs)
from moodmap.operators import bayes
from tests.conftest import assert_same_rows


def test_flagship_report_laws(spark, small_dir):
    report = model_jobs.topic_sentiment_report(spark, small_dir).collect()
    n = corpus_jobs.to_corpus(spark, small_dir).count()
    assert len(report) == 10
    total = sum(r.total for r in report)
    assert 0.9 * n - 1e-6 <= total <= n + 1e-6
    for r in report:
        assert min(r.w_positive, r.w_neutral, r.w_negative, r.w_irrelevant) >= 0
        if r.total > 0:
            assert r.pct_positive + r.pct_neutral + r.pct_negative + r.pct_irrelevant == pytest.approx(100)
        assert len(r.terms.split(", ")) == 5


def test_classifier_evaluation_laws(spark, small_dir):
    rows = sentiment_jobs.train_sentiment_classifier(spark, small_dir).collect()
    n = corpus_jobs.labelled_rows(spark, small_dir).count()
    test_size = n - int(0.9 * n)
    assert len(rows) == 4
    assert sum(r.support for r in rows) == test_size
    assert sum(r.predicted for r in rows) == test_size
    assert all(r.correct <= min(r.support, r.predicted) for r in rows)


def test_time_window_counts_sum_to_inputs(spark, small_dir):
    posts = session_jobs.parse_posts(spark, small_dir)
    rate = stream_jobs.arrival_rate(spark, small_dir)
    per_stream = {r.topic: r["count"] for r in posts.groupBy("topic").count().collect()}
    got = {r.stream_id: r.n for r in rate.groupBy("stream_id").agg(F.sum("n").alias("n")).collect()}
    assert got == per_stream
    words = posts.select(F.explode(F.split("text", " ")).alias("w")).filter(F.col("w") != "").count()
    assert stream_jobs.stream_word_counts(spark, small_dir).agg(F.sum("n")).first()[0] == words


def test_archive_stream_equals_parsed_posts(spark, small_dir):
    archived = stream_jobs.archive_feed_posts(spark, small_dir)
    assert_same_rows(archived.collect(), session_jobs.parse_posts(spark, small_dir).collect())


def test_matrix_round_trip_equals_term_counts(spark, small_dir):
    back = corpus_jobs.term_matrix_round_trip(spark, small_dir)
    docs = corpus_jobs.tokenize_posts(spark, small_dir).select("id")
    ranks = {r.id: i + 1 for i, r in enumerate(docs.orderBy("id").collect())}
    want = [(ranks[r.id], r.term_id + 1, float(r["count"])) for r in corpus_jobs.term_counts(spark, small_dir).collect()]
    assert_same_rows(back.collect(), want)


def test_analysis_record_topics_match_inferred(spark, small_dir):
    records = topic_jobs.analyze_posts(spark, small_dir)
    flat = records.select("id", F.explode("topics").alias("topic_id", "t")).select("id", "topic_id", "t.probability")
    assert_same_rows(flat.collect(), topic_jobs.infer_topics(spark, small_dir).collect())
    assert records.filter(F.size("topics") == 0).count() == 0


def test_unigram_model_formulas(spark):
    # Training rows made up for the test.
    train = spark.createDataFrame([("positive", ["good"]), ("positive", ["good", "fun"]), ("negative", ["bad_NEG"])],
                                  "sentiment string, terms array<string>")
    vocab = spark.createDataFrame([("good",), ("fun",), ("bad_NEG",)], "term string")
    m = {(r.sentiment, r.term): r for r in bayes.fit_bernoulli_nb(train, vocab, features="terms", id_col="term").collect()}
    import math
    assert m[("positive", "good")].log_prior == pytest.approx(math.log(2.5 / 4))
    assert m[("positive", "good")].log_p == pytest.approx(math.log(2.5 / 3))
    assert m[("negative", "good")].log_absent == pytest.approx(math.log(1 - 0.5 / 2))
