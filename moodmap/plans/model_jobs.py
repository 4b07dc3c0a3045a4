"""Jobs that fit topic models and the flagship sentiment-by-topic report."""

from __future__ import annotations

import datetime
import json
import os
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmap.operators import analysis, corpus as C, factorization as NMF, lda as LDA
from moodmap.operators import reports as R, subscriptions as S, topics as TP, vocabulary as V
from moodmap.plans.common import corpus_docs, models, tables
from moodmap.plans.session_jobs import session_posts
from moodmap.plans.stream_jobs import archive_feed_posts
from moodmap.session import checkpointed, output_dir, saved
from moodmap.streaming.feed import batch_writer, committed_attempts, read_batch, read_batches

LDA_SEED = 42


def _save_lda(spark: SparkSession, fitted: LDA.FittedLDA, vocab: DataFrame, name: str) -> str:
    out = output_dir(spark, name)
    fitted.weights.write.parquet(os.path.join(out, "weights"))
    fitted.topics.write.parquet(os.path.join(out, "topics"))
    vocab.write.parquet(os.path.join(out, "vocabulary"))
    meta = dict(doc_prior=fitted.doc_prior, seconds=fitted.seconds, iterations=fitted.iterations,
                k=len(fitted.doc_prior))
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.json(os.path.join(out, "meta"))
    return out


def fit_topic_model(spark: SparkSession, base_dir: str, k: int = 10, max_iter: int = 8,
                    laid_out: LDA.PostBlocks | None = None) -> LDA.FittedLDA:
    docs = corpus_docs(spark, base_dir)
    vocab = models(spark, base_dir).vocab
    return LDA.fit_lda(docs, vocab, k=k, optimizer="online", max_iter=max_iter, seed=LDA_SEED,
                       topic_concentration=0.01, optimize_doc_concentration=True, laid_out=laid_out)


def train_topic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online LDA (k=10, topic-word prior 0.01, learned document prior) on the English archive."""
    fitted = fit_topic_model(spark, base_dir)
    vocab = models(spark, base_dir).vocab
    out = _save_lda(spark, fitted, vocab, "topic_model")
    return spark.read.parquet(os.path.join(out, "topics"))


def fit_lda_em(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-topic LDA by expectation-maximisation, 35 iterations, priors 17.67 and 1.1."""
    docs = corpus_docs(spark, base_dir)
    vocab = models(spark, base_dir).vocab
    fitted = LDA.fit_lda(docs, vocab, k=3, optimizer="em", max_iter=35, seed=LDA_SEED,
                         topic_concentration=1.1, doc_concentration=[17.67] * 3,
                         optimize_doc_concentration=False)
    out = _save_lda(spark, fitted, vocab, "lda_em")
    return spark.read.parquet(os.path.join(out, "topics"))


def fit_nmf_topics(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Non-negative factorisation of the TF-IDF matrix into ten topics; records the error per iteration."""
    docs = corpus_docs(spark, base_dir)
    n = docs.count()
    bounded = V.bounded_vocabulary(docs, n)
    x = checkpointed(V.tfidf(docs, bounded, n))
    result = NMF.fit_nmf(x, bounded.count(), k=k, seed=LDA_SEED)
    out = output_dir(spark, "nmf")
    table = NMF.factor_table(spark, result.H, bounded)
    table.write.parquet(os.path.join(out, "topics"))
    spark.createDataFrame([(i + 1, float(e)) for i, e in enumerate(result.errors)],
                          "iteration int, error double").write.parquet(os.path.join(out, "errors"))
    return spark.read.parquet(os.path.join(out, "topics"))


def _analyzed_archive(spark: SparkSession, base_dir: str, fitted: LDA.FittedLDA) -> DataFrame:
    """Topic weights and predicted label of every post of the English archive."""
    m = models(spark, base_dir)
    docs = corpus_docs(spark, base_dir)
    doc_topics = LDA.infer_topics_lda(docs, fitted, m.vocab, m.min_prob)
    return checkpointed(doc_topics.join(analysis.post_sentiment(docs, m), "id"))


def _report(analyzed: DataFrame, fitted: LDA.FittedLDA, n_posts: int) -> DataFrame:
    return R.sentiment_topic_report(R.sentiment_by_topic(analyzed, len(fitted.doc_prior)),
                                    TP.topic_labels(TP.top_terms(fitted.topics, 5)), n_posts)


def _archive_report(spark: SparkSession, base_dir: str, fitted: LDA.FittedLDA) -> DataFrame:
    """Sentiment per fitted topic over the English archive."""
    return _report(_analyzed_archive(spark, base_dir, fitted), fitted, corpus_docs(spark, base_dir).count())


def topic_sentiment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What people talk about and how they feel: fitted topics, predicted labels, per-topic report."""
    m = models(spark, base_dir)
    fitted = fit_topic_model(spark, base_dir)
    _save_lda(spark, fitted, m.vocab, "report_topic_model")
    out = output_dir(spark, "topic_sentiment_report")
    m.classifier.write.parquet(os.path.join(out, "classifier"))
    _archive_report(spark, base_dir, fitted).write.parquet(os.path.join(out, "report"))
    return spark.read.parquet(os.path.join(out, "report"))


def session_topic_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment per topic over each viewer session's kept posts, beside the archive's, under the archive's models."""
    t = tables(spark, base_dir)
    m = models(spark, base_dir)
    fitted = fit_topic_model(spark, base_dir)
    kept = S.kept_by_settings(session_posts(spark, base_dir), t.subscriptions, t.follows)
    docs = checkpointed(analysis.tokenized(
        kept.select(F.struct("topic", "partition", "offset").alias("message"), "text"), m.stop_words))
    doc_topics = LDA.infer_topics_lda(docs, fitted, m.vocab, m.min_prob, key="message")
    rows = doc_topics.join(analysis.post_sentiment(docs, m, key="message"), "message")
    sessions = docs.groupBy(F.col("message.topic").alias("stream_id")).agg(F.count(F.lit(1)).alias("posts"))
    return R.session_topic_report(rows.withColumn("stream_id", F.col("message.topic")), sessions,
                                  checkpointed(_archive_report(spark, base_dir, fitted)), len(fitted.doc_prior))


def spam_impact_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What accounts that post the same text in bulk do to the topic report: its percentages with and without them."""
    posts = C.with_clean_text(C.english_corpus(tables(spark, base_dir).archived_posts, ["id", "user_id", "text"]))
    found = os.path.join(output_dir(spark, "spam_impact_report"), "bulk_posters")
    R.bulk_posters(posts).write.parquet(found)
    written = checkpointed(posts.join(spark.read.parquet(found), "user_id", "left_semi").select("id"))
    fitted = fit_topic_model(spark, base_dir)
    analyzed = _analyzed_archive(spark, base_dir, fitted)
    n_posts = corpus_docs(spark, base_dir).count()
    n_kept = n_posts - written.count()
    kept = analyzed.join(written, "id", "left_anti")
    return R.report_change(_report(analyzed, fitted, n_posts), _report(kept, fitted, n_kept), n_posts, n_kept)


def compare_topic_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top terms that each LDA topic of the archive shares with each topic of its factorisation."""
    return TP.shared_top_terms(train_topic_model(spark, base_dir), fit_nmf_topics(spark, base_dir), k=10)


def choose_topic_count(spark: SparkSession, base_dir: str, counts: tuple = (3, 5, 10, 20)) -> DataFrame:
    """Coherence of the topic model's topics for several topic counts; the most coherent count is marked."""
    lists = None
    laid_out = LDA.post_blocks(corpus_docs(spark, base_dir), models(spark, base_dir).vocab)
    for k in counts:
        fitted = TP.top_term_lists(fit_topic_model(spark, base_dir, k=k, laid_out=laid_out).topics, k).select(
            F.lit(k).alias("k"), "topic_id", "terms")
        lists = fitted if lists is None else lists.unionByName(fitted)
    laid_out.blocks.unpersist()
    scored = TP.topic_coherence(corpus_docs(spark, base_dir), checkpointed(lists))
    means = scored.select("*", F.avg("coherence").over(Window.partitionBy("k")).alias("mean_coherence"))
    best = F.first("k").over(Window.partitionBy(F.lit(0)).orderBy(F.col("mean_coherence").desc_nulls_last(), "k"))
    return means.select("k", "topic_id", "terms", "coherence", "mean_coherence", (F.col("k") == best).alias("best"))


def topic_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted topics on a map: similar ones close together, each with its size and most relevant terms."""
    m = models(spark, base_dir)
    fitted = fit_topic_model(spark, base_dir)
    shares = R.topic_prevalence(LDA.infer_topics_lda(corpus_docs(spark, base_dir), fitted, m.vocab, m.min_prob), m.k)
    return TP.topic_map(fitted.topics, m.vocab, shares.select("topic_id", "share"), m.k)


DAY_REPORT = "day date, topic_id int, posts bigint, terms array<string>, share double"


def evolve_topic_model(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The archive's topic model carried on day by day with the live feed's English posts, and how its topics changed.

    The feed is first archived up to its present end. A day is closed once a
    later one has posts: its model and report are then kept under ``out`` and
    never change, and posts that come even later teach nothing. The newest day
    is worked out anew by every run. With the same ``out`` a run resumes after
    the last closed day.
    """
    out = out or output_dir(spark, "evolving_topics")
    closed, newest = os.path.join(out, "closed"), os.path.join(out, f"newest-{uuid.uuid4().hex[:12]}")
    start, start_prior = os.path.join(out, "start"), os.path.join(out, "start-prior")
    if committed_attempts(spark, start).isEmpty():
        fitted = fit_topic_model(spark, base_dir)
        batch_writer(start_prior)(spark.range(1).select(F.array(*map(F.lit, fitted.doc_prior)).alias("prior")), 0)
        batch_writer(start)(fitted.weights.join(models(spark, base_dir).vocab.select("term_id", "term"), "term_id")
                            .select(F.col("term_id").cast("int"), "term", "w"), 0)
    prior = np.array(read_batch(spark, start_prior, 0).first().prior)
    last = committed_attempts(spark, os.path.join(closed, "report")).agg(F.max("batch")).first()[0]
    model = read_batch(spark, start, 0) if last is None else read_batch(spark, os.path.join(closed, "model"), last)

    posts = archive_feed_posts(spark, base_dir, os.path.join(out, "archive")).where("lang = 'en'")
    posts = posts.select(F.to_date("stored_at").alias("day"), F.struct("topic", "partition", "offset").alias("message"), "text")
    posts = posts.where(F.unix_date("day") > (-1 if last is None else last))
    docs = saved(analysis.tokenized(posts, models(spark, base_dir).stop_words).select("day", "message", "topic_tokens"), "feed-tokens")
    blocks, words = LDA.day_blocks(docs, model.select("term_id", "term"), seed=LDA_SEED, k=len(prior))
    days = (blocks.groupBy("day").agg(F.count("*").alias("posts"), F.sum(F.size("terms")).alias("tokens"))
            .orderBy("day").collect())
    totals = LDA.topic_totals(model, len(prior))
    for day, n_posts, n_tokens in days:
        path = newest if day == days[-1].day else closed
        number = (day - datetime.date(1970, 1, 1)).days
        of_day = blocks.where(F.col("day") == day)
        batch_writer(os.path.join(path, "model"))(LDA.learn_day(of_day, n_tokens, words, model, totals, prior), number)
        model = read_batch(spark, os.path.join(path, "model"), number)
        totals = LDA.topic_totals(model, len(prior))
        shares = F.array(*map(F.lit, LDA.day_shares(of_day, model, totals, prior).tolist()))
        terms = TP.top_term_lists(model.select("term", F.posexplode("w").alias("topic_id", "weight")), len(prior))
        batch_writer(os.path.join(path, "report"))(terms.select(
            F.lit(day).alias("day"), "topic_id", F.lit(n_posts).cast("long").alias("posts"), "terms", shares[F.col("topic_id")].alias("share")), number)
    rows = read_batches(spark, os.path.join(closed, "report"), empty_schema=DAY_REPORT)
    if days:
        rows = rows.unionByName(read_batches(spark, os.path.join(newest, "report")))
    before = F.lag("terms").over(Window.partitionBy("topic_id").orderBy("day"))
    return rows.select("day", "topic_id", "posts", "terms", "share",
                       F.when(before.isNotNull(), F.size(F.array_intersect("terms", before))).cast("long").alias("kept"))
