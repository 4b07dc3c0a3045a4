"""Jobs over topic models: inference, top terms, reports and the topic map data."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.operators import analysis, reports as R, topics as TP
from moodmap.plans.common import corpus_docs, models, tables
from moodmap.plans.session_jobs import session_posts
from moodmap.session import output_dir


def infer_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic mixture of every English post under the fixed model, weights under 0.01 dropped."""
    return analysis.post_topics(corpus_docs(spark, base_dir), models(spark, base_dir))


def top_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five highest-weight terms per topic."""
    return models(spark, base_dir).top


def label_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post-topic weights with each topic's top terms and label."""
    return TP.label_topics(infer_topics(spark, base_dir), models(spark, base_dir).top)


def term_relevance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relevance-ranked terms per topic (lambda 0.5)."""
    m = models(spark, base_dir)
    return TP.term_relevance(m.topic_model, m.vocab, 0.5).select("topic_id", "term", "relevance", "rank")


def topic_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jensen-Shannon divergence between every pair of topics."""
    m = models(spark, base_dir)
    return TP.topic_distances(m.topic_model, m.k)


def topic_term_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic-to-top-term edges; writes the vertex table too."""
    m = models(spark, base_dir)
    edges, vertices = TP.topic_term_graph(m.topic_model, m.top)
    out = output_dir(spark, "topic_term_graph")
    vertices.write.parquet(os.path.join(out, "vertices"))
    edges.write.parquet(os.path.join(out, "edges"))
    return edges


def topic_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared top terms for every pair of topics."""
    m = models(spark, base_dir)
    return TP.topic_overlap(m.top, m.k)


def topic_prevalence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each topic's summed weight and share of all topic weight."""
    return R.topic_prevalence(infer_topics(spark, base_dir), models(spark, base_dir).k)


def analyze_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysis record of every English post: label, topic map, text, author."""
    t = tables(spark, base_dir)
    from moodmap.operators import corpus as C
    posts = C.english_corpus(t.archived_posts)
    return analysis.analyze(posts, models(spark, base_dir))


def _analyzed_topics(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int]:
    """``(id, sentiment, topic_id, weight)`` rows and the number of posts."""
    m = models(spark, base_dir)
    docs = corpus_docs(spark, base_dir)
    sentiment = analysis.post_sentiment(docs, m)
    doc_topics = analysis.post_topics(docs, m)
    return doc_topics.join(sentiment, "id"), docs.count()


def sentiment_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic weight summed per ``(topic, label)``."""
    rows, _ = _analyzed_topics(spark, base_dir)
    return R.sentiment_by_topic(rows, models(spark, base_dir).k)


def sentiment_topic_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: terms, weight and percent per label, total and percent of posts."""
    m = models(spark, base_dir)
    rows, n = _analyzed_topics(spark, base_dir)
    return R.sentiment_topic_report(R.sentiment_by_topic(rows, m.k), TP.topic_labels(m.top), n)


def topic_opinion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prevalence, polarity and subjectivity per topic."""
    m = models(spark, base_dir)
    rows, n = _analyzed_topics(spark, base_dir)
    report = R.sentiment_topic_report(R.sentiment_by_topic(rows, m.k), TP.topic_labels(m.top), n)
    return R.topic_opinion(report, n)


def scale_topic_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic metrics rescaled for display: node size, hue and saturation."""
    return R.scale_topic_metrics(topic_opinion(spark, base_dir))


def topic_opinion_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertices of the topic map with degree, size, hue and saturation."""
    return R.topic_opinion_map(models(spark, base_dir).top, scale_topic_metrics(spark, base_dir))


def topic_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic shares of the archive against those of the English posts of the live feed."""
    m = models(spark, base_dir)
    feed = session_posts(spark, base_dir).filter(F.col("lang") == "en").select(
        F.struct("topic", "partition", "offset").alias("message"), "text")
    current = analysis.post_topics(analysis.tokenized(feed, m.stop_words), m, key="message")
    return R.topic_drift(infer_topics(spark, base_dir), current, m.k)


def topic_sentiment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of posting and topic: sentiment weights and the topic's share of that day's posts."""
    from moodmap.operators.corpus import distinct_posts
    from moodmap.sources.feed import utc_day
    m = models(spark, base_dir)
    docs = corpus_docs(spark, base_dir)
    rows, _ = _analyzed_topics(spark, base_dir)
    t = tables(spark, base_dir)
    days = distinct_posts(t.archived_posts.select("id", utc_day(F.col("created_at")).alias("day")))
    dated = rows.join(days, "id")
    per_day = docs.select("id").join(days, "id").groupBy("day").agg(F.count(F.lit(1)).alias("posts"))
    return R.topic_sentiment_trend(dated, per_day, m.k)


def keyword_topic_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tracked keyword: how the topic weight of the posts mentioning it divides over topics."""
    from moodmap.operators import subscriptions as S
    t = tables(spark, base_dir)
    docs = corpus_docs(spark, base_dir)
    phrases = t.sentiment_labels.select(F.col("keyword").alias("key"), F.col("keyword").alias("phrase")).distinct()
    hits = S.phrase_matches(docs.select("id", "text"), phrases, "key")
    doc_topics = infer_topics(spark, base_dir)
    return R.keyword_topic_map(hits.withColumnRenamed("key", "keyword"), doc_topics)
