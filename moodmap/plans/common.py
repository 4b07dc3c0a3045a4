"""Shared inputs of the jobs: the English corpus with tokens and the fitted models.

Jobs take ``(spark, base_dir)`` where ``base_dir`` holds the stored tables.
Fitted models are memoised per Spark application and folder, so a session
that runs several jobs fits them once; the memo holds checkpointed tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from moodmap.operators import analysis
from moodmap.operators.analysis import Models
from moodmap.sources.tables import Tables

_MODELS: dict = {}


def tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


_DOCS: dict = {}
#: Analysed session posts, kept by the session jobs; they hold labels and topics of the models above.
ANALYZED_SESSIONS: dict = {}


def corpus_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """English corpus, one row per id, with ``tokens`` and ``topic_tokens``.

    Tokenized once per application and persisted, since most jobs start from
    it. Persisting (rather than checkpointing) keeps its hash partitioning by
    ``id``, so per-post regroupings downstream need no shuffle; lost blocks are
    recomputed from the short, deterministic lineage.
    """
    key = (spark.sparkContext.applicationId, base_dir)
    if key not in _DOCS:
        t = tables(spark, base_dir)
        docs, _ = analysis.prepared_corpus(t.archived_posts, t.lexicon)
        _DOCS[key] = docs.select("id", "text", "user_name", "tokens", "topic_tokens").persist(
            StorageLevel.MEMORY_AND_DISK)
    return _DOCS[key]


def models(spark: SparkSession, base_dir: str) -> Models:
    key = (spark.sparkContext.applicationId, base_dir)
    if key not in _MODELS:
        t = tables(spark, base_dir)
        _MODELS[key] = analysis.fit_models(t.archived_posts, t.sentiment_labels, t.lexicon,
                                           docs=corpus_docs(spark, base_dir))
    return _MODELS[key]


def clear_models() -> None:
    for docs in _DOCS.values():
        docs.unpersist()
    _MODELS.clear()
    _DOCS.clear()
    ANALYZED_SESSIONS.clear()
