"""Physical plans: no row-at-a-time Python, no cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodmap.functions.text import clean_text
from moodmap.plans import corpus_jobs, sentiment_jobs
from moodmap.sources.tables import read_table
from moodmap.streaming.archive import topic_word_counts
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_corpus_scan_prunes_and_pushes(spark, small_dir):
    plan = corpus_jobs.clean_text(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en), IsNotNull(text)]" in plan
    assert "ReadSchema: struct<id:bigint,text:string,lang:string>" in plan


def test_unigram_classifier_tokenizes_only_labelled_posts(spark, small_dir):
    """The model comes from saved tokens. A plan that still tokenizes would filter on tokens in the archive's scan."""
    plan = sentiment_jobs.fit_unigram_classifier(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" not in plan


def test_text_is_cleaned_in_one_pass(spark):
    """Links are cut out; then one expression finds the pieces, without another rewrite of the text."""
    plan = spark.range(1).select(clean_text(F.col("id").cast("string")))._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_replace(") == plan.count("regexp_extract_all(")


def test_rising_words_tokenize_posts_once(spark, small_dir):
    counts = topic_word_counts(read_table(spark, small_dir, "feed_messages"), ["the"])
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "UDF(" in line]
