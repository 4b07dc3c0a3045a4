"""The saved model bundle loads unchanged and predicts like the fitted models."""

from __future__ import annotations

import os
import tempfile

from moodmap.operators import analysis
from moodmap.plans.common import corpus_docs, models
from moodmap.sources import bundle
from tests.conftest import assert_same_rows


def test_bundle_round_trip(spark, small_dir):
    m = models(spark, small_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="moodmap-bundle-"), "b")
    bundle.save_bundle(m, path)
    fresh = spark.newSession()
    loaded = bundle.load_bundle(fresh, path)
    assert_same_rows(loaded.classifier.collect(), m.classifier.collect())
    assert_same_rows(loaded.vocab.collect(), m.vocab.collect())
    assert_same_rows(loaded.topic_model.collect(), m.topic_model.collect())
    assert loaded.k == m.k and loaded.stop_words == m.stop_words
    docs = corpus_docs(spark, small_dir)
    assert_same_rows(analysis.post_sentiment(docs, loaded).collect(), analysis.post_sentiment(docs, m).collect())
